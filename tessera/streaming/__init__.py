"""Structured Streaming jobs.

Sinks are written per micro-batch under ``batch_id=<n>`` with overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it, and the checkpoint records which batches are done.  Tables built from
those batch folders (merge-on-read views) are therefore exactly-once.
"""
