"""Packing of tokenised texts into training sequences as vector bin packing.

Every example uses several limited resources of a sequence at once: tokens,
segments, and tokens that bear loss.  Sequences are filled one after the other
with the waiting example that fits and whose demand has the largest dot product
with what is left of the limits; a gap that no example fits is filled by cutting one.

Texts are tokenised and packed in the task that reads them, so that no token is
shuffled.  A task that is run again gives the same sequences.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WAITING = 4096
LONG_RUN = 10_000
PACKED = "id long, start long, length long, token_ids binary, text_tokens long, sequence_id long, offset long"


@cache
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    Ids equal those of that library, special tokens in a text included.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Byte-level vocabularies write each byte as a printable character: itself where it is one, else from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Ids of a text without special tokens added around it."""
    if text and len(text) >= LONG_RUN and re.search(r"\s{%d}" % LONG_RUN, text):
        # The fast encoder gives up on very long runs of white space.
        return np.array(plain_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype="<u4")
    return byte_level_encoder(path).encode_to_numpy(text or "", allowed_special="all").astype("<u4")


class Piece(NamedTuple):
    """Tokens ``start`` to ``end`` of a text; those from ``loss_from`` on bear loss."""

    key: int | None
    ids: np.ndarray
    start: int
    end: int
    loss_from: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.loss_from))

    def first(self, tokens: int, loss: int) -> int:
        """Where the longest part from the start ends that has at most so many tokens and loss-bearing ones."""
        return min(self.end, self.start + tokens, max(self.start, self.loss_from) + loss)


def fill_sequences(pieces: list[Piece], limits: tuple[int, int, int], keep_last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of pieces within the limits on tokens, segments and loss-bearing tokens, and the pieces left over.

    The next piece is the one that fits and whose demand has the largest dot
    product with what is left of the limits.  When none fits and more than a
    hundredth of the tokens is still free, the longest piece is cut to fill
    the gap.  Only without ``keep_last`` are pieces left over: those of the
    last, unfilled sequence.
    """
    queues: dict[tuple, list[Piece]] = {}
    for piece in reversed(pieces):
        queues.setdefault(piece.demand, []).append(piece)
    kinds = sorted(queues, reverse=True)
    demands = np.array(kinds, dtype=np.float64).reshape(-1, 3)
    weights, number = demands / limits, np.array([len(queues[kind]) for kind in kinds])
    sequences, rest = [], None
    while number.any() or rest:
        taken = [rest] if rest else []
        room = np.array(limits, dtype=np.float64) - (rest.demand if rest else 0)
        rest = None
        while number.any() and room[0] and room[1]:
            fits = (number > 0) & (demands <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, weights @ (room / limits), -1.0)))
                piece = queues[kinds[best]].pop()
            else:
                best = int(np.argmax(number > 0))
                piece = queues[kinds[best]][-1]
                end = piece.first(int(room[0]), int(room[2]))
                if room[0] * 100 <= limits[0] or end == piece.start:
                    break
                queues[kinds[best]].pop()
                piece, rest = piece._replace(end=end), piece._replace(start=end)
            number[best] -= 1
            taken.append(piece)
            room -= piece.demand
            if rest:
                break
        if not keep_last and not rest and not number.any():
            return sequences, taken
        sequences.append(taken)
    return sequences, []


def _packer(tokenizer: str, limits: tuple[int, int, int]):
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in PACKED.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[Piece] = []

        def batch_of(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    part = piece.ids[piece.start:piece.end]
                    rows.append((piece.key, piece.start, len(part), part.tobytes(), len(piece.ids), next_id, offset))
                    offset += len(part)
                next_id += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            full = []
            for key, prompt, text in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                before = token_ids(prompt.as_py(), tokenizer)
                ids = np.concatenate([before, token_ids(text.as_py(), tokenizer), [0]]).astype("<u4")
                piece = Piece(key, ids, 0, len(ids), len(before))
                while piece.start < piece.end:
                    end = piece.first(limits[0], limits[2])
                    part = piece._replace(end=end)
                    (full if end - part.start == limits[0] else waiting).append([part] if end - part.start == limits[0] else part)
                    piece = piece._replace(start=end)
                if len(waiting) >= 2 * WAITING:
                    done, waiting = fill_sequences(waiting, limits, keep_last=False)
                    full += done
                if len(full) >= WAITING:
                    yield batch_of(full)
                    full = []
            yield batch_of(full)
        yield batch_of(fill_sequences(waiting, limits)[0])

    return pack


def pack_texts(texts: DataFrame, id_col: str, text_col: str, tokenizer: str, size: int = 1024, max_segments: int | None = None,
               max_loss_tokens: int | None = None, prompt_col: str | None = None) -> DataFrame:
    """Tokenise texts, end each with id 0, and pack them into sequences of at most ``size`` tokens.

    Texts are cut where a sequence is full.  With ``prompt_col``, as in instruction
    data, each text follows its prompt, whose tokens bear no loss.  A sequence has at
    most ``max_segments`` pieces and ``max_loss_tokens`` loss-bearing tokens; by default
    neither is limited further.

    Returns a row for each piece: the text's id, where the piece starts in it, its
    length and little-endian 32-bit token ids, the text's token count, and its
    sequence and place there.  Null texts and prompts are empty, so a row of nulls is
    a single id 0; repeated rows are packed as often as they occur; an empty table
    gives no rows; other columns are ignored.
    ``tokenizer`` is the path of the vocabulary on every executor.
    """
    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    rows = texts.select(
        F.col(id_col).cast("long").alias("id"), prompt.cast("string").alias("prompt"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_packer(tokenizer, (size, max_segments or size, max_loss_tokens or size)), PACKED)
