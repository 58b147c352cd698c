"""Quality rules from tokeniser fertility and repeated text.

A public vocabulary was learned from ordinary text.  Text that it cuts into
unusually short or long tokens, that needs many single-byte tokens, or that uses
few different tokens is unlike what it learned from.  What is usual depends on
the script, so each has its own bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import IS_WORD, windows, word_bounds, word_hashes

#: Per script: least and most characters per token, most byte-fallback share, least token entropy in bits
#: (for texts of 100 tokens or more).
BANDS = {
    "latin": (1.5, 9.0, 0.10, 3.0),
    "cyrillic": (1.2, 9.0, 0.10, 3.0),
    "greek": (0.8, 6.0, 0.30, 3.0),
    "arabic": (0.7, 6.0, 0.30, 3.0),
    "han": (0.3, 3.0, 0.80, 3.0),
    "other": (0.3, 9.0, 1.00, 2.0),
}
#: First UTF-8 bytes of the scripts' letters.
LETTERS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "cyrillic": [*range(0xD0, 0xD5)],
    "greek": [*range(0xCD, 0xD0)],
    "arabic": [*range(0xD8, 0xDC)],
    "han": [*range(0xE3, 0xEA)],
    "other": [0xCA, 0xCB, *range(0xD5, 0xD8), *range(0xDC, 0xE2), *range(0xEA, 0xEE)],
}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that begin a character of a word.
STARTS = IS_WORD & ((np.arange(256) & 0xC0) != 0x80)
MEASURED = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, n_byte_tokens long, token_entropy double, script string")
DOCS_AT_ONCE = 1000


@cache
def _vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur twice or more; the first occurrence counts too."""
    if len(words) < size:
        return 0
    found = windows(words, size)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(np.isin(found, twice))
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def script_of(counts: np.ndarray) -> str:
    """The script of most letters, given how often each byte occurs; ``other`` without letters."""
    letters = {name: int(counts[first].sum()) for name, first in LETTERS.items()}
    most = max(letters, key=letters.get)
    return most if letters[most] else "other"


def _entropy(tokens: np.ndarray) -> float:
    if not len(tokens):
        return 0.0
    ordered = np.sort(tokens)
    ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
    share = np.diff(ends, prepend=-1) / len(tokens)
    return float(-(share * np.log2(share)).sum()) + 0.0


def _measurer(vocabulary: str):
    def token_ids(texts: list[bytes], hashes: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Token ids of each text; each distinct word is encoded once."""
        known, first, own = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        ends = np.cumsum([len(h) for h in hashes])
        in_text = np.searchsorted(ends, first, side="right")
        words, bounds, at = [], None, -1
        spelled: list[str] = [""] * len(known)
        for k in np.argsort(first, kind="stable"):
            if in_text[k] != at:
                at = in_text[k]
                bounds = word_bounds(np.frombuffer(texts[at], dtype=np.uint8))
            word = first[k] - (ends[at] - len(hashes[at]))
            spelled[k] = texts[at][bounds[0][word] : bounds[1][word]].decode("utf-8", "replace")
        words = _vocabulary(vocabulary).encode(spelled, num_threads=1) if spelled else []
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        flat = np.array([i for w in words for i in w], dtype=np.int32)
        starts = np.cumsum(sizes) - sizes
        for end, h in zip(ends, hashes, strict=True):
            mine = own[end - len(h) : end]
            n = sizes[mine]
            yield flat[np.repeat(starts[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _vocabulary(vocabulary)
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        names = [field.split()[0] for field in MEASURED.split(", ")]
        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                texts = [text.as_py() or b"" for text in batch.column(1)]
                hashes = [word_hashes(text) for text in texts]
                rows = []
                for text, words, tokens in zip(texts, hashes, token_ids(texts, hashes), strict=True):
                    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
                    rows.append((
                        len(words), int(counts[STARTS].sum()), int(counts[SYMBOLS].sum()),
                        duplicate_lines(text), repeated_words(words), len(tokens),
                        int(np.count_nonzero(is_byte[tokens])), _entropy(tokens), script_of(counts)))
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return measure


def apply_quality_rules(texts: DataFrame, id_col: str, text_col: str, vocabulary: str,
                        bands: dict[str, tuple[float, float, float, float]] = BANDS) -> DataFrame:
    """Measures and verdict for each text.

    ``base_failed``: fewer than 10 words, or over 20% of the words in repeated
    five-word windows.  ``kept``: not so, and chars per token, byte-fallback share
    and token entropy within the ``bands`` of the text's script, the one of most
    of its letters.  Null texts have no words, so they fail; repeated rows are
    judged one by one; other columns are ignored.  ``vocabulary`` is the path of a
    SentencePiece model on every executor.
    """
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    measured = rows.mapInArrow(_measurer(vocabulary), MEASURED)
    per_token = F.col("word_chars") / F.greatest("n_tokens", F.lit(1))
    byte_share = F.col("n_byte_tokens") / F.greatest("n_tokens", F.lit(1))
    usual = F.lit(False)
    for name, (least, most, most_bytes, least_entropy) in bands.items():
        inside = per_token.between(least, most) & (byte_share <= most_bytes) & (
            (F.col("n_tokens") < 100) | (F.col("token_entropy") >= least_entropy))
        usual = usual | ((F.col("script") == name) & inside)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("chars_per_token", per_token).withColumn("byte_share", byte_share)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & usual))
