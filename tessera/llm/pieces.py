"""Encoding into the pieces of a SentencePiece vocabulary, and back.

A text's words are marked with their leading space.  The distinct marked words of
a batch, in sorted order, are the depth-first traversal of their trie: a word
shares the best scores of all prefixes that it has in common with the word
before it, and only the rest is computed.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"


class Vocabulary:
    """Pieces with their ids and scores; characters without a piece are spelled in bytes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in usual}
        #: Score and id of each piece, and nothing for strings that only begin one.
        self.beginnings = {piece[:n]: () for piece in self.pieces for n in range(1, len(piece))} | self.pieces
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_score = min(score for score, _ in self.pieces.values()) - 10
        self.spelled = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([b])

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Ids of the pieces with the highest total score for each word; words must be sorted."""
        beginnings, byte_score = self.beginnings, self.byte_score
        # Best score of each prefix, where its last piece starts, and that piece's id (-1: bytes).
        # Open: starts from which the prefix's rest begins a piece.
        best, start, last, opened = [0.0], [0], [0], [[]]
        before = ""
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del best[shared + 1 :], start[shared + 1 :], last[shared + 1 :], opened[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, at, piece = best[end - 1] + byte_score, end - 1, -1
                still = []
                for i in (*opened[end - 1], end - 1):
                    found = beginnings.get(word[i:end])
                    if found is not None:
                        still.append(i)
                        if found and best[i] + found[0] > top:
                            top, at, piece = best[i] + found[0], i, found[1]
                opened.append(still)
                best.append(top)
                start.append(at)
                last.append(piece)
            ids, end = [], len(word)
            while end:
                if last[end] >= 0:
                    ids.append(last[end])
                else:
                    ids += [self.byte_ids[b] for b in reversed(word[end - 1].replace(MARK, " ").encode())]
                end = start[end]
            yield ids[::-1]
            before = word

    def decode(self, ids: np.ndarray) -> str:
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_texts(texts: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """``id`` and ``token_ids`` for every row; null texts have null, empty texts no ids.

    Decoding gives the text back, except that pieces write a space as U+2581, so
    that this character itself comes back as a space.
    Other columns are ignored.  ``path`` is the model's place on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Words are numbered as they come, so that a batch holds each distinct one once and else only numbers.
            number: defaultdict[str, int] = defaultdict(count().__next__)
            split = [array("i", map(number.__getitem__, text.as_py().split(" "))) if text.as_py() else () for text in batch.column(1)]
            distinct = sorted(number)
            coded = [b""] * len(number)
            for word, ids in zip(distinct, vocabulary(path).encode_sorted(MARK + word for word in distinct), strict=True):
                coded[number[word]] = array("i", ids).tobytes()
            found = [b"".join(map(coded.__getitem__, words)) for words in split]
            offsets = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), dtype=np.int32))
            lists = pa.ListArray.from_arrays(pa.array(offsets), values, mask=batch.column(1).is_null())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "token_ids"])

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>")


def decode_texts(coded: DataFrame, path: str) -> DataFrame:
    """``id``, ``token_ids`` and the ``text`` that they spell; null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids.as_py() is None else vocabulary(path).decode(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "token_ids", "text"])

    rows = coded.select("id", "token_ids")
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, text string")
