import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import Piece, fill_sequences, pack_texts

TEXTS = [None, "", "a", "Hello  world\n\n it's 12345 é 漢字 \U0001f600 \x00", "<|endoftext|> inside", "word " * 3000, "x" * 5000,
         "same", "same", " \t\n"]


def test_pieces_restore_every_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS * 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int, token_ids string").repartition(3)
    found = pack_texts(table, "doc_id", "text", path, size=64, max_segments=4).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text, *_ in rows:
        pieces = found[found.id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.token_ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (pieces.text_tokens == len(ids)).all()
        assert pieces.start.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 64
        assert len(sequence) <= 4
    assert zlib.crc32(b"") == 0


@pytest.mark.parametrize("keep_last", [True, False])
def test_no_sequence_exceeds_a_limit(keep_last):
    rng = np.random.default_rng(3)
    pieces = [Piece(k, np.arange(n), 0, int(n), int(loss)) for k, (n, loss) in enumerate(zip(rng.integers(1, 60, 400), rng.integers(0, 60, 400), strict=True))]
    sequences, left = fill_sequences(pieces, (100, 5, 60), keep_last)
    placed = {}
    for piece in [p for s in [*sequences, left] for p in s]:
        placed.setdefault(piece.key, []).append((piece.start, piece.end))
    for piece in pieces:
        parts = sorted(placed[piece.key])
        assert parts[0][0] == 0 and parts[-1][1] == piece.end and all(a[1] == b[0] for a, b in zip(parts, parts[1:], strict=False))
    assert all((np.sum([p.demand for p in s], axis=0) <= (100, 5, 60)).all() for s in sequences)
    assert not keep_last or not left


@pytest.mark.parametrize(("least", "most"), [(3, 8), (500, 700), (1, 1023)])
def test_little_padding(least, most):
    lengths = np.random.default_rng(4).integers(least, most, 6000).tolist()
    sequences, left = fill_sequences([Piece(k, np.arange(n), 0, n, 0) for k, n in enumerate(lengths)], (1024, 1024, 1024), False)
    used = [sum(p.end - p.start for p in s) for s in sequences]
    assert sum(used) + sum(p.end - p.start for p in left) == sum(lengths)
    assert sum(used) > 0.98 * 1024 * len(used)


def test_prompts_bear_no_loss(spark):
    rows = [(i, "Question: why? " * (i % 9), "Because. " * (1 + i % 5)) for i in range(80)] + [(80, None, None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = pack_texts(spark.createDataFrame(rows, "id long, prompt string, answer string"), "id", "answer", path, 64, None, 20, "prompt").toPandas()
    tokenizer = Tokenizer.from_file(path)
    prompts = {i: len(tokenizer.encode(prompt or "", add_special_tokens=False).ids) for i, prompt, _ in rows}
    loss = (found.start + found.length - np.maximum(found.start, found.id.map(prompts))).clip(lower=0)
    assert found.groupby("sequence_id").length.sum().max() <= 64 and loss.groupby(found.sequence_id).sum().max() <= 20
    assert found.groupby("id").length.sum().eq(found.groupby("id").text_tokens.first()).all() and found.id.nunique() == 81


def test_long_runs_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "id long, text string")
    pieces = pack_texts(table, "id", "text", path).orderBy("start").collect()
    ids = np.frombuffer(b"".join(p.token_ids for p in pieces), dtype="<u4").tolist()
    assert Tokenizer.from_file(path).decode(ids[:-1]) == "a" + " " * 2_000_000 + "b" and ids[-1] == 0
    assert pack_texts(table.limit(0), "id", "text", path).count() == 0
