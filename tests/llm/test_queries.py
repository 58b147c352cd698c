"""What the text jobs return, over small tables made up for the tests."""

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import queries

TEXTS = ["Write to ann@mail.example or +1 (988) 555-2485 from 10.0.0.1", None, "", "a b c", "the same words stand here again and again",
         "The same words stand here again and AGAIN", "one two three four five " * 3 + "\nline\nline\n# *"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    vectors = [(i, [1.0, i % 3 / 10], i // 6) for i in range(12)] + [(20, None, 1), (21, [float("inf"), 1.0], 1), (22, [0.0, 1.0], None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_packed_ids(spark, folder):
    rows = queries.packed_documents(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [r.doc_id for r in sorted(rows)] == list(range(len(TEXTS)))
    for r in rows:
        ids = np.array([*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (r.start, r.length, r.doc_tokens, r.ids_crc32) == (0, len(ids), len(ids), crc32(ids.tobytes()))


def test_near_duplicates(spark, folder):
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert rows[1] == (0, 1) and rows[2] == (0, 2) and rows[3] == (1, 3)
    assert rows[4] == rows[5] == (5, 4)


def test_personal_data(spark, folder):
    rows = {r.doc_id: r for r in queries.documents_personal_data(spark, folder).collect()}
    spans = "email:9:25,phone:29:46,ip:52:60"
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 0, 1)
    assert rows[0].base_sha256 == sha256(spans.encode()).hexdigest() and set(spans.split(",")) <= set(rows[0].spans.split(","))
    assert rows[1].base_sha256 == sha256(b"").hexdigest() and rows[1].spans == ""


def test_quality_rules(spark, folder):
    rows = {r.doc_id: r for r in queries.document_quality_rules(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        assert rows[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert (rows[6].n_dup_lines, rows[6].n_repeat_words, rows[6].base_failed, rows[6].kept) == (1, 15, True, False)


def test_near_parallel_embeddings(spark, folder):
    rows = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in queries.near_duplicate_embeddings(spark, folder).collect()}
    assert rows == {i: (5, i // 6 * 6, i % 6 == 0) for i in range(12)} | {i: (0, i, True) for i in (20, 21, 22)}


def test_largest_products(spark, folder):
    rows = queries.embeddings_largest_products(spark, folder).collect()
    assert [tuple(r) for r in sorted(rows)] == [(0, k + 1, i, 256 * 256) for k, i in enumerate(range(1, 6))]
