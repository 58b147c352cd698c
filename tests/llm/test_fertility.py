import collections
import math
import os
import re

import sentencepiece

from tessera.llm.fertility import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n ", "a b c d e a b c d e f g", "one two three four five six seven eight nine ten eleven", "x\nx\n\n x\ny\n\n",
         "$5 & <b> | #1 *%*", "é漢字 \U0001f600 ok" * 40, "A b c d e A b c d e A b c d e f", "long " * 20_000,
         "The quick brown fox jumps over the lazy dog while rain falls on the old stone bridge near town"]


def brute_force(text, model):
    words = WORD.findall(text or "")
    at = collections.defaultdict(list)
    for i in range(len(words) - 4):
        at[tuple(words[i:i + 5])].append(i)
    repeated = {k for places in at.values() if len(places) > 1 for i in places for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    tokens = [t for w in words for t in model.encode(w)]
    counts = collections.Counter(tokens)
    entropy = -sum(c / len(tokens) * math.log2(c / len(tokens)) for c in counts.values())
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), len(tokens), round(entropy + 0.0, 6), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_measures_equal_plain_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, script string")
    found = {r.id: r for r in apply_quality_rules(table, "doc_id", "text", path).collect()}
    assert len(found) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS + TEXTS):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_tokens, round(r.token_entropy, 6),
                r.base_failed) == brute_force(text, model)
        assert not (r.kept and r.base_failed)
    assert found[len(TEXTS) - 1].kept
    assert apply_quality_rules(table.limit(0), "doc_id", "text", path).count() == 0


def test_script_is_that_of_most_letters(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {"GPU " + "漢字かな文字 " * 12: "han", "漢字 " + "plain words of text " * 5: "latin", "Ω " + "слово дело " * 9: "cyrillic",
             "12 34 …": "other", "שלום עולם abc": "other", "ok λόγος λόγος": "greek", "a مرحبا": "arabic"}
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.id: r.script for r in apply_quality_rules(table, "doc_id", "text", path).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
