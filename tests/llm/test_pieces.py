import os
import random

from tessera.llm.pieces import MARK, Vocabulary, decode_texts, encode_texts

TEXTS = [None, "", " ", "  two  spaces ", "Hello world", "line\nbreak\ttab", "é漢字\U0001f600 \x00", "x" * 3000, "the " * 5000, "same", "same"]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_decoding_gives_the_text_back(spark):
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids int")
    coded = encode_texts(table, "doc_id", "text", model_path())
    assert {r.id: r.text for r in decode_texts(coded, model_path()).collect()} == dict(enumerate(TEXTS))
    assert encode_texts(table.limit(0), "doc_id", "text", model_path()).count() == 0


def test_scores_equal_the_best_of_all_splits():
    vocabulary = Vocabulary(model_path())
    score_of = {i: score for score, i in vocabulary.pieces.values()}

    def best(word):
        if not word:
            return 0.0
        ends = range(1, len(word) + 1)
        return max((vocabulary.pieces[word[:e]][0] if word[:e] in vocabulary.pieces else vocabulary.byte_score) + best(word[e:])
                   for e in ends if word[:e] in vocabulary.pieces or e == 1)

    rng = random.Random(9)
    words = sorted({MARK + "".join(rng.choice("theandй漢") for _ in range(rng.randrange(9))) for _ in range(200)})
    for word, ids in zip(words, vocabulary.encode_sorted(words), strict=True):
        spelled = b"".join(vocabulary.spelled[i] for i in ids).decode()
        assert spelled == word.replace(MARK, " ")
        unknown = sum(c not in vocabulary.pieces for c in spelled.replace(" ", MARK) if c in "й漢")
        total = sum(score_of.get(i, 0.0) for i in ids)
        assert unknown or total == best(word)
