import random

from tessera.llm.line_templates import drop_recurring_lines


def test_recurring_templates_go_and_copies_stay(spark):
    rng = random.Random(6)

    def own(n=12):
        return " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))

    banner = own(60)
    rows, kept = [], {}
    for i in range(8):
        mine = [own(), own(), own()]
        field = f"Page {i} of 12 printed on 2020-01-{i + 10}"
        half = "Dear reader of this page we are glad that you came here again " + own(14)
        rows.append((i, "\n".join([mine[0], banner, mine[1], field, half, mine[2]])))
        kept[i] = "\n".join(mine)
    copied = "\n".join([own(), own(), own()])
    for i in range(8, 14):
        rows.append((i, copied))
        kept[i] = copied
    rows += [(20, None), (21, ""), (22, "one\n\n\ntwo"), (None, banner)]
    kept |= {20: None, 21: "", 22: "one\n\n\ntwo", None: banner}
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, place string")
    found = drop_recurring_lines(table, "doc_id", "text")
    assert found.columns == ["doc_id", "text", "place", "dropped_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == kept
    assert drop_recurring_lines(table.limit(0), "doc_id", "text").count() == 0


def _words(rng, n):
    return " ".join("w" + "".join(chr(97 + rng.randrange(26)) for _ in range(4)) for _ in range(n))


def _left(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_recurring_lines(table, "doc_id", "text").orderBy("doc_id").collect()]


def test_passages_inside_long_lines_go(spark):
    rng = random.Random(7)
    passage = f"{_words(rng, 20)}. {_words(rng, 30)}. "
    sides = [("".join(_words(rng, 12) + ". " for _ in range(i + 1)), "".join(_words(rng, 12) + ". " for _ in range(5 - i))) for i in range(5)]
    assert _left(spark, [a + passage + b for a, b in sides]) == [a + b for a, b in sides]


def test_copies_never_keep_a_recurring_line(spark):
    rng = random.Random(8)
    notice = _words(rng, 12)
    own = ["\n".join(_words(rng, 12) for _ in range(6)) for _ in range(6)]
    edited = []
    for _ in range(60):
        lines = own[0].split("\n")
        lines[rng.randrange(6)] = _words(rng, 12)
        edited.append("\n".join(lines))
    texts = own + edited
    assert _left(spark, [f"{text}\n{notice}" for text in texts]) == texts


def test_a_recurring_line_goes_whatever_its_hash(spark):
    rng = random.Random(9)
    for _ in range(6):
        notice = _words(rng, 12)
        own = [_words(rng, 12) for _ in range(4)]
        assert _left(spark, [f"{text}\n{notice}" for text in own]) == own


def test_short_lines_and_lines_without_spaces_go(spark):
    rng = random.Random(10)
    own = ["\n".join(_words(rng, 12) for _ in range(3)) for _ in range(12)]
    assert _left(spark, [f"All rights reserved.\n{text}\n版权所有未经许可不得转载本网站内容" for text in own]) == own
    assert _left(spark, [f"Thank you.\n{text}" for text in own[:4]]) == [f"Thank you.\n{text}" for text in own[:4]]
