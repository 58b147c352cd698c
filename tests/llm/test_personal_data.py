"""Personal data in texts made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tessera.llm.personal_data import KINDS, find_personal_data, remove_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def brute_force(text):
    found = [(m.start(), i, m.end(), m.group()) for i, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m.group())]
    return sorted(found)


def made_up_texts():
    rng = random.Random(4)
    parts = ["a@b.c_d@e.f", "x.y+z@mail-1.example.com.", "@a.b", "a@b", "1.2.3.4.5.6.7.8", "999.1.1.1", "0010.0.0.255", "4111 1111-1111 1111",
             "4111111111111112", "+1 (988) 555-2485", "+49 30 1234567890123", "+1.2", "é\U0001f600 漢", "word", "\n", "12 34", "a..b@c.d.e",
             "+4111111111111111"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "", ", "]) for _ in range(rng.choice([1, 5, 30]))) for _ in range(150)]
    return [*texts, None, "", "a" * 200_000, "1 " * 30_000, "12 3 " * 20_000, "a.b" * 50_000 + "@c.de"]


def test_patterns_equal_plain_search(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r.id: [tuple(s) for s in r.spans] for r in find_personal_data(table, "doc_id", "text", threshold=9.0).collect()}
    assert found == {i: brute_force(t) for i, t in enumerate(texts)}


def test_terms_beside_a_value_are_removed_if_they_reveal_it(spark):
    rng = random.Random(5)
    common = ["house", "river", "stone", "bridge", "green", "market"]

    def words(n):
        return " ".join(rng.choice(common) for _ in range(n))

    rows = [(i, f"{words(4)} Zanzibarian bob@mail.example {words(4)}") for i in range(6)]
    rows += [(i, words(12)) for i in range(6, 200)] + [(200, None), (201, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    clean = {r.doc_id: r.text for r in remove_personal_data(table, "doc_id", "text").collect()}
    for i, text in rows[:6]:
        assert clean[i] == text.replace("Zanzibarian", "[TERM]").replace("bob@mail.example", "[EMAIL]")
    assert all(clean[i] == text for i, text in rows[6:])
    assert KINDS[-1] == "term"
    assert remove_personal_data(table.limit(0), "doc_id", "text").columns == table.columns


def test_revealing_terms_go_wherever_they_stand(spark):
    rng = random.Random(6)
    common = ["house", "river", "stone", "bridge", "green", "market"]

    def words(n):
        return " ".join(rng.choice(common) for _ in range(n))

    rows = [(i, f"{words(4)} Zanzibarian bob@mail.example {words(4)}") for i in range(6)]
    rows += [(6, f"ZANZIBARIAN, {words(3000)} zanzibarians bob@mail.example"), (7, f"Zanzibarian {words(9)}")]
    rows += [(i, words(12)) for i in range(8, 200)]
    table = spark.createDataFrame([*rows, rows[6]], "doc_id long, text string")
    clean = [(r.doc_id, r.text) for r in remove_personal_data(table, "doc_id", "text").collect()]
    assert len(clean) == len(rows) + 1
    far = rows[6][1].replace("ZANZIBARIAN", "[TERM]").replace("bob@mail.example", "[EMAIL]")
    assert [text for i, text in clean if i == 6] == [far, far]
    assert dict(clean)[7] == rows[7][1]
