"""Personal data against plain patterns on random texts, and spans that only the trained classifier finds."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sensorplan.llm import personal_data
from sensorplan.llm.columns import totals_before

# Names, addresses and numbers in this file are made up for the tests.


def luhn(digits: str) -> bool:
    doubled = [int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: all(int(part) <= 255 for part in value.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda value: 16 <= len(digits(value)) <= 19 and luhn(digits(value))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text or "") if valid(m[0])]


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            parts.append(text[at:start] + f"<{kind}>")
        at = max(at, end)
    return "".join(parts) + text[at:]


def test_spans_and_masks_match_the_plain_patterns(spark):
    rng = random.Random(9)
    pieces = [*"0159 .-+@()a\n", "é", "🙂", "a@b.c", "10.0.0.1", "4539 1488 0343 6467", "+45 12 34 56 78", "256.1.1.1", "me@", ".de", "1234567890"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", "x@y.zz " * 3000, "é1.2.3.4 " * 70_000]
    rows = spark.createDataFrame([(k, text, "own", 1.5) for k, text in enumerate(texts)], "doc_id long, text string, base string, candidates double").repartition(8)
    for row in personal_data.personal_data(rows).collect():
        assert [tuple(span) for span in row.base] == plain_spans(texts[row.doc_id])
        assert row.candidates == 1.5
    found = {row.doc_id: [tuple(s) for s in row.base] + [tuple(s) for s in row.added] for row in personal_data.personal_data(rows).collect()}
    clean = personal_data.without_personal_data(rows)
    assert clean.columns == rows.columns
    for row in clean.collect():
        text = texts[row.doc_id]
        assert row.base == "own" and row.text == (None if text is None else masked(text, found[row.doc_id]))


def test_names_are_found_only_by_the_classifier(spark):
    rng = random.Random(2)
    surnames = ["Lindqvist", "Moreau", "Ortega", "Weber-Kohl"]
    texts = [f"ref {k}. Dear {rng.choice(personal_data.GIVEN_NAMES)} {rng.choice(surnames)}, thank you" for k in range(300)]
    texts += [f"Order {rng.randrange(10**8, 10**9)} left Paul House at noon" for _ in range(60)] + [f"item {rng.randrange(10**11, 10**12)}" for _ in range(600)]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row for row in personal_data.personal_data(rows).collect()}
    for k in range(300):
        assert found[k].base == [] and [texts[k][s.start : s.end] for s in found[k].added] == [texts[k].split("Dear ")[1].split(",")[0]]
    assert not any(found[k].added for k in range(360, 960))


def test_sums_before_each_number(spark):
    for size in (0, 1, 255, 256, 257, 70_000):
        sizes = [k % 7 for k in range(size)]
        (row,) = spark.createDataFrame([(sizes,)], "n array<int>").select(totals_before(F.col("n")).alias("n")).collect()
        assert row.n == [sum(sizes[:k]) for k in range(size)] if size < 1000 else row.n[-1] == sum(sizes[:-1])
