"""Personal data against plain patterns; all texts and numbers are made up for the test."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tidemark.llm import personal_data

CONTEXT = {k.name: (k.score, k.context) for k in personal_data.BASE}


def luhn(text):
    total = 0
    for i, d in enumerate(reversed([int(c) for c in text if c.isdigit()])):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def digits(text):
    return sum(c.isdigit() for c in text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= digits(m) <= 19 and luhn(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= digits(m) <= 15),
}


def expected(text):
    return [(kind, m.start(), m.end(), round(CONTEXT[kind][0] + 0.4 * bool(re.search(rf"(?i)\b(?:{CONTEXT[kind][1]})", text[max(0, m.start() - 40) : m.start()])), 6))
            for kind, (pattern, holds) in PLAIN.items() for m in re.finditer(pattern, text) if holds(m[0])]


def made_up(seed):
    rng = random.Random(seed)
    parts = ["a.b@example.com", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "card ", "mail: ", "é😀", " ",
             ", ", "\n", "@", "+", "1", "tel", ".", "-"]
    return "".join(rng.choice(parts) for _ in range(rng.randrange(60)))


@pytest.mark.parametrize("block", [2, personal_data.BLOCK])
def test_spans_and_redaction_equal_plain_patterns(spark, monkeypatch, block):
    monkeypatch.setattr(personal_data, "BLOCK", block)
    texts = [made_up(i) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = personal_data.with_personal_data(docs, kinds=personal_data.BASE, out="spans").withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans")))
    for r in found.collect():
        want = expected(r.text)
        assert [(s.kind, s.start, s.end, round(min(s.score, 1.0), 6)) for s in r.spans] == [(k, a, b, min(x, 1.0)) for k, a, b, x in want]
        clean, end = "", 0
        for a, b, kind in sorted((a, b, k) for k, a, b, _ in want):
            if a >= end:
                clean += r.text[end:a] + f"[{kind.upper()}]"
            end = max(end, b)
        assert r.clean == clean + r.text[end:]


def test_many_matches_in_one_text_take_seconds(spark):
    text = "".join(f"write to name{i}@example.com or call +1 555 {i:07d}\n" for i in range(50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.time()
    found = personal_data.with_personal_data(docs).withColumn("text", personal_data.redacted(F.col("text"), F.col("personal_data")))
    row = found.select(F.size("personal_data").alias("n"), "text").first()
    assert row.n == 100_000 and row.text == "write to [EMAIL] or call [PHONE]\n" * 50_000
    assert time.time() - start < 90
