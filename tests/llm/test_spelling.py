"""Spelling variants against all pairs of small made-up vocabularies."""

import random

import pytest

from tidemark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None)
    return out


def vocabulary(seed, letters, lengths, size):
    rng = random.Random(seed)
    words = {"".join(rng.choice(letters) for _ in range(rng.choice(lengths))) for _ in range(size)}
    return {w: rng.choice([1, 2, 3, 5, 8, 20, 50, 200]) for w in sorted(words)}


@pytest.mark.parametrize("group", [2, 5, spelling.GROUP_WORDS])
@pytest.mark.parametrize("letters,lengths", [("ab", range(1, 8)), ("aéz日", range(2, 6)), ("a", range(1, 30))])
def test_variants_equal_all_pairs(spark, monkeypatch, group, letters, lengths):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    monkeypatch.setattr(spelling, "TASK_WORDS", 300)
    monkeypatch.setattr(spelling, "QUERY_WORDS", 40)
    counts = vocabulary(1, letters, lengths, 250)
    rows = [(w, n, "x", 0, 1) for w, n in counts.items()]
    words = spark.createDataFrame(rows, "word string, n long, near string, size int, root int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(words).collect()}
    assert got == expected(counts)


def test_long_null_and_repeated_words(spark):
    long = "".join(random.Random(4).choices("abc", k=20_000))
    rows = [(long, 9), (long[:7000] + "z" + long[7001:], 3), (long[1:], 2), (None, 5), ("", 5), ("alone", 2), ("alone", 2)]
    words = spark.createDataFrame(rows, "word string, n long")
    got = {r.word: (r.root, r.n, r.n_near) for r in spelling.spelling_variants(words).collect()}
    assert got == {long: (long, 9, 2), rows[1][0]: (long, 3, 1), long[1:]: (long, 2, 1), "alone": ("alone", 4, 0)}
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    texts = ["Straße STRASSE-straße, Éclair éclair", None, "", "four Four5Fourth fourth", "straße", "fourth " * 3]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(2)
    got = {r.word: r.n for r in spelling.word_counts(docs, 5, 1).collect()}
    assert got == {"straße": 3, "strasse": 1, "Éclair": 1, "éclair": 1, "fourth": 5}
    assert {r.word for r in spelling.word_counts(docs).collect()} == {"straße", "fourth"}
    assert spelling.word_counts(docs.limit(0)).count() == 0
