"""Vectors, URLs and web captures, on small made-up rows with odd ones among them."""

import math
import random
from datetime import datetime, timedelta

from tidemark.llm import revisits, top_vectors, url_filter


def test_top_vectors_equal_all_scores(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], "x") for i in range(400)]
    rows += [(400, rows[3][1], "x"), (401, rows[3][1], "x"), (402, None, "x"), (403, [1.0, None], "x"), (404, [math.nan] * 8, "x"), (405, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 7 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in top_vectors.top_k(table, table.where("vec_id % 7 = 0")).collect()} == want
    assert top_vectors.top_k(table.limit(0), table).count() == 0


def test_url_rules_and_trees(spark):
    urls = ["https://a.example.com/en/1", "http://WWW.Example.com/en/x?q=1", "https://shop.com/", "https://shop.com", "https://x.net/fr/1",
            "https://x.net/en/1", "no url", None, "", "https://x.org/a?b#c", "https://notexample.com/en/1"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumnRenamed("page_id", "rule_id")
    got = [tuple(r)[2:] for r in sorted(url_filter.judged(pages).collect())][:11]
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[2] == ("shop.com", "/", "com/", "allow") and got[3][:3] == ("shop.com", "", None)
    assert got[4][2:] == ("net/fr/", "block") and got[5][2] is None and got[10][2:] == ("com/", "allow")
    assert got[6][:3] == got[7][:3] == got[8][:3] == ("", "", None)
    assert {r[3] for r in got} == {"allow", "block"}
    assert url_filter.judged(pages.limit(0)).count() == 0
    clashing = ["suffix", "suffix_urls", "suffix_blocked", "label", "features", "probability", "given", "verdict"]
    more = url_filter.judged(pages.selectExpr("*", *[f"'x' AS {c}" for c in clashing]))
    assert more.columns == ["rule_id", "url", *clashing, "host", "path", "rule"]
    assert {tuple(r)[-2:] for r in more.select("rule_id", "rule", "verdict").collect()} == {tuple(r)[-2:] for r in url_filter.judged(pages).collect()}
    assert more.where("suffix_urls = 'x'").count() == len(urls)


def test_trees_agree_with_rules_on_urls_held_out(spark, monkeypatch):
    """Made-up URLs whose verdict shows in their suffix, and in their length where suffixes are taken together."""
    rng = random.Random(6)
    urls = [f"https://h{rng.randrange(99)}.{kind}/{'x' * (rng.randrange(9) + 20 * (kind == 'net'))}" for kind in ("com", "net") for _ in range(200)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = (url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "net", "/"))
    assert url_filter.agreement(pages, rules)[0] > 0.95
    monkeypatch.setattr(url_filter, "SUFFIXES", 1)
    assert url_filter.agreement(pages, rules)[0] > 0.95


def test_revisits_take_the_latest_earlier_response(spark):
    start, rng = datetime(2024, 1, 1), random.Random(3)
    rows = []
    for i in range(600):
        url = rng.choice(["http://Hot.org/a?utm_source=x", "https://hot.org:443/a#top", "https://hot.org/a", f"https://b.org/{i % 9}", None])
        at = None if i % 97 == 0 else start + timedelta(hours=rng.randrange(300))
        rows.append((i, url, at, rng.random() < 0.5, {"etag": rng.choice("vw"), "age": "1", "date": str(i)} if i % 11 else None, "extra"))
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, revisit boolean, headers map<string,string>, page string")
    page = lambda u: u and ("hot" if "ot.org" in u else u)
    want = {}
    for i, url, at, revisit, headers, _ in rows:
        if revisit:
            earlier = [r for r in rows if not r[3] and url and at and r[2] and page(r[1]) == page(url) and (r[2], r[0]) < (at, i)]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            same = last and headers and last[4] and last[4]["etag"] == headers["etag"]
            want[i] = (last[0] if same else None, "missing" if not last else "resolved" if same else "changed", {**last[4], "date": str(i)} if same else headers)
    assert {r.record_id: (r.refers_to, r.outcome, r.headers) for r in revisits.resolve_revisits(captures).collect()} == want
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0
