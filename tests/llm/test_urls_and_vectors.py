"""URL verdicts and inner-product search against plain loops."""

from __future__ import annotations

import math

import numpy as np

from llm import inner_products, url_filters

URLS = [
    None, "", "no scheme", "://", "http://", "HTTP://WWW.Example.ORG/es/1?x#y", "http://example.org/en/1234", "http://example.org/en/2",
    "https://example.com/fr/", "https://a.b.com/de/x", "http://notexample.org/es/", "http://org", "http://com/fr", "http://x.net/a://b/c",
    "http://www.spam-farm.example.net/en/", "http://spam.example.org/es/1", "http://host?q=/de/", "http://ünï.com/de/é", "http://a..com/de/",
    "http://nospam.net/", "http://x.net/\nline",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in url_filters.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    words = {w for label in host.split(".") for w in label.split("-")}
    return host, path, None, "block" if words & set(url_filters.UNWANTED_WORDS) else "allow"


def test_url_verdicts(spark):
    urls = URLS + [f"http://h{i}.example.{t}/{lang}/{i}" for i in range(300) for t, lang in (("org", "es"), ("com", "de"), ("net", "en"))]
    pages = spark.createDataFrame(list(enumerate(urls + urls[:3])), "page_id long, url string").repartition(3)
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judge(pages).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls + urls[:3])}
    assert url_filters.judge(pages.limit(0)).collect() == []


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(20000).selectExpr("concat('k', id) AS key", "id % 7 = 0 AS listed").cache()
    levels = url_filters.make_cascade(keys)
    assert len(levels) > 1
    assert keys.where(url_filters.listed(levels, keys.key) != keys.listed).count() == 0


def brute(rows, k=5):
    out = []
    for q, x in rows:
        if q % 50 == 0:
            found = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in rows if v != q)[:k]
            out += [(q, n + 1, v, -s) for n, (s, v) in enumerate(found)]
    return sorted(out)


def test_inner_products(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in rng.normal(size=12) * rng.lognormal()] for _ in range(400)]
    vectors[60:120] = [vectors[60]] * 60
    rows = list(enumerate(vectors))
    odd = [(1000, None), (1050, [1.0, None] * 6), (1100, [math.nan] * 12), (1150, [math.inf] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    ints = inner_products.integer_vectors(table)
    got = sorted(tuple(r) for r in inner_products.top_k(ints.where("vec_id % 50 = 0"), ints).collect())
    assert got == brute([(i, [math.floor(256 * x) for x in v]) for i, v in rows])
    few = ints.where("vec_id < 3")
    assert len(inner_products.top_k(few.where("vec_id = 0"), few).collect()) == 2
    assert inner_products.top_k(ints.limit(0), ints.limit(0)).collect() == []


def test_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 3)
    rows = [(i, [(i * 37) % 101 - 50, (i * 53) % 97 - 48]) for i in range(500)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    got = sorted(tuple(r) for r in inner_products.top_k(table.where("vec_id % 50 = 0"), table).collect())
    assert got == brute(rows)
