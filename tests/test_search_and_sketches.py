"""Search semantics and the bounds of the approximate summaries."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from ordercraft.operators.sketches import heavy_hitters
from ordercraft.plans import search

from .fixtures import products


def test_tokens_case_accents_substrings_and_short_words(spark):
    p = products(spark, [(1, "a", D("1.00"), "Wireless MOUSE"), (2, "b", D("1.00"), "wirelessly"),
                         (3, "c", D("1.00"), "café ok"), (4, "d", D("1.00"), None),
                         (5, "e", D("1.00"), "cafe, wireless wireless")])
    ids = lambda q: [r.product_id for r in search.product_search(p, q).collect()]
    assert ids("WIRELESS") == [5, 1]      # tf 2 scores higher than tf 1
    assert ids("café") == [3]
    assert ids("ok") == []
    assert ids("the") == []


def test_postings_search_equals_brute_force(spark):
    p = products(spark, [(i, "n", D("1.00"), t) for i, t in enumerate(
        ["red chair red", "blue chair", "green table", None, "red table lamp"], 1)])
    terms = spark.createDataFrame([(1, "red chair"), (2, "lamp lamp"), (3, "")],
                                  "term_id long, query_text string")
    got = {(r.term_id, r.product_id): round(r.score, 9) for r in search.search_products(terms, p).collect()}
    import math
    docs = {1: "red chair red", 2: "blue chair", 3: "green table", 5: "red table lamp"}
    n = len(docs)

    def score(q, d):
        words = d.split()
        return sum(words.count(t) * math.log10(n / sum(t in v.split() for v in docs.values())) ** 2
                   for t in set(q.split()) if t in words)
    want = {(tid, pid): round(score(q, d), 9) for tid, q in [(1, "red chair"), (2, "lamp")]
            for pid, d in docs.items() if set(q.split()) & set(d.split())}
    assert got == want


def test_heavy_hitters_bounds_under_skew(spark):
    rows = [(1,)] * 3000 + [(2,)] * 150 + [(i,) for i in range(10, 7000)]
    df = spark.createDataFrame(rows, "p long").repartition(8)
    n = df.count()
    got = {r.item: r.approx_count for r in heavy_hitters(df, "p", 0.0075, 0.0005).collect()}
    assert 1 in got and abs(got[1] - 3000) <= 0.001 * n
    assert all(p in (1, 2) for p in got)
    exact = {r.p: r["count"] for r in df.groupBy("p").count().filter(F.col("p") < 3).collect()}
    assert all(exact[p] - got[p] <= 0.001 * n and got[p] <= exact[p] for p in got)
