"""Operators on small rows built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from menuflow.functions.stamps import filedate_from_path, is_valid_stamp, stamp_after
from menuflow.functions.text import city_key, collapsed_key, cuisine_list
from menuflow.functions.typing import to_double, to_integral
from menuflow.operators.flatten import explode_listings, flatten_pages, pluck
from menuflow.operators.latest import latest_by_key
from menuflow.operators.ordinals import running_sum, value_ordinals
from menuflow.sources.tables import listing_pages

PAGE_SCHEMA = (
    "page_id bigint, source_file string, restaurants array<struct<restaurant: struct<R: struct<res_id: string>, name: string>>>"
)


def test_integer_typing_edge_cases(spark):
    df = spark.createDataFrame([("4.5",), ("abc",), ("",), ("99999999999",), (" 7",), ("450.5",), ("-3",), (None,), ("+8.",)], "t string")
    got = [r[0] for r in df.select(to_integral(F.col("t"), "int")).collect()]
    assert got == [4, None, None, None, None, 450, -3, None, 8]
    big = [r[0] for r in df.select(to_integral(F.col("t"), "bigint")).collect()]
    assert big[3] == 99999999999
    dbl = [r[0] for r in df.select(to_double(F.col("t"))).collect()]
    assert dbl[:3] == [4.5, None, None] and dbl[-1] == 8.0


def test_explode_and_pluck_semantics(spark):
    # Pages made up for the test: NULL array, empty array, NULL element, element without restaurant.
    rows = [
        (1, "a", None),
        (2, "a", []),
        (3, "b", [None, {"restaurant": None}, {"restaurant": {"R": {"res_id": "7"}, "name": "X"}}]),
        (3, "b", [None, {"restaurant": None}, {"restaurant": {"R": {"res_id": "7"}, "name": "X"}}]),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    exploded = explode_listings(pages).collect()
    assert len(exploded) == 6 and sorted({r.position for r in exploded}) == [0, 1, 2]
    plucked = {r.page_id: r.ids for r in pages.select("page_id", pluck(F.col("restaurants"), "restaurant", "R", "res_id").alias("ids")).collect()}
    assert plucked[1] is None and plucked[2] == [] and plucked[3] == [None, None, "7"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(alphabet="0123456789", min_size=1, max_size=4)), max_size=4)), min_size=1, max_size=8))
def test_flat_rows_equal_total_array_length(spark, arrays):
    rows = [
        (i, f"f{i % 3}", None if a is None else [None if x is None else {"restaurant": {"R": {"res_id": x}, "name": None}} for x in a])
        for i, a in enumerate(arrays)
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    expected = sum(len(a) for a in arrays if a is not None)
    assert explode_listings(pages).count() == expected


def test_flatten_does_not_depend_on_partitioning(spark, sf_tiny):
    pages = listing_pages(spark, sf_tiny)
    one = sorted(map(tuple, explode_listings(pages.coalesce(1)).select("page_id", "position").collect()))
    many = sorted(map(tuple, explode_listings(pages.repartition(7, "source_file")).select("page_id", "position").collect()))
    assert one == many


def test_latest_by_key_tie_rules(spark):
    # Observations made up for the test: same fetch time, page id decides, then position.
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, t, 5, 2, "a"), (1, t, 6, 3, "b"), (1, t, 6, 1, "c"), (2, None, 1, 0, "d"), (None, t, 9, 0, "e")],
        "k long, fetched_at timestamp, page_id long, position int, v string",
    )
    got = {r.k: r.v for r in latest_by_key(df, "k", [F.col("fetched_at"), F.col("page_id"), -F.col("position")], ["v"]).collect()}
    assert got == {1: "c", 2: "d"}


def test_running_sum_over_blocks_matches_plain_sum(spark):
    rows = [("hot", i, i % 3) for i in range(1, 500)] + [("cold", i, 1) for i in range(1, 20)]
    df = spark.createDataFrame(rows, "g string, n int, v long")
    got = {(r.g, r.n): r.s for r in running_sum(df, "g", ["n"], "v", "s", block_rows=16).collect()}
    acc = {}
    for g, n, v in sorted(rows):
        acc[g] = acc.get(g, 0) + v
        assert got[(g, n)] == acc[g]


def test_value_ordinals_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("é",), ("Z",), ("a",), (None,)], "f string")
    got = [(r.f, r.ordinal) for r in value_ordinals(df, "f").orderBy("ordinal").collect()]
    assert got == [("Z", 0), ("a", 1), ("b", 2), ("é", 3)]


def test_stamps(spark):
    df = spark.createDataFrame(
        [("x/batch_20230511_165700.csv",), ("x/batch_20230511_165700_copy_1.csv",), ("x/b_20230231_000000.csv",)], "p string"
    )
    got = [(r.s, r.v) for r in df.select(filedate_from_path(F.col("p")).alias("s")).select("s", is_valid_stamp(F.col("s")).alias("v")).collect()]
    assert got == [("20230511_165700", True), ("1_165700_copy_1", False), ("20230231_000000", False)]
    stamp = spark.range(3).select(stamp_after(dt.datetime(2024, 1, 5, 9, 0, 0), F.col("id")).alias("s")).collect()
    assert [r.s for r in stamp] == ["20240105_090000", "20240105_090001", "20240105_090002"]


def test_text_keys(spark):
    # Names and cuisine lists made up for the test.
    df = spark.createDataFrame([("  Port  Lumen ", " Cafe,  café ,,CAFE, Thai ")], "c string, k string")
    r = df.select(city_key(F.col("c")).alias("ck"), collapsed_key(F.col("c")).alias("nk"), cuisine_list(F.col("k")).alias("cl")).first()
    assert r.ck == "port  lumen" and r.nk == "port lumen" and sorted(r.cl) == ["cafe", "café", "thai"]


def test_band_fallback_uses_nearest_known_rating(spark):
    from menuflow.plans.analysis import predict_band

    # Ratings and bands made up for the test; 1.0 and 4.9 are unseen.
    model = spark.createDataFrame([(2.0, "Poor"), (3.0, "Average"), (4.5, "Excellent")], "aggregate_rating double, band string")
    rows = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.5), (4, 4.9)], "res_id long, aggregate_rating double")
    got = {r.res_id: r.predicted_band for r in predict_band(model, rows).collect()}
    assert got == {1: "Poor", 2: "Poor", 3: "Average", 4: "Excellent"}


def test_running_max_over_blocks(spark):
    rows = [(i, i // 3, (i * 7) % 11 if i % 4 else None) for i in range(40)]
    df = spark.createDataFrame(rows, "k int, b long, v int")
    from menuflow.operators.ordinals import running_max

    got = {r.k: r.m for r in running_max(df, None, ["k"], "v", "m", "b").collect()}
    best = None
    for k, _, v in rows:
        if v is not None:
            best = v if best is None else max(best, v)
        assert got[k] == best
