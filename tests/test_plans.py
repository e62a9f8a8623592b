"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from menuflow.operators.latest import merge_current
from menuflow.plans import analysis, extracts, listings


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def test_newest_listing_combines_before_the_shuffle(spark, sf_tiny):
    rows = listings.typed_listings(listings.listing_pages(spark, sf_tiny), keep=("page_id", "fetched_at"))
    plan = _plan(merge_current(None, rows))
    partial = plan.index("partial_max")
    exchange = plan.index("Exchange hashpartitioning(res_id")
    # The plan prints top-down: the partial aggregate sits below (after) the exchange.
    assert exchange < partial


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf_tiny):
    plan = _plan(listings.top_rated_per_city(spark, sf_tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan


QUERIES = [
    listings.conform_schema, listings.latest_listing_per_restaurant, listings.city_summary,
    listings.cuisine_counts, listings.batch_diff, listings.data_quality_report,
    analysis.approx_distinct_restaurants_per_city, analysis.sample_listings_for_review,
     extracts.quoted_tsv_scan,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf_tiny, query):
    plan = _plan(query(spark, sf_tiny))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(listings.late_arrival_report(spark, sf_tiny))
    assert "ReadSchema: struct<page_id:bigint,fetched_at:timestamp,arrived_at:timestamp>" in plan


def test_reports_read_and_shuffle_only_the_leaves_they_need(spark, sf_tiny):
    plan = _plan(listings.cuisine_counts(spark, sf_tiny))
    assert "restaurants:array<struct<restaurant:struct<cuisines:" in plan
    for leaf in ("address", "locality", "votes"):
        assert leaf not in plan
