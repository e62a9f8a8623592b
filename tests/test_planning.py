"""Crawl gaps, the monthly panel, overlapping runs and extract reports against plain Python models."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from menuflow.plans import planning
from menuflow.plans.listings import observed_listings
from menuflow.sources.tables import listing_pages


@pytest.fixture(params=["sf_tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_gaps_equal_the_positions_no_page_covers(spark, folder):
    pages = {r.page_id: r for r in listing_pages(spark, folder).withColumn("month", F.date_format("fetched_at", "yyyy-MM")).drop("restaurants").collect()}
    total, covered = defaultdict(int), defaultdict(set)
    for r in pages.values():
        key = (r.search_city, r.month)
        total[key] = max(total[key], r.results_found or 0)
        covered[key].update(range(r.results_start, r.results_start + max(r.results_shown, 0)))
    want = Counter((*key, at) for key, n in total.items() for at in range(n) if at not in covered[key])
    got = planning.crawl_gap_plan(spark, folder).collect()
    assert Counter((r.search_city, r.month, at) for r in got for at in range(r.first_missing, r.last_missing + 1)) == want
    starts = {(r.search_city, r.month, r.first_missing) for r in got}
    assert not any((r.search_city, r.month, r.last_missing + 1) in starts for r in got)


def test_panel_carries_the_newest_state_of_each_month(spark, folder):
    by_id = defaultdict(list)
    for r in observed_listings(listing_pages(spark, folder)).where("res_id IS NOT NULL").collect():
        by_id[r.res_id].append(((r.fetched_at.year, r.fetched_at.month), (r.fetched_at, r.page_id, -r.position), r))
    last = max(m for rows in by_id.values() for m, _, _ in rows)
    want = {}
    for res_id, rows in by_id.items():
        month, previous = min(m for m, _, _ in rows), None
        first = month
        while month <= last:
            state = max((o for o in rows if o[0] <= month), key=lambda o: o[1])[2]
            gained = None if month == first or None in (state.votes, previous) else state.votes - previous
            want[res_id, dt.date(*month, 1)] = (any(m == month for m, _, _ in rows), state.aggregate_rating, state.votes, gained)
            previous = state.votes
            month = (month[0] + month[1] // 12, month[1] % 12 + 1)
    got = planning.restaurant_monthly_panel(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.res_id, r.month): tuple(r[2:]) for r in got} == want
