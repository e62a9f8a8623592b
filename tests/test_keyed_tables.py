"""Keyed tables: a merge rewrites the parts it touches, replays repeat nothing, and the newest rows win."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from menuflow.plans.listings import current_listings, update_current_table
from menuflow.session import scratch
from menuflow.sources.tables import listing_pages


def test_batches_in_any_order_give_the_current_listings(spark, sf_tiny):
    pages = listing_pages(spark, sf_tiny)
    cut = F.col("fetched_at") < F.lit(dt.datetime(2024, 3, 1))
    want = list(map(tuple, current_listings(pages).collect()))
    for batches in ([cut, ~cut], [~cut, cut, cut]):
        root = scratch(spark, "current")
        for batch in batches:
            table = update_current_table(pages.where(batch), root)
        assert sorted(map(tuple, table.collect()), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert update_current_table(pages.limit(0), scratch(spark, "current")).collect() == []
