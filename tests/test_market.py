"""Market queries against SQL, and neighbours on a globe against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from menuflow.operators import nearby
from menuflow.plans import market, market_sql
from tests.compare import assert_same

CASES = [
    (market.nearby_competitors, market_sql.NEARBY_COMPETITORS_SQL),
    (market.search_rank_history, market_sql.SEARCH_RANK_HISTORY_SQL),
    (market.restaurant_master_records, market_sql.RESTAURANT_MASTER_RECORDS_SQL),
    (market.month_end_restatement, market_sql.MONTH_END_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("which", ["sf_tiny", "sf_small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_against_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def km(a, b) -> float:
    (x, y), (u, v) = [(math.radians(lat), math.radians(lon)) for lat, lon in (a, b)]
    h = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_neighbours_equal_all_pairs_anywhere_on_the_globe(spark, monkeypatch):
    """Made-up points at the equator, in a crowded town, across the 180th meridian and around both poles."""
    monkeypatch.setattr(nearby, "PART", 7)
    rng = random.Random(4)
    points = []
    for lat, lon, spread in ((0, 0, 0.03), (51.5, -0.1, 0.02), (-17, 180, 0.02), (65, -180, 0.03), (89.99, 0, 0.02), (-90, 0, 0.01)):
        for _ in range(60):
            y = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
            x = rng.uniform(-180, 180) if abs(lat) > 89 else lon + rng.uniform(-spread, spread)
            points.append((y, (x + 180) % 360 - 180))
    points += [(10.0, 180.0), (10.0, -180.0), (90.0, 0.0), (90.0, 77.0)]
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "id long, lat double, lon double")
    got = sorted((r.id, r.near_id) for r in nearby.within(rows, "id", 1.0).collect())
    want = sorted((i, j) for i, a in enumerate(points) for j, b in enumerate(points) if i != j and km(a, b) <= 1)
    assert len(want) > 1000 and got == want
