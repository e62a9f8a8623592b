"""Analyses: sketches within their error bounds, samples, clusters, models and history."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from menuflow.operators.components import connected_components
from menuflow.plans import analysis as A
from menuflow.plans import listings_sql as S
from tests.compare import assert_same, duck

FOLDERS = ["sf_small", "odd"]


def _current(folder):
    con = duck(folder)
    cols = [d[0] for d in con.execute(S.LATEST_LISTING_SQL).description]
    return [dict(zip(cols, r)) for r in con.execute(S.LATEST_LISTING_SQL).fetchall()]


def _city_key(city):
    if city is None:
        return None
    k = city.strip().lower()
    return k or None


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_distinct_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duck(folder).execute(S.APPROX_EXACT_DISTINCT_SQL).fetchall())
    got = dict((r.city_key, r.restaurants) for r in A.approx_distinct_restaurants_per_city(spark, folder).collect())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 5), (k, got[k], n)


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_quantiles_within_rank_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    costs = defaultdict(list)
    for r in _current(folder):
        k = _city_key(r["city"])
        if k and r["average_cost_for_two"] is not None:
            costs[k].append(r["average_cost_for_two"])
    got = {r.city_key: (r.p50, r.p90) for r in A.approx_cost_quantiles_by_city(spark, folder).collect()}
    assert set(got) == set(costs)
    for k, values in costs.items():
        values.sort()
        n = len(values)
        slack = max(math.ceil(0.01 * n), 1)
        for q, v in zip((0.5, 0.9), got[k]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (k, q, v)


@pytest.mark.parametrize("which", FOLDERS)
def test_sample_is_reproducible_and_sized(spark, request, which):
    folder = request.getfixturevalue(which)
    first = sorted(tuple(r) for r in A.sample_listings_for_review(spark, folder).collect())
    again = sorted(tuple(r) for r in A.sample_listings_for_review(spark, folder).collect())
    assert first == again
    per_city = defaultdict(int)
    for r in _current(folder):
        k = _city_key(r["city"])
        if k:
            per_city[k] += 1
    chosen = defaultdict(int)
    for _, k in first:
        chosen[k] += 1
    for k, n in per_city.items():
        assert abs(chosen[k] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 2, (k, chosen[k], n)


def _collapse(text):
    if text is None:
        return None
    k = " ".join(text.split()).lower()
    return k or None


def _zero(text):
    return text is not None and set(text.lstrip("+-")) <= set("0.")


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        name = _collapse(r["name"])
        if name is None:
            continue
        parent[r["res_id"]] = r["res_id"]
        addr = _collapse(r["address"])
        if addr is not None:
            groups[("a", name, addr)].append(r["res_id"])
        lon, lat = r["longitude"], r["latitude"]
        if lon is not None and lat is not None and not (_zero(lon) and _zero(lat)):
            groups[("p", name, lon, lat)].append(r["res_id"])
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for x in parent:
        comps[find(x)].append(x)
    return {x: (min(c), len(c)) for c in comps.values() if len(c) > 1 for x in c}


@pytest.mark.parametrize("which", FOLDERS)
def test_duplicate_clusters_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.res_id: (r.cluster_id, r.cluster_size) for r in A.duplicate_restaurant_clusters(spark, folder).collect()}
    assert got == brute_clusters(_current(folder))


def test_components_follow_chains(spark):
    # A made-up chain 1-2-3-4 through alternating hubs, a pair, and a loner.
    edges = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (3, "z"), (4, "z"), (10, "w"), (11, "w"), (20, "v")]
    df = spark.createDataFrame(edges, "n long, h string")
    got = {r.n: r.component for r in connected_components(df, "n", "h").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20}


@pytest.mark.parametrize("which", FOLDERS)
def test_rating_band_accuracy(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [r for r in _current(folder) if (r["aggregate_rating"] or 0) > 0 and r["rating_text"] is not None]
    counts = defaultdict(lambda: defaultdict(int))
    for r in rows:
        if r["res_id"] % 5 != 0:
            counts[r["aggregate_rating"]][r["rating_text"]] += 1
    best = {k: min(v.items(), key=lambda kv: (-kv[1], kv[0]))[0] for k, v in counts.items()}
    got = A.rating_band_classifier(spark, folder).collect()
    held = [r for r in rows if r["res_id"] % 5 == 0]
    assert len(got) == len(held)
    hits = sum(1 for r in got if best.get(r.aggregate_rating) == r.predicted_band)
    assert hits >= 0.95 * len(got)


@pytest.mark.parametrize("which", FOLDERS)
def test_cost_model_beats_global_median(spark, request, which):
    folder = request.getfixturevalue(which)
    from menuflow.functions.text import city_key
    from menuflow.plans.listings import current_listings
    from menuflow.sources.tables import listing_pages

    current = current_listings(listing_pages(spark, folder)).withColumn("city_key", city_key(F.col("city")))
    priced = current.where(F.col("average_cost_for_two") > 0)
    held_out = F.col("res_id") % 5 == 0
    model = A.cost_model(priced.where(~held_out))
    test = priced.where(held_out)
    pred = A.predict_cost(model, test.drop("average_cost_for_two")).join(
        test.select("res_id", "average_cost_for_two"), "res_id"
    ).collect()
    train_costs = sorted(r[0] for r in priced.where(~held_out).select("average_cost_for_two").collect())
    median = train_costs[len(train_costs) // 2]
    model_err = sum(abs(r.predicted_cost - r.average_cost_for_two) for r in pred if r.predicted_cost is not None)
    base_err = sum(abs(median - r.average_cost_for_two) for r in pred if r.predicted_cost is not None)
    assert all(r.predicted_cost is not None for r in pred)
    assert model_err < base_err


@pytest.mark.parametrize("which", FOLDERS)
def test_change_history(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(A.listing_change_history(spark, folder), folder, S.LISTING_CHANGE_HISTORY_SQL)


@pytest.mark.parametrize("which", FOLDERS)
def test_stale_and_mismatch(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(A.stale_restaurants(spark, folder), folder, S.STALE_RESTAURANTS_SQL)
    assert_same(A.rating_text_mismatch(spark, folder), folder, S.RATING_TEXT_MISMATCH_SQL)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = defaultdict(list)
    for n, h in edges:
        find(n)
        hubs[h].append(n)
    for members in hubs.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_long_chain(spark):
    # A made-up chain of 300 nodes through 299 hubs, numbered out of order.
    order = [(i * 37) % 300 for i in range(300)]
    edges = [(order[i], f"h{i}") for i in range(299)] + [(order[i + 1], f"h{i}") for i in range(299)]
    df = spark.createDataFrame(edges, "n long, h string")
    got = {r.n: r.component for r in connected_components(df, "n", "h").collect()}
    assert got == _union_find(edges)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 25)), min_size=1, max_size=60))
def test_components_match_union_find(spark, pairs):
    edges = [(n, f"h{h}") for n, h in pairs]
    df = spark.createDataFrame(edges, "n long, h string")
    got = {r.n: r.component for r in connected_components(df, "n", "h").collect()}
    assert got == _union_find(edges)
