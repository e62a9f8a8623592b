"""The listing queries agree with their SQL statements on the small and the odd tables."""

from __future__ import annotations

import pytest

from menuflow.plans import listings as L
from menuflow.plans import listings_sql as S
from tests.compare import assert_same

CASES = [
    ("conform_schema", L.conform_schema, S.CONFORM_SCHEMA_SQL),
    ("explode_listings", L.explode_listings_query, S.EXPLODE_LISTINGS_SQL),
    ("array_field_pluck", L.array_field_pluck, S.ARRAY_FIELD_PLUCK_SQL),
    ("flatten_pages_to_extract", L.flatten_pages_to_extract, S.FLATTEN_PAGES_TO_EXTRACT_SQL),
    ("batch_stamp", L.batch_stamp, S.BATCH_STAMP_SQL),
    ("latest_listing_per_restaurant", L.latest_listing_per_restaurant, S.LATEST_LISTING_SQL),
    ("listings_with_country", L.listings_with_country, S.LISTINGS_WITH_COUNTRY_SQL),
    ("country_summary", L.country_summary, S.COUNTRY_SUMMARY_SQL),
    ("city_summary", L.city_summary, S.CITY_SUMMARY_SQL),
    ("cuisine_counts", L.cuisine_counts, S.CUISINE_COUNTS_SQL),
    ("top_cuisines_per_city", L.top_cuisines_per_city, S.TOP_CUISINES_PER_CITY_SQL),
    ("top_rated_per_city", L.top_rated_per_city, S.TOP_RATED_PER_CITY_SQL),
    ("rating_text_distribution", L.rating_text_distribution, S.RATING_TEXT_DISTRIBUTION_SQL),
    ("cost_by_price_range", L.cost_by_price_range, S.COST_BY_PRICE_RANGE_SQL),
    ("page_count_reconciliation", L.page_count_reconciliation, S.PAGE_COUNT_RECONCILIATION_SQL),
    ("country_lookup_validation", L.country_lookup_validation, S.COUNTRY_LOOKUP_VALIDATION_SQL),
    ("dedupe_flat_listings", L.dedupe_flat_listings, S.DEDUPE_FLAT_LISTINGS_SQL),
    ("delivery_share_by_city", L.delivery_share_by_city, S.DELIVERY_SHARE_BY_CITY_SQL),
    ("chain_restaurants", L.chain_restaurants, S.CHAIN_RESTAURANTS_SQL),
    ("locality_rankings", L.locality_rankings, S.LOCALITY_RANKINGS_SQL),
    ("geo_grid_density", L.geo_grid_density, S.GEO_GRID_DENSITY_SQL),
    ("votes_weighted_rating_by_cuisine", L.votes_weighted_rating_by_cuisine, S.VOTES_WEIGHTED_RATING_BY_CUISINE_SQL),
    ("repeated_pages", L.repeated_pages, S.REPEATED_PAGES_SQL),
    ("monthly_restaurant_churn", L.monthly_restaurant_churn, S.MONTHLY_RESTAURANT_CHURN_SQL),
    ("data_quality_report", L.data_quality_report, S.DATA_QUALITY_REPORT_SQL),
    ("late_arrival_report", L.late_arrival_report, S.LATE_ARRIVAL_REPORT_SQL),
    ("batch_diff", L.batch_diff, S.BATCH_DIFF_SQL),
    ("city_name_variants", L.city_name_variants, S.CITY_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, sf_small, name, query, sql):
    assert_same(query(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, query, sql):
    assert_same(query(spark, odd), odd, sql)
