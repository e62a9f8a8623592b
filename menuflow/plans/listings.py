"""Queries over the listing pages: flattening, the current-listings view and reports.

Each query is a function of ``(spark, folder)`` that reads the tables of one
data folder and returns a lazy DataFrame.  The DataFrame-level building
blocks are exposed too, so jobs can run them on any pages DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuflow.functions.stamps import stamp_after
from menuflow.functions.typing import conform_columns
from menuflow.functions.text import city_key, collapsed_key, cuisine_list, decimal_value, is_plausible_coordinate, row_digest, strip_outer
from menuflow.layout import LISTING_COLUMNS, NUMERIC_COLUMNS, listing_schema
from menuflow.operators.flatten import all_null_listing, explode_listings, flatten_pages, listing_text_columns, pluck, typed_listings
from menuflow.operators.latest import latest_by_key, merge_current, merge_newest, newest_listing_order
from menuflow.operators.ordinals import value_ordinals
from menuflow.session import ensure_checkpoint_dir, scratch
from menuflow.sources.delimited import read_tsv, write_tsv
from menuflow.sources.tables import country_codes, listing_pages
from menuflow.warehouse.tables import new_database
from menuflow.warehouse.versions import list_versions, merge_keyed, read_keyed

# Run time used for the batch stamps of the extract job in these queries.
DEFAULT_RUN_TS = dt.datetime(2024, 1, 5, 9, 0, 0)


# --- building blocks -------------------------------------------------------

def stamp_files(
    df: DataFrame, files: DataFrame, run_ts: dt.datetime, file_col: str = "source_file", per: str = "file"
) -> DataFrame:
    """Add ``filedate``: ``run_ts`` plus the file's rank among ``files`` in seconds.

    With ``per="run"`` every row gets the stamp of ``run_ts`` itself: one
    partition per run, which suits runs over very many files.
    """
    if per == "run":
        return df.withColumn("filedate", stamp_after(run_ts, F.lit(0)))
    ordinals = value_ordinals(files, file_col)
    stamps = ordinals.select(file_col, stamp_after(run_ts, F.col("ordinal")).alias("filedate"))
    return df.join(stamps, file_col, "left")


def extract_rows(pages: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, per: str = "file") -> DataFrame:
    """The stamped 20-column text extract plus ``source_file`` and ``filedate``."""
    flat = flatten_pages(pages, keep=("source_file",))
    stamped = stamp_files(flat, pages, run_ts, per=per)
    return stamped.select(*LISTING_COLUMNS, "source_file", "filedate")


def observed_listings(pages: DataFrame) -> DataFrame:
    """Typed listings with their page's id, file and fetch time, and position."""
    return typed_listings(pages, keep=("page_id", "source_file", "fetched_at"))


def current_listings(pages: DataFrame, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """One row per res_id: ``columns`` of its most recently fetched listing, with ``fetched_at``."""
    wanted = [c for c in LISTING_COLUMNS if c == "res_id" or c in columns]
    rows = typed_listings(pages, keep=("page_id", "fetched_at"), columns=wanted)
    return latest_by_key(rows, "res_id", newest_listing_order(), columns=[*wanted, "fetched_at"])


def current_restaurants(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Current listings with ``res_id`` and ``columns`` only; no other leaf is read or shuffled."""
    return current_listings(listing_pages(spark, folder, ["res_id", *columns]), columns)


def country_names(countries: DataFrame) -> DataFrame:
    """One name per code: outer spaces removed, the smallest when a code has several."""
    return countries.groupBy(F.col("country_code").alias("country_id")).agg(
        F.min(strip_outer(F.col("country"))).alias("country")
    )


def with_city_key(df: DataFrame) -> DataFrame:
    return df.withColumn("city_key", city_key(F.col("city"))).where(F.col("city_key").isNotNull())


def top_k(df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group.  Spark plans a partial per-partition limit before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def _rated_mean(rating: Column) -> Column:
    return F.avg(F.when(rating > 0, rating))


def restaurant_cuisines(current: DataFrame) -> DataFrame:
    """One row per restaurant and distinct cuisine."""
    return current.select("*", F.explode(cuisine_list(F.col("cuisines"))).alias("cuisine"))


# --- queries ---------------------------------------------------------------

def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Flat listings with page id and position, coerced to the table types."""
    return typed_listings(listing_pages(spark, folder), keep=("page_id",))


def explode_listings_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per array element: page, position, res_id and name as text."""
    exploded = explode_listings(listing_pages(spark, folder), keep=("page_id",))
    leaves = listing_text_columns()
    return exploded.select("page_id", "position", leaves[0], leaves[1])


def array_field_pluck(spark: SparkSession, folder: str) -> DataFrame:
    """Per page row, the res_id text of every listing, keeping length and order."""
    pages = listing_pages(spark, folder)
    return pages.select("page_id", pluck(F.col("restaurants"), "restaurant", "R", "res_id").alias("res_ids"))


def update_current_table(pages: DataFrame, root: str) -> DataFrame:
    """Merge a batch of pages into the table of current listings at ``root`` and return the table.

    The newest fetch wins, whatever the order of the batches.  Only the parts of
    the table that hold restaurants of the batch are rewritten.
    """
    spark = pages.sparkSession
    done = list_versions(spark, root)
    newest = merge_current(None, typed_listings(pages, keep=("page_id", "fetched_at")))
    merge_keyed(newest, root, done[-1] + 1 if done else 0, "res_id", merge_newest)
    current = read_keyed(spark, root)
    return current_listings(pages.limit(0)) if current is None else current.select(*LISTING_COLUMNS, "fetched_at")


def latest_listing_per_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """The newest listing of every restaurant, merged into a fresh table of current listings."""
    return update_current_table(listing_pages(spark, folder), scratch(spark, "current-listings"))


def listings_with_country(spark: SparkSession, folder: str) -> DataFrame:
    """Current restaurants with the lookup's country name; unknown codes keep a NULL name."""
    current = current_restaurants(spark, folder, "country_id")
    names = country_names(country_codes(spark, folder))
    return current.join(names, "country_id", "left").select("res_id", "country_id", "country")


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: restaurants, rated ones, average rating and total votes."""
    current = current_restaurants(spark, folder, "country_id", "aggregate_rating", "votes")
    per_country = current.groupBy("country_id").agg(
        F.count("*").alias("restaurants"),
        F.count(F.when(F.col("aggregate_rating") > 0, 1)).alias("rated"),
        _rated_mean(F.col("aggregate_rating")).alias("avg_rating"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )
    names = country_names(country_codes(spark, folder))
    return per_country.join(names, "country_id", "left").select(
        "country_id", "country", "restaurants", "rated", "avg_rating", "total_votes"
    )


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised city: restaurants, average rating of rated ones, median cost."""
    current = with_city_key(current_restaurants(spark, folder, "city", "aggregate_rating", "average_cost_for_two"))
    return current.groupBy("city_key").agg(
        F.count("*").alias("restaurants"),
        _rated_mean(F.col("aggregate_rating")).alias("avg_rating"),
        F.median(F.col("average_cost_for_two").cast("double")).alias("median_cost"),
    )


def cuisine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current restaurants per cuisine, each cuisine counted once per restaurant."""
    current = current_restaurants(spark, folder, "cuisines")
    return restaurant_cuisines(current).groupBy("cuisine").agg(F.count("*").alias("restaurants"))


def top_cuisines_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The five cuisines with most current restaurants in every city."""
    current = with_city_key(current_restaurants(spark, folder, "city", "cuisines"))
    counts = restaurant_cuisines(current).groupBy("city_key", "cuisine").agg(F.count("*").alias("restaurants"))
    ranked = top_k(counts, "city_key", [F.col("restaurants").desc(), F.col("cuisine").asc()], 5)
    return ranked.select("city_key", F.col("rank").cast("int"), "cuisine", "restaurants")


def top_rated_per_city(spark: SparkSession, folder: str, min_votes: int = 50) -> DataFrame:
    """The ten best-rated current restaurants per city among those with enough votes."""
    current = with_city_key(current_restaurants(spark, folder, "city", "name", "aggregate_rating", "votes"))
    eligible = current.where((F.col("aggregate_rating") > 0) & (F.col("votes") >= min_votes))
    order = [F.col("aggregate_rating").desc(), F.col("votes").desc(), F.col("res_id").asc()]
    ranked = top_k(eligible, "city_key", order, 10)
    return ranked.select("city_key", F.col("rank").cast("int"), "res_id", "name", "aggregate_rating", "votes")


def rating_text_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current restaurants per country and rating text as written."""
    current = current_restaurants(spark, folder, "country_id", "rating_text")
    return current.groupBy("country_id", "rating_text").agg(F.count("*").alias("restaurants"))


def cost_by_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Cost for two per currency and price range."""
    current = current_restaurants(spark, folder, "currency", "price_range", "average_cost_for_two")
    cost = F.col("average_cost_for_two")
    return current.groupBy("currency", "price_range").agg(
        F.count("*").alias("restaurants"),
        F.count(cost).alias("priced"),
        F.min(cost).alias("min_cost"),
        F.max(cost).alias("max_cost"),
        F.avg(cost).alias("avg_cost"),
    )


def page_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Page rows whose declared ``results_shown`` differs from the listings carried."""
    pages = listing_pages(spark, folder)
    actual = F.when(F.col("restaurants").isNull(), 0).otherwise(F.size("restaurants")).cast("int")
    return (
        pages.select("page_id", "source_file", "results_shown", actual.alias("actual"))
        .where(~F.col("results_shown").eqNullSafe(F.col("actual")))
    )


def country_lookup_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup problems: repeated codes, unused codes, codes used but missing."""
    countries = country_codes(spark, folder)
    used = (
        typed_listings(listing_pages(spark, folder), keep=())
        .where(F.col("country_id").isNotNull())
        .groupBy(F.col("country_id").alias("country_code"))
        .agg(F.count("*").alias("listings"))
    )
    per_code = countries.groupBy("country_code").agg(F.count("*").alias("names"))
    repeated = per_code.where(F.col("names") > 1).select(
        "country_code", F.lit("repeated").alias("issue"), "names", F.lit(None).cast("bigint").alias("listings")
    )
    unused = per_code.join(used, "country_code", "left_anti").select(
        "country_code", F.lit("unused").alias("issue"), F.lit(None).cast("bigint").alias("names"),
        F.lit(None).cast("bigint").alias("listings"),
    )
    missing = used.join(per_code, "country_code", "left_anti").select(
        "country_code", F.lit("missing").alias("issue"), F.lit(None).cast("bigint").alias("names"), "listings"
    )
    return repeated.unionByName(unused).unionByName(missing)


def dedupe_flat_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flat listings with replayed pages removed: one row per page and position."""
    rows = typed_listings(listing_pages(spark, folder), keep=("page_id",))
    return rows.dropDuplicates(["page_id", "position"])


def delivery_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the share of restaurants offering online delivery and table booking."""
    current = with_city_key(current_restaurants(spark, folder, "city", "has_online_delivery", "has_table_booking"))

    def share(flag: str) -> Column:
        known = F.col(flag).isin(0, 1)
        return F.avg(F.when(known, (F.col(flag) == 1).cast("double")))

    return current.groupBy("city_key").agg(
        F.count("*").alias("restaurants"),
        share("has_online_delivery").alias("delivery_share"),
        share("has_table_booking").alias("booking_share"),
    )


def chain_restaurants(spark: SparkSession, folder: str, min_restaurants: int = 5) -> DataFrame:
    """Names shared by at least five current restaurants, with their spread over cities."""
    current = current_restaurants(spark, folder, "name", "city", "aggregate_rating").select(
        collapsed_key(F.col("name")).alias("name_key"), city_key(F.col("city")).alias("city_key"), "aggregate_rating"
    )
    chains = current.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(
        F.count("*").alias("restaurants"),
        F.count_distinct("city_key").alias("cities"),
        _rated_mean(F.col("aggregate_rating")).alias("avg_rating"),
    )
    return chains.where(F.col("restaurants") >= min_restaurants)


def locality_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The three localities with most current restaurants in every city."""
    current = with_city_key(current_restaurants(spark, folder, "city", "locality"))
    located = current.withColumn("locality", strip_outer(F.col("locality"))).where(
        F.col("locality").isNotNull() & (F.col("locality") != "")
    )
    counts = located.groupBy("city_key", "locality").agg(F.count("*").alias("restaurants"))
    ranked = top_k(counts, "city_key", [F.col("restaurants").desc(), F.col("locality").asc()], 3)
    return ranked.select("city_key", F.col("rank").cast("int"), "locality", "restaurants")


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Current restaurants per one-degree cell, plausible coordinates only."""
    current = current_restaurants(spark, folder, "longitude", "latitude")
    usable = current.where(is_plausible_coordinate(F.col("longitude"), F.col("latitude")))
    cells = usable.select(
        F.floor(decimal_value(F.col("latitude"))).cast("int").alias("lat_cell"),
        F.floor(decimal_value(F.col("longitude"))).cast("int").alias("lon_cell"),
    )
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count("*").alias("restaurants"))


def votes_weighted_rating_by_cuisine(spark: SparkSession, folder: str) -> DataFrame:
    """Per cuisine, the vote-weighted average rating of its rated, voted restaurants."""
    current = current_restaurants(spark, folder, "cuisines", "aggregate_rating", "votes")
    eligible = current.where((F.col("aggregate_rating") > 0) & (F.col("votes") > 0))
    return restaurant_cuisines(eligible).groupBy("cuisine").agg(
        F.count("*").alias("restaurants"),
        F.sum("votes").alias("votes"),
        (F.sum(F.col("aggregate_rating") * F.col("votes")) / F.sum("votes")).alias("weighted_rating"),
    )


def repeated_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages delivered more than once, with the number of copies and whether all are identical.

    Rows are compared by digests, so only those and the page ids are shuffled.
    """
    pages = listing_pages(spark, folder)
    variants = pages.groupBy("page_id", row_digest(*pages.columns).alias("_row")).agg(F.count("*").alias("_n"))
    per_page = variants.groupBy("page_id").agg(F.sum("_n").alias("copies"), (F.count("*") == 1).alias("identical"))
    return per_page.where((F.col("copies") > 1) & F.col("page_id").isNotNull())


def _utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def monthly_restaurant_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch month: restaurants seen, first seen, and seen the month before but not now."""
    obs = observed_listings(listing_pages(spark, folder)).where(F.col("res_id").isNotNull())
    month_start = F.trunc(_utc_date(F.col("fetched_at")), "month")
    seen = obs.select("res_id", month_start.alias("month_start")).distinct()
    first = seen.groupBy("res_id").agg(F.min("month_start").alias("month_start"))
    new = first.groupBy("month_start").agg(F.count("*").alias("new"))
    carried = seen.select("res_id", F.add_months("month_start", 1).alias("month_start"))
    gone = (
        carried.join(seen, ["res_id", "month_start"], "left_anti")
        .groupBy("month_start")
        .agg(F.count("*").alias("gone"))
    )
    per_month = seen.groupBy("month_start").agg(F.count("*").alias("seen"))
    return (
        per_month.join(new, "month_start", "left")
        .join(gone, "month_start", "left")
        .select(
            F.date_format("month_start", "yyyy-MM").alias("month"),
            "seen",
            F.coalesce("new", F.lit(0)).alias("new"),
            F.coalesce("gone", F.lit(0)).alias("gone"),
        )
    )


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per inbox file and listing column: rows, NULLs after typing, values that failed to parse."""
    flat = flatten_pages(listing_pages(spark, folder), keep=("source_file",))
    typed_names = {c: f"_t_{c}" for c in LISTING_COLUMNS}
    typed = flat.select(
        "source_file",
        *LISTING_COLUMNS,
        *[e.alias(typed_names[c]) for c, e in zip(LISTING_COLUMNS, conform_columns())],
    )
    aggs = [F.count("*").alias("rows")]
    for c in LISTING_COLUMNS:
        t = F.col(typed_names[c])
        aggs.append(F.count(F.when(t.isNull(), 1)).alias(f"n_{c}"))
        bad = F.col(c).isNotNull() & t.isNull() if c in NUMERIC_COLUMNS else F.lit(False)
        aggs.append(F.count(F.when(bad, 1)).alias(f"u_{c}"))
    per_file = typed.groupBy("source_file").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"), F.col(f"u_{c}").alias("unparsable"))
                for c in LISTING_COLUMNS
            ]
        )
    ).alias("_c")
    return per_file.select("source_file", "rows", stacked).select(
        "source_file", "_c.column_name", "rows", "_c.nulls", "_c.unparsable"
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch day: distinct pages, pages arriving over a day late, and the largest delay."""
    pages = listing_pages(spark, folder).select("page_id", "fetched_at", "arrived_at").dropDuplicates(["page_id"])
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("fetched_at")
    return pages.groupBy(_utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count("*").alias("pages"),
        F.count(F.when(delay_us > F.lit(24 * 3600 * 1_000_000), 1)).alias("late_pages"),
        (F.max(delay_us) / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
    )


def batch_diff(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Restaurants added, removed and changed between consecutive batch stamps.

    Two batches are compared without collecting any batch: each distinct
    (batch, res_id, values) row is sent to its own pair and to the next, and
    two aggregations tell which side holds it.
    """
    pages = listing_pages(spark, folder)
    flat = typed_listings(pages, keep=("source_file",))
    stamped = stamp_files(flat, pages, run_ts)
    present = value_ordinals(stamped, "filedate", out="k")
    # Values are only compared, so a digest of them is moved; adding 0.0 makes -0.0 equal to 0.0.
    stamped = stamped.withColumn("aggregate_rating", F.col("aggregate_rating") + F.lit(0.0))
    values = row_digest(*[c for c in LISTING_COLUMNS if c != "res_id"]).alias("_values")
    rows = (
        stamped.where(F.col("res_id").isNotNull())
        .join(present, "filedate")
        .select("k", "res_id", values)
        .distinct()
    )
    sided = rows.select(F.col("k").alias("pair"), "res_id", "_values", F.lit(False).alias("_prev")).unionByName(
        rows.select((F.col("k") + 1).alias("pair"), "res_id", "_values", F.lit(True).alias("_prev"))
    )
    per_value = sided.groupBy("pair", "res_id", "_values").agg(
        F.max(F.col("_prev").cast("int")).alias("in_prev"), F.max((~F.col("_prev")).cast("int")).alias("in_next")
    )
    per_res = per_value.groupBy("pair", "res_id").agg(
        F.max("in_prev").alias("in_prev"),
        F.max("in_next").alias("in_next"),
        F.max((F.col("in_prev") != F.col("in_next")).cast("int")).alias("differs"),
    )
    counts = per_res.groupBy("pair").agg(
        F.count(F.when((F.col("in_next") == 1) & (F.col("in_prev") == 0), 1)).alias("added"),
        F.count(F.when((F.col("in_prev") == 1) & (F.col("in_next") == 0), 1)).alias("removed"),
        F.count(F.when((F.col("in_prev") == 1) & (F.col("in_next") == 1) & (F.col("differs") == 1), 1)).alias("changed"),
    )
    pairs = present.alias("later").join(
        present.alias("earlier"), F.col("earlier.k") == F.col("later.k") - 1
    ).select(
        F.col("later.k").alias("pair"),
        F.col("later.filedate").alias("filedate"),
        F.col("earlier.filedate").alias("previous_filedate"),
    )
    return pairs.join(counts, "pair", "left").select(
        "filedate",
        "previous_filedate",
        F.coalesce("added", F.lit(0)).alias("added"),
        F.coalesce("removed", F.lit(0)).alias("removed"),
        F.coalesce("changed", F.lit(0)).alias("changed"),
    )


def flatten_pages_to_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The stamped 20-column text extract of every page, one row per listing.

    Runs the extract job into a fresh database: the extract is written as
    headerless tab-separated files and the run is audited.  (The job module
    builds on this one, hence the import here.)
    """
    from menuflow.plans.pipelines import extract_job
    from menuflow.warehouse.audit import create_audit_table

    db = new_database(spark, "extract")
    create_audit_table(spark, f"{db}.run_log")
    return extract_job(spark, listing_pages(spark, folder), scratch(spark, "extract"), f"{db}.run_log", DEFAULT_RUN_TS)


def batch_stamp(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per inbox file: rank, batch stamp and page rows."""
    pages = listing_pages(spark, folder)
    counts = pages.groupBy("source_file").agg(F.count("*").alias("pages"))
    ordinals = value_ordinals(pages, "source_file")
    return counts.join(ordinals, "source_file").select(
        "source_file", "ordinal", stamp_after(run_ts, F.col("ordinal")).alias("filedate"), "pages"
    )


def quarantine_reason() -> Column:
    """First failed validation rule of a typed listing row, NULL when valid.

    Expects the typed columns plus ``_text_<col>`` text columns for numeric
    leaves and a ``_known_country`` flag.
    """
    bad_number = F.lit(False)
    for c in NUMERIC_COLUMNS:
        bad_number = bad_number | (F.col(f"_text_{c}").isNotNull() & F.col(c).isNull())
    lon, lat = decimal_value(F.col("longitude")), decimal_value(F.col("latitude"))
    bad_coords = (
        lon.isNull()
        | lat.isNull()
        | ((lon == 0) & (lat == 0))
        | ~lon.between(-180, 180)
        | ~lat.between(-90, 90)
    )
    return (
        F.when(all_null_listing(), "null_listing")
        .when(F.col("res_id").isNull(), "no_res_id")
        .when(bad_number, "bad_number")
        .when(F.col("country_id").isNull() | ~F.col("_known_country"), "unknown_country")
        .when(bad_coords, "bad_coordinates")
    )


def validated_listings(pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Typed listings with page, position and ``reason`` (NULL when the row is valid)."""
    flat = flatten_pages(pages, keep=("page_id", "source_file", "fetched_at"))
    typed = flat.select(
        "page_id", "source_file", "fetched_at", "position",
        *conform_columns(),
        *[F.col(c).alias(f"_text_{c}") for c in NUMERIC_COLUMNS],
    )
    known = countries.select(F.col("country_code").alias("country_id")).distinct().withColumn("_known_country", F.lit(True))
    joined = typed.join(known, "country_id", "left").withColumn(
        "_known_country", F.coalesce("_known_country", F.lit(False))
    )
    return joined.withColumn("reason", quarantine_reason()).drop(
        "_known_country", *[f"_text_{c}" for c in NUMERIC_COLUMNS]
    )


def export_listings(rows: DataFrame, path: str) -> None:
    """Write flat listing text as headerless quoted tab-separated files, replacing any earlier export."""
    write_tsv(rows, path, mode="overwrite")


def export_listings_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the flat listings (without stamps) and read the export back with the same dialect."""
    rows = extract_rows(listing_pages(spark, folder)).drop("filedate")
    path = scratch(spark, "export")
    export_listings(rows, path)
    return read_tsv(spark, path, listing_schema(typed=False, extra=[("source_file", "string")]))


def quarantine_invalid_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Split typed listings into valid and quarantined rows; one row per listing with its reason.

    Valid rows go to a listings table, failing rows with their reason to a
    quarantine table, both in a fresh database.
    """
    ensure_checkpoint_dir(spark)
    # Both tables come from one validation pass, checkpointed to the shared folder.
    checked = validated_listings(listing_pages(spark, folder), country_codes(spark, folder)).checkpoint()
    db = new_database(spark, "checked")
    checked.where(F.col("reason").isNull()).drop("reason").write.format("parquet").saveAsTable(f"{db}.listings")
    checked.where(F.col("reason").isNotNull()).write.format("parquet").saveAsTable(f"{db}.quarantine")
    valid = spark.table(f"{db}.listings").select("page_id", "position", "res_id", F.lit(None).cast("string").alias("reason"))
    failed = spark.table(f"{db}.quarantine").select("page_id", "position", "res_id", "reason")
    return valid.unionByName(failed)


def pages_and_listings_per_file(pages: DataFrame) -> DataFrame:
    """Per source file: page rows (repeats included) and flat listings."""
    n = F.when(F.col("restaurants").isNull(), 0).otherwise(F.size("restaurants"))
    return pages.groupBy("source_file").agg(F.count("*").alias("pages"), F.sum(n).cast("bigint").alias("listings"))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised city over all flat listings: distinct raw spellings, listings, and the
    most common spelling (ties to the smallest text), to guide cleaning of city names."""
    flat = flatten_pages(listing_pages(spark, folder), keep=())
    keyed = flat.select("city", city_key(F.col("city")).alias("city_key")).where(F.col("city_key").isNotNull())
    per_spelling = keyed.groupBy("city_key", "city").agg(F.count("*").alias("n"))
    return per_spelling.groupBy("city_key").agg(
        F.count("*").alias("spellings"),
        F.sum("n").alias("listings"),
        F.min(F.struct((-F.col("n")).alias("m"), F.col("city").alias("c"))).getField("c").alias("main_spelling"),
    )
