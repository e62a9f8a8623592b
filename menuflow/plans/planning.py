"""Planning over the listing pages: what to fetch again, and how restaurants develop by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuflow.operators.latest import newest_listing_order
from menuflow.operators.ordinals import running_max
from menuflow.operators.flatten import typed_listings
from menuflow.sources.tables import listing_pages

# Result positions handled together when covered ranges are merged.
POSITIONS_PER_BLOCK = 4096


def _month_start(ts: Column) -> Column:
    """First day of an instant's month in UTC."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")), "month")


def uncovered_ranges(pages: DataFrame) -> DataFrame:
    """Result positions below a search's largest ``results_found`` that no page covers.

    Pages of one city and month are one search.  At every position where a
    page starts, and at the end, the furthest position covered by earlier
    pages tells whether there is a gap before it.  The furthest ends are a
    running maximum over blocks of positions, so a busy city is spread out.
    """
    search = F.struct("search_city", F.date_format(_month_start(F.col("fetched_at")), "yyyy-MM").alias("month"))
    distinct_pages = pages.select(
        "page_id", search.alias("search"), "results_found", F.col("results_start").cast("bigint").alias("start"),
        F.col("results_shown").cast("bigint").alias("shown"),
    ).dropDuplicates(["page_id"])
    totals = distinct_pages.groupBy("search").agg(F.max("results_found").cast("bigint").alias("total")).where(F.col("total") > 0)
    covered = distinct_pages.where(F.col("shown") > 0).groupBy("search", F.greatest("start", F.lit(0)).alias("at")).agg(
        F.max(F.col("start") + F.col("shown")).alias("end")
    )
    covered = covered.join(totals, "search").where(F.col("at") < F.col("total"))
    none = F.lit(None).cast("bigint").alias("end")
    # At each position the check (0) comes before the page that starts there (1).
    checks = covered.select("search", "at", F.lit(0).alias("kind"), none).unionByName(
        totals.select("search", F.col("total").alias("at"), F.lit(0).alias("kind"), none)
    )
    points = checks.unionByName(covered.select("search", "at", F.lit(1).alias("kind"), "end")).withColumn(
        "_block", F.floor(F.col("at") / POSITIONS_PER_BLOCK)
    )
    furthest = running_max(points, "search", ["at", "kind"], "end", "_covered_to", "_block")
    first = F.coalesce(F.greatest("_covered_to", F.lit(0)), F.lit(0))
    return furthest.where((F.col("kind") == 0) & (first < F.col("at"))).select(
        "search.search_city", "search.month", first.alias("first_missing"), (F.col("at") - 1).alias("last_missing")
    )


def crawl_gap_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of search results that no fetched page covered, per city and month, to be fetched again."""
    return uncovered_ranges(listing_pages(spark, folder))


def monthly_panel(observations: DataFrame) -> DataFrame:
    """Rating and votes of every restaurant in each month since it was first seen.

    Observations are reduced to the newest one per restaurant and month
    before they are ordered, so the windows hold one row per month.  Each
    row then fills the months up to the restaurant's next observation.
    """
    seen = observations.where(F.col("res_id").isNotNull()).withColumn("month", _month_start(F.col("fetched_at")))
    newest = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(newest_listing_order())], "aggregate_rating", "votes"))
    states = seen.groupBy("res_id", "month").agg(newest.alias("_s")).select("res_id", "month", "_s.aggregate_rating", "_s.votes")
    last = seen.agg(F.max("month").alias("_last"))
    by_month = Window.partitionBy("res_id").orderBy("month")
    spans = states.withColumns(
        {"_next": F.lead("month").over(by_month), "_before": F.lag("votes").over(by_month)}
    ).crossJoin(F.broadcast(last))
    until = F.coalesce(F.add_months("_next", -1), F.col("_last"))
    filled = spans.select(
        "res_id", F.col("month").alias("_from"), F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "aggregate_rating", "votes", "_before",
    )
    observed = F.col("month") == F.col("_from")
    return filled.select(
        "res_id", "month", observed.alias("seen"), "aggregate_rating", "votes",
        (F.col("votes") - F.when(observed, F.col("_before")).otherwise(F.col("votes"))).alias("votes_gained"),
    )


def restaurant_monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless monthly rating and votes of every restaurant, for trend analysis."""
    columns = ["res_id", "aggregate_rating", "votes"]
    return monthly_panel(typed_listings(listing_pages(spark, folder, columns), keep=("page_id", "fetched_at"), columns=columns))
