"""Where restaurants stand among others, and how what was known about them changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuflow.functions.text import city_key, cuisine_list, decimal_value, is_plausible_coordinate
from menuflow.layout import LISTING_COLUMNS, LISTING_FIELDS
from menuflow.operators.flatten import typed_listings
from menuflow.operators.latest import newest_listing_order
from menuflow.operators.nearby import within
from menuflow.plans.listings import current_restaurants
from menuflow.sources.tables import country_codes, listing_pages


def utc_month(ts: Column) -> Column:
    """First day of an instant's month in UTC, whatever the session zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")), "month")


def nearby_competitors(spark: SparkSession, folder: str, km: float = 1.0) -> DataFrame:
    """Per restaurant, its rivals within ``km`` that share a cuisine: how many, and the nearest one.

    For choosing sites.  Restaurants need plausible coordinates and a cuisine.
    """
    current = current_restaurants(spark, folder, "longitude", "latitude", "cuisines")
    places = current.where(is_plausible_coordinate(F.col("longitude"), F.col("latitude"))).select(
        "res_id", decimal_value(F.col("latitude")).alias("lat"), decimal_value(F.col("longitude")).alias("lon"),
        cuisine_list(F.col("cuisines")).alias("cuisines"),
    ).where(F.size("cuisines") > 0)
    rivals = within(places, "res_id", km).where(F.arrays_overlap("cuisines", "near_cuisines"))
    found = rivals.groupBy("res_id").agg(F.count("*").alias("competitors"), F.min(F.struct("km", "near_res_id")).alias("nearest"))
    return places.join(found, "res_id", "left").select(
        "res_id", F.coalesce("competitors", F.lit(0)).alias("competitors"),
        F.col("nearest.near_res_id").alias("nearest_id"), F.col("nearest.km").alias("nearest_km"),
    )


def search_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched city, restaurant and month: its best place in the results and how many it gained since the month before."""
    listed = typed_listings(
        listing_pages(spark, folder, ["res_id"]), keep=("page_id", "search_city", "fetched_at", "results_start"), columns=["res_id"]
    ).where(F.col("res_id").isNotNull())
    rank = F.col("results_start").cast("long") + F.col("position") + 1
    # Copies of a page have its id, so they count once.
    monthly = listed.groupBy("search_city", "res_id", utc_month(F.col("fetched_at")).alias("month")).agg(
        F.count_distinct("page_id").alias("pages"), F.min(rank).alias("best_rank")
    )
    before = Window.partitionBy("search_city", "res_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return monthly.withColumn("places_gained", F.when(follows, F.lag("best_rank").over(before) - F.col("best_rank")))


def _filled(column: str) -> Column:
    """Whether a listing says something in ``column``."""
    text = dict((name, kind) for name, _, kind in LISTING_FIELDS)[column] == "string"
    return F.col(column).isNotNull() & (F.trim(column) != "" if text else F.lit(True))


def restaurant_master_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per restaurant, each column from the newest listing that fills it.

    Coordinates stay together, as do a rating and its text: both come from one
    listing that has both.  Codes that the country lookup lacks don't count.
    """
    known = country_codes(spark, folder).select(F.col("country_code").alias("country_id"), F.lit(True).alias("known_country")).distinct()
    listed = typed_listings(listing_pages(spark, folder), keep=("page_id", "fetched_at")).where(F.col("res_id").isNotNull()).join(known, "country_id", "left")
    place = _filled("longitude") & _filled("latitude") & is_plausible_coordinate(F.col("longitude"), F.col("latitude"))
    rating = _filled("aggregate_rating") & _filled("rating_text")
    usable = {c: _filled(c) for c in LISTING_COLUMNS} | {"country_id": F.col("known_country").isNotNull()}
    usable |= {"longitude": place, "latitude": place, "aggregate_rating": rating, "rating_text": rating}
    newest = F.struct(*(o.alias(f"o{k}") for k, o in enumerate(newest_listing_order())))
    return listed.groupBy("res_id").agg(
        *(F.max_by(c, F.when(usable[c], newest)).alias(c) for c in LISTING_COLUMNS if c != "res_id"), F.max("fetched_at").alias("fetched_at")
    )


def month_end_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants and mean rating per city at each month's end: as first reported, and with the pages that came late.

    The reported figures know only pages that had arrived by then.
    """
    listed = typed_listings(
        listing_pages(spark, folder, ["res_id", "city", "aggregate_rating"]), keep=("page_id", "fetched_at", "arrived_at"),
        columns=["res_id", "city", "aggregate_rating"],
    ).where(F.col("res_id").isNotNull())
    fetched, arrived = utc_month(F.col("fetched_at")), utc_month(F.col("arrived_at"))
    last = listing_pages(spark, folder).agg(F.max(fetched).alias("last"))
    newest = F.struct(*(o.alias(f"o{k}") for k, o in enumerate(newest_listing_order())), "city", "aggregate_rating")

    def month_ends(known: Column, suffix: str) -> DataFrame:
        """Figures of a view that knows each listing from the month ``known`` on."""
        monthly = listed.groupBy("res_id", known.alias("from")).agg(F.max(newest).alias("best"))
        own = Window.partitionBy("res_id").orderBy("from")
        current = monthly.select(F.max("best").over(own).alias("best"), "from", F.add_months(F.lead("from").over(own), -1).alias("to"))
        current = current.select(city_key(F.col("best.city")).alias("city_key"), F.col("best.aggregate_rating").alias("rating"), "from", "to")
        held = current.where(F.col("city_key").isNotNull()).crossJoin(F.broadcast(last)).where(F.col("from") <= F.col("last"))
        months = F.explode(F.sequence("from", F.least(F.coalesce("to", "last"), "last"), F.expr("interval 1 month")))
        return held.select(months.alias("month"), "city_key", "rating").groupBy("month", "city_key").agg(
            F.count("*").alias(f"restaurants_{suffix}"), F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias(f"avg_rating_{suffix}")
        )

    both = month_ends(F.greatest(fetched, arrived), "reported").join(month_ends(fetched, "revised"), ["month", "city_key"], "full")
    return both.select(
        "month", "city_key", *(F.coalesce(f"restaurants_{v}", F.lit(0)).alias(f"restaurants_{v}") for v in ("reported", "revised")),
        "avg_rating_reported", "avg_rating_revised",
    )
