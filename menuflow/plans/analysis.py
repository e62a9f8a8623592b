"""Analyses of current restaurants: estimates, samples, duplicate clusters, models, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuflow.functions.text import city_key, collapsed_key, cuisine_list
from menuflow.operators.components import connected_components
from menuflow.operators.ordinals import running_max, running_sum, value_ordinals
from menuflow.plans.listings import current_restaurants, observed_listings, with_city_key
from menuflow.session import ensure_checkpoint_dir
from menuflow.sources.tables import listing_pages

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch (1/accuracy of the count).
QUANTILE_ACCURACY = 10_000
# Review sample: probability and seed of the per-restaurant draw.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240105
_SAMPLE_BUCKETS = 1_000_000


def approx_distinct_restaurants_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct restaurants listed per city over all pages (HyperLogLog++ sketches)."""
    rows = observed_listings(listing_pages(spark, folder)).where(F.col("res_id").isNotNull())
    keyed = rows.select(city_key(F.col("city")).alias("city_key"), "res_id").where(F.col("city_key").isNotNull())
    return keyed.groupBy("city_key").agg(F.approx_count_distinct("res_id", rsd=DISTINCT_RSD).alias("restaurants"))


def approx_cost_quantiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of cost for two per city, current restaurants."""
    current = with_city_key(current_restaurants(spark, folder, "city", "average_cost_for_two"))
    priced = current.where(F.col("average_cost_for_two").isNotNull())
    q = F.percentile_approx("average_cost_for_two", [0.5, 0.9], QUANTILE_ACCURACY)
    return priced.groupBy("city_key").agg(q.alias("_q")).select(
        "city_key", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def review_draw(res_id: Column, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> Column:
    """True for about ``fraction`` of ids, decided by the id and the seed alone."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), res_id), F.lit(_SAMPLE_BUCKETS))
    return bucket < F.lit(int(round(fraction * _SAMPLE_BUCKETS)))


def sample_listings_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of current restaurants in every city."""
    current = with_city_key(current_restaurants(spark, folder, "city"))
    return current.where(review_draw(F.col("res_id"))).select("res_id", "city_key")


def _zero_text(text: Column) -> Column:
    return text.rlike(r"^[+-]?[0.]*$")


def duplicate_restaurant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Current restaurants probably listed under several ids, grouped through chains of links.

    Two restaurants link when their name and address keys are equal, or their
    name keys and coordinate texts are equal.  Each link key becomes a hub
    node joined to its restaurants, so a key shared by many restaurants adds
    one edge per restaurant instead of one per pair; clusters are the
    connected components of that graph.
    """
    current = current_restaurants(spark, folder, "name", "address", "longitude", "latitude")
    keyed = current.select(
        "res_id",
        collapsed_key(F.col("name")).alias("name_key"),
        collapsed_key(F.col("address")).alias("address_key"),
        "longitude",
        "latitude",
    ).where(F.col("name_key").isNotNull())
    by_address = keyed.where(F.col("address_key").isNotNull()).select(
        "res_id", F.concat_ws("\u0001", F.lit("a"), "name_key", "address_key").alias("hub")
    )
    usable_point = (
        F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
        & ~(_zero_text(F.col("longitude")) & _zero_text(F.col("latitude")))
    )
    by_point = keyed.where(usable_point).select(
        "res_id", F.concat_ws("\u0001", F.lit("p"), "name_key", "longitude", "latitude").alias("hub")
    )
    edges = by_address.unionByName(by_point)
    labels = connected_components(edges, "res_id", "hub")
    sizes = labels.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return (
        labels.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select("res_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


def _labelled(current: DataFrame) -> DataFrame:
    return current.where((F.col("aggregate_rating") > 0) & F.col("rating_text").isNotNull())


def rating_band_model(train: DataFrame) -> DataFrame:
    """Most common band per rating value among training rows; ties to the smallest text."""
    counts = train.groupBy("aggregate_rating", "rating_text").agg(F.count("*").alias("n"))
    best = counts.groupBy("aggregate_rating").agg(F.min(F.struct((-F.col("n")).alias("m"), "rating_text")).alias("_b"))
    return best.select("aggregate_rating", F.col("_b.rating_text").alias("band"))


def predict_band(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Band of each row's rating; unseen ratings take the band of the nearest rating below
    (above when none is below).

    Distinct rating values are ranked, and the nearest known rating below each
    value is a running maximum over blocks of ranks, so no single task holds
    the whole list of values.
    """
    values = rows.select("aggregate_rating").union(model.select("aggregate_rating")).distinct()
    ranked = value_ordinals(values, "aggregate_rating", out="k").join(model, "aggregate_rating", "left")
    ranked = ranked.withColumn("_block", F.floor(F.col("k") / 1024)).withColumn(
        "_known_k", F.when(F.col("band").isNotNull(), F.col("k"))
    )
    below = running_max(ranked, None, ["k"], "_known_k", "_below_k", "_block")
    flipped = ranked.select(
        (-F.col("k")).alias("k"), F.floor(-F.col("k") / 1024).alias("_block"), (-F.col("_known_k")).alias("_known_k")
    )
    above = running_max(flipped, None, ["k"], "_known_k", "_above_k", "_block").select(
        (-F.col("k")).alias("k"), (-F.col("_above_k")).alias("_above_k")
    )
    bands = ranked.select(F.col("k").alias("_src_k"), "band").where(F.col("band").isNotNull())
    chosen = below.join(above, "k").select(
        "aggregate_rating", F.coalesce("_below_k", "_above_k").alias("_src_k")
    )
    filled = chosen.join(bands, "_src_k", "left").select("aggregate_rating", F.col("band").alias("predicted_band"))
    return rows.join(filled, "aggregate_rating", "left")


def rating_band_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the rating band from the numeric rating; predict it for held-out restaurants.

    Restaurants with ids divisible by 5 are held out.
    """
    labelled = _labelled(current_restaurants(spark, folder, "aggregate_rating", "rating_text"))
    held_out = F.col("res_id") % 5 == 0
    model = rating_band_model(labelled.where(~held_out))
    test = labelled.where(held_out).select("res_id", "aggregate_rating")
    return predict_band(model, test).select("res_id", "aggregate_rating", "predicted_band")


def cost_model(priced: DataFrame) -> dict[str, DataFrame]:
    """Median cost for two per (currency, price range, city), per (currency, price range) and
    per currency, plus a cuisine factor: the geometric mean of a restaurant's cost over its
    (currency, price range) median, per cuisine."""
    city = priced.groupBy("currency", "price_range", "city_key").agg(
        F.median("average_cost_for_two").alias("city_median"), F.count("*").alias("city_n")
    )
    band = priced.groupBy("currency", "price_range").agg(F.median("average_cost_for_two").alias("band_median"))
    currency = priced.groupBy("currency").agg(F.median("average_cost_for_two").alias("currency_median"))
    ratios = priced.join(band, ["currency", "price_range"]).where(
        (F.col("average_cost_for_two") > 0) & (F.col("band_median") > 0)
    )
    factor = (
        ratios.select("res_id", F.log(F.col("average_cost_for_two") / F.col("band_median")).alias("log_ratio"),
                      F.explode(_cuisines()).alias("cuisine"))
        .groupBy("cuisine")
        .agg(F.avg("log_ratio").alias("log_factor"), F.count("*").alias("cuisine_n"))
    )
    return {"city": city, "band": band, "currency": currency, "cuisine": factor}


def _cuisines() -> Column:
    return cuisine_list(F.col("cuisines"))


def predict_cost(model: dict[str, DataFrame], rows: DataFrame, min_city_rows: int = 3) -> DataFrame:
    """Predicted cost for two: the most specific median with enough support, times the
    restaurant's average cuisine factor."""
    with_cuisine = rows.select("*", F.explode_outer(_cuisines()).alias("cuisine")).join(
        model["cuisine"].where(F.col("cuisine_n") >= min_city_rows), "cuisine", "left"
    )
    factors = with_cuisine.groupBy("res_id").agg(F.coalesce(F.avg("log_factor"), F.lit(0.0)).alias("log_factor"))
    joined = (
        rows.join(model["city"], ["currency", "price_range", "city_key"], "left")
        .join(model["band"], ["currency", "price_range"], "left")
        .join(model["currency"], ["currency"], "left")
        .join(factors, "res_id", "left")
    )
    city_ok = F.col("city_median").isNotNull() & (F.col("city_n") >= min_city_rows)
    base = F.when(city_ok, F.col("city_median")).otherwise(F.coalesce("band_median", "currency_median"))
    basis = (
        F.when(city_ok, "currency+price_range+city")
        .when(F.col("band_median").isNotNull(), "currency+price_range")
        .when(F.col("currency_median").isNotNull(), "currency")
    )
    predicted = F.round(base * F.exp(F.coalesce(F.col("log_factor"), F.lit(0.0))))
    return joined.select("res_id", "currency", "price_range", "city_key", predicted.cast("int").alias("predicted_cost"),
                         basis.alias("basis"))


def cost_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted cost for two of current restaurants lacking it, from price range, currency,
    city and cuisines, learned from the restaurants that have it."""
    current = current_restaurants(spark, folder, "currency", "price_range", "city", "cuisines", "average_cost_for_two").withColumn("city_key", city_key(F.col("city")))
    priced = current.where(F.col("average_cost_for_two").isNotNull())
    missing = current.where(F.col("average_cost_for_two").isNull())
    return predict_cost(cost_model(priced), missing)


HISTORY_FIELDS = ["aggregate_rating", "rating_text", "average_cost_for_two", "price_range"]


def change_history(observations: DataFrame) -> DataFrame:
    """Type-2 history of rating, rating text, cost and price range per res_id.

    Observations are ordered per res_id by fetch time, page id and position;
    consecutive equal values (NULL equal to NULL) form one version.  The
    order is cut into range-partitioned blocks, so one restaurant observed a
    great many times is still spread over many tasks: ordinals and version
    numbers are running sums over blocks, the previous observation is found
    by an equi-join on (res_id, ordinal).
    """
    order = ["fetched_at", "page_id", "position"]
    obs = observations.where(F.col("res_id").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "res_id", *order, *HISTORY_FIELDS
    )
    # Block ids come from the range partition a row lands in; the checkpoint fixes them,
    # so every later branch of the plan sees the same blocks.
    ensure_checkpoint_dir(observations.sparkSession)
    blocked = obs.repartitionByRange("res_id", *order).withColumn("_block", F.spark_partition_id()).checkpoint()
    numbered = running_sum(blocked.withColumn("_one", F.lit(1).cast("bigint")), "res_id", order, "_one", "_n", block_of="_block")
    previous = numbered.select(
        "res_id", (F.col("_n") + 1).alias("_n"), *[F.col(c).alias(f"_p_{c}") for c in HISTORY_FIELDS],
        F.lit(True).alias("_has_prev"),
    )
    paired = numbered.join(previous, ["res_id", "_n"], "left")
    same = F.lit(True)
    for c in HISTORY_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    changes = paired.withColumn("_new", F.when(F.col("_has_prev").isNull() | ~same, 1).otherwise(0).cast("bigint"))
    # Copies of a page tie on the order columns; the ordinal breaks the tie.
    versioned = running_sum(changes, "res_id", [*order, "_n"], "_new", "_version", block_of="_block")
    versions = versioned.groupBy("res_id", F.col("_version").cast("int").alias("version")).agg(
        F.min("fetched_at").alias("valid_from"),
        F.min(F.struct(*HISTORY_FIELDS)).alias("_v"),
    )
    following = versions.select("res_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["res_id", "version"], "left").select(
        "res_id",
        "version",
        "valid_from",
        "valid_to",
        *[F.col(f"_v.{c}").alias(c) for c in HISTORY_FIELDS],
        F.col("valid_to").isNull().alias("is_current"),
    )


def listing_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of every restaurant's rating, rating text, cost and price range."""
    return change_history(observed_listings(listing_pages(spark, folder)))


# Days without a fresh listing after which a restaurant counts as stale.
STALE_AFTER_DAYS = 30


def stale_restaurants(spark: SparkSession, folder: str, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per city: current restaurants, those not fetched within ``days`` of the newest fetch, and the oldest fetch.

    The newest fetch over all pages is a one-row aggregate, cross-joined to
    the per-city counts.
    """
    newest = listing_pages(spark, folder).agg(F.max("fetched_at").alias("newest"))
    current = with_city_key(current_restaurants(spark, folder, "city"))
    cutoff_us = F.unix_micros(F.col("newest")) - F.lit(days * 86_400_000_000)
    flagged = current.crossJoin(F.broadcast(newest)).withColumn("_stale", F.unix_micros("fetched_at") < cutoff_us)
    return flagged.groupBy("city_key").agg(
        F.count("*").alias("restaurants"),
        F.count(F.when(F.col("_stale"), 1)).alias("stale"),
        F.min("fetched_at").alias("oldest_fetch"),
    )


def rating_text_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current restaurants whose rating text differs from the band most rated restaurants
    with the same rating carry (ties to the smallest text)."""
    labelled = _labelled(current_restaurants(spark, folder, "aggregate_rating", "rating_text"))
    model = rating_band_model(labelled)
    return (
        labelled.join(model, "aggregate_rating")
        .where(F.col("rating_text") != F.col("band"))
        .select("res_id", "aggregate_rating", "rating_text", F.col("band").alias("expected_band"))
    )
