"""Reading the Parquet tables of one data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from menuflow.layout import listing_record


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``, read with ``schema`` if given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listing_pages(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Search-result pages, one row per fetched page, listings nested.

    With ``columns``, listings hold the leaves of these flat columns only.
    Spark does not prune leaves through an explode, so the reduced layout is
    declared and the scan reads nothing else.
    """
    pages = read_table(spark, folder, "listing_pages")
    if columns is None:
        return pages
    listings = T.ArrayType(T.StructType().add("restaurant", listing_record(columns)))
    fields = [T.StructField(f.name, listings if f.name == "restaurants" else f.dataType) for f in pages.schema.fields]
    return read_table(spark, folder, "listing_pages", T.StructType(fields))


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Country lookup as loaded from its CSV."""
    return read_table(spark, folder, "country_codes")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of inbox JSON files: file_name, line_no, line."""
    return read_table(spark, folder, "feed_lines")


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of tab-separated extract files: file_name, line_no, line."""
    return read_table(spark, folder, "extract_lines")


def run_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of audit log files: log_file, line_no, line."""
    return read_table(spark, folder, "run_log_lines")
