"""Queries over the tab-separated extract files: both dialects and the batch stamp in file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuflow.functions.stamps import filedate_from_path as stamp_of, is_valid_stamp
from menuflow.sources.delimited import hive_text_rows, quoted_records
from menuflow.sources.tables import extract_lines


def tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines read as Hive text: positional fields, no unquoting, NULL padding."""
    return hive_text_rows(extract_lines(spark, folder))


def quoted_tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Extract files read in the quoted dialect, values spanning lines rejoined."""
    return quoted_records(extract_lines(spark, folder), order=("line_no", "line_id"))


def filedate_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract file: the batch stamp cut from its name and whether it is well formed."""
    files = extract_lines(spark, folder).select("file_name").distinct()
    stamp = stamp_of(F.col("file_name"))
    return files.select("file_name", stamp.alias("filedate"), is_valid_stamp(stamp).alias("valid"))
