"""Spark data-source tables used by the load jobs.

Every name is qualified with its database, so nothing depends on the
session's current database.  Tables are Parquet, compressed with Zstandard.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menuflow.session import path_exists, scratch

#: Table property by which other engines, too, know that dropping an external table removes its files.
PURGE_FLAG = "external.table.purge"


def new_database(spark: SparkSession, prefix: str = "menuflow", location: str | None = None) -> str:
    """Create a fresh database whose managed tables live under ``location``."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = location or scratch(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    purge: bool = False,
) -> None:
    """Create ``table`` if absent; managed unless a ``location`` is given.

    ``purge`` flags a table with a location of its own to lose its rows when it is dropped.
    """
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    opts, flag = "", f" TBLPROPERTIES ('{PURGE_FLAG}' = 'true')" if purge else ""
    if fmt == "parquet":
        options = {"compression": "zstd"} | (options or {})
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING {fmt}{opts}{parts}{loc}{flag}")
    if partition_by and location and path_exists(spark, location):
        spark.catalog.recoverPartitions(table)


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def append(df: DataFrame, table: str) -> None:
    """Append rows; columns are matched by name, then written in table order."""
    spark = df.sparkSession
    df.select(*table_columns(spark, table)).write.insertInto(table)


def overwrite(df: DataFrame, table: str) -> None:
    """Replace the whole table with ``df``."""
    spark = df.sparkSession
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
        df.select(*table_columns(spark, table)).write.insertInto(table, overwrite=True)


def overwrite_partitions(df: DataFrame, table: str, gathered: bool = False) -> None:
    """Replace only the partitions present in ``df``; all others stay.

    ``insertInto`` ignores the writer option, so the session setting is
    switched to dynamic for the write and restored afterwards.  An empty
    ``df`` touches no partition.  Rows are gathered by partition first, so
    each gets a few files of even size whatever the number of tasks, unless
    they are ``gathered`` already.
    """
    spark = df.sparkSession
    columns = table_columns(spark, table)
    rows = df.select(*columns) if gathered else df.select(*columns).hint("rebalance", F.col(columns[-1]))
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(table, overwrite=True)


def set_location(spark: SparkSession, table: str, location: str) -> None:
    """Point ``table`` at another folder; no file moves."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def drop_tables(spark: SparkSession, tables: Sequence[str]) -> None:
    """Drop tables if present, so dropping again changes nothing.

    Spark deletes the files of managed tables, wherever they lie.  An external
    table keeps its files unless it is flagged for purge: then it is overwritten
    with no rows first, which removes the files of all its partitions.
    """
    for table in tables:
        if not spark.catalog.tableExists(table):
            continue
        if _is_purged(spark, table):
            overwrite(spark.createDataFrame([], spark.table(table).schema), table)
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _is_purged(spark: SparkSession, table: str) -> bool:
    """Whether an external table is flagged to lose its rows when it is dropped."""
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        return False
    flags = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return flags.get(PURGE_FLAG, "").lower() == "true"


def size_at_most(spark: SparkSession, key: str, most: int):
    """Lower a session setting that holds a size in bytes to ``most`` for a while; a smaller one stays."""
    now = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
    return session_setting(spark, key, f"{min(now, most)}b")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
