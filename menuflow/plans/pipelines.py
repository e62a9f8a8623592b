"""The extract and load jobs, the full refresh, and reads of the published table.

- ``extract_job`` turns listing pages into the stamped flat extract, writes
  it as headerless tab-separated files (replacing the previous extract) and
  records the run.
- ``load_job`` refreshes the country lookup from its CSV, appends raw rows
  with their source file, publishes only the batch-stamp partitions present
  in the batch (rejecting malformed stamps) and records the run.
- ``full_refresh`` optionally drops every table, then runs both in one
  session with no text round trip.

Every job records one audit row: ``SUCCESS`` only when all its writes
succeeded; on failure it records ``FAILURE`` and raises, leaving its input
untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menuflow.functions.stamps import STAMP_TEXT, filedate_from_path, stamp_after
from menuflow.functions.typing import conform_columns
from menuflow.layout import (
    COUNTRY_SCHEMA,
    EXTRACT_STEP,
    LISTING_COLUMNS,
    LOAD_STEP,
    PARTITION_COLUMN,
    listing_schema,
    run_log_schema,
)
from menuflow.operators.ordinals import SENT_WHOLE
from menuflow.plans.listings import DEFAULT_RUN_TS, extract_rows
from menuflow.sources.delimited import hive_text_fields, read_header_csv, read_tsv, write_tsv
from menuflow.session import ensure_checkpoint_dir, sent_whole, settle
from menuflow.sources.json_text import inbox_rows
from menuflow.warehouse.audit import record_run
from menuflow.warehouse.tables import append, create_table, drop_tables, overwrite, overwrite_partitions, size_at_most

EXTRACT_COMMAND = "spark-submit extract"

#: Writing by stamp sorts whole rows in each task.  In memory they take many times the bytes of packed and
#: compressed ones, so such a task gets fewer bytes than Spark would give it: in a shuffle, and from files.
GATHERED_BYTES = 16 * 2**20
READ_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Warehouse:
    """Qualified names of the job tables in one database."""

    db: str

    @property
    def listings(self) -> str:
        return f"{self.db}.listings"

    @property
    def raw(self) -> str:
        return f"{self.db}.raw_listings"

    @property
    def countries(self) -> str:
        return f"{self.db}.countries"

    @property
    def audit(self) -> str:
        return f"{self.db}.run_log"

    @property
    def rejected(self) -> str:
        return f"{self.db}.rejected_files"

    @property
    def stamp_files(self) -> str:
        return f"{self.db}.stamp_files"

    def all_tables(self) -> list[str]:
        return [self.listings, self.raw, self.countries, self.audit, self.rejected, self.stamp_files]


def ensure_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create the job tables if absent (managed Parquet tables)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.db}")
    create_table(spark, wh.audit, run_log_schema())
    create_table(spark, wh.countries, COUNTRY_SCHEMA)
    create_table(spark, wh.raw, listing_schema(typed=True, extra=[("source_file", "string")]))
    create_table(
        spark, wh.listings, listing_schema(typed=True, extra=[(PARTITION_COLUMN, "string")]), partition_by=[PARTITION_COLUMN]
    )
    create_table(spark, wh.rejected, _file_stamp_schema())
    create_table(spark, wh.stamp_files, _file_stamp_schema())


def _file_stamp_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField(PARTITION_COLUMN, T.StringType())]
    )


def _audited(spark: SparkSession, audit_table: str, step: str, command: str | None, work: Callable[[], None]) -> None:
    started = dt.datetime.now()
    try:
        work()
    except Exception:
        record_run(spark, audit_table, step, command, started, dt.datetime.now(), ok=False)
        raise
    record_run(spark, audit_table, step, command, started, dt.datetime.now(), ok=True)


# --- extract -------------------------------------------------------------

def extract_job(
    spark: SparkSession,
    pages: DataFrame,
    output: str,
    audit_table: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    command: str = EXTRACT_COMMAND,
    materialize: bool = False,
) -> DataFrame:
    """Write the stamped extract of ``pages`` to ``output`` and record the run.

    The extract is written as headerless tab-separated files, one folder per
    stamp, replacing the previous extract; ``read_extract`` reads it for
    loading.  Returns the extract rows (20 text columns,
    ``source_file``, ``filedate``); with ``materialize`` they are first
    kept in the shared folder, gathered by stamp, so a following load reads
    them instead of flattening the pages again and moves no row.
    """
    done: dict[str, DataFrame] = {}

    def work() -> None:
        # Building the rows runs jobs (file ranks), so it belongs to the audited work.
        written = extract_rows(pages, run_ts)
        if materialize:
            written = _settle_by_stamp(written, "stamped-rows")
            with size_at_most(spark, "spark.sql.files.maxPartitionBytes", READ_BYTES):
                write_tsv(written, output, partition_by=PARTITION_COLUMN, gathered=True)
        else:
            write_tsv(written, output, partition_by=PARTITION_COLUMN)
        done["rows"] = written

    _audited(spark, audit_table, EXTRACT_STEP, command, work)
    return done["rows"]


# --- load ----------------------------------------------------------------

def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The files that ``extract_job`` wrote to ``path``, typed as ``load_job`` takes them."""
    schema = listing_schema(typed=False, extra=[("source_file", "string"), (PARTITION_COLUMN, "string")])
    return typed_extract(read_tsv(spark, path, schema))


def hive_text_listings(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Extract file lines read as Hive text and typed: 20 columns, ``source_file``, ``filedate``."""
    text = lines.select(*hive_text_fields(F.col("line")), F.col(file_col).alias("source_file"))
    return text.select(*conform_columns(), "source_file", filedate_from_path(F.col("source_file")).alias(PARTITION_COLUMN))


def refresh_countries(spark: SparkSession, table: str, csv_path: str) -> None:
    """Replace the whole lookup table with one comma-separated file with a header line."""
    overwrite(read_header_csv(spark, csv_path), table)


def claim_stamps(files: DataFrame, wh: Warehouse) -> DataFrame:
    """Those of a batch's ``files`` (name and stamp, each pair once) that are new to the warehouse.

    Raises ValueError if a stamp already holds rows of a file that the batch
    lacks, since replacing its partition would lose them.  A replay claims
    nothing new.
    """
    known = files.sparkSession.table(wh.stamp_files)
    lost = known.join(files.select(PARTITION_COLUMN), PARTITION_COLUMN, "left_semi").join(
        files, ["source_file", PARTITION_COLUMN], "left_anti"
    )
    first = lost.limit(1).collect()
    if first:
        raise ValueError(f"stamp {first[0][PARTITION_COLUMN]} belongs to {first[0].source_file}; load the batch under other stamps")
    return files.join(known, ["source_file", PARTITION_COLUMN], "left_anti")


def _by_stamp(rows: DataFrame) -> DataFrame:
    """The rows of one stamp in one task or a few.

    Texts move as one JSON array per row, which is smaller than many columns;
    rows with bytes that are not UTF-8 move as they are, since JSON would change them.
    """
    texts = [f.name for f in rows.schema.fields if f.dataType == T.StringType() and f.name != PARTITION_COLUMN]
    others = [c for c in rows.columns if c not in texts]
    valid = F.is_valid_utf8(F.concat_ws("\n", *texts))
    packed, plain = F.when(valid, F.to_json(F.array(*texts))), F.when(~valid, F.array(*texts))
    # Many small pieces, which Spark joins up again, so that few stamps are cut to keep tasks small.
    pieces = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = rows.select(*others, packed.alias("_packed"), plain.alias("_plain")).hint("rebalance", pieces, F.col(PARTITION_COLUMN))
    moved = moved.withColumn("_texts", F.coalesce("_plain", F.from_json("_packed", "array<string>")))
    return moved.select(*(F.get("_texts", F.lit(texts.index(c))).alias(c) if c in texts else c for c in rows.columns))


def _settle_by_stamp(rows: DataFrame, name: str) -> DataFrame:
    """The rows kept in the shared folder, gathered by stamp into files that a task can sort in memory."""
    with size_at_most(rows.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", GATHERED_BYTES):
        return settle(_by_stamp(rows), name)


def publish(batch: DataFrame, wh: Warehouse, materialize: bool = True, gathered: bool = False) -> DataFrame:
    """Append raw rows and replace the batch's partitions; return the rejected files.

    Rows whose stamp is not 8 digits, underscore, 6 digits are rejected, so a
    file loaded twice under a ``_copy_1`` name loads nothing.  A stamp that
    belongs to other files is refused before anything is written.  The batch
    feeds two writes, so unless it is already materialized by stamp it is first
    kept in the shared folder and computed once; its files are listed once, and
    stamps are checked on that list.  Rows move between tasks at most
    once: not if they are ``gathered``, as in files written by stamp.
    """
    if materialize:
        batch = settle(batch, "batch") if gathered else _settle_by_stamp(batch, "batch")
    well_formed = F.coalesce(F.col(PARTITION_COLUMN).rlike(STAMP_TEXT), F.lit(False))
    files = settle(batch.select("source_file", PARTITION_COLUMN).distinct(), "batch-files")
    append(claim_stamps(files.where(well_formed), wh), wh.stamp_files)
    append(batch.where(well_formed).select(*LISTING_COLUMNS, "source_file"), wh.raw)
    with size_at_most(batch.sparkSession, "spark.sql.files.maxPartitionBytes", READ_BYTES):
        overwrite_partitions(batch.where(well_formed).select(*LISTING_COLUMNS, PARTITION_COLUMN), wh.listings, gathered=True)
    rejected = files.where(~well_formed)
    append(rejected, wh.rejected)
    return rejected


def load_job(
    spark: SparkSession,
    batch: DataFrame,
    country_csv: str,
    wh: Warehouse,
    command: str | None = None,
    materialize: bool = True,
    gathered: bool = False,
) -> DataFrame:
    """Refresh the lookup, append raw rows, publish partitions and record the run.

    ``batch`` holds typed listings with ``source_file`` and ``filedate``
    (``read_extract`` gives them from the extract job's files,
    ``hive_text_listings`` from lines of unquoted ones).  Returns the
    published listings table.
    """
    ensure_tables(spark, wh)

    def work() -> None:
        refresh_countries(spark, wh.countries, country_csv)
        publish(batch, wh, materialize, gathered)

    _audited(spark, wh.audit, LOAD_STEP, command, work)
    return spark.table(wh.listings)


def typed_extract(rows: DataFrame) -> DataFrame:
    """Stamped extract text typed for loading, without a text round trip."""
    return rows.select(*conform_columns(), "source_file", PARTITION_COLUMN)


def full_refresh(
    spark: SparkSession,
    pages: DataFrame,
    country_csv: str,
    wh: Warehouse,
    extract_output: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    reset: bool = True,
) -> DataFrame:
    """Optionally drop all tables, then run extract and load; returns the published table."""
    if reset:
        drop_tables(spark, wh.all_tables())
    ensure_tables(spark, wh)
    rows = extract_job(spark, pages, extract_output, wh.audit, run_ts, materialize=True)
    return load_job(spark, typed_extract(rows), country_csv, wh, materialize=False)


def monthly_backfill(spark: SparkSession, pages: DataFrame, country_csv: str, wh: Warehouse, output: str) -> DataFrame:
    """Rebuild the published listings from the whole inbox, one extract and one load per month.

    A file belongs to the month in which its last page arrived (UTC).  The
    pages are dealt into folders by month once, so each run reads its own
    month only; months are few, so the loop over them is short.  Each load
    reads the files its extract wrote.  Running a month again changes nothing.
    """
    ensure_tables(spark, wh)
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds(F.max("arrived_at")) / 86400).cast("int"))
    months = settle(pages.groupBy("source_file").agg(F.date_format(arrived, "yyyy-MM").alias("_month")), "file-months")
    by_month = f"{output}/pages"
    pages.join(sent_whole(months, SENT_WHOLE), "source_file").write.partitionBy("_month").parquet(by_month)
    dealt = spark.read.schema(T.StructType([*pages.schema.fields, T.StructField("_month", T.StringType())])).parquet(by_month)
    for row in months.where(F.col("source_file").isNotNull()).select("_month").distinct().orderBy("_month").collect():
        run_ts = dt.datetime.strptime(row["_month"], "%Y-%m").replace(hour=9)
        extract = f"{output}/extract-{row['_month']}"
        extract_job(spark, dealt.where(F.col("_month") == row["_month"]), extract, wh.audit, run_ts)
        load_job(spark, read_extract(spark, extract), country_csv, wh, gathered=True)
    return spark.table(wh.listings)


def read_partitions(spark: SparkSession, table: str, filedates: Sequence[str] | None = None) -> DataFrame:
    """Rows of the published table, optionally only the chosen batch-stamp partitions.

    The filter is on the partition column, so Spark prunes the other
    partitions' folders before any file is opened.
    """
    df = spark.table(table)
    if filedates is not None:
        df = df.where(F.col(PARTITION_COLUMN).isin(list(filedates)))
    return df


def partition_inventory(listings: DataFrame) -> DataFrame:
    """Per batch-stamp partition: rows and distinct restaurants."""
    return listings.groupBy(PARTITION_COLUMN).agg(
        F.count("*").alias("rows"), F.count_distinct("res_id").alias("restaurants")
    )


def corrupt_report_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("run_stamp", T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("corrupt_records", T.LongType()),
        ]
    )


def text_extract_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    audit_table: str,
    report_table: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    command: str = EXTRACT_COMMAND,
) -> DataFrame:
    """The extract run on raw JSON inbox lines: typed flat listings written as TSV.

    The run's corrupt-record count per file is appended to ``report_table``
    under the run's stamp, and the run is audited.  Returns the typed rows.  Each
    text is parsed once: the rows are kept in the shared folder, and the files,
    the report and the result are taken from there.
    """
    create_table(spark, report_table, corrupt_report_schema())
    ensure_checkpoint_dir(spark)
    done: dict[str, DataFrame] = {}

    def work() -> None:
        parsed = inbox_rows(lines, order=("line_no", "line_id"))
        parsed = parsed.select(*conform_columns(), "source_file", "position", F.col("corrupt").isNotNull().alias("is_corrupt")).checkpoint()
        done["rows"] = parsed.where(F.col("position").isNotNull()).select(*LISTING_COLUMNS, "source_file")
        write_tsv(done["rows"], output)
        report = parsed.groupBy(stamp_after(run_ts, F.lit(0)).alias("run_stamp"), "source_file").agg(
            F.count_if("is_corrupt").alias("corrupt_records")
        )
        append(report, report_table)

    _audited(spark, audit_table, EXTRACT_STEP, command, work)
    return done["rows"]
