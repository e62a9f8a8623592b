"""The audit log: one record per job run.

A record is ``job_id`` (the start instant as ``yyyy:MM:dd:HH:mm:ss``),
``job_step``, ``spark_submit_command`` (or ``-``), start and end times
(zone-less) and ``SUCCESS`` or ``FAILURE``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuflow.functions.stamps import job_id, parse_run_time
from menuflow.layout import RUN_LOG_COLUMNS, run_log_schema
from menuflow.warehouse.tables import append, create_table

# Audit status values.
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
NO_COMMAND = "-"


def run_records(step: Column, command: Column, started: Column, ended: Column, ok: Column) -> list[Column]:
    """Audit columns from run facts; the job id is derived from the start instant."""
    start = started.cast("timestamp_ntz")
    return [
        job_id(start).alias("job_id"),
        step.alias("job_step"),
        F.coalesce(command, F.lit(NO_COMMAND)).alias("spark_submit_command"),
        start.alias("job_start_time"),
        ended.cast("timestamp_ntz").alias("job_end_time"),
        F.when(F.coalesce(ok, F.lit(False)), SUCCESS).otherwise(FAILURE).alias("job_status"),
    ]


def blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def parse_log_lines(lines: DataFrame, file_col: str = "log_file") -> DataFrame:
    """Audit rows from comma-separated log lines, with the file each line came from.

    Blank lines give no row.  Fields bind by position; missing ones are NULL,
    extra ones dropped; text is kept as written.  Times that do not match
    ``yyyy-MM-dd HH:mm:ss`` are NULL.
    """
    fields = F.split(F.col("line"), ",", -1)
    return lines.where(~blank(F.col("line"))).select(
        F.get(fields, 0).alias("job_id"),
        F.get(fields, 1).alias("job_step"),
        F.get(fields, 2).alias("spark_submit_command"),
        parse_run_time(F.get(fields, 3)).alias("job_start_time"),
        parse_run_time(F.get(fields, 4)).alias("job_end_time"),
        F.get(fields, 5).alias("job_status"),
        F.col(file_col).alias("log_file"),
    )


def create_audit_table(spark: SparkSession, table: str, location: str | None = None, with_file: bool = False) -> None:
    create_table(spark, table, run_log_schema(with_file), location=location)


def record_run(
    spark: SparkSession,
    table: str,
    step: str,
    command: str | None,
    started: dt.datetime,
    ended: dt.datetime,
    ok: bool,
) -> None:
    """Append one audit record for a finished run."""
    started = started.replace(microsecond=0)
    ended = ended.replace(microsecond=0)
    facts = spark.createDataFrame(
        [(step, command, started, ended, ok)],
        "step string, command string, started timestamp_ntz, ended timestamp_ntz, ok boolean",
    )
    rows = facts.select(*run_records(F.col("step"), F.col("command"), F.col("started"), F.col("ended"), F.col("ok")))
    append(rows.select(*RUN_LOG_COLUMNS), table)


def read_run_logs(spark: SparkSession, path: str) -> DataFrame:
    """Audit records of the comma-separated log files under ``path``, with their file name."""
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("log_file"), F.col("value").alias("line"))
    return parse_log_lines(lines)
