"""The listing record layout and the fixed table schemas.

A listing is one element of a page's ``restaurants`` array.  The flat record
keeps 20 leaves of that element in a fixed order; headerless text files bind
their fields to table columns by this position, so the order matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# The 20 listing leaves in flat order: table column, path under
# ``restaurants[].restaurant`` in the feed, and table type.
LISTING_FIELDS: list[tuple[str, tuple[str, ...], str]] = [
    ("res_id", ("R", "res_id"), "bigint"),
    ("name", ("name",), "string"),
    ("country_id", ("location", "country_id"), "int"),
    ("city", ("location", "city"), "string"),
    ("address", ("location", "address"), "string"),
    ("locality", ("location", "locality"), "string"),
    ("locality_verbose", ("location", "locality_verbose"), "string"),
    ("longitude", ("location", "longitude"), "string"),
    ("latitude", ("location", "latitude"), "string"),
    ("cuisines", ("cuisines",), "string"),
    ("average_cost_for_two", ("average_cost_for_two",), "int"),
    ("currency", ("currency",), "string"),
    ("has_table_booking", ("has_table_booking",), "int"),
    ("has_online_delivery", ("has_online_delivery",), "int"),
    ("is_delivering_now", ("is_delivering_now",), "int"),
    ("switch_to_order_menu", ("switch_to_order_menu",), "int"),
    ("price_range", ("price_range",), "int"),
    ("aggregate_rating", ("user_rating", "aggregate_rating"), "double"),
    ("rating_text", ("user_rating", "rating_text"), "string"),
    ("votes", ("user_rating", "votes"), "bigint"),
]

LISTING_COLUMNS: list[str] = [name for name, _, _ in LISTING_FIELDS]
NUMERIC_COLUMNS: list[str] = [n for n, _, t in LISTING_FIELDS if t != "string"]

# Batch stamp partition column of the published listings table.
PARTITION_COLUMN = "filedate"

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
}


def listing_schema(typed: bool = True, extra: list[tuple[str, str]] = ()) -> T.StructType:
    """Flat listing schema, typed or all text, plus optional trailing columns."""
    fields = [
        T.StructField(n, _SPARK_TYPES[t] if typed else T.StringType(), True)
        for n, _, t in LISTING_FIELDS
    ]
    fields += [T.StructField(n, _SPARK_TYPES[t], True) for n, t in extra]
    return T.StructType(fields)


def listing_record(columns: Sequence[str]) -> T.StructType:
    """One nested listing as the feed delivers it, with the leaves of ``columns`` only."""
    record, parents = T.StructType(), {}
    for name, path, _ in LISTING_FIELDS:
        if name in columns and len(path) == 1:
            record.add(path[0], T.StringType())
        elif name in columns:
            parents.setdefault(path[0], T.StructType()).add(path[1], T.StringType())
    for parent, leaves in parents.items():
        record.add(parent, leaves)
    return record


COUNTRY_SCHEMA = T.StructType(
    [T.StructField("country_code", T.IntegerType(), True), T.StructField("country", T.StringType(), True)]
)

# Audit table: one record per job run.
RUN_LOG_COLUMNS = [
    "job_id",
    "job_step",
    "spark_submit_command",
    "job_start_time",
    "job_end_time",
    "job_status",
]
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType(), True),
        T.StructField("job_step", T.StringType(), True),
        T.StructField("spark_submit_command", T.StringType(), True),
        T.StructField("job_start_time", T.TimestampNTZType(), True),
        T.StructField("job_end_time", T.TimestampNTZType(), True),
        T.StructField("job_status", T.StringType(), True),
    ]
)



def run_log_schema(with_file: bool = False) -> T.StructType:
    """A fresh copy of the audit schema, optionally with the ``log_file`` it came from."""
    fields = list(RUN_LOG_SCHEMA.fields)
    if with_file:
        fields.append(T.StructField("log_file", T.StringType(), True))
    return T.StructType(fields)


# Step names written by the two batch jobs into the audit table.
EXTRACT_STEP = "Module_1"
LOAD_STEP = "Module_2"
