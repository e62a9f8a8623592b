"""Delimited text: headerless tab-separated extracts, the country CSV and TSV export.

Two dialects of tab-separated extract files exist:

- Hive text (``hive_text_fields``): split on every tab, no unquoting, ``\\N``
  is NULL, every other field kept byte for byte.
- Quoted (``quoted_records``): a field starting with a double quote runs to
  the matching closing quote and may hold tabs and line breaks; inside it
  ``\\"`` is a quote and ``\\\\`` a backslash.  An unquoted empty field and
  ``\\N`` are NULL; ``""`` is an empty string.

Quoted records can span lines.  Whether a line starts inside a quoted value
depends on every line before it, so each line is summarised by what it does
to that state (keep, flip, or set it), and the summaries are combined with
running sums over the file; no file is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menuflow.layout import COUNTRY_SCHEMA, LISTING_COLUMNS
from menuflow.operators.ordinals import running_sum

NULL_MARKER = r"\N"

# Regular expressions of the quoted dialect (Java syntax).
_CONTENT = r'(?:[^"\\]|\\.)*+'
_QUOTED = '"' + _CONTENT + '"'
_FIELD = r"(?:" + _QUOTED + r"[^\t]*+|(?!\")[^\t]*+)"
_OPEN_TAIL = '"' + _CONTENT + r"\\?"
# A line entered outside any quote ends inside one.
ENDS_OPEN_FROM_OUTSIDE = r"(?s)^(?:" + _FIELD + r"\t)*+" + _OPEN_TAIL + "$"
# A line entered inside a quoted value ends inside one.
ENDS_OPEN_FROM_INSIDE = (
    r"(?s)^" + _CONTENT + r"(?:\\?$|\"[^\t]*+\t(?:" + _FIELD + r"\t)*+" + _OPEN_TAIL + "$)"
)
# One field of a record and the separator after it.
FIELD_AND_SEPARATOR = r"(?s)(" + _QUOTED + r"[^\t]*+|(?!\")[^\t]*+)(?:\t|$)"
_QUOTED_PARTS = r"(?s)^\"(" + _CONTENT + r")\"(.*)$"


def hive_text_fields(line: Column, columns: Sequence[str] = LISTING_COLUMNS) -> list[Column]:
    """Fields of an unquoted tab-separated line bound to ``columns`` by position.

    Missing fields are NULL, extra fields dropped, ``\\N`` is NULL.
    """
    parts = F.split(line, "\t", -1)
    out = []
    for i, name in enumerate(columns):
        value = F.get(parts, i)
        out.append(F.when(value != F.lit(NULL_MARKER), value).alias(name))
    return out


def hive_text_rows(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """One row per line (empty lines included): 20 text fields, ``source_file``, ``line_no``."""
    return lines.select(
        *hive_text_fields(F.col("line")), F.col(file_col).alias("source_file"), F.col("line_no").cast("int")
    )


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _QUOTED_PARTS, 1)
    rest = F.regexp_extract(field, _QUOTED_PARTS, 2)
    unescaped = F.regexp_replace(inner, r'\\(["\\])', "$1")
    return F.when(field.rlike(_QUOTED_PARTS), F.concat(unescaped, rest)).when(
        (field == "") | (field == F.lit(NULL_MARKER)), F.lit(None)
    ).otherwise(field)


def quoted_fields(record: Column, columns: Sequence[str] = LISTING_COLUMNS) -> list[Column]:
    """Fields of a quoted-dialect record bound to ``columns`` by position."""
    parts = F.regexp_extract_all(record, F.lit(FIELD_AND_SEPARATOR), 1)
    return [_unquote(F.get(parts, i)).alias(name) for i, name in enumerate(columns)]


def quoted_record_text(lines: DataFrame, file_col: str = "file_name", order: Sequence[str] = ("line_no",)) -> DataFrame:
    """Records of quoted-dialect files: ``source_file``, ``record_index``, ``text``.

    Each line is an affine map on the in-quote bit ``s``: ``s -> a*s xor b``
    (``a=0`` sets the bit to ``b``; ``a=1`` keeps or flips it).  The bit
    before a line is the xor of ``b`` since the last setting line, found with
    two running sums and a per-segment minimum.
    """
    order = list(order)
    line = F.col("line")
    out_if_outside = line.rlike(ENDS_OPEN_FROM_OUTSIDE).cast("int")
    out_if_inside = line.rlike(ENDS_OPEN_FROM_INSIDE).cast("int")
    maps = lines.select(
        F.col(file_col).alias("source_file"),
        *order,
        "line",
        (out_if_outside == out_if_inside).cast("bigint").alias("_sets"),
        out_if_outside.cast("bigint").alias("_b"),
    )
    flips = running_sum(maps, "source_file", order, "_b", "_b_sum")
    segments = running_sum(flips, "source_file", order, "_sets", "_segment")
    # Segment s starts at its first setting line; the xor base is the b-sum just before it.
    bases = segments.groupBy("source_file", "_segment").agg(F.min(F.col("_b_sum") - F.col("_b")).alias("_base"))
    prev = segments.withColumn("_prev_segment", F.col("_segment") - F.col("_sets"))
    joined = prev.join(
        bases.withColumnRenamed("_segment", "_prev_segment"), ["source_file", "_prev_segment"], "left"
    )
    inside_before = F.pmod(F.col("_b_sum") - F.col("_b") - F.coalesce(F.col("_base"), F.lit(0)), F.lit(2))
    starts = joined.withColumn("_start", (inside_before == 0).cast("bigint"))
    numbered = running_sum(starts, "source_file", order, "_start", "_record")
    grouped = numbered.groupBy("source_file", (F.col("_record") - 1).cast("int").alias("record_index")).agg(
        F.array_sort(F.collect_list(F.struct(*order, "line"))).alias("_lines")
    )
    text = F.array_join(F.transform(F.col("_lines"), lambda x: x.getField("line")), "\n")
    return grouped.select("source_file", "record_index", text.alias("text"))


def quoted_records(lines: DataFrame, file_col: str = "file_name", order: Sequence[str] = ("line_no",)) -> DataFrame:
    """Quoted-dialect records as 20 text fields plus ``source_file``."""
    texts = quoted_record_text(lines, file_col, order)
    return texts.select(*quoted_fields(F.col("text")), "source_file")


# Writer and reader options of the one quoted dialect used for export and import.  NULL is an
# empty field and empty text is "", so no value can be taken for a marker.
QUOTED_TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\\",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# What the reader gives for "" until it becomes empty text again; private-use characters.
_EMPTY = "\ue000\ue001\ue000"


def write_tsv(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None, gathered: bool = False, compression: str = "gzip"
) -> None:
    """Write headerless tab-separated files in the quoted dialect, gzipped unless ``compression`` says otherwise.

    Mode ``append`` keeps the files already there.  With ``partition_by``,
    each value of that column gets a folder with a few files; rows are gathered
    by it first, unless they are ``gathered`` already.
    """
    folders = [partition_by] if partition_by else []
    if folders and not gathered:
        df = df.hint("rebalance", F.col(partition_by))
    df.write.mode(mode).partitionBy(*folders).options(**QUOTED_TSV_OPTIONS).csv(path, compression=compression)


def read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by ``write_tsv`` back with the same dialect; every text value comes back unchanged."""
    options = QUOTED_TSV_OPTIONS | {"emptyValue": _EMPTY, "multiLine": "true"}
    rows = spark.read.schema(schema).options(**options).csv(path)
    texts = {f.name for f in schema.fields if f.dataType == T.StringType()}
    return rows.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in rows.columns])


def read_header_csv(spark: SparkSession, path: str, schema=COUNTRY_SCHEMA) -> DataFrame:
    """Comma-separated file with one header line, bound to ``schema`` by position."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with the file each came from (``file_name``).

    Line order is not kept; use ``json_text.read_lines`` where it matters.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_hive_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated files read as Hive text: 20 text fields and ``source_file``."""
    lines = read_text_lines(spark, path)
    return lines.select(*hive_text_fields(F.col("line")), F.col("file_name").alias("source_file"))
