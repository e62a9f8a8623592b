"""Extract-file queries against plain-Python readers of the same lines."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from menuflow.plans import extracts, extracts_sql
from menuflow.sources.delimited import quoted_records
from tests.compare import assert_same

FOLDERS = ["sf_small", "odd"]


def _files(folder):
    df = pd.read_parquet(os.path.join(folder, "extract_lines.parquet")).sort_values(["file_name", "line_no", "line_id"])
    out = defaultdict(list)
    for f, n, line in zip(df.file_name, df.line_no, df.line):
        out[f].append((int(n), line))
    return out


def scan_quoted(lines: list[str]) -> list[list]:
    """Character-by-character reader of the quoted dialect."""
    text = "\n".join(lines)
    records, fields, cur = [], [], []
    quoted = in_quote = False
    at_start = True

    def close():
        value = "".join(cur)
        if not quoted and value in ("", "\\N"):
            value = None
        fields.append(value)

    i = 0
    while i < len(text):
        c = text[i]
        if in_quote:
            if c == "\\" and i + 1 < len(text) and text[i + 1] in '"\\':
                cur.append(text[i + 1])
                i += 2
                continue
            if c == '"':
                in_quote = False
            else:
                cur.append(c)
            i += 1
            continue
        if at_start and c == '"':
            in_quote = quoted = True
            at_start = False
            i += 1
            continue
        at_start = False
        if c in "\t\n":
            close()
            cur, quoted, at_start = [], False, True
            if c == "\n":
                records.append(fields)
                fields = []
        else:
            cur.append(c)
        i += 1
    close()
    records.append(fields)
    return records


def _pad(fields):
    return tuple((fields + [None] * 20)[:20])


@pytest.mark.parametrize("which", FOLDERS)
def test_quoted_tsv_scan(spark, request, which):
    folder = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in extracts.quoted_tsv_scan(spark, folder).collect())
    want = Counter()
    for f, lines in _files(folder).items():
        for rec in scan_quoted([l for _, l in lines]):
            want[_pad(rec) + (f,)] += 1
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_tsv_scan(spark, request, which):
    folder = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in extracts.tsv_scan(spark, folder).collect())
    want = Counter()
    for f, lines in _files(folder).items():
        for n, line in lines:
            fields = [None if x == "\\N" else x for x in line.split("\t")]
            want[_pad(fields) + (f, n)] += 1
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_filedate_from_path(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(extracts.filedate_from_path(spark, folder), folder, extracts_sql.FILEDATE_FROM_PATH_SQL)
    assert_same(extracts.tsv_scan(spark, folder), folder, extracts_sql.TSV_SCAN_SQL)


def test_quoted_records_span_lines(spark):
    # Extract lines made up for the test: a value with a tab, a quote, a line break and outer spaces.
    lines = [
        'a\t"x\ty \\"q\\"',
        'z "\t\\N\t""\t',
        '\tb',
        '"\\\\"\tlast',
        "",
    ]
    df = spark.createDataFrame(
        [("f.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no int, line string"
    )
    got = sorted((tuple(r)[:5] for r in quoted_records(df).collect()), key=str)
    want = sorted((_pad(r)[:5] for r in scan_quoted(lines)), key=str)
    assert got == want
    assert ("a", 'x\ty "q"\nz ', None, "", None) in got
