"""Library behaviour of the load jobs: partition overwrite, replays, failures, drops and exports."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from menuflow.layout import LISTING_COLUMNS, PARTITION_COLUMN, listing_schema
from menuflow.plans import listings as L
from menuflow.plans import listings_sql as S
from menuflow.plans import pipelines as P
from menuflow.session import scratch
from menuflow.sources.delimited import read_tsv, write_tsv
from menuflow.warehouse.tables import create_table, drop_tables, new_database
from tests.compare import assert_same


def _rows(spark, items):
    """Typed listing rows made up for the test: (res_id, votes, filedate)."""
    data = []
    for res_id, votes, stamp in items:
        row = [None] * 20
        row[0], row[19] = res_id, votes
        data.append((*row, f"batch_{stamp}.csv", stamp))
    schema = listing_schema(typed=True, extra=[("source_file", "string"), (PARTITION_COLUMN, "string")])
    return spark.createDataFrame(data, schema)


@pytest.fixture()
def wh(spark):
    w = P.Warehouse(new_database(spark, "t"))
    P.ensure_tables(spark, w)
    return w


def _contents(spark, table):
    return Counter((r.res_id, r.votes, r.filedate) for r in spark.table(table).collect())


def test_dynamic_overwrite_keeps_other_partitions(spark, wh):
    a, b, c = "20240101_000000", "20240101_000001", "20240101_000002"
    P.publish(_rows(spark, [(1, 10, a), (2, 20, b)]), wh)
    P.publish(_rows(spark, [(3, 30, b), (4, 40, c)]), wh)
    assert _contents(spark, wh.listings) == Counter({(1, 10, a): 1, (3, 30, b): 1, (4, 40, c): 1})
    # An empty batch changes nothing, and a replay is idempotent.
    P.publish(_rows(spark, [(9, 9, a)]).limit(0), wh)
    P.publish(_rows(spark, [(3, 30, b), (4, 40, c)]), wh)
    assert _contents(spark, wh.listings) == Counter({(1, 10, a): 1, (3, 30, b): 1, (4, 40, c): 1})
    # The raw table keeps every appended row.
    assert spark.table(wh.raw).count() == 6


def test_malformed_stamp_is_rejected(spark, wh):
    good, bad = "20240101_000000", "1_165700_copy_1"
    rejected = P.publish(_rows(spark, [(1, 1, good), (2, 2, bad)]), wh)
    assert [r.filedate for r in rejected.collect()] == [bad]
    assert _contents(spark, wh.listings) == Counter({(1, 1, good): 1})
    assert [r.res_id for r in spark.table(wh.raw).collect()] == [1]


def test_stamp_of_another_file_is_refused(spark, wh):
    stamp = "20240101_000000"
    P.publish(_rows(spark, [(1, 1, stamp)]), wh)
    other = _rows(spark, [(2, 2, stamp)]).withColumn("source_file", F.lit("other.csv"))
    with pytest.raises(ValueError, match="belongs to"):
        P.publish(other, wh)
    assert _contents(spark, wh.listings) == Counter({(1, 1, stamp): 1})
    assert spark.table(wh.raw).count() == 1


def test_partition_gets_few_files(spark, wh):
    stamps = [f"20240101_00000{k}" for k in range(5)]
    P.publish(_rows(spark, [(k, k, stamps[k % 5]) for k in range(200)]).repartition(8), wh)
    assert len(spark.table(wh.listings).inputFiles()) == 5


def test_failed_load_is_audited_and_raised(spark, wh):
    with pytest.raises(Exception):
        P.load_job(spark, _rows(spark, [(1, 1, "20240101_000000")]), "/nonexistent/countries.csv", wh)
    statuses = [r.job_status for r in spark.table(wh.audit).collect()]
    assert statuses == ["FAILURE"]
    assert spark.table(wh.listings).count() == 0


def test_refresh_countries_from_header_csv(spark, wh, tmp_path):
    path = str(tmp_path / "countries")
    # Country rows made up for the test; the header text does not matter.
    (tmp_path / "countries").mkdir()
    (tmp_path / "countries" / "c.csv").write_text("Code,Name\n1,Northland\n2,Southland \n2,Southland\n")
    P.refresh_countries(spark, wh.countries, path)
    got = sorted(tuple(r) for r in spark.table(wh.countries).collect())
    assert got == [(1, "Northland"), (2, "Southland"), (2, "Southland ")]


def test_reset_drops_everything(spark, wh):
    P.publish(_rows(spark, [(1, 1, "20240101_000000")]), wh)
    drop_tables(spark, wh.all_tables())
    P.ensure_tables(spark, wh)
    assert spark.table(wh.listings).count() == 0 and spark.table(wh.raw).count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_export_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in L.export_listings_tsv(spark, folder).collect())
    want = Counter(
        tuple(r) for r in L.extract_rows(L.listing_pages(spark, folder)).drop("filedate").collect()
    )
    assert got == want


def test_export_keeps_awkward_text(spark):
    # Text values made up for the test: tab, quote, newline, outer spaces, empty and NULL.
    values = ["a\tb", 'say "hi"', "line\nbreak", "  padded  ", "", None, "Crème \\ back"]
    schema = listing_schema(typed=False)
    rows = [tuple([v] + [None] * 19) for v in values]
    df = spark.createDataFrame(rows, schema)
    path = scratch(spark, "export-test")
    write_tsv(df, path)
    write_tsv(df.limit(2), path)
    write_tsv(df, path)
    back = [r.res_id for r in read_tsv(spark, path, schema).collect()]
    assert Counter(back) == Counter(values)


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_quarantine_invalid_listings(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(L.quarantine_invalid_listings(spark, folder), folder, S.QUARANTINE_INVALID_LISTINGS_SQL)


def test_extract_job_writes_and_audits(spark, sf_tiny, wh):
    out = scratch(spark, "extract-test")
    pages = L.listing_pages(spark, sf_tiny)
    rows = P.extract_job(spark, pages, out, wh.audit, dt.datetime(2024, 1, 5, 9, 0, 0))
    back = read_tsv(spark, out, listing_schema(typed=False, extra=[("source_file", "string")]))
    assert back.count() == rows.count()
    assert [r.job_status for r in spark.table(wh.audit).collect()] == ["SUCCESS"]


def test_load_reads_the_files_the_extract_wrote(spark, sf_tiny, wh):
    out = scratch(spark, "extract-files")
    pages = L.listing_pages(spark, sf_tiny)
    rows = P.extract_job(spark, pages, out, wh.audit)
    csv = scratch(spark, "countries")
    spark.createDataFrame([(1, "India")], "country_code int, country string").write.option("header", "true").csv(csv)
    published = P.load_job(spark, P.read_extract(spark, out), csv, wh)
    want = P.typed_extract(rows).select(published.columns)
    assert published.count() > 0
    assert published.exceptAll(want).isEmpty() and want.exceptAll(published).isEmpty()


def test_drop_purges_only_flagged_external_tables(spark):
    db = new_database(spark, "drop")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    paths = {}
    for name, purge in (("kept", False), ("purged", True)):
        paths[name] = scratch(spark, name)
        create_table(spark, f"{db}.{name}", rows.schema, partition_by=["part"], location=paths[name], purge=purge)
        rows.write.insertInto(f"{db}.{name}")
    for _ in range(2):
        drop_tables(spark, [f"{db}.kept", f"{db}.purged", f"{db}.never_made"])
    assert not spark.catalog.listTables(db)
    left = {name: spark.read.schema("id int").option("recursiveFileLookup", "true").parquet(path).count() for name, path in paths.items()}
    assert left == {"kept": 2, "purged": 0}
