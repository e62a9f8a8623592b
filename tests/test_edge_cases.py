"""Edge cases of the readers, tables and jobs, on small inputs the tests build."""

from __future__ import annotations

import contextlib
import io
import json

import pytest
from pyspark.sql import functions as F

from menuflow.layout import COUNTRY_SCHEMA
from menuflow.operators.flatten import flatten_pages
from menuflow.plans import pipelines as P
from menuflow.session import scratch
from menuflow.sources.delimited import read_header_csv
from menuflow.sources.tables import listing_pages
from menuflow.warehouse.tables import create_table, drop_tables, new_database

# A page made up for the test: one full listing, one without location, one element without restaurant.
PAGE = {
    "results_shown": 3,
    "restaurants": [
        {"restaurant": {"R": {"res_id": 101}, "name": "Café Aurora", "location": {"country_id": 1, "city": "Northport"},
                        "average_cost_for_two": 800, "user_rating": {"aggregate_rating": "4.3", "votes": "215"}}},
        {"restaurant": {"R": {"res_id": 102}, "name": "Corner Stall"}},
        {},
    ],
}


def test_header_skipped_in_every_csv_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Code,Name\n1,Northland\n")
    (tmp_path / "b.csv").write_text("code,name\n2,Southland\n")
    got = sorted(tuple(r) for r in read_header_csv(spark, str(tmp_path)).collect())
    assert got == [(1, "Northland"), (2, "Southland")]


def test_failed_extract_is_audited_and_raised(spark, sf_tiny):
    wh = P.Warehouse(new_database(spark, "t"))
    P.ensure_tables(spark, wh)
    pages = listing_pages(spark, sf_tiny)
    out = scratch(spark, "extract-twice")
    P.extract_job(spark, pages, out, wh.audit)
    # Pages whose reading fails during the write, made up for the test.
    broken = pages.where(F.assert_true(F.col("page_id") < 0).isNull())
    with pytest.raises(Exception):
        P.extract_job(spark, broken, out, wh.audit)
    assert sorted(r.job_status for r in spark.table(wh.audit).collect()) == ["FAILURE", "SUCCESS"]
    assert listing_pages(spark, sf_tiny).count() > 0


def test_external_table_files_survive_drop(spark, tmp_path):
    db = new_database(spark, "t")
    location = str(tmp_path / "countries")
    create_table(spark, f"{db}.ext", COUNTRY_SCHEMA, location=location)
    spark.createDataFrame([(1, "Northland")], COUNTRY_SCHEMA).write.mode("append").parquet(location)
    create_table(spark, f"{db}.managed", COUNTRY_SCHEMA)
    drop_tables(spark, [f"{db}.ext", f"{db}.managed", f"{db}.missing"])
    assert spark.read.parquet(location).count() == 1


def test_replayed_load_adds_an_audit_row_and_changes_nothing(spark, sf_tiny, tmp_path):
    (tmp_path / "c.csv").write_text("code,country\n1,Northland\n")
    wh = P.Warehouse(new_database(spark, "t"))
    batch = P.typed_extract(P.extract_rows(listing_pages(spark, sf_tiny)))
    first = sorted(map(tuple, P.load_job(spark, batch, str(tmp_path), wh).collect()), key=str)
    second = sorted(map(tuple, P.load_job(spark, batch, str(tmp_path), wh).collect()), key=str)
    assert first == second
    assert [r.job_status for r in spark.table(wh.audit).collect()] == ["SUCCESS", "SUCCESS"]
    assert spark.table(wh.raw).count() == 2 * len(first)


def test_flatten_plan_has_no_shuffle_and_no_python(spark, sf_tiny):
    from menuflow.sources.tables import read_table

    df = flatten_pages(read_table(spark, sf_tiny, "listing_pages"), keep=("page_id",))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "codegen id" in plan
    assert "ReadSchema: struct<page_id:bigint,restaurants:" in plan
