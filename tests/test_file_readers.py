"""Readers of files on disk, on small files the tests write."""

from __future__ import annotations

import datetime as dt

from menuflow.plans.listings import extract_rows
from menuflow.sources.delimited import read_hive_text
from menuflow.warehouse.audit import read_run_logs

# Listing records made up for the test; one file spells a key in another case and sends bare numbers.
ONE = '{"restaurants":[{"restaurant":{"R":{"res_id":"101"},"name":"Cafe A","switch_to_order_menu":"1"}}]}\n{"message":"no results"}\n{"restaurants":[\n'
TWO = '[{"restaurants":[{"restaurant":{"R":{"res_id":102},"name":"B","Switch_to_order_menu":0}}]},{"restaurants":[]}]\n'
PRETTY = '{\n  "restaurants": [\n    {"restaurant": {"R": {"res_id": 103}, "name": "C"}}\n  ]\n}\n{\n  "restaurants": []\n}\n'


def _write(folder, name, text):
    (folder / name).write_text(text, encoding="utf-8")


def test_read_hive_text_and_run_logs(spark, tmp_path):
    tsv = tmp_path / "tsv"
    tsv.mkdir()
    # Extract and log lines made up for the test.
    _write(tsv, "x_20240101_000000.csv", '1\t"Quoted"\t\\N\n2\n')
    got = sorted((r.res_id, r.name, r.country_id) for r in read_hive_text(spark, str(tsv)).collect())
    assert got == [("1", '"Quoted"', None), ("2", None, None)]
    logs = tmp_path / "logs"
    logs.mkdir()
    _write(logs, "log_1.log", "2024:01:01:00:00:00,Module_1,-,2024-01-01 00:00:00,2024-01-01 00:01:00,SUCCESS\n\n")
    recs = read_run_logs(spark, str(logs)).collect()
    assert len(recs) == 1 and recs[0].log_file == "log_1.log" and recs[0].job_end_time == dt.datetime(2024, 1, 1, 0, 1)


def test_run_stamp(spark, sf_tiny):
    from menuflow.sources.tables import listing_pages

    stamps = {r.filedate for r in extract_rows(listing_pages(spark, sf_tiny), dt.datetime(2024, 1, 5, 9), per="run").select("filedate").distinct().collect()}
    assert stamps == {"20240105_090000"}
