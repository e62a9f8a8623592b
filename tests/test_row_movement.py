"""Wide rows move between tasks once at most, and not at all to be numbered or compared."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from menuflow.functions.text import row_digest
from menuflow.operators.flatten import typed_listings
from menuflow.operators.latest import merge_current, merge_newest
from menuflow.plans import pipelines as P
from menuflow.plans.listings import extract_rows, repeated_pages
from menuflow.session import scratch
from menuflow.sources.delimited import write_tsv
from menuflow.sources.tables import country_codes, listing_pages
from menuflow.warehouse.tables import append, new_database, session_setting, size_at_most


@pytest.fixture
def gatherings(spark, monkeypatch):
    """The columns by which whole rows were gathered during a test."""
    kind, found = type(spark.range(1)), []
    hint = kind.hint
    monkeypatch.setattr(kind, "hint", lambda self, name, *by: found.append(name) or hint(self, name, *by))
    return found


def country_csv(spark, folder):
    path = scratch(spark, "countries")
    country_codes(spark, folder).write.option("header", "true").csv(path)
    return path


def test_ranks_of_files_are_sent_to_the_rows(spark, sf_tiny):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        stamped = extract_rows(listing_pages(spark, sf_tiny))._jdf.queryExecution().executedPlan().toString()
    tree = stamped.splitlines()
    top = next(line for line in tree if "Join" in line)
    assert "BroadcastHashJoin" in top and "source_file" in top


def test_full_refresh_gathers_rows_by_stamp_once(spark, sf_tiny, gatherings):
    wh = P.Warehouse(new_database(spark, "moves"))
    P.full_refresh(spark, listing_pages(spark, sf_tiny), country_csv(spark, sf_tiny), wh, scratch(spark, "extract"))
    assert gatherings.count("rebalance") == 1


def test_monthly_loads_take_the_rows_as_the_extract_left_them(spark, sf_tiny, gatherings):
    wh = P.Warehouse(new_database(spark, "moves"))
    P.monthly_backfill(spark, listing_pages(spark, sf_tiny), country_csv(spark, sf_tiny), wh, scratch(spark, "months"))
    runs = spark.table(wh.audit).where("job_status = 'SUCCESS'").count()
    assert runs and gatherings.count("rebalance") == runs // 2


@pytest.fixture
def counted(spark):
    """Adds a column of file names to rows and counts how often one is worked out."""
    reads = spark.sparkContext.accumulator(0)

    def name(file):
        reads.add(1)
        return file

    return reads, F.udf(name, "string").asNondeterministic()


def test_a_batch_is_read_once_to_list_its_files(spark, counted):
    reads, name = counted
    wh = P.Warehouse(new_database(spark, "reads"))
    P.ensure_tables(spark, wh)
    stamps = ["20240105_090000", "20240105_090001", "20240105_090000_copy_1", None]
    rows = [(k, f"f{k % 4}", stamps[k % 4]) for k in range(40)]
    made = {"res_id": F.col("k"), "source_file": name("f"), "filedate": F.col("s")}
    fields = spark.table(wh.raw).schema.fields + spark.table(wh.listings).schema.fields[-1:]
    batch = spark.createDataFrame(rows, "k long, f string, s string").select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))
    rejected = P.publish(batch, wh, materialize=False)
    assert reads.value == 2 * 40  # to list the files, and for the raw rows, which keep their file's name
    assert {tuple(r) for r in rejected.collect()} == {("f2", stamps[2]), ("f3", None)}
    assert {tuple(r) for r in spark.table(wh.stamp_files).collect()} == {("f0", stamps[0]), ("f1", stamps[1])}
    assert spark.table(wh.raw).count() == spark.table(wh.listings).count() == 20


def test_a_backfill_reads_pages_once_to_find_months_and_once_to_deal_them(spark, sf_tiny, counted):
    reads, name = counted
    pages = listing_pages(spark, sf_tiny)
    wh = P.Warehouse(new_database(spark, "reads"))
    named = pages.withColumn("source_file", name("source_file"))
    P.monthly_backfill(spark, named, country_csv(spark, sf_tiny), wh, scratch(spark, "months"))
    assert reads.value == 2 * pages.count()


def test_repeated_pages_are_found_without_a_join_of_pages(spark, sf_tiny):
    assert "Join" not in repeated_pages(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()


def test_digests_differ_where_values_do(spark):
    rows = spark.sql(
        """SELECT * FROM VALUES
        (array(struct('a' AS x, 'b' AS y)), TIMESTAMP '2024-01-01 00:00:00.000001', ''),
        (array(struct('a' AS x, 'b' AS y)), TIMESTAMP '2024-01-01 00:00:00.000002', ''),
        (array(struct('a' AS x, NULL AS y)), TIMESTAMP '2024-01-01 00:00:00.000001', ''),
        (array(struct(NULL AS x, 'a' AS y)), TIMESTAMP '2024-01-01 00:00:00.000001', ''),
        (array(NULL), TIMESTAMP '2024-01-01 00:00:00.000001', ''),
        (array(struct(NULL AS x, NULL AS y)), TIMESTAMP '2024-01-01 00:00:00.000001', ''),
        (array(), TIMESTAMP '2024-01-01 00:00:00.000001', ''),
        (NULL, TIMESTAMP '2024-01-01 00:00:00.000001', ''),
        (NULL, TIMESTAMP '2024-01-01 00:00:00.000001', NULL) AS t(a, b, c)"""
    )
    digests = rows.unionAll(rows).select(row_digest("a", "b", "c").alias("d"))
    assert digests.distinct().count() == 9 and digests.count() == 18


def test_a_merge_moves_only_the_stored_listings(spark, sf_tiny):
    rows = typed_listings(listing_pages(spark, sf_tiny), keep=("page_id", "fetched_at"))
    old, new = (merge_current(None, rows.where(f"page_id % 3 <> {k}")) for k in (0, 1))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        merged = merge_newest(spark.createDataFrame(old.collect(), old.schema), new)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(res_id") == 2  # the stored rows, and the new ones when reduced to one a restaurant
        assert sorted(map(str, merged.collect())) == sorted(map(str, merge_current(old, new).collect()))


def test_extract_files_are_gzipped_text(spark, tmp_path):
    write_tsv(spark.createDataFrame([("a", None, "b c")], "x string, y string, z string").coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("part-*")
    assert gzip.decompress(file.read_bytes()) == b"a\t\tb c\n"


def test_texts_stay_the_same_when_a_batch_is_published(spark):
    # Made-up names, the last ones with bytes that are not UTF-8.
    texts = ["", "null", 'a\tb\n"c" \\N', "é 😀", "\0"]
    names = ["NULL", *(f"CAST(X'{x.hex()}' AS STRING)" for x in [*(t.encode() for t in texts), b"A\xffB", b"\xc3"])]
    wh = P.Warehouse(new_database(spark, "moves"))
    P.ensure_tables(spark, wh)
    values = {"name": "made", "source_file": "'f'", "filedate": "'20240105_090000'"}
    fields = spark.table(wh.raw).schema.fields + spark.table(wh.listings).schema.fields[-1:]
    batch = spark.range(1).selectExpr(f"explode(array({', '.join(names)})) AS made").selectExpr(*(f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields))
    P.publish(batch, wh)
    for table in (wh.raw, wh.listings):
        got, want = ([r.h for r in rows.selectExpr("hex(name) AS h").collect()] for rows in (spark.table(table), batch))
        assert len(want) == 8 and sorted(map(str, got)) == sorted(map(str, want))


def test_tasks_that_sort_rows_by_stamp_stay_small(spark, monkeypatch):
    for size in ("GATHERED_BYTES", "READ_BYTES"):
        monkeypatch.setattr(P, size, 200_000, raising=False)
    wh = P.Warehouse(new_database(spark, "small"))
    P.ensure_tables(spark, wh)
    made = {"name": F.sha2(F.col("id").cast("string"), 512), "source_file": F.concat(F.lit("f"), F.col("id") % 40),
            "filedate": F.concat(F.lit("20240105_0900"), F.lpad(F.col("id") % 40, 2, "0"))}
    fields = spark.table(wh.raw).schema.fields + spark.table(wh.listings).schema.fields[-1:]
    batch = spark.range(20_000).select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))
    joined = "spark.sql.adaptive.coalescePartitions"  # pieces are joined up by size only, as those of large tables are
    with session_setting(spark, f"{joined}.minPartitionSize", "1b"), session_setting(spark, f"{joined}.parallelismFirst", "false"):
        P.publish(batch, wh)
    # The names of files begin with the number of the task that wrote them.
    files = spark.table(wh.listings).groupBy(F.input_file_name().alias("file")).count()
    tasks = files.groupBy(F.regexp_extract("file", r"/part-(\d+)-[^/]*$", 1)).agg(F.sum("count").alias("n")).collect()
    assert sum(t.n for t in tasks) == 20_000 and max(t.n for t in tasks) <= 5_000
    assert files.count() <= 50  # most stamps still come in one file


def test_smaller_sizes_set_for_a_session_stay(spark):
    key = "spark.sql.files.maxPartitionBytes"
    for now, want in (("1m", 2**20), ("1g", 2**23)):
        with session_setting(spark, key, now):
            with size_at_most(spark, key, 2**23):
                assert spark.conf.get(key) == f"{want}b"
            assert spark.conf.get(key) == now


def test_tables_are_compressed_with_zstandard(spark):
    wh = P.Warehouse(new_database(spark, "packed"))
    P.ensure_tables(spark, wh)
    append(spark.createDataFrame([(1, "Somewhere")], "country_code int, country string"), wh.countries)
    assert all(".zstd." in f for f in spark.table(wh.countries).inputFiles())
