"""Values at the edge of what the typed columns and file readers accept."""

from __future__ import annotations

from pyspark.sql import functions as F

from menuflow.functions.stamps import is_valid_stamp, parse_run_time
from menuflow.functions.typing import to_double, to_integral
from menuflow.plans.listings import conform_schema


def _one(spark, value, *columns):
    return tuple(spark.createDataFrame([(value,)], "v string").select(*columns).first())


def test_number_followed_by_a_newline_is_no_number(spark):
    v = F.col("v")
    assert _one(spark, "700\n", to_integral(v, "int"), to_double(v)) == (None, None)
    assert _one(spark, "700.5", to_integral(v, "int"), to_double(v)) == (700, 700.5)


def test_second_sixty_is_no_time(spark):
    assert _one(spark, "20240101_000060", is_valid_stamp(F.col("v"))) == (False,)
    assert _one(spark, "20240101_000059", is_valid_stamp(F.col("v"))) == (True,)
    assert _one(spark, "2024-01-01 00:00:60", parse_run_time(F.col("v"))) == (None,)


def test_flattening_as_registered_has_no_shuffle(spark, sf_tiny):
    assert "Exchange" not in conform_schema(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
