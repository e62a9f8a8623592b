"""Queries and jobs, each a function of ``(spark, folder)`` returning a DataFrame."""
