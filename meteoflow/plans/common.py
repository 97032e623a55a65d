"""Shared steps of the jobs: table names and write-then-read helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.sources.sinks import append_table, materialize_table


def replace_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    Reading the written table back cuts the lineage, so later steps start from files
    instead of recomputing the job; the schema is the one just written, so no inference runs.
    """
    materialize_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def append_and_read(spark: SparkSession, df: DataFrame, path: str) -> tuple[int, DataFrame]:
    """Append ``df`` to the table at ``path``; returns the rows written and the stored table."""
    n = append_table(df, path)
    return n, spark.read.schema(df.schema).parquet(path)
