"""Deduplication of observations delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The earliest landed candidate wins: least ingested_at, then batch_id, then array position.
LANDING_ORDER = ("ingested_at", "batch_id", "pos")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = LANDING_ORDER) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (ascending). NULL keys form one group.

    Planned as ``row_number() = 1``, which Spark runs as a window group limit: each task keeps
    only its best row per key before the shuffle, so a key repeated across many polls (or a hot
    NULL key) does not pile up in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) if isinstance(c, str) else c for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_observations(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = LANDING_ORDER) -> DataFrame:
    """One row per observation key, the earliest landed candidate (see :func:`keep_first`)."""
    return keep_first(df, keys, order)
