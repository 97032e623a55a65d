"""Incremental loads: keep only candidates whose key is not yet stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows_by_key(new: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidates whose ``keys`` are not in ``existing``, NULL comparing equal to NULL.

    A left anti join with null-safe equality; Spark plans it as a hash or sort-merge anti
    join on the keys, so the stored table is never compared row by row with the candidates.
    """
    stored = existing.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    return new.join(stored, cond, "left_anti")


def new_rows_per_station(new: DataFrame, existing: DataFrame, nulls: str = "safe", station: str = "station_id", time: str = "dt") -> DataFrame:
    """Candidates whose time is not yet stored for the same station.

    ``nulls="safe"`` (default): NULL equals NULL in both columns, the intent of the rule.
    ``nulls="sql"``: the literal ``time NOT IN (stored times of the same station)`` under SQL
    three-valued logic. A NULL station then meets an empty set and always passes; a stored NULL
    time blocks every candidate of that station; a NULL time passes only when the station has
    no stored rows. Built from two equi-joins instead of a correlated subquery, which Spark
    would run as a nested-loop join.
    """
    if nulls == "safe":
        return new_rows_by_key(new, existing, [station, time])
    if nulls != "sql":
        raise ValueError(f"unknown nulls mode {nulls!r}")
    per_station = (
        existing.where(F.col(station).isNotNull())
        .groupBy(station)
        .agg(F.bool_or(F.col(time).isNull()).alias("_has_null_time"))
        .withColumnRenamed(station, "_st")
    )
    stored_pairs = existing.where(F.col(station).isNotNull() & F.col(time).isNotNull()).select(
        F.col(station).alias("_ps"), F.col(time).alias("_pt")
    )
    # A stored pair equal to the candidate makes NOT IN false; stations with no stored row
    # cannot match a pair, so the anti join only removes candidates the rule rejects.
    j = new.join(per_station, F.col(station) == F.col("_st"), "left").join(
        stored_pairs, (F.col(station) == F.col("_ps")) & (F.col(time) == F.col("_pt")), "left_anti"
    )
    keep = F.col("_st").isNull() | (F.col(time).isNotNull() & ~F.col("_has_null_time"))
    return j.where(keep).select(*new.columns)
