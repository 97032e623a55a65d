"""As-of joins: each row with the latest earlier row of the same group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.operators.dedup import keep_first


def latest_before(left: DataFrame, right: DataFrame, by: str, time: str, within: int, ties: Sequence[str | Column] = (), out: str = "matched") -> DataFrame:
    """Rows of ``left`` with ``out``: the latest row of ``right`` in their group ``by``, as a struct.

    That row's ``time`` (a whole number) is at most ``within`` before that of the left row and not
    after it. Of several at the same time the first in the order ``ties`` is taken; where there is none,
    ``out`` is NULL. Rows whose group or time is NULL have no partner.

    Time is cut into spans of length ``within``. A left row's partner lies in its own span or in the one
    before, so rows are sorted inside one span of one group at a time, and a group that holds most rows
    is spread over many tasks.
    """
    span = F.floor(F.col(time) / F.lit(within)).cast("bigint")
    known = F.col(by).isNotNull() & F.col(time).isNotNull()
    latest = keep_first(right.where(known), [by, time], ties or [time])
    seen = latest.select(by, time, F.struct(*latest.columns).alias(out), F.explode(F.array(span, span + 1)).alias("_span"))
    rows = left.select(by, time, F.struct(*left.columns).alias("_row"), span.alias("_span"))
    both = seen.unionByName(rows, allowMissingColumns=True)
    order = Window.partitionBy(by, "_span").orderBy(time, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(out, F.last(out, ignorenulls=True).over(order)).where("_row is not null")
    near = F.when(known & (F.col(time) - F.col(f"{out}.{time}") <= within), F.col(out))
    return found.select("_row.*", near.alias(out))
