"""Load log and archive-listing selection for the scheduled water load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_loaded_at(load_log: DataFrame) -> DataFrame:
    """Latest load time and number of loads per table name (compared exactly, case included)."""
    return load_log.groupBy("table_name").agg(
        F.max("loaded_at").alias("last_loaded_at"), F.count(F.lit(1)).alias("n_loads")
    )


def load_cutoff(load_log: DataFrame, table_name: str) -> dt.datetime | None:
    """The latest ``loaded_at`` of ``table_name`` (exact name), or None when it was never loaded.

    A single value, computed by an aggregation; only that value reaches the driver.
    """
    return load_log.where(F.col("table_name") == F.lit(table_name)).agg(F.max("loaded_at")).first()[0]


def earlier_loads(load_log: DataFrame, table_name: str) -> DataFrame:
    """Each distinct ``loaded_at`` of ``table_name`` with ``since``, the one before it (NULL for the first).

    One task sorts the times, of which a scheduled job leaves one for each of its runs.
    """
    times = load_log.where(F.col("table_name") == F.lit(table_name)).select("loaded_at").distinct()
    return times.withColumn("since", F.lag("loaded_at").over(Window.orderBy("loaded_at")))


def select_fresh_resources(cards: DataFrame, since: dt.datetime | Column | None) -> DataFrame:
    """Cards updated strictly after ``since`` (the update day taken as its midnight), leaving
    out department files and PDF documents (text containing 'dept' or '.pdf', case-sensitive)
    and cards without a readable date. With ``since=None``, or where a column given for it is
    NULL, every dated card is fresh. Each card is judged on its own."""
    text = F.col("card_text")
    keep = ~text.contains("dept") & ~text.contains(".pdf") & F.col("updated_on").isNotNull()
    if since is not None:
        after = since if isinstance(since, Column) else F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
        keep = keep & (after.isNull() | (F.col("updated_on").cast("timestamp_ntz") > after))
    return cards.where(keep)
