"""Row numbers within groups that stay spread over the cluster when one group is hot."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled keys per key range when the range bounds are picked.
_SAMPLES_PER_RANGE = 32


def _key_bounds(df: DataFrame, key: Column, ranges: int, fraction: float, seed: int) -> list:
    """About ``ranges - 1`` sorted sort keys cutting ``df`` into ranges of similar size.

    Sorting and numbering the sample is a single-task window, bounded by the sample size
    (about ``ranges × 32`` rows); only the picked bounds reach the driver.
    """
    sample = df.sample(fraction=fraction, seed=seed).select(key.alias("k"))
    picked = sample.select("k", F.row_number().over(Window.orderBy("k")).alias("i"))
    rows = picked.where(F.col("i") % _SAMPLES_PER_RANGE == 0).orderBy("k").collect()
    return [r["k"].asDict() for r in rows]


def number_within(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    name: str,
    rows_per_range: int = 1_000_000,
    max_ranges: int = 1024,
    seed: int = 7,
) -> DataFrame:
    """Add ``name``: ``row_number() over (partition by group order by *order)``, ascending with NULLs first.

    A plain window sends each whole group to one task, so a group holding a third of the rows
    lands on one core. Here the sort key ``(group, *order)`` is cut into key ranges at
    quantiles of a sample, so a hot group spans many ranges:

    1. count the rows; with at most ``rows_per_range`` rows in all, the plain window is used;
    2. each row's range is the number of range bounds at or below its key (the bounds are a
       literal of at most ``max_ranges`` keys shipped with the plan);
    3. rows per (group, range) give each range's offset within its group (a table of at most
       groups + ranges rows);
    4. the number is that offset plus the row number within (group, range).

    As with any row number, ``order`` should make keys unique within a group for a
    deterministic result.
    """
    n = df.count()
    ranges = min(max_ranges, math.ceil(n / rows_per_range)) if n else 1
    if ranges <= 1:
        w = Window.partitionBy(group).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("int"))

    cols = [group, *order]
    key = F.struct(*[F.col(c) for c in cols])
    key_type = df.select(key.alias("k")).schema["k"].dataType.simpleString()
    fraction = min(1.0, _SAMPLES_PER_RANGE * ranges / n)
    bounds = F.from_json(F.lit(json.dumps(_key_bounds(df, key, ranges, fraction, seed))), f"array<{key_type}>")

    ranged = df.withColumn("_range", F.size(F.filter(bounds, lambda b: b <= key)))
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(F.col(group).alias("_group"), "_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_group", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    joined = numbered.join(
        offsets, numbered[group].eqNullSafe(offsets["_group"]) & (numbered["_range"] == offsets["_range"]), "inner"
    )
    return joined.select(
        *[numbered[c] for c in df.columns],
        (offsets["_offset"] + numbered["_local"]).cast("int").alias(name),
    )
