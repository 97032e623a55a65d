"""Data-quality profiles of whole tables, each computed in as few passes as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the BIGINT/INT/DOUBLE/FLOAT/DECIMAL columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the numeric columns only."""
    return df.select(*numeric_columns(df))


def _missing(df: DataFrame, name: str) -> Column:
    """True where the cell is missing: NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _value(df: DataFrame, name: str) -> Column:
    """The cell as a double, NaN turned into NULL."""
    return F.when(~_missing(df, name), F.col(name).cast("double"))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` to ``(column_name, value)`` rows, missing cells dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _value(df, c).alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, n, mean, std, min, max`` per column from one aggregation pass."""
    aggs = []
    for c in cols:
        v = _value(df, c)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("n"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
        ).alias(c))
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[F.col(c) for c in cols])))


def _exact_quartiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], buckets: int = 64) -> DataFrame:
    """Exact quantiles by linear interpolation at position (n-1)·p of the sorted values.

    Fully distributed, so no column's values meet in one task:

    1. count rows per distinct value (a partial aggregation that shrinks repeated readings);
    2. cut each column's distinct values into about ``buckets`` value ranges at approximate
       quantiles, and total the rows per range, which gives every range's rank offset;
    3. sort only the ranges that hold a wanted rank and read the values at those ranks.

    The per-range table has at most ``len(cols) × buckets`` rows, which bounds what is
    broadcast back to the value counts.
    """
    counts = _long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("k"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy("column_name").agg(F.percentile_approx("value", cuts, 10_000).alias("_bounds"))
    bucketed = counts.join(F.broadcast(bounds), "column_name").select(
        "column_name", "value", "k", F.size(F.filter("_bounds", lambda b: b <= F.col("value"))).alias("bucket")
    )
    per_bucket = bucketed.groupBy("column_name", "bucket").agg(F.sum("k").alias("rows"))
    w_col = Window.partitionBy("column_name")
    before = per_bucket.select(
        "column_name", "bucket", "rows",
        (F.sum("rows").over(w_col.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")).alias("offset"),
        F.sum("rows").over(w_col).alias("n"),
    )
    # Ranks (0-based) each quantile needs: floor((n-1)p) and the one after it.
    ranks = [F.floor((F.col("n") - 1) * F.lit(p)) + d for p in probs for d in (0, 1)]
    holds = None
    for r in ranks:
        h = (r >= F.col("offset")) & (r < F.col("offset") + F.col("rows"))
        holds = h if holds is None else holds | h
    wanted = before.where(holds)
    chunk = Window.partitionBy("column_name", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bucketed.join(F.broadcast(wanted), ["column_name", "bucket"]).select(
        "column_name", "value", "n", (F.col("offset") + F.sum("k").over(chunk)).alias("cum")
    )
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        lo = F.floor(pos)
        # 0-based rank r holds the smallest value whose running count exceeds r.
        v_lo = F.min(F.when(F.col("cum") > lo, F.col("value")))
        v_hi = F.min(F.when(F.col("cum") > lo + 1, F.col("value")))
        frac = F.max(pos - lo)
        aggs.append(F.when(frac == 0, v_lo).otherwise(v_lo + frac * (F.coalesce(v_hi, v_lo) - v_lo)).alias(f"q{i}"))
    return ranked.groupBy("column_name").agg(*aggs)


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: non-NULL count, mean, sample standard deviation, min, quartiles, max.

    NaN counts as NULL. ``exact=True`` interpolates quartiles like pandas; ``exact=False`` uses
    ``percentile_approx`` (rank error about 1/accuracy) for inputs too large to sort.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    moments = _moments(df, cols)
    if exact:
        qs = _exact_quartiles(df, cols, QUARTILES)
    else:
        long = _long_values(df, cols)
        qs = long.groupBy("column_name").agg(
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q")
        ).select("column_name", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(QUARTILES))])
    out = moments.join(qs, "column_name", "left")
    return out.select(
        "column_name", F.col("n").cast("bigint").alias("n"), "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
        order[F.col("column_name")].alias("_order"),
    ).orderBy("_order").drop("_order")


def completeness(df: DataFrame) -> DataFrame:
    """``n_cells, n_missing, pct_complete`` of the whole table; NULL percentage when empty."""
    cols = df.columns
    missing = sum((F.count_if(_missing(df, c)) for c in cols), F.lit(0).cast("bigint")) if cols else F.lit(0).cast("bigint")
    row = df.agg(F.count(F.lit(1)).alias("_rows"), missing.alias("n_missing"))
    n_cells = (F.col("_rows") * F.lit(len(cols))).cast("bigint")
    return row.select(
        n_cells.alias("n_cells"), F.col("n_missing").cast("bigint").alias("n_missing"),
        F.when(n_cells > 0, (F.lit(1.0) - F.col("n_missing") / n_cells) * 100).alias("pct_complete"),
    )


def missing_by_column(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """``column_name, n_missing, pct_missing`` for every column (or, with ``only_missing``,
    the affected ones), highest count first, from one aggregation pass."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("n_missing")) for i, c in enumerate(cols)])
    out = row.select("_rows", F.inline(entries)).select(
        "column_name", "n_missing",
        F.when(F.col("_rows") > 0, F.col("n_missing") / F.col("_rows") * 100).alias("pct_missing"),
    )
    if only_missing:
        out = out.where(F.col("n_missing") > 0)
    return out.orderBy(F.col("n_missing").desc(), "column_name")


def value_ranges(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Min, max and mean per numeric column as doubles; all-missing columns are left out."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return _moments(df, cols).where(F.col("n") > 0).select("column_name", "min", "max", "mean")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max with counts, empty bins included.

    Edge k is ``min + k·step`` and the last edge is the maximum, which falls in the last bin; a
    constant column spans ±0.5. Bounds come from one aggregation (two numbers reach the
    driver); counts come from a second, and the bin of each value is found by comparing it with
    the edges themselves, so values on an edge land exactly where the edges say.
    """
    v = _value(df, col)
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [lo + k * step for k in range(bins)] + [hi]
    b = F.lit(1)
    for k in range(1, bins):
        b = b + F.when(v >= F.lit(edges[k]), 1).otherwise(0)
    counts = df.select(b.alias("_bin"), v.alias("_v")).where(F.col("_v").isNotNull()).agg(
        *[F.count_if(F.col("_bin") == i).alias(f"_c{i}") for i in range(1, bins + 1)]
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("bin"), F.lit(edges[i - 1]).alias("lower"), F.lit(edges[i]).alias("upper"), F.col(f"_c{i}").cast("bigint").alias("count"))
        for i in range(1, bins + 1)
    ])
    return counts.select(F.inline(entries))


def table_shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns, column_names`` (names joined by ',')."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"), F.lit(",".join(df.columns)).alias("column_names")
    )


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (planned as a per-task top-n, then a merge)."""
    return df.orderBy(*order).limit(n)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value (NULL or NaN) in any of ``cols``."""
    cond = None
    for c in cols:
        m = _missing(df, c)
        cond = m if cond is None else cond | m
    return df if cond is None else df.where(~cond)
