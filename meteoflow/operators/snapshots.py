"""Latest-state views of the clean tables: city dimension and current snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.dedup import keep_first


def latest_by_key(clean: DataFrame, key: str, time_col: str = "dt") -> DataFrame:
    """Each non-NULL ``key``'s row with the greatest non-NULL ``time_col``, columns unchanged."""
    rows = clean.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    return keep_first(rows, [key], [F.col(time_col).desc()]).select(*clean.columns)


DIM_CITY_FIELDS: Sequence[tuple[str, str]] = (
    ("CITY_NAME", "city_name"), ("COUNTRY", "country"), ("LATITUDE", "latitude"),
    ("LONGITUDE", "longitude"), ("TIMEZONE_OFFSET", "timezone_offset"),
)


def build_dim_city(weather_clean: DataFrame) -> DataFrame:
    """DIM_CITY: one row per API city id with the attributes of its latest observation.

    A grouped ``max_by`` aggregates partially in each task, so ids seen in many polls shrink
    before the shuffle.
    """
    attrs = F.struct(*[F.col(src).alias(dst) for dst, src in DIM_CITY_FIELDS])
    latest = (
        weather_clean.where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.max_by(attrs, "dt").alias("_a"))
    )
    return latest.select(F.col("city_id").alias("CITY_ID"), *[F.col(f"_a.{dst}").alias(dst) for dst, _ in DIM_CITY_FIELDS])
