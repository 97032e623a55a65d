"""Audits of the raw layer: batch health and repeated observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.json import json_one_value_list, jlong, single_value
from meteoflow.functions.time import epoch_to_utc, whole_seconds_between
from meteoflow.operators import air_quality as aq
from meteoflow.operators import weather as wx
from meteoflow.session import spread_small_input


def raw_batch_audit(raw: DataFrame, source: str, time_path: str) -> DataFrame:
    """Per raw batch: copies, JSON validity, element count, latest observation and landing lag.

    ``time_path`` locates the epoch observation time in an element ('$.dt' for weather,
    '$.data.time.v' for air quality). Each row is parsed where it lies; only one small row
    per copy is shuffled, never the JSON text.
    """
    rows = spread_small_input(raw.select("batch_id", "ingested_at", "raw_json"))
    parsed = rows.select("batch_id", "ingested_at", json_one_value_list("raw_json").alias("_values"))
    items = F.try_variant_get(single_value("_values"), "$", "array<variant>")
    per_row = parsed.select(
        "batch_id", "ingested_at",
        items.isNotNull().alias("valid"),
        F.when(items.isNotNull(), F.size(items)).cast("bigint").alias("n_elements"),
        F.array_max(F.transform(items, lambda e: jlong(e, time_path))).alias("_max_dt"),
    )
    batches = per_row.groupBy("batch_id").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("n_copies"),
        F.bool_or("valid").alias("valid"),
        F.max("n_elements").alias("n_elements"),
        F.max("_max_dt").alias("_max_dt"),
    )
    max_obs = epoch_to_utc(F.col("_max_dt"))
    return batches.select(
        F.lit(source).alias("source"), "batch_id", "ingested_at", "n_copies", "valid", "n_elements",
        max_obs.alias("max_obs_time"),
        whole_seconds_between(max_obs, F.col("ingested_at")).alias("landing_lag_s"),
    )


def _candidates(raw: DataFrame, source: str) -> DataFrame:
    if source == "weather":
        typed = wx.project_weather(wx.weather_records(raw))
        entity = F.col("city_id")
    else:
        typed = aq.project_air_quality(aq.air_quality_records(raw))
        entity = F.col("station_id")
    return typed.select(F.lit(source).alias("source"), entity.alias("entity_id"), "dt", "ingested_at", "batch_id", "pos")


def duplicate_observations(weather_raw: DataFrame, aqicn_raw: DataFrame) -> DataFrame:
    """Observation keys delivered more than once, with candidate and batch counts and the batch
    whose copy survives deduplication (earliest landed). NULL key parts form one group."""
    cands = _candidates(weather_raw, "weather").unionByName(_candidates(aqicn_raw, "aqicn"))
    landing = F.struct("ingested_at", "batch_id", "pos")
    return (
        cands.groupBy("source", "entity_id", "dt")
        .agg(
            F.count(F.lit(1)).alias("n_candidates"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min_by("batch_id", landing).alias("survivor_batch_id"),
        )
        .where(F.col("n_candidates") > 1)
    )
