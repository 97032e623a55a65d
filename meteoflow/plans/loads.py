"""Load jobs: incremental appends, the half-hourly refresh cycle and table exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import air_quality as aq
from meteoflow.operators import collector, incremental, snapshots
from meteoflow.operators import weather as wx
from meteoflow.plans.common import replace_and_read
from meteoflow.plans.water import water_quality_clean_frame
from meteoflow.session import read_table, work_dir
from meteoflow.sources.sinks import append_table, export_csv, export_parquet, materialize_table

DEFAULT_CUTOFF = "2025-01-01 00:00:00"


def _landed_before(raw: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    c = F.lit(cutoff).cast("timestamp_ntz")
    return raw.where(F.col("ingested_at") <= c), raw.where(F.col("ingested_at") > c)


def load_new_rows(spark: SparkSession, candidates: DataFrame, target: str, new_rows) -> DataFrame:
    """Append to the clean table at ``target`` only the candidates it does not hold yet.

    ``new_rows(candidates, existing)`` decides which candidates are new. The result is staged
    in its own folder first, so the appended rows can be returned without re-evaluating the
    anti join against the grown table; replaying the same batches appends nothing.
    """
    existing = spark.read.parquet(target)
    staged = f"{target}_loads/{uuid.uuid4().hex}"
    fresh = replace_and_read(spark, new_rows(candidates, existing), staged)
    append_table(fresh, target)
    return fresh


def _incremental(spark, data_dir, raw_name, model, new_rows, table, cutoff):
    old, new = _landed_before(read_table(spark, data_dir, raw_name), cutoff)
    target = f"{work_dir(spark, table)}/{table}"
    replace_and_read(spark, model(old), target)
    return load_new_rows(spark, model(new), target, new_rows)


def weather_incremental_load(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build WEATHER_CLEAN from polls landed up to ``cutoff``, then append the observations of
    later polls whose (city_id, dt) is not stored yet (NULL equal to NULL); returns them."""
    return _incremental(
        spark, data_dir, "weather_raw", wx.weather_clean,
        lambda new, old: incremental.new_rows_by_key(new, old, wx.WEATHER_KEY), "WEATHER_CLEAN", cutoff,
    )


def air_quality_incremental_load(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Append air-quality observations of polls after ``cutoff`` whose time is not yet stored
    for the same station (NULL equal to NULL); returns them."""
    return _incremental(
        spark, data_dir, "aqicn_raw", aq.air_quality_clean,
        lambda new, old: incremental.new_rows_per_station(new, old, nulls="safe"), "AQICN_CLEAN", cutoff,
    )


def air_quality_incremental_load_literal(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """As :func:`air_quality_incremental_load` with the literal per-station ``NOT IN`` rule and
    SQL NULL logic of the original model."""
    return _incremental(
        spark, data_dir, "aqicn_raw", aq.air_quality_clean,
        lambda new, old: incremental.new_rows_per_station(new, old, nulls="sql"), "AQICN_CLEAN", cutoff,
    )


def half_hourly_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One scheduled cycle.

    Lands the collector's weather and air-quality runs as raw rows (appended to the raw
    tables under ``target``; a repeated landing only adds copies of a batch, which the clean
    tables collapse), records per-run metrics, then rebuilds both clean tables over the stored
    raw tables plus the landed rows. Returns the rebuilt weather table.
    """
    target = target or work_dir(spark, "REFRESH")
    responses = read_table(spark, data_dir, "api_responses")
    landed = replace_and_read(spark, collector.land_raw_batches(responses.where(F.col("source").isin("weather", "aqicn"))), f"{target}/_landing")
    # Metrics cover the whole fetch log, so the table is replaced, and a re-run cannot double it.
    materialize_table(collector.poll_metrics(responses), f"{target}/POLL_METRICS")
    rebuilt = {}
    for source, raw_name, table, clean_table, model in (
        ("weather", "weather_raw", "WEATHER_API", "WEATHER_CLEAN", wx.weather_clean),
        ("aqicn", "aqicn_raw", "AQICN_API", "AQICN_CLEAN", aq.air_quality_clean),
    ):
        append_table(landed.where(F.col("source") == source).select("batch_id", "ingested_at", "raw_json"), f"{target}/{table}")
        raw = read_table(spark, data_dir, raw_name).unionByName(spark.read.parquet(f"{target}/{table}"))
        rebuilt[clean_table] = replace_and_read(spark, model(raw), f"{target}/{clean_table}")
    return rebuilt["WEATHER_CLEAN"]


def _stored_clean_tables(spark: SparkSession, data_dir: str, out: str) -> dict[str, DataFrame]:
    """Build the four clean tables once each (DIM_CITY from the stored weather table)."""
    weather = replace_and_read(spark, wx.weather_clean(read_table(spark, data_dir, "weather_raw")), f"{out}/_stage/WEATHER_CLEAN")
    return {
        "WEATHER_CLEAN": weather,
        "AQICN_CLEAN": aq.air_quality_clean(read_table(spark, data_dir, "aqicn_raw")),
        "HUBEAU_CLEAN": water_quality_clean_frame(spark, data_dir),
        "DIM_CITY": snapshots.build_dim_city(weather),
    }


def export_clean_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the four clean tables and the two raw tables as CSV folders with a header;
    returns the rows written per table."""
    out_dir = out_dir or work_dir(spark, "EXPORT_CSV")
    tables = _stored_clean_tables(spark, data_dir, out_dir)
    tables["WEATHER_API"] = read_table(spark, data_dir, "weather_raw")
    tables["AQICN_API"] = read_table(spark, data_dir, "aqicn_raw")
    return export_csv(tables, out_dir)


def export_clean_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the four clean tables as Snappy Parquet folders, replacing earlier exports;
    returns the rows written per table."""
    out_dir = out_dir or work_dir(spark, "EXPORT_PARQUET")
    return export_parquet(_stored_clean_tables(spark, data_dir, out_dir), out_dir)
