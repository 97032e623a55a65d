"""Streaming jobs run to completion over a folder of tables, returning the final table.

Each job streams a table's files with ``availableNow`` (process what is there, then stop),
writing its target and checkpoint under a fresh shared folder. Running it again with the same
folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.session import read_table, work_dir
from meteoflow.sources.sinks import read_loads
from meteoflow.streaming import clean as streams


def _table_path(data_dir: str, name: str) -> str:
    # A one-file glob: the file stream source needs a directory or a glob, not a file path.
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def weather_stream_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream raw weather polls into WEATHER_CLEAN, appending only new (city_id, dt) keys."""
    out = out or work_dir(spark, "WEATHER_STREAM")
    _run(streams.stream_weather_clean(spark, _table_path(data_dir, "weather_raw"), f"{out}/WEATHER_CLEAN", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/WEATHER_CLEAN")


def air_quality_stream_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream raw air-quality polls into AQICN_CLEAN, appending only new (station_id, dt) keys."""
    out = out or work_dir(spark, "AQICN_STREAM")
    _run(streams.stream_air_quality_clean(spark, _table_path(data_dir, "aqicn_raw"), f"{out}/AQICN_CLEAN", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/AQICN_CLEAN")


def water_quality_stream_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream archive rows into HUBEAU_CLEAN, each input row appended exactly once."""
    out = out or work_dir(spark, "WATER_STREAM")
    schema = read_table(spark, data_dir, "water_samples").schema
    q = streams.stream_water_load(
        spark, _table_path(data_dir, "water_samples"), schema,
        read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "location_aliases"),
        f"{out}/HUBEAU_CLEAN", f"{out}/_checkpoint",
    )
    _run(q)
    return read_loads(spark, f"{out}/HUBEAU_CLEAN")


def poll_metrics_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the fetch log into per-run poll metrics and return the final metrics table."""
    out = out or work_dir(spark, "POLL_METRICS_STREAM")
    _run(streams.stream_poll_metrics(spark, _table_path(data_dir, "api_responses"), f"{out}/POLL_METRICS", f"{out}/_checkpoint"))
    return streams.read_poll_metrics(spark, f"{out}/POLL_METRICS")
