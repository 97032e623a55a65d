"""Station-level air-quality jobs over the raw air-quality table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import stations as st
from meteoflow.plans.common import replace_and_read
from meteoflow.session import read_table, work_dir


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.ok_payloads(st.station_elements(read_table(spark, data_dir, "aqicn_raw")))


def station_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header row per valid observation, with the zoned measurement instant."""
    return st.station_header(_payloads(spark, data_dir))


def explode_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instant pollutant readings, one row per observation and key."""
    return st.explode_pollutants(_payloads(spark, data_dir))


def explode_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast entries, one row per observation, pollutant and day."""
    return st.explode_forecast(_payloads(spark, data_dir))


def explode_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data providers, one row per observation and attribution."""
    return st.explode_attributions(_payloads(spark, data_dir))


def station_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-column station table (plus element ids): header × readings × forecast × providers."""
    return st.station_fanout(_payloads(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily air-quality forecasts against what the stations later measured, per pollutant and days ahead."""
    return st.forecast_accuracy(st.station_elements(read_table(spark, data_dir, "aqicn_raw")))


def air_quality_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write error payloads and elements without a data object to a quarantine table and
    return it."""
    rejects = st.air_quality_rejects(st.station_elements(read_table(spark, data_dir, "aqicn_raw")))
    return replace_and_read(spark, rejects, target or work_dir(spark, "AQICN_QUARANTINE"))
