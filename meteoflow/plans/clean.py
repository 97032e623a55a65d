"""Clean-table jobs: each reads raw tables from a folder and returns the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import air_quality as aq
from meteoflow.operators import weather as wx
from meteoflow.operators.snapshots import build_dim_city as dim_city
from meteoflow.plans.common import replace_and_read
from meteoflow.session import read_table, work_dir


def weather_clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """WEATHER_CLEAN as a DataFrame: raw weather polls flattened, typed and deduplicated."""
    return wx.weather_clean(read_table(spark, data_dir, "weather_raw"))


def air_quality_clean_frame(spark: SparkSession, data_dir: str, fractions: bool = False) -> DataFrame:
    """AQICN_CLEAN as a DataFrame: raw air-quality polls flattened, typed and deduplicated."""
    return aq.air_quality_clean(read_table(spark, data_dir, "aqicn_raw"), fractions=fractions)


def weather_clean(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild WEATHER_CLEAN: replace the table at ``target`` (a fresh shared folder by
    default) with the clean weather table and return the stored table."""
    return replace_and_read(spark, weather_clean_frame(spark, data_dir), target or work_dir(spark, "WEATHER_CLEAN"))


def air_quality_clean(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild AQICN_CLEAN (error payloads kept, collapsed by key) and return the stored table."""
    return replace_and_read(spark, air_quality_clean_frame(spark, data_dir), target or work_dir(spark, "AQICN_CLEAN"))


def air_quality_clean_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQICN_CLEAN with readings, AQI and coordinates kept as doubles instead of rounded longs."""
    return air_quality_clean_frame(spark, data_dir, fractions=True)


def build_dim_city(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild DIM_CITY from the clean weather table and return the stored table."""
    return replace_and_read(spark, dim_city(weather_clean_frame(spark, data_dir)), target or work_dir(spark, "DIM_CITY"))
