"""Jobs that compare weather, air quality and drinking water by monitored place or station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import episodes, places
from meteoflow.plans.clean import air_quality_clean_fractional, air_quality_clean_frame, weather_clean_frame
from meteoflow.plans.common import replace_and_read
from meteoflow.plans.water import water_quality_clean_frame
from meteoflow.session import read_table, work_dir


def _observations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean weather and air-quality columns needed here, stored: they are read for the distinct
    coordinates first and for the values afterwards."""
    out = work_dir(spark, "OBSERVATIONS")
    weather = weather_clean_frame(spark, data_dir).select("dt", "dt_utc_plus2", "latitude", "longitude", "city_id", *places.WEATHER_MEASURES)
    air = air_quality_clean_fractional(spark, data_dir).select("dt", "dt_paris", "lat", "lon", *places.AIR_MEASURES)
    return replace_and_read(spark, weather, f"{out}/weather"), replace_and_read(spark, air, f"{out}/air")


def daily_place_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather, air quality and drinking-water results of each monitored place and day, side by side."""
    return places.daily_place_overview(*_observations(spark, data_dir), water_quality_clean_frame(spark, data_dir), read_table(spark, data_dir, "locations"))


def weather_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each station reading moves together with the latest weather of its place."""
    return places.weather_pollution_correlation(*_observations(spark, data_dir), read_table(spark, data_dir, "locations"))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a station's air-quality index stayed above 100, with duration and peak."""
    return episodes.pollution_episodes(air_quality_clean_frame(spark, data_dir))
