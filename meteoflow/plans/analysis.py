"""Analysis jobs over the clean tables: snapshots, profiles, histograms and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import audit, incidents, profiling, snapshots, summaries
from meteoflow.operators.air_quality import AIR_QUALITY_KEY
from meteoflow.plans.clean import air_quality_clean_frame, weather_clean_frame
from meteoflow.plans.common import replace_and_read
from meteoflow.plans.water import water_quality_clean_frame
from meteoflow.session import read_table, work_dir
from meteoflow.sources.raw import count_elements


def stored_clean_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The clean tables under their warehouse names, each built once and stored.

    Profiles read a table several times (moments and quartiles, bounds and counts, one branch
    per table); reading the stored Parquet lets each branch scan only its columns instead of
    parsing the raw JSON again. DIM_CITY is derived from the stored weather table.
    """
    names = names or ("WEATHER_CLEAN", "AQICN_CLEAN", "HUBEAU_CLEAN", "DIM_CITY")
    out = work_dir(spark, "CLEAN")
    builders = {
        "WEATHER_CLEAN": lambda: weather_clean_frame(spark, data_dir),
        "AQICN_CLEAN": lambda: air_quality_clean_frame(spark, data_dir),
        "HUBEAU_CLEAN": lambda: water_quality_clean_frame(spark, data_dir),
    }
    tables: dict[str, DataFrame] = {}
    for name in names:
        if name == "DIM_CITY":
            weather = tables.get("WEATHER_CLEAN") or replace_and_read(spark, builders["WEATHER_CLEAN"](), f"{out}/WEATHER_CLEAN")
            tables[name] = replace_and_read(spark, snapshots.build_dim_city(weather), f"{out}/DIM_CITY")
        else:
            tables[name] = replace_and_read(spark, builders[name](), f"{out}/{name}")
    return tables


def clean_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four clean tables under their warehouse names, stored once (see above)."""
    return stored_clean_tables(spark, data_dir)


def weather_latest_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current weather: each API city id's latest clean observation."""
    return snapshots.latest_by_key(weather_clean_frame(spark, data_dir), "city_id")


def air_quality_latest_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current air quality: each station's latest clean observation."""
    return snapshots.latest_by_key(air_quality_clean_frame(spark, data_dir), AIR_QUALITY_KEY[0])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five clean weather rows by city id (NULL last), then observation time."""
    return profiling.preview(weather_clean_frame(spark, data_dir), [F.col("city_id").asc_nulls_last(), F.col("dt").asc()])


def _per_table(tables: dict[str, DataFrame], fn) -> DataFrame:
    parts = [fn(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, column count and column names of each clean table."""
    return _per_table(clean_tables(spark, data_dir), profiling.table_shape)


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-missing cells of each clean table, in percent."""
    return _per_table(clean_tables(spark, data_dir), profiling.completeness)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each clean table, with counts and percentages."""
    return _per_table(clean_tables(spark, data_dir), profiling.missing_by_column)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean of each numeric column of the clean weather and air-quality tables."""
    return _per_table(stored_clean_tables(spark, data_dir, ("WEATHER_CLEAN", "AQICN_CLEAN")), profiling.value_ranges)


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of clean weather temperatures, empty bins included."""
    return profiling.histogram(stored_clean_tables(spark, data_dir, ("WEATHER_CLEAN",))["WEATHER_CLEAN"], "temperature", 10)


def aqi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of clean air-quality index values, empty bins included."""
    return profiling.histogram(stored_clean_tables(spark, data_dir, ("AQICN_CLEAN",))["AQICN_CLEAN"], "aqi", 10)


def describe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, exact quartiles and max of each numeric weather column."""
    return profiling.describe_numeric(stored_clean_tables(spark, data_dir, ("WEATHER_CLEAN",))["WEATHER_CLEAN"])


def describe_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, exact quartiles and max of each numeric air-quality column."""
    return profiling.describe_numeric(stored_clean_tables(spark, data_dir, ("AQICN_CLEAN",))["AQICN_CLEAN"])


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather summary statistics with approximate quartiles, for inputs too large to sort."""
    return profiling.describe_numeric(stored_clean_tables(spark, data_dir, ("WEATHER_CLEAN",))["WEATHER_CLEAN"], exact=False)


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys delivered more than once in the raw polls, with the surviving batch."""
    return audit.duplicate_observations(read_table(spark, data_dir, "weather_raw"), read_table(spark, data_dir, "aqicn_raw"))


def raw_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw batch of both raw tables: copies, validity, elements, latest observation, lag."""
    weather = audit.raw_batch_audit(read_table(spark, data_dir, "weather_raw"), "weather", "$.dt")
    air = audit.raw_batch_audit(read_table(spark, data_dir, "aqicn_raw"), "aqicn", "$.data.time.v")
    return weather.unionByName(air)


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of the half-hourly schedule in which no poll brought usable data, per source."""
    weather, air = (count_elements(read_table(spark, data_dir, t)).withColumn("source", F.lit(s)) for t, s in (("weather_raw", "weather"), ("aqicn_raw", "aqicn")))
    return incidents.collection_outages(weather.unionByName(air))


def water_conformity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drinking-water conformity per monitored place: samples checked and non-conforming."""
    return summaries.water_conformity(water_quality_clean_frame(spark, data_dir))


def daily_air_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily air quality per station in local time: AQI range, mean, peak band and pollutant."""
    return summaries.daily_air_quality(air_quality_clean_frame(spark, data_dir))


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per API city id in local time: temperature range and mean, humidity, rain."""
    return summaries.daily_weather(weather_clean_frame(spark, data_dir))
