"""Periodic summaries of the clean tables for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.bands import aqi_band_color, aqi_band_label

# Day formats seen in the water files' sampling dates, tried in this order.
SAMPLE_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def sample_date(text: Column | str) -> Column:
    """A sampling day written as ``YYYY-MM-DD`` or ``DD/MM/YYYY``; NULL when neither fits."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in SAMPLE_DATE_FORMATS]).cast("date")


def water_conformity(samples: DataFrame) -> DataFrame:
    """Per monitored place and sampling month: samples, and how many bacteriological and
    chemical results were checked (flag present) and found non-conforming (``N``), with shares.

    Input is the clean water table. Samples with an unreadable date fall in a NULL month.
    Counting is a grouped aggregation that combines partially in each task, so a place with
    most of the samples adds one row per task to the shuffle, not all of its rows.
    """
    month = F.trunc(sample_date("DATE_PLV"), "month")
    counts = samples.groupBy("CITY_NAME", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count("CONFORMITE_BACT").alias("n_bact_checked"),
        F.count_if(F.col("CONFORMITE_BACT") == "N").alias("n_bact_nonconform"),
        F.count("CONFORMITE_CHIM").alias("n_chim_checked"),
        F.count_if(F.col("CONFORMITE_CHIM") == "N").alias("n_chim_nonconform"),
    )
    return counts.select(
        "*",
        F.when(F.col("n_bact_checked") > 0, F.col("n_bact_nonconform") / F.col("n_bact_checked") * 100).alias("pct_bact_nonconform"),
        F.when(F.col("n_chim_checked") > 0, F.col("n_chim_nonconform") / F.col("n_chim_checked") * 100).alias("pct_chim_nonconform"),
    )


def daily_weather(weather_clean: DataFrame) -> DataFrame:
    """Per API city id and local (Paris) day: observations, temperature range and mean, mean
    humidity and the rain of the day, with the day's latest city name.

    Each reading tells the rain of the hour before it, so readings of the same hour overlap; the
    latest one with a value counts for its hour. Rows without a city id or time are left out.
    """
    rows = weather_clean.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull())
    hours = rows.groupBy("city_id", F.to_date("dt_utc_plus2").alias("local_date"), F.floor(F.col("dt") / 3600).alias("hour")).agg(
        F.max("dt").alias("dt"),
        F.max_by("city_name", "dt").alias("city_name"),
        F.count(F.lit(1)).alias("n_obs"),
        F.min("temperature").alias("temp_min"),
        F.max("temperature").alias("temp_max"),
        *[agg(c).alias(f"{name}_{c}") for c in ("temperature", "humidity") for name, agg in (("sum", F.sum), ("n", F.count))],
        F.max_by("rain_1h", F.when(F.col("rain_1h").isNotNull(), F.col("dt"))).alias("rain_1h"),
    )

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}"))

    return hours.groupBy("city_id", "local_date").agg(
        F.max_by("city_name", "dt").alias("city_name"),
        F.sum("n_obs").alias("n_obs"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        mean("temperature").alias("temp_mean"),
        mean("humidity").alias("humidity_mean"),
        F.sum("rain_1h").alias("rain_1h_total"),
    )


def daily_air_quality(air_quality_clean: DataFrame) -> DataFrame:
    """Per station and local (Paris) day: readings, AQI range and mean, the band of the day's
    highest AQI, the dominant pollutant at that peak and the day's latest city name.

    The peak reading is the one with the highest AQI, the latest on ties; readings without an
    AQI count only when the day has no other. Rows without a station or time are left out.
    Partial aggregation per task keeps a station with most readings from piling up.
    """
    rows = air_quality_clean.where(F.col("station_id").isNotNull() & F.col("dt").isNotNull())
    daily = rows.groupBy("station_id", F.to_date("dt_paris").alias("local_date")).agg(
        F.max_by("city_name", "dt").alias("city_name"),
        F.count(F.lit(1)).alias("n_obs"),
        F.count("aqi").alias("n_aqi"),
        F.min("aqi").alias("aqi_min"),
        F.max("aqi").alias("aqi_max"),
        F.avg("aqi").alias("aqi_mean"),
        F.max_by("dominent_pol", F.struct("aqi", "dt")).alias("peak_pollutant"),
    )
    return daily.select(
        "*", aqi_band_color("aqi_max").alias("peak_band_color"), aqi_band_label("aqi_max").alias("peak_band_label"),
    )
