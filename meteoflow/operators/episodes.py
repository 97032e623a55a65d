"""Pollution episodes: stretches in which a station's air-quality index stays high."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def pollution_episodes(air_quality_clean: DataFrame, above: int = 100, max_gap: int = 3 * 3600) -> DataFrame:
    """One row per episode: ``station_id, started_at, ended_at, n_readings, peak_aqi``.

    An episode is a longest run of successive readings of a station with an index over ``above``, each
    at most ``max_gap`` seconds after the one before. Readings without station, time or index don't count.

    Runs are found within one day of one station at a time, so no task sorts all readings of a station.
    Runs that reach the end of a day are then joined to those that begin the next one.
    """
    rows = air_quality_clean.where("station_id is not null and dt is not null and aqi is not null").select(
        "station_id", "dt", "dt_utc", "aqi", (F.col("aqi") > above).alias("high"), F.floor(F.col("dt") / max(DAY, max_gap)).alias("span")
    )
    span = Window.partitionBy("station_id", "span").orderBy("dt")
    before = F.lag("high").over(span) & (F.col("dt") - F.lag("dt").over(span) <= max_gap)
    marked = rows.select(
        "*", (~F.coalesce(before, F.lit(False))).cast("int").alias("starts"),
        F.lag("dt").over(span).isNull().alias("first"), F.lead("dt").over(span).isNull().alias("last"),
    )
    runs = marked.withColumn("run", F.sum("starts").over(span)).where("high").groupBy("station_id", "span", "run").agg(
        F.min("dt").alias("begin"), F.max("dt").alias("end"), F.min("dt_utc").alias("started_at"), F.max("dt_utc").alias("ended_at"),
        F.count("*").alias("n_readings"), F.max("aqi").alias("peak_aqi"), F.bool_or("first").alias("opens"), F.bool_or("last").alias("closes"),
    )
    station = Window.partitionBy("station_id").orderBy("begin")
    goes_on = F.col("opens") & F.lag("closes").over(station) & (F.col("begin") - F.lag("end").over(station) <= max_gap)
    joined = runs.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("episode", F.sum("new").over(station))
    return joined.groupBy("station_id", "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_readings").alias("n_readings"), F.max("peak_aqi").alias("peak_aqi")
    ).drop("episode")
