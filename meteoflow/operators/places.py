"""Weather, air quality and drinking water of the monitored places, side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.asof import latest_before
from meteoflow.operators.matching import nearest_place
from meteoflow.operators.summaries import sample_date

WEATHER_MEASURES = ("temperature", "humidity", "pressure", "wind_speed")
AIR_MEASURES = ("aqi", "iaqi_pm25", "iaqi_pm10", "iaqi_no2", "iaqi_o3")


def place_observations(weather: DataFrame, air: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean weather and air-quality rows with ``place``, the location nearest to them.

    Rows without a time or a coordinate are left out.
    """
    found = []
    for rows, lat, lon in ((weather, "latitude", "longitude"), (air, "lat", "lon")):
        found.append(nearest_place(rows.where(F.col("dt").isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull()), lat, lon, locations))
    return found[0], found[1]


def daily_place_overview(weather: DataFrame, air: DataFrame, water: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per place and local day with a row from any source: counts, mean temperature, highest
    air-quality index, and failed drinking-water samples.

    ``weather`` and ``air`` are clean tables with fractions kept, ``water`` the clean water table, whose
    rows without a readable date are left out. Rows of all sources are counted in one aggregation that
    combines in each task first, so a busy place costs no more than others.
    """
    weather, air = place_observations(weather, air, locations)
    failed = F.coalesce((F.col("CONFORMITE_BACT") == "N") | (F.col("CONFORMITE_CHIM") == "N"), F.lit(False))
    written = F.when(F.col("DATE_PLV").rlike(r"^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})$"), F.col("DATE_PLV"))
    parts = [
        weather.select("place", F.to_date("dt_utc_plus2").alias("day"), F.lit("weather").alias("source"), "temperature"),
        air.select("place", F.to_date("dt_paris").alias("day"), F.lit("air").alias("source"), "aqi"),
        water.select(F.col("CITY_NAME").alias("place"), sample_date(written).alias("day"), F.lit("water").alias("source"), failed.alias("failed")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("day is not null")

    def count(source: str) -> Column:
        return F.count_if(F.col("source") == source).alias(f"n_{source}")

    return rows.groupBy("place", "day").agg(
        count("weather"), F.avg("temperature").alias("mean_temperature"), count("air"), F.max("aqi").alias("max_aqi"), count("water"), F.count_if("failed").alias("n_water_failed")
    )


def weather_pollution_correlation(weather: DataFrame, air: DataFrame, locations: DataFrame, within: int = 3 * 3600) -> DataFrame:
    """How weather and air-quality measures move together: one row per pair of measures.

    Each air-quality row meets the latest weather of its place from at most ``within`` seconds before
    it; of several cities at that time, the one with the least id. ``n_pairs`` counts rows with both
    values. Pearson's coefficient is NULL with fewer than two of them, or where one measure never changes.
    """
    weather, air = place_observations(weather, air, locations)
    pairs = latest_before(
        air.select("place", "dt", *AIR_MEASURES), weather.select("place", "dt", "city_id", *WEATHER_MEASURES),
        by="place", time="dt", within=within, ties=[F.col("city_id").asc_nulls_last()], out="weather",
    ).where("weather is not null")

    def measures(values: bool) -> Column:
        """The values of a row for each pair of measures, or NULLs."""
        pick = (lambda name: F.col(name).cast("double")) if values else (lambda name: F.lit(None).cast("double"))
        return F.array(*[
            F.struct(F.lit(w).alias("weather_measure"), F.lit(a).alias("air_measure"), pick(f"weather.{w}").alias("x"), pick(a).alias("y"))
            for w in WEATHER_MEASURES for a in AIR_MEASURES
        ])

    # One row without values for each pair of measures makes all of them appear.
    rows = pairs.select(F.inline(measures(True))).unionByName(pairs.sparkSession.range(1).select(F.inline(measures(False))))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    # Spark's own corr fails on a constant column when ANSI mode is on.
    correlation = F.when(F.count_if(both) > 1, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
    return rows.groupBy("weather_measure", "air_measure").agg(F.count_if(both).alias("n_pairs"), correlation.alias("correlation"))
