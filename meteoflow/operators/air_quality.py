"""Air-quality API responses to the typed 26-column clean air-quality table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.numbers import rounded_long, try_double
from meteoflow.functions.time import epoch_to_utc, utc_to_local
from meteoflow.operators.dedup import LANDING_ORDER, keep_first
from meteoflow.sources.raw import flatten_typed

AIR_QUALITY_KEY = ("station_id", "dt")

AIR_QUALITY_COLUMNS = [
    "station_id", "dt", "dt_utc", "dt_paris", "status", "aqi", "dominent_pol", "city_name",
    "city_url", "city_location", "lat", "lon", "iaqi_co", "iaqi_no2", "iaqi_o3", "iaqi_pm10",
    "iaqi_pm25", "iaqi_so2", "iaqi_temp", "iaqi_humidity", "iaqi_pressure", "iaqi_wind",
    "iaqi_wind_gust", "time_str", "tz_offset", "time_iso",
]

# Output column and the ``data.iaqi`` key it reads, in table order.
IAQI_COLUMNS = [
    ("iaqi_co", "co"), ("iaqi_no2", "no2"), ("iaqi_o3", "o3"), ("iaqi_pm10", "pm10"),
    ("iaqi_pm25", "pm25"), ("iaqi_so2", "so2"), ("iaqi_temp", "t"), ("iaqi_humidity", "h"),
    ("iaqi_pressure", "p"), ("iaqi_wind", "w"), ("iaqi_wind_gust", "wg"),
]


# Fields read from each air-quality response; numbers are read as text so that both number
# modes (rounded longs, doubles with fractions) start from the value as written.
AIR_QUALITY_FIELDS = {
    "status": "string",
    "data": {
        "idx": "string",
        "aqi": "string",
        "dominentpol": "string",
        "city": {"name": "string", "url": "string", "location": "string", "geo": "array<string>"},
        "iaqi": {key: {"v": "string"} for _, key in IAQI_COLUMNS},
        "time": {"s": "string", "tz": "string", "v": "string", "iso": "string"},
    },
}


def air_quality_records(raw: DataFrame) -> DataFrame:
    """Each air-quality response of the raw polls as a typed ``record``, with landing columns."""
    return flatten_typed(raw, AIR_QUALITY_FIELDS)


def project_air_quality(
    records: DataFrame,
    fractions: bool = False,
    local_zone: str = "Europe/Paris",
    keep: tuple[str, ...] = LANDING_ORDER,
) -> DataFrame:
    """Typed columns of each air-quality response (``record`` structs), plus ``keep`` columns.

    Readings, AQI and coordinates are numbers read from the value's text: rounded half away
    from zero to longs by default, or doubles with their fraction when ``fractions`` is set.
    Text that is not a number ('-') gives NULL. Error payloads keep only ``status``.
    """
    r = F.col("record")
    d = r["data"]

    def measure(text):
        return try_double(text) if fractions else rounded_long(text)

    base = records.select(
        *keep,
        rounded_long(d["idx"]).alias("station_id"),
        rounded_long(d["time"]["v"]).alias("dt"),
        r["status"].alias("status"),
        measure(d["aqi"]).alias("aqi"),
        d["dominentpol"].alias("dominent_pol"),
        d["city"]["name"].alias("city_name"),
        d["city"]["url"].alias("city_url"),
        d["city"]["location"].alias("city_location"),
        measure(F.get(d["city"]["geo"], 0)).alias("lat"),
        measure(F.get(d["city"]["geo"], 1)).alias("lon"),
        *[measure(d["iaqi"][key]["v"]).alias(name) for name, key in IAQI_COLUMNS],
        d["time"]["s"].alias("time_str"),
        d["time"]["tz"].alias("tz_offset"),
        d["time"]["iso"].alias("time_iso"),
    )
    dt_utc = epoch_to_utc(F.col("dt"))
    return base.withColumn("dt_utc", dt_utc).withColumn("dt_paris", utc_to_local(dt_utc, local_zone))


def air_quality_clean(raw: DataFrame, fractions: bool = False, local_zone: str = "Europe/Paris") -> DataFrame:
    """Raw air-quality polls to the deduplicated 26-column table, one row per (station_id, dt).

    Error payloads are kept: their keys are NULL, so they collapse into one row. The earliest
    landed candidate of each key wins.
    """
    typed = project_air_quality(air_quality_records(raw), fractions, local_zone)
    return keep_first(typed, AIR_QUALITY_KEY).select(*AIR_QUALITY_COLUMNS)
