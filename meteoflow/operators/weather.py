"""Weather API responses to the typed 33-column clean weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.numbers import rounded_long
from meteoflow.functions.time import epoch_to_utc, utc_to_local
from meteoflow.operators.dedup import LANDING_ORDER, keep_first
from meteoflow.sources.raw import flatten_typed

WEATHER_KEY = ("city_id", "dt")

WEATHER_COLUMNS = [
    "dt", "dt_utc", "dt_utc_plus2", "latitude", "longitude", "weather_id", "weather_main",
    "weather_description", "weather_icon", "temperature", "feels_like", "temp_min", "temp_max",
    "pressure", "humidity", "sea_level", "ground_level", "visibility", "wind_speed", "wind_deg",
    "rain_1h", "rain_3h", "cloudiness", "sys_type", "sys_id", "country", "sunrise", "sunset",
    "timezone_offset", "city_id", "city_name", "status_code", "base_source",
]


# Fields read from each weather response. Integer fields are read as text and rounded
# exactly; "weather" is a list whose first entry describes the conditions.
WEATHER_FIELDS = {
    "dt": "string",
    "coord": {"lat": "double", "lon": "double"},
    "weather": "array<struct<`id`: string, `main`: string, `description`: string, `icon`: string>>",
    "main": {
        "temp": "double", "feels_like": "double", "temp_min": "double", "temp_max": "double",
        "pressure": "string", "humidity": "string", "sea_level": "string", "grnd_level": "string",
    },
    "visibility": "string",
    "wind": {"speed": "double", "deg": "string"},
    "rain": {"1h": "double", "3h": "double"},
    "clouds": {"all": "string"},
    "sys": {"type": "string", "id": "string", "country": "string", "sunrise": "string", "sunset": "string"},
    "timezone": "string",
    "id": "string",
    "name": "string",
    "cod": "string",
    "base": "string",
}


def project_weather(records: DataFrame, local_zone: str = "Europe/Paris", keep: tuple[str, ...] = LANDING_ORDER) -> DataFrame:
    """Typed columns of each weather response, plus the ``keep`` columns.

    ``records`` holds the responses as ``record`` structs of :data:`WEATHER_FIELDS` (see
    :func:`weather_records`).

    Only ``weather[0]`` is read. Absent paths are NULL (absent rain is NULL, not 0); integer
    columns round half away from zero; times are epoch seconds as UTC wall time, and
    ``dt_utc_plus2`` is the wall time in ``local_zone``.
    """
    w = F.col("record")
    first = F.get(w["weather"], 0)
    base = records.select(
        *keep,
        rounded_long(w["dt"]).alias("dt"),
        w["coord"]["lat"].alias("latitude"),
        w["coord"]["lon"].alias("longitude"),
        rounded_long(first["id"]).alias("weather_id"),
        first["main"].alias("weather_main"),
        first["description"].alias("weather_description"),
        first["icon"].alias("weather_icon"),
        w["main"]["temp"].alias("temperature"),
        w["main"]["feels_like"].alias("feels_like"),
        w["main"]["temp_min"].alias("temp_min"),
        w["main"]["temp_max"].alias("temp_max"),
        rounded_long(w["main"]["pressure"]).alias("pressure"),
        rounded_long(w["main"]["humidity"]).alias("humidity"),
        rounded_long(w["main"]["sea_level"]).alias("sea_level"),
        rounded_long(w["main"]["grnd_level"]).alias("ground_level"),
        rounded_long(w["visibility"]).alias("visibility"),
        w["wind"]["speed"].alias("wind_speed"),
        rounded_long(w["wind"]["deg"]).alias("wind_deg"),
        w["rain"]["1h"].alias("rain_1h"),
        w["rain"]["3h"].alias("rain_3h"),
        rounded_long(w["clouds"]["all"]).alias("cloudiness"),
        rounded_long(w["sys"]["type"]).alias("sys_type"),
        rounded_long(w["sys"]["id"]).alias("sys_id"),
        w["sys"]["country"].alias("country"),
        epoch_to_utc(rounded_long(w["sys"]["sunrise"])).alias("sunrise"),
        epoch_to_utc(rounded_long(w["sys"]["sunset"])).alias("sunset"),
        rounded_long(w["timezone"]).alias("timezone_offset"),
        rounded_long(w["id"]).alias("city_id"),
        w["name"].alias("city_name"),
        rounded_long(w["cod"]).alias("status_code"),
        w["base"].alias("base_source"),
    )
    dt_utc = epoch_to_utc(F.col("dt"))
    return base.withColumn("dt_utc", dt_utc).withColumn("dt_utc_plus2", utc_to_local(dt_utc, local_zone))


def weather_records(raw: DataFrame) -> DataFrame:
    """Each weather response of the raw polls as a typed ``record``, with its landing columns."""
    return flatten_typed(raw, WEATHER_FIELDS)


def weather_clean(raw: DataFrame, local_zone: str = "Europe/Paris") -> DataFrame:
    """Raw weather polls to the deduplicated 33-column weather table, one row per (city_id, dt).

    Flatten, project, then keep the earliest landed candidate of each key; NULL city ids form
    one group. One shuffle, on the key.
    """
    typed = project_weather(weather_records(raw), local_zone)
    return keep_first(typed, WEATHER_KEY).select(*WEATHER_COLUMNS)
