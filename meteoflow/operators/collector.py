"""The API collector's fetch log: validation, landing, run metrics and analysis frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.bands import aqi_band_color, aqi_band_label
from meteoflow.functions.json import is_object, is_text, jdouble, jget, jlong, jstr, parse_json_strict
from meteoflow.functions.text import path_segment_encode, shortest_number_text
from meteoflow.functions.time import seconds_between
from meteoflow.operators.ordering import number_within
from meteoflow.session import broadcast_if_small

ENDPOINTS = ("aqicn", "weather", "air_pollution")

# Default pollutant keys of the wide air-quality frame and components of the wide weather frame.
POLLUTANT_KEYS = ("co", "dew", "h", "no2", "o3", "p", "pm10", "pm25", "r", "so2", "t", "w", "wg")
COMPONENT_KEYS = ("co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2")


def build_requests(locations: DataFrame, aq_base: str, ow_base: str, endpoints: Sequence[str] = ENDPOINTS) -> DataFrame:
    """One request per location and endpoint: ``(ord, name, endpoint, url)``, no access key.

    Air quality is addressed by the place name as a percent-encoded path segment; weather
    (metric units, French text) and air pollution by latitude and longitude. Keys are added
    at fetch time and never stored.
    """
    lat, lon = shortest_number_text("lat"), shortest_number_text("lon")
    ep = F.col("endpoint")
    url = (
        F.when(ep == "aqicn", F.concat(F.lit(aq_base + "/feed/"), path_segment_encode("name"), F.lit("/")))
        .when(ep == "weather", F.concat(F.lit(ow_base + "/data/2.5/weather?lat="), lat, F.lit("&lon="), lon, F.lit("&units=metric&lang=fr")))
        .when(ep == "air_pollution", F.concat(F.lit(ow_base + "/data/2.5/air_pollution?lat="), lat, F.lit("&lon="), lon))
    )
    return (
        locations.select("ord", "name", "lat", "lon", F.explode(F.array(*[F.lit(x) for x in endpoints])).alias("endpoint"))
        .select("ord", "name", "endpoint", url.alias("url"))
    )


def with_body(responses: DataFrame) -> DataFrame:
    """Add ``payload``: the body parsed as one JSON value (NULL when invalid or repeating a key)."""
    return responses.withColumn("payload", parse_json_strict("body"))


def _succeeded():
    return (F.col("http_status") == 200) & F.col("payload").isNotNull()


def with_validation(responses: DataFrame) -> DataFrame:
    """All response columns plus ``payload``, ``accepted``, ``reason`` and ``detail``.

    Rules apply in order: ``http_error`` (status NULL or not 200; detail the error text),
    ``invalid_json`` (not exactly one JSON value, or a repeated key), ``status_not_ok``
    (air quality whose top-level status is not the text 'ok'; detail its message when that is
    text, else 'Status not OK').
    """
    r = with_body(responses)
    status_ok = F.coalesce(jstr("payload", "$.status") == F.lit("ok"), F.lit(False)) & F.coalesce(
        is_text(jget("payload", "$.status", "variant")), F.lit(False)
    )
    message_is_text = F.coalesce(is_text(jget("payload", "$.message", "variant")), F.lit(False))
    http_bad = F.col("http_status").isNull() | (F.col("http_status") != 200)
    reason = (
        F.when(http_bad, F.lit("http_error"))
        .when(F.col("payload").isNull(), F.lit("invalid_json"))
        .when((F.col("source") == "aqicn") & ~status_ok, F.lit("status_not_ok"))
    )
    detail = (
        F.when(http_bad, F.col("error"))
        .when(F.col("payload").isNull(), F.lit(None).cast("string"))
        .when((F.col("source") == "aqicn") & ~status_ok,
              F.when(message_is_text, jstr("payload", "$.message")).otherwise(F.lit("Status not OK")))
    )
    return r.select("*", reason.isNull().alias("accepted"), reason.alias("reason"), detail.alias("detail"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """``source, batch_id, seq, city, accepted, reason, detail`` per response (see
    :func:`with_validation`)."""
    return with_validation(responses).select("source", "batch_id", "seq", "city", "accepted", "reason", "detail")


def split_valid_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` responses; rejected rows carry ``reason`` and ``detail``."""
    v = with_validation(responses)
    cols = responses.columns
    return v.where("accepted").select(*cols, "payload"), v.where(~F.col("accepted")).select(*cols, "reason", "detail")


def land_raw_batches(responses: DataFrame) -> DataFrame:
    """Pack each run's successful responses into one raw row per ``(source, batch_id)``.

    ``raw_json`` is the JSON array of the landed bodies in ``seq`` order (``[]`` when none
    landed), ``ingested_at`` the run's latest ``finished_at``. A run is bounded by the list of
    monitored places, so its responses fit in one row by design; the grouping aggregates
    partially in each task before the shuffle.
    """
    r = with_body(responses)
    landed = _succeeded()
    runs = r.groupBy("source", "batch_id").agg(
        F.max("finished_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(landed).alias("n_landed"),
        F.array_sort(F.collect_list(F.when(landed, F.struct("seq", "body")))).alias("_bodies"),
    )
    raw_json = F.concat(F.lit("["), F.array_join(F.transform("_bodies", lambda x: x["body"]), ","), F.lit("]"))
    return runs.select("source", "batch_id", "ingested_at", "n_requests", "n_landed", raw_json.alias("raw_json"))


def poll_metrics(responses: DataFrame) -> DataFrame:
    """Per source and run: start, end, duration in seconds, attempts, successes and failures."""
    r = with_body(responses)
    runs = r.groupBy("source", "batch_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(_succeeded()).alias("n_success"),
    )
    return runs.select(
        "source", "batch_id", "started_at", "finished_at",
        seconds_between("started_at", "finished_at").alias("duration_s"),
        "n_requests", "n_success", (F.col("n_requests") - F.col("n_success")).alias("n_failed"),
    )


def air_quality_records(responses: DataFrame) -> DataFrame:
    """Accepted air-quality responses as nested collector records.

    Keeps ``aqicn`` rows with HTTP 200, one valid JSON value, status 'ok' and an object
    ``data``. ``pollutants`` maps each ``data.iaqi`` key whose value is an object to its ``v``
    as a double; ``data_timestamp`` is ``time.s + 'T' + time.tz`` with 'None' for a missing part.
    """
    r = with_body(responses.where(F.col("source") == "aqicn"))
    p = F.col("payload")
    ok = (
        _succeeded()
        & F.coalesce(jstr(p, "$.status") == F.lit("ok"), F.lit(False))
        & F.coalesce(is_object(jget(p, "$.data", "variant")), F.lit(False))
    )
    iaqi = F.try_variant_get(p, "$.data.iaqi", "map<string,variant>")
    pollutants = F.transform_values(
        F.map_filter(iaqi, lambda k, v: F.coalesce(is_object(v), F.lit(False))),
        lambda k, v: jdouble(v, "$.v"),
    )
    attributions = F.try_variant_get(p, "$.data.attributions", "array<variant>")
    return r.where(ok).select(
        "batch_id", "seq", "city", "finished_at",
        F.concat(F.coalesce(jstr(p, "$.data.time.s"), F.lit("None")), F.lit("T"),
                 F.coalesce(jstr(p, "$.data.time.tz"), F.lit("None"))).alias("data_timestamp"),
        jdouble(p, "$.data.aqi").alias("aqi"),
        jstr(p, "$.data.dominentpol").alias("dominant_pollutant"),
        jstr(p, "$.data.city.name").alias("station_name"),
        jstr(p, "$.data.city.url").alias("station_url"),
        jdouble(p, "$.data.city.geo[0]").alias("station_lat"),
        jdouble(p, "$.data.city.geo[1]").alias("station_lon"),
        F.coalesce(pollutants, F.create_map().cast("map<string,double>")).alias("pollutants"),
        F.when(attributions.isNull(), F.lit(0)).otherwise(F.size(attributions)).cast("int").alias("n_attributions"),
        F.try_variant_get(p, "$.data.city.geo", "array<double>").alias("_geo"),
    )


def normalize_air_quality(records: DataFrame) -> DataFrame:
    """Nested collector records from :func:`air_quality_records` input rows: source, city,
    collection time, data timestamp, AQI, dominant pollutant, a station struct, the pollutant
    map, attributions and the daily forecast as a map of lists."""
    r = with_body(records.where(F.col("source") == "aqicn")).where(
        _succeeded() & F.coalesce(jstr("payload", "$.status") == F.lit("ok"), F.lit(False))
        & F.coalesce(is_object(jget("payload", "$.data", "variant")), F.lit(False))
    )
    p = F.col("payload")
    iaqi = F.try_variant_get(p, "$.data.iaqi", "map<string,variant>")
    return r.select(
        "source", "city",
        F.date_format("finished_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.concat(F.coalesce(jstr(p, "$.data.time.s"), F.lit("None")), F.lit("T"), F.coalesce(jstr(p, "$.data.time.tz"), F.lit("None"))).alias("data_timestamp"),
        jdouble(p, "$.data.aqi").alias("aqi"),
        jstr(p, "$.data.dominentpol").alias("dominant_pollutant"),
        F.struct(
            jstr(p, "$.data.city.name").alias("name"), jstr(p, "$.data.city.url").alias("url"),
            F.try_variant_get(p, "$.data.city.geo", "array<double>").alias("geo"),
        ).alias("station"),
        F.transform_values(
            F.map_filter(iaqi, lambda k, v: F.coalesce(is_object(v), F.lit(False))),
            lambda k, v: jdouble(v, "$.v"),
        ).alias("pollutants"),
        F.try_variant_get(p, "$.data.attributions", "array<struct<name:string,url:string,logo:string>>").alias("attributions"),
        F.try_variant_get(p, "$.data.forecast.daily", "map<string,array<struct<day:string,avg:double,max:double,min:double>>>").alias("forecast"),
    )


def record_stamps(df: DataFrame, collected_at: Column, lat: str = "lat", lon: str = "lon", s: str = "time_s", tz: str = "time_tz") -> DataFrame:
    """Collector stamps: the collection time as ISO text, ``data_timestamp`` as
    ``s + "T" + tz`` (kept as the collector wrote it, not valid ISO), and the coordinates as
    the text ``[lat, lon]``. The clock is a parameter, so runs are reproducible."""
    return df.select(
        "*",
        F.date_format(collected_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("collected_at"),
        F.concat(F.coalesce(F.col(s), F.lit("None")), F.lit("T"), F.coalesce(F.col(tz), F.lit("None"))).alias("data_timestamp"),
        F.concat(F.lit("["), F.col(lat).cast("string"), F.lit(", "), F.col(lon).cast("string"), F.lit("]")).alias("coordinates"),
    )


RECORD_COLUMNS = [
    "batch_id", "seq", "city", "data_timestamp", "aqi", "dominant_pollutant", "station_name",
    "station_url", "station_lat", "station_lon", "pollutants", "n_attributions",
]


def widen_pollutants(records: DataFrame, keys: Sequence[str] = POLLUTANT_KEYS) -> DataFrame:
    """Wide frame: six fixed columns and one ``pollutant_<key>`` column per key (NULL if absent).

    ``station_geo`` is the coordinate list as text, ``[lat, lon]`` in shortest decimal form,
    ``[]`` when absent. Keys are a parameter; :func:`pollutant_keys` finds those of the data.
    """
    geo_text = F.concat(
        F.lit("["), F.array_join(F.transform(F.coalesce("_geo", F.array().cast("array<double>")), shortest_number_text), ", "), F.lit("]")
    )
    return records.select(
        "batch_id", "seq", "city", F.col("finished_at").alias("timestamp"), "aqi", "dominant_pollutant",
        "station_name", geo_text.alias("station_geo"),
        *[F.try_element_at("pollutants", F.lit(k)).alias(f"pollutant_{k}") for k in keys],
    )


def _accepted(responses: DataFrame, source: str) -> DataFrame:
    return with_body(responses.where(F.col("source") == source)).where(_succeeded())


def pair_weather_pollution(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Accepted weather and air-pollution responses of the same run, position and city, paired.

    A city whose either call failed is dropped (inner join). Coordinates come from the place
    whose name equals the requested city. Returns both parsed bodies for further projection.
    """
    weather = _accepted(responses, "weather").select(
        "batch_id", "seq", "city", F.col("payload").alias("weather"), F.col("finished_at").alias("timestamp")
    )
    pollution = _accepted(responses, "air_pollution").select("batch_id", "seq", "city", F.col("payload").alias("pollution"))
    places = broadcast_if_small(
        locations.groupBy("name").agg(F.min_by("lat", "ord").alias("latitude"), F.min_by("lon", "ord").alias("longitude")),
    )
    pairs = weather.join(pollution, ["batch_id", "seq", "city"], "inner")
    return pairs.join(places, pairs["city"] == places["name"], "left").drop("name")


def pair_summary(pairs: DataFrame) -> DataFrame:
    """``(batch_id, seq, city, latitude, longitude, weather_dt, pollution_dt)`` of each pair."""
    return pairs.select(
        "batch_id", "seq", "city", "latitude", "longitude",
        jlong("weather", "$.dt").alias("weather_dt"),
        jlong("pollution", "$.list[0].dt").alias("pollution_dt"),
    )


def _components() -> Column:
    """Components of a pair's first pollution entry, by key."""
    return F.try_variant_get("pollution", "$.list[0].components", "map<string,variant>")


def pollutant_keys(records: DataFrame) -> list[str]:
    """Every pollutant key of the records, in order. The list is as short as a table is narrow."""
    return sorted(r[0] for r in records.select(F.explode(F.map_keys("pollutants"))).distinct().collect())


def component_keys(pairs: DataFrame) -> list[str]:
    """Every component key of the pairs' first pollution entries, in order."""
    return sorted(r[0] for r in pairs.select(F.explode(F.map_keys(_components()))).distinct().collect())


def widen_weather_pollution(pairs: DataFrame, components: Sequence[str] = COMPONENT_KEYS) -> DataFrame:
    """Wide weather frame: coordinates, eight weather fields, the pollution index and one
    ``component_<key>`` per component of the first pollution entry (NULL for an empty list)."""
    w, p, parts = F.col("weather"), F.col("pollution"), _components()
    return pairs.select(
        "batch_id", "seq", "city", "timestamp", "latitude", "longitude",
        jstr(w, "$.main.temp").try_cast("double").alias("temperature"),
        jstr(w, "$.main.feels_like").try_cast("double").alias("feels_like"),
        jlong(w, "$.main.humidity").alias("humidity"),
        jlong(w, "$.main.pressure").alias("pressure"),
        jstr(w, "$.wind.speed").try_cast("double").alias("wind_speed"),
        jlong(w, "$.wind.deg").alias("wind_deg"),
        jstr(w, "$.weather[0].main").alias("weather_main"),
        jstr(w, "$.weather[0].description").alias("weather_description"),
        jlong(p, "$.list[0].main.aqi").alias("aqi_openweather"),
        *[jstr(F.try_element_at(parts, F.lit(k)), "$").try_cast("double").alias(f"component_{k}") for k in components],
    )


def aqi_vs_temperature(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each city's air-quality index beside its temperature from the same run.

    Inner equi-join on ``(batch_id, city)`` using the requested city, never the API's own
    place names. No correlation is computed.
    """
    air = records.select("batch_id", "city", "aqi")
    weather = pairs.select("batch_id", "city", jstr("weather", "$.main.temp").try_cast("double").alias("temperature"))
    return air.join(weather, ["batch_id", "city"], "inner").select("batch_id", "city", "aqi", "temperature")


def rank_by_aqi(records: DataFrame, rows_per_range: int = 1_000_000) -> DataFrame:
    """Records with an AQI ranked within their run, ascending (ties by city, then seq), with bands.

    The rank is numbered over key ranges (:func:`number_within`), so a run holding most of
    the records is still ranked by many tasks.
    """
    kept = records.where(F.col("aqi").isNotNull()).select(
        "batch_id", "seq", "city", "aqi",
        aqi_band_color("aqi").alias("band_color"),
        aqi_band_label("aqi").alias("band_label"),
    )
    return number_within(kept, "batch_id", ["aqi", "city", "seq"], "aqi_rank", rows_per_range=rows_per_range)
