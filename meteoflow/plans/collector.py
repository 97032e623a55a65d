"""Collector jobs over the fetch log (``api_responses``) and the place list."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import collector as col
from meteoflow.operators.profiling import completeness
from meteoflow.plans.common import replace_and_read
from meteoflow.session import read_table, work_dir
from meteoflow.sources.http import fetch_responses
from meteoflow.sources.sinks import append_table, write_with_fill_counts

# Session settings naming the base addresses of the air-quality and weather APIs; the
# defaults are placeholders in the reserved ".test" domain until a deployment sets them.
AQ_BASE_SETTING, AQ_BASE_DEFAULT = "meteoflow.api.aqBase", "https://aq.test"
OW_BASE_SETTING, OW_BASE_DEFAULT = "meteoflow.api.owBase", "https://ow.test"


def api_bases(spark: SparkSession) -> tuple[str, str]:
    """(air-quality base, weather base) from the session settings."""
    return spark.conf.get(AQ_BASE_SETTING, AQ_BASE_DEFAULT), spark.conf.get(OW_BASE_SETTING, OW_BASE_DEFAULT)


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request list: one request per monitored place and endpoint, without access keys."""
    aq_base, ow_base = api_bases(spark)
    return col.build_requests(read_table(spark, data_dir, "locations"), aq_base, ow_base)


# Session settings of the fetch job, with their defaults: request timeout and pause between
# one task's requests (seconds), and the number of tasks fetching at once.
FETCH_SETTINGS = {
    "meteoflow.fetch.timeoutSeconds": "30",
    "meteoflow.fetch.pauseSeconds": "1",
    "meteoflow.fetch.tasks": "3",
}


def fetch_api_responses(spark: SparkSession, data_dir: str, batch_id: int | None = None, transport=None, target: str | None = None) -> DataFrame:
    """Fetch every request of the place list once, as collector run ``batch_id`` (by default
    the current epoch second), and return the stored fetch-log rows (status, body, error and
    times). Failures stay in their own rows.

    The responses are written once to ``target`` (a fresh shared folder by default) before
    they are used, so a recomputed task never calls the APIs again.
    """
    conf = {k: float(spark.conf.get(k, v)) for k, v in FETCH_SETTINGS.items()}
    # For example meteoflow.fetch.key.aqicn = "token=..."; keys go to the calls and are never stored.
    keys = {e: k for e in ("aqicn", "weather", "air_pollution") if (k := spark.conf.get(f"meteoflow.fetch.key.{e}", None))}
    batch_id = int(time.time()) if batch_id is None else batch_id
    kwargs = {"transport": transport} if transport is not None else {}
    fetched = fetch_responses(
        build_requests(spark, data_dir), batch_id,
        timeout=conf["meteoflow.fetch.timeoutSeconds"], min_interval=conf["meteoflow.fetch.pauseSeconds"],
        partitions=int(conf["meteoflow.fetch.tasks"]), key_params=keys, **kwargs,
    )
    return replace_and_read(spark, fetched, target or work_dir(spark, "API_RESPONSES"))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def raw_poll_landing(spark: SparkSession, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Pack each run's successful responses into one raw row per source and run, append weather
    runs to the raw weather table and air-quality runs to the raw air-quality table (under
    ``raw_dir``), and return the landed rows."""
    raw_dir = raw_dir or work_dir(spark, "RAW")
    landed = replace_and_read(spark, col.land_raw_batches(_responses(spark, data_dir)), f"{raw_dir}/_landing")
    for source, table in (("weather", "WEATHER_API"), ("aqicn", "AQICN_API")):
        append_table(landed.where(F.col("source") == source).select("batch_id", "ingested_at", "raw_json"), f"{raw_dir}/{table}")
    return landed


def response_validation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Accepted flag and rejection reason per response; rejected ones go to a quarantine table."""
    target = target or work_dir(spark, "RESPONSE_VALIDATION")
    checked = replace_and_read(spark, col.validate_responses(_responses(spark, data_dir)), f"{target}/all")
    append_table(checked.where(~F.col("accepted")), f"{target}/quarantine")
    return checked


def poll_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and run: start, end, duration, attempts, successes and failures."""
    return col.poll_metrics(_responses(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return col.air_quality_records(_responses(spark, data_dir))


def air_quality_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted air-quality responses as nested records with a pollutant map."""
    return _records(spark, data_dir).select(*col.RECORD_COLUMNS)


def widen_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide air-quality frame with one column per default pollutant key."""
    return col.widen_pollutants(_records(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return col.pair_weather_pollution(_responses(spark, data_dir), read_table(spark, data_dir, "locations"))


def pair_weather_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and air-pollution responses of the same run and city, with coordinates."""
    return col.pair_summary(_pairs(spark, data_dir))


def widen_weather_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide weather frame: weather fields, pollution index and one column per component."""
    return col.widen_weather_pollution(_pairs(spark, data_dir))


def wide_frame_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write both wide frames as tables under ``target`` (a fresh shared folder by default), with a column
    for every pollutant or component key found in the data, and list their columns with fill counts."""
    target = target or work_dir(spark, "WIDE_FRAMES")
    records = replace_and_read(spark, _records(spark, data_dir), f"{target}/_records")
    pairs = replace_and_read(spark, _pairs(spark, data_dir), f"{target}/_pairs")
    frames = {"aqicn": col.widen_pollutants(records, col.pollutant_keys(records)), "openweather": col.widen_weather_pollution(pairs, col.component_keys(pairs))}
    rows = []
    for frame, df in frames.items():
        n, filled = write_with_fill_counts(df, f"{target}/{frame}")
        rows += [(frame, name, n, count) for name, count in filled.items()]
    return spark.createDataFrame(rows, "frame string, column_name string, n_rows long, n_filled long")


def aqi_vs_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's AQI beside its temperature from the same run."""
    return col.aqi_vs_temperature(_records(spark, data_dir), _pairs(spark, data_dir))


def rank_by_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities of each run ranked by AQI, ascending, with colour band and label."""
    return col.rank_by_aqi(_records(spark, data_dir))


def wide_frame_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-missing cells of the two wide collector frames (ids left out)."""
    aq = widen_pollutants(spark, data_dir).drop("batch_id", "seq")
    ow = widen_weather_pollution(spark, data_dir).drop("batch_id", "seq")
    return completeness(aq).select(F.lit("aqicn").alias("frame"), "*").unionByName(
        completeness(ow).select(F.lit("openweather").alias("frame"), "*")
    )
