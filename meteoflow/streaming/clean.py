"""Structured Streaming load jobs that keep tables current as raw rows arrive.

Every job writes through ``foreachBatch`` and is idempotent per micro-batch, so a batch that
is replayed after a failure or restart (Spark re-runs the last uncommitted epoch) cannot
double rows:

- keyed clean tables append only keys the target does not hold yet (the target is the
  state, so late batches still add keys nobody supplied and replays add nothing);
- keyless tables write each epoch to a folder of its own, replaced on replay.

Progress is saved in the checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions.json import parse_json_strict
from meteoflow.functions.time import seconds_between
from meteoflow.operators import air_quality as aq
from meteoflow.operators import incremental, water
from meteoflow.operators import weather as wx
from meteoflow.sources.sinks import write_load

RAW_SCHEMA = "batch_id bigint, ingested_at timestamp_ntz, raw_json string"


def _stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before the first micro-batch has written it.

    Only a missing (or still empty) folder counts as "no table"; any other read error fails
    the micro-batch, so a table that exists is never mistaken for an empty one.
    """
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _read_stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_clean(
    spark: SparkSession,
    source: str,
    model: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "30 minutes",
) -> StreamingQuery:
    """Keep a clean table at ``target`` current as raw poll files arrive under ``source``.

    Each micro-batch is flattened and deduplicated by ``model``; only keys not yet in the
    target are appended (NULL equal to NULL). With batches arriving in landing order, the
    table equals a full rebuild for any batch boundaries. The target scan is limited to the
    micro-batch's observation-time range plus NULL times, which Parquet statistics prune.
    """
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        candidates = model(batch).persist()
        try:
            existing = _stored_table(batch.sparkSession, target)
            if existing is not None:
                lo, hi = candidates.agg(F.min("dt"), F.max("dt")).first()
                if lo is not None:
                    existing = existing.where(F.col("dt").between(lo, hi) | F.col("dt").isNull())
                else:
                    existing = existing.where(F.col("dt").isNull())
                fresh = incremental.new_rows_by_key(candidates, existing, keys)
            else:
                fresh = candidates
            fresh.write.mode("append").parquet(target)
        finally:
            candidates.unpersist()

    # Zero rows appended: the target exists with its schema before the first micro-batch.
    model(spark.createDataFrame([], RAW_SCHEMA)).write.mode("append").parquet(target)
    return _start(_read_stream(spark, source, RAW_SCHEMA, max_files_per_trigger), upsert, checkpoint, available_now, interval)


def stream_weather_clean(spark: SparkSession, source: str, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """:func:`stream_clean` with the clean weather model, keyed by (city_id, dt)."""
    return stream_clean(spark, source, wx.weather_clean, wx.WEATHER_KEY, target, checkpoint, **kw)


def stream_air_quality_clean(spark: SparkSession, source: str, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """:func:`stream_clean` with the clean air-quality model, keyed by (station_id, dt)."""
    return stream_clean(spark, source, aq.air_quality_clean, aq.AIR_QUALITY_KEY, target, checkpoint, **kw)


def stream_water_load(
    spark: SparkSession,
    source: str,
    schema,
    locations: DataFrame,
    aliases: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 day",
) -> StreamingQuery:
    """Append cleaned and matched water samples as archive rows arrive; nothing is deduplicated.

    Each epoch is one load of the table at ``target`` and replaced if the epoch is replayed, so
    every input row is appended exactly once across stops and restarts. Other jobs may add loads to
    the same table; loads of several streams are told apart by their checkpoints.
    """
    stream = zlib.crc32(checkpoint.encode())

    def append(batch: DataFrame, epoch_id: int) -> None:
        write_load(water.water_quality_clean(batch, locations, aliases), target, f"stream-{stream}-{epoch_id}")

    return _start(_read_stream(spark, source, schema, max_files_per_trigger), append, checkpoint, available_now, interval)


RESPONSE_SCHEMA = (
    "source string, batch_id bigint, seq int, city string, http_status int, body string, "
    "error string, started_at timestamp_ntz, finished_at timestamp_ntz"
)


def stream_poll_metrics(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain per-run poll metrics as fetch-log rows arrive, in any order and batching.

    Each micro-batch writes its own counts per (source, batch_id) to an ``_epoch=<id>`` folder, replaced
    on replay; :func:`read_poll_metrics` merges them. No state is kept between micro-batches, however
    many runs there have been.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        ok = (F.col("http_status") == 200) & parse_json_strict("body").isNotNull()
        counts = batch.groupBy("source", "batch_id").agg(
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(ok).alias("n_success"),
        )
        counts.write.mode("overwrite").parquet(f"{target}/_epoch={epoch_id}")

    return _start(_read_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger), write, checkpoint, available_now, interval)


def read_poll_metrics(spark: SparkSession, target: str) -> DataFrame:
    """One metrics row per (source, batch_id), merged from the counts that :func:`stream_poll_metrics` wrote."""
    runs = spark.read.parquet(target).groupBy("source", "batch_id").agg(
        F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"),
        F.sum("n_requests").alias("n_requests"), F.sum("n_success").alias("n_success"),
    )
    return runs.select(
        "source", "batch_id", "started_at", "finished_at", seconds_between("started_at", "finished_at").alias("duration_s"),
        "n_requests", "n_success", (F.col("n_requests") - F.col("n_success")).alias("n_failed"),
    )
