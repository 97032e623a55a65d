"""Streaming loads equal their batch jobs across micro-batches, restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from meteoflow.operators import air_quality as aq
from meteoflow.operators import collector, water
from meteoflow.operators import weather as wx
from meteoflow.session import read_table
from meteoflow.sources.sinks import read_loads
from meteoflow.streaming import clean as streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split(df, order, parts):
    """Slices of ``df`` by ``order``, each to be written as its own source file."""
    from pyspark.sql import Window

    numbered = df.withColumn("_n", F.ntile(parts).over(Window.orderBy(*order)))
    return [numbered.where(F.col("_n") == i + 1).drop("_n") for i in range(parts)]


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _stream_keyed(spark, raw, starter, model, order):
    base = tempfile.mkdtemp(prefix="stream-")
    src, target, ckpt = f"{base}/src", f"{base}/target", f"{base}/ckpt"
    slices = _split(raw, order, 6)
    for i, part in enumerate(slices):
        part.write.mode("overwrite").parquet(f"{src}/part{i:02d}")
        if i % 2 == 1:  # stop and restart after every second arrival
            _run(starter(spark, f"{src}/*", target, ckpt, max_files_per_trigger=1))
    # a replayed batch: the same rows land again as a new file
    slices[2].write.mode("overwrite").parquet(f"{src}/replay")
    _run(starter(spark, f"{src}/*", target, ckpt, max_files_per_trigger=1))
    assert _rows(spark.read.parquet(target)) == _rows(model(raw))


def test_weather_stream_equals_rebuild(spark, odd):
    raw = read_table(spark, odd, "weather_raw")
    _stream_keyed(spark, raw, streams.stream_weather_clean, wx.weather_clean, ["ingested_at", "batch_id"])


def test_air_quality_stream_equals_rebuild(spark, odd):
    raw = read_table(spark, odd, "aqicn_raw")
    _stream_keyed(spark, raw, streams.stream_air_quality_clean, aq.air_quality_clean, ["ingested_at", "batch_id"])


def test_water_stream_appends_each_row_once(spark, odd):
    samples = read_table(spark, odd, "water_samples")
    locations, aliases = read_table(spark, odd, "locations"), read_table(spark, odd, "location_aliases")
    base = tempfile.mkdtemp(prefix="water-stream-")
    for i, part in enumerate(_split(samples, ["referenceprel", "archive", "member"], 4)):
        part.write.mode("overwrite").parquet(f"{base}/src/part{i}")
        _run(streams.stream_water_load(spark, f"{base}/src/*", samples.schema, locations, aliases, f"{base}/t", f"{base}/c", max_files_per_trigger=1))
    got = read_loads(spark, f"{base}/t")
    assert _rows(got) == _rows(water.water_quality_clean(samples, locations, aliases))


def test_poll_metrics_stream_equals_batch(spark, odd):
    responses = read_table(spark, odd, "api_responses")
    base = tempfile.mkdtemp(prefix="metrics-stream-")
    for i, part in enumerate(_split(responses, [F.hash("city", "seq"), "source"], 5)):
        part.write.mode("overwrite").parquet(f"{base}/src/part{i}")
        if i in (1, 4):
            _run(streams.stream_poll_metrics(spark, f"{base}/src/*", f"{base}/t", f"{base}/c", max_files_per_trigger=1))
    assert _rows(streams.read_poll_metrics(spark, f"{base}/t")) == _rows(collector.poll_metrics(responses))
    assert os.path.isdir(f"{base}/c")
