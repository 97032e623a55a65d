"""Scheduled jobs against independent computations over the stored tables."""

from __future__ import annotations

import datetime as dt
import html
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meteoflow.operators import water
from meteoflow.operators import weather as wx
from meteoflow.plans import loads
from meteoflow.plans import water as water_plans
from meteoflow.session import read_table
from tests.test_collector import _strict

MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre", "octobre", "novembre", "décembre"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_half_hourly_refresh_equals_rebuild_over_landed_rows(spark, data_dir):
    runs = {}
    for r in pq.read_table(os.path.join(data_dir, "api_responses.parquet")).to_pylist():
        if r["source"] == "weather":
            runs.setdefault(r["batch_id"], []).append(r)
    landed = []
    for batch_id, rows in runs.items():
        bodies = [x["body"] for x in sorted(rows, key=lambda x: x["seq"]) if x["http_status"] == 200 and _strict(x["body"]) is not None]
        landed.append((batch_id, max(x["finished_at"] for x in rows), "[" + ",".join(bodies) + "]"))
    extra = spark.createDataFrame(landed, "batch_id bigint, ingested_at timestamp_ntz, raw_json string")
    want = wx.weather_clean(read_table(spark, data_dir, "weather_raw").unionByName(extra))
    assert _rows(loads.half_hourly_refresh(spark, data_dir)) == _rows(want)


def _cards(page):
    """Cards by regular expressions, independent of the library's HTML parser."""
    out = []
    for m in re.finditer(r'<div class="([^"]*)">(.*?)</div>', page, re.S):
        if not {"border", "border-gray-default", "overflow-auto"} <= set(m.group(1).split()):
            continue
        lines = [html.unescape(t).strip() for t in re.sub(r"<[^>]+>", "\n", m.group(2)).split("\n")]
        lines = [t for t in lines if t]
        day = None
        if len(lines) > 1:
            tok = lines[1].split(" ")
            if len(tok) > 6 and tok[4].isdigit() and tok[5] in MONTHS and tok[6].isdigit():
                try:
                    day = dt.date(int(tok[6]), MONTHS.index(tok[5]) + 1, int(tok[4]))
                except ValueError:
                    day = None
        out.append((lines, day))
    return out


def test_resource_discovery_and_water_refresh(spark, data_dir):
    log = pq.read_table(os.path.join(data_dir, "load_log.parquet")).to_pylist()
    loads_ = [r["loaded_at"] for r in log if r["table_name"] == "HUBEAU_CLEAN"]
    since = max(loads_) if loads_ else None
    fresh, titles = set(), set()
    for page in pq.read_table(os.path.join(data_dir, "resource_pages.parquet")).to_pylist():
        for pos, (lines, day) in enumerate(_cards(page["html"])):
            text = "\n".join(lines)
            if day and "dept" not in text and ".pdf" not in text and (since is None or dt.datetime.combine(day, dt.time()) > since):
                fresh.add((page["page_id"], pos))
                titles.add(lines[0])
    got = {(r.page_id, r.card_pos) for r in water_plans.resource_discovery(spark, data_dir).collect()}
    assert got == fresh
    samples = read_table(spark, data_dir, "water_samples").where(F.col("archive").isin(list(titles) or [""]))
    want = water.water_quality_clean(samples, read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "location_aliases"))
    assert _rows(water_plans.water_refresh(spark, data_dir)) == _rows(want)


def test_incremental_loads_equal_full_rebuild(spark, data_dir):
    from meteoflow.operators import air_quality as aq

    for job, model, raw_name in (
        (loads.weather_incremental_load, wx.weather_clean, "weather_raw"),
        (loads.air_quality_incremental_load, aq.air_quality_clean, "aqicn_raw"),
    ):
        raw = read_table(spark, data_dir, raw_name)
        old = model(raw.where(F.col("ingested_at") <= F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")))
        new = job(spark, data_dir)
        assert _rows(old.unionByName(new)) == _rows(model(raw))
