"""Wide collector frames with columns from the data; the odd replies are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from meteoflow.plans import collector
from meteoflow.session import TABLE_SCHEMAS
from tests.test_collector import _strict

NOW = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_counts_every_key_of_the_data(spark, data_root, folder, tmp_path):
    filled, rows = {}, 0
    for r in pq.read_table(os.path.join(data_root, folder, "api_responses.parquet")).to_pylist():
        body = _strict(r["body"]) if r["source"] == "aqicn" and r["http_status"] == 200 else None
        if isinstance(body, dict) and body.get("status") == "ok" and isinstance(body.get("data"), dict):
            rows += 1
            for key, reading in (body["data"].get("iaqi") or {}).items():
                filled[key] = filled.get(key, 0) + isinstance(reading.get("v"), (int, float))
    found = collector.wide_frame_catalog(spark, os.path.join(data_root, folder), str(tmp_path)).collect()
    assert {r.column_name[10:]: r.n_filled for r in found if r.column_name.startswith("pollutant_")} == filled
    assert {r.n_rows for r in found if r.frame == "aqicn"} == {rows} and rows > 50
    for frame, job in (("aqicn", collector.widen_pollutants), ("openweather", collector.widen_weather_pollution)):
        stored, wide = spark.read.parquet(str(tmp_path / frame)), job(spark, os.path.join(data_root, folder))
        assert sorted(stored.columns) == sorted(wide.columns) == sorted(r.column_name for r in found if r.frame == frame)
        assert sorted(map(str, stored.select(wide.columns).collect())) == sorted(map(str, wide.collect()))


def _folder(spark, path, replies):
    rows = [(source, 1, i, "x", 200, json.dumps(body), None, NOW, NOW) for i, (source, body) in enumerate(replies)]
    rows = [(s, b, 0 if s != "aqicn" else i, *rest) for s, b, i, *rest in rows]
    spark.createDataFrame(rows, TABLE_SCHEMAS["api_responses"]).write.parquet(f"{path}/api_responses.parquet")
    spark.createDataFrame([(0, "x", 0.0005, 1.0)], TABLE_SCHEMAS["locations"]).write.parquet(f"{path}/locations.parquet")
    return path


def test_odd_keys_and_small_coordinates(spark, tmp_path):
    data = {"aqi": 5, "city": {"geo": [0.0005, 12345678.5]}, "iaqi": {"pm2.5": {"v": 1}, "PM10": {"v": 2}, "pm10": {"v": "-"}, "a `b`, c": {"v": 3}, "": {}, "text": 4}}
    replies = [("aqicn", {"status": "ok", "data": data}), ("weather", {"main": {"temp": 1}}), ("air_pollution", {"list": [{"components": {"pm2.5": 7, "x y": None}}]})]
    folder = _folder(spark, str(tmp_path / "in"), replies)
    found = {(r.frame, r.column_name): (r.n_rows, r.n_filled) for r in collector.wide_frame_catalog(spark, folder).collect()}
    keys = {k[1][10:]: v for k, v in found.items() if k[1].startswith(("pollutant_", "component_"))}
    assert keys == {"pm2.5": (1, 1), "PM10": (1, 1), "pm10": (1, 0), "a `b`, c": (1, 1), "": (1, 0), "x y": (1, 0)}
    assert collector.widen_pollutants(spark, folder).first().station_geo == "[0.0005, 12345678.5]"


def test_frames_without_rows_list_their_fixed_columns(spark, tmp_path):
    found = collector.wide_frame_catalog(spark, _folder(spark, str(tmp_path / "in"), [])).collect()
    assert len(found) == 8 + 15 and {(r.n_rows, r.n_filled) for r in found} == {(0, 0)}
