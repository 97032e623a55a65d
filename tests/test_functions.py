"""Literal cases of the Column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteoflow.functions.bands import aqi_band_color, aqi_band_label
from meteoflow.functions.json import is_json_value, jlong, json_array, parse_json_strict
from meteoflow.functions.numbers import try_number
from meteoflow.functions.text import null_if_missing, path_segment_encode
from meteoflow.functions.time import epoch_to_utc, parse_french_date, parse_iso_instant, utc_to_local
from meteoflow.operators.stations import ok_payloads, station_elements, station_header


def _one(spark, col, rows, schema="x string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_try_number_rounds_half_away_from_zero(spark):
    got = _one(spark, try_number("x"), [("48.8566",), ("2.5",), ("-0.5",), ("-",), ("",), (None,), ("12.7",), ("1e3",)])
    assert got == [49, 3, -1, None, None, None, 13, 1000]


def test_json_long_rounds(spark):
    got = _one(spark, jlong(parse_json_strict("x"), "$.v"), [('{"v": 12.7}',), ('{"v": 1012}',), ('{"v": "-"}',), ('{"w": 1}',), ('{"v": -2.5}',)])
    assert got == [13, 1012, None, None, -3]


def test_strict_json(spark):
    rows = [('{"a": 1}',), ('{"a": 1} x',), ("1 2",), ("",), (None,), ('{"a": 1, "a": 2}',), ('{"a": {"b": 1, "b": 2}}',), ("<html>",), (" [1] ",)]
    assert _one(spark, is_json_value("x"), rows) == [True, False, False, False, False, False, False, False, True]


def test_json_array_elements(spark):
    got = _one(spark, F.size(json_array("x")), [("[]",), ("[1, 2]",), ('{"a": 1}',), ("[1, 2",), (None,)])
    assert got == [0, 2, None, None, None]


def test_epoch_and_paris_time(spark):
    df = spark.createDataFrame([(1704067200,), (1756811961,), (1761438600,), (1761442200,)], "s long")
    rows = df.select(epoch_to_utc("s").alias("u"), utc_to_local(epoch_to_utc("s")).alias("p")).collect()
    assert rows[0].u == dt.datetime(2024, 1, 1, 0, 0) and rows[0].p == dt.datetime(2024, 1, 1, 1, 0)
    assert rows[1].p == dt.datetime(2025, 9, 2, 13, 19, 21)
    # The autumn clock change repeats 02:30 in Paris.
    assert rows[2].p == rows[3].p == dt.datetime(2025, 10, 26, 2, 30)


def test_iso_instant_keeps_offset(spark):
    got = spark.createDataFrame([("2024-01-11T22:00:00+01:00",), ("junk",)], "x string").select(
        F.date_format(parse_iso_instant("x"), "yyyy-MM-dd HH:mm:ss").alias("t")
    ).collect()
    assert [r.t for r in got] == ["2024-01-11 21:00:00", None]


def test_french_dates(spark):
    rows = [("Mis à jour le 12 août 2025",), ("Mis à jour le 1er août 2025",), ("Mis à jour le 5 décembre 2024",),
            ("Mis à jour le 31 février 2025",), ("Mis à jour le 3 mai",), (None,)]
    assert _one(spark, parse_french_date("x"), rows) == [dt.date(2025, 8, 12), None, dt.date(2024, 12, 5), None, None, None]


def test_aqi_bands(spark):
    rows = [(50.0,), (51.0,), (100.0,), (101.0,), (150.0,), (151.0,), (None,)]
    assert _one(spark, aqi_band_color("x"), rows, "x double") == ["green", "yellow", "yellow", "orange", "orange", "red", None]
    assert _one(spark, aqi_band_label("x"), rows, "x double")[:2] == ["Bon", "Modéré"]


def test_path_segment_encoding(spark):
    got = _one(spark, path_segment_encode("x"), [("Saint-Élouan",), ("Le Vaudrec",), ("a~b*c+d/é",)])
    assert got == ["Saint-%C3%89louan", "Le%20Vaudrec", "a~b%2Ac%2Bd%2F%C3%A9"]


def test_missing_tokens(spark):
    rows = [("",), ("NA",), ("N/A",), ("null",), ("NaN",), ("None",), ("<NA>",), ("#N/A",), ("x",), (" NA",)]
    assert _one(spark, null_if_missing("x"), rows) == [None] * 8 + ["x", " NA"]


def test_iso_instants_with_fractions(spark):
    rows = [("2024-01-11T22:00:00+01:00",), ("2024-01-11T22:00:00.5+01:00",), ("2024-01-11T21:00:00.123456Z",), ("2024-01-11T21:00:00.Z",), ("2024-01-11",)]
    found = spark.createDataFrame(rows, "x string").select(F.date_format(parse_iso_instant("x"), "HH:mm:ss.SSSSSS").alias("t")).collect()
    assert [r.t for r in found] == ["21:00:00.000000", "21:00:00.500000", "21:00:00.123456", None, None]


def test_station_coordinates_are_numbers(spark):
    element = '{"status":"ok","data":{"idx":1,"city":{"geo":%s}}}'
    raw = "[" + ",".join(element % g for g in ('[48.85,"2.35"]', '["NaN","1d"]', "[null]")) + "]"
    polls = spark.createDataFrame([(1, raw)], "batch_id long, raw_json string").withColumn("ingested_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    header = station_header(ok_payloads(station_elements(polls))).orderBy("pos").collect()
    assert [(r.latitude, r.longitude) for r in header] == [(48.85, 2.35), (None, None), (None, None)]
