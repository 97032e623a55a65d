"""Polls too long for one VARIANT; their texts are made up or shortened on purpose."""

from __future__ import annotations

import os

import pytest

from meteoflow.functions.json import parse_json_strict
from meteoflow.operators import air_quality, weather
from meteoflow.session import read_table
from meteoflow.sources import raw


def _rows(df):
    return sorted((str(tuple(r)) for r in df.collect()))


@pytest.mark.parametrize("table, model", [("weather_raw", weather.weather_clean), ("aqicn_raw", air_quality.air_quality_clean)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_polls_give_the_same_rows(spark, data_root, monkeypatch, folder, table, model):
    polls = read_table(spark, os.path.join(data_root, folder), table)
    wanted = _rows(model(polls)), _rows(raw.flatten_batches(polls).selectExpr("batch_id", "pos", "to_json(element)"))
    monkeypatch.setattr(raw, "LARGE_TEXT", 10)
    assert (_rows(model(polls)), _rows(raw.flatten_batches(polls).selectExpr("batch_id", "pos", "to_json(element)"))) == wanted


TEXTS = [
    None, "", "[]", " [ ] ", "{}", '{"a":[1]}', "5", '"x"', "null", "[1,", "[1] x", "[1]] x", "[1],[2]", '[{"a":1,"a":2}]', '[{"a":1},5,null,[2]]', '[{"a":"é,]\\"}"}, {"b":{"c":[{}]}}]',
    '[1],["1"]] x', "[1,]", "[,1]", '[{"a":NaN}]', "[{'a':1}]", "[{a:1}]", '[{"a":1}] // x',
]


def test_odd_texts_give_the_same_elements(spark, monkeypatch):
    polls = spark.createDataFrame([(i, None, t) for i, t in enumerate(TEXTS)], "batch_id long, ingested_at timestamp_ntz, raw_json string")
    wanted = _rows(raw.flatten_batches(polls).selectExpr("batch_id", "pos", "to_json(element)"))
    monkeypatch.setattr(raw, "LARGE_TEXT", -1)
    assert _rows(raw.flatten_batches(polls).selectExpr("batch_id", "pos", "to_json(element)")) == wanted and len(wanted) == 6


def test_text_cannot_pass_for_the_end_mark(spark):
    texts = ['{"a":1},"end of text"] x', '{"a":1},1] x', '{"a":1}] x', '{"a":1}']
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_json_strict("t").isNotNull()).collect()
    assert [r[0] for r in found] == [False, False, False, True]
