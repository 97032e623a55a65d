"""Malformed JSON, odd numbers and repeated water loads; the texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.json import parse_json_strict
from meteoflow.functions.numbers import try_double
from meteoflow.functions.text import shortest_number_text
from meteoflow.plans.water import water_refresh
from meteoflow.sources.raw import flatten_batches


@pytest.mark.parametrize("text,ok", [
    ('{"a":1}', True), (' [1,2] ', True), ('"x"', True), ("null", True), ('{"a":1}]', False), ('{"a":1}] junk', False),
    ('{"a":1}],[{"b":2}', False), ("[1,2]]", False), ("1,2", False), ("", False), ('{"a":', False), ('{"a":1,"a":2}', False),
])
def test_only_one_json_value_is_accepted(spark, text, ok):
    assert spark.createDataFrame([(text,)], "t string").select(parse_json_strict("t").isNotNull()).first()[0] is ok


def test_bad_poll_does_not_harm_others(spark):
    rows = [(1, dt.datetime(2024, 1, 1), '[{"a":1}] rest'), (2, dt.datetime(2024, 1, 1), '[{"a":1},{"a":2}]')]
    raw = spark.createDataFrame(rows, "batch_id long, ingested_at timestamp_ntz, raw_json string")
    assert sorted(r.batch_id for r in flatten_batches(raw).collect()) == [2, 2]


def test_only_decimal_text_is_a_number(spark):
    texts = ["1.5", "-2", "1e3", ".5", "NaN", "Infinity", "1d", "-", "", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(try_double("t")).collect()]
    assert found == [1.5, -2.0, 1000.0, 0.5] + [None] * 6


def test_numbers_are_written_without_exponent(spark):
    found = spark.range(1).select(*[shortest_number_text(F.lit(x)) for x in (0.0005, 48.8566, -0.00012, 12345678.0)]).first()
    assert list(found) == ["0.0005", "48.8566", "-0.00012", "12345678.0"]


def test_second_water_load_takes_only_newer_archives(spark, sf001, tmp_path):
    assert water_refresh(spark, sf001, str(tmp_path)).count() > 0
    assert water_refresh(spark, sf001, str(tmp_path)).count() == 0
