"""Range-split row numbers equal the plain window, also when one group holds most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meteoflow.operators import collector as col
from meteoflow.operators.ordering import number_within
from meteoflow.plans import collector as plans


def _plain(df, group, order, name):
    return df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, v) for v in r))


def test_hot_group_ties_and_nulls(spark):
    rows = [(1, float(i % 7), None if i % 11 == 0 else f"c{i % 3}", i) for i in range(3000)]
    rows += [(g, 5.0, "x", i) for g in range(2, 40) for i in range(3)]
    rows += [(None, None, None, i) for i in range(50)] + [(None, 1.0, "a", 1000)]
    rows += [(41, None, "b", 1), (41, None, None, 2), (41, 2.0, "b", 0)]
    df = spark.createDataFrame(rows, "g bigint, a double, c string, s int").repartition(5)
    got = number_within(df, "g", ["a", "c", "s"], "n", rows_per_range=200)
    assert got.columns == ["g", "a", "c", "s", "n"]
    assert _rows(got) == _rows(_plain(df, "g", ["a", "c", "s"], "n"))


def test_small_input_uses_plain_window(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 1.0), (2, 3.0)], "g int, a double")
    got = {(r.g, r.a): r.n for r in number_within(df, "g", ["a"], "n").collect()}
    assert got == {(1, 1.0): 1, (1, 2.0): 2, (2, 3.0): 1}
    assert number_within(df.limit(0), "g", ["a"], "n").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rank_by_aqi_split_over_ranges(spark, request, folder):
    records = plans.air_quality_records(spark, request.getfixturevalue(folder))
    split = col.rank_by_aqi(records, rows_per_range=50)
    plain = _plain(records.where(F.col("aqi").isNotNull()), "batch_id", ["aqi", "city", "seq"], "aqi_rank")
    assert {(r.batch_id, r.seq): r.aqi_rank for r in split.collect()} == {(r.batch_id, r.seq): r.aqi_rank for r in plain.collect()}
