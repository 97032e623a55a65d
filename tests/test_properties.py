"""Properties of deduplication and incremental loading on generated polls."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoflow.operators import incremental
from meteoflow.operators import weather as wx
from meteoflow.plans.loads import load_new_rows

element = st.fixed_dictionaries(
    {"id": st.one_of(st.none(), st.integers(1, 3)), "dt": st.one_of(st.none(), st.sampled_from([0, 3600, 7200]))},
    optional={"name": st.sampled_from(["a", "b", "Sorel-Moussel"]), "main": st.just({"temp": 1.25})},
)
poll = st.tuples(st.integers(0, 5), st.lists(element, max_size=4))


def _raw(spark, polls):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for b, (hour, items) in enumerate(polls):
        clean = [{k: v for k, v in e.items() if v is not None} for e in items]
        rows.append((b, base + dt.timedelta(hours=hour), json.dumps(clean)))
    return spark.createDataFrame(rows, "batch_id bigint, ingested_at timestamp_ntz, raw_json string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(polls=st.lists(poll, min_size=1, max_size=6), parts=st.integers(1, 5))
def test_dedup_is_partition_independent_and_one_row_per_key(spark, polls, parts):
    raw = _raw(spark, polls)
    clean = wx.weather_clean(raw)
    assert _rows(clean) == _rows(wx.weather_clean(raw.repartition(parts)))
    keys = [(r.city_id, r.dt) for r in clean.collect()]
    assert len(keys) == len(set(keys))


@SETTINGS
@given(polls=st.lists(poll, min_size=1, max_size=6), cut=st.integers(0, 5))
def test_incremental_plus_existing_equals_rebuild_and_replay_adds_nothing(spark, polls, cut):
    raw = _raw(spark, polls)
    c = F.lit((dt.datetime(2024, 1, 1) + dt.timedelta(hours=cut)).isoformat(sep=" ")).cast("timestamp_ntz")
    target = tempfile.mkdtemp(prefix="inc-") + "/t"
    wx.weather_clean(raw.where(F.col("ingested_at") <= c)).write.parquet(target)
    new = wx.weather_clean(raw.where(F.col("ingested_at") > c))
    def rule(n, o):
        return incremental.new_rows_by_key(n, o, wx.WEATHER_KEY)

    load_new_rows(spark, new, target, rule)
    assert _rows(spark.read.parquet(target)) == _rows(wx.weather_clean(raw))
    assert load_new_rows(spark, new, target, rule).count() == 0
