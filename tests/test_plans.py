"""Physical plans keep their intended shape: shuffles, joins and Python evaluation."""

from __future__ import annotations

import re

from meteoflow.operators import air_quality as aq
from meteoflow.operators import stations, water
from meteoflow.operators import weather as wx
from meteoflow.session import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


def test_clean_tables_shuffle_once_on_the_key_without_python(spark, sf001):
    for df, key in (
        (wx.weather_clean(read_table(spark, sf001, "weather_raw")), ("city_id", "dt")),
        (aq.air_quality_clean(read_table(spark, sf001, "aqicn_raw")), ("station_id", "dt")),
    ):
        plan = _plan(df)
        exchanges = _hash_exchanges(plan)
        assert len(exchanges) == 1 and all(k in exchanges[0] for k in key), exchanges
        assert "WindowGroupLimit" in plan  # top-1 per key runs partially before the shuffle
        assert not any(node in plan for node in PYTHON_NODES)


def test_water_job_never_shuffles_the_samples(spark, sf001):
    df = water.water_quality_clean(
        read_table(spark, sf001, "water_samples"), read_table(spark, sf001, "locations"), read_table(spark, sf001, "location_aliases")
    )
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    for exchange in _hash_exchanges(plan):
        assert "match_key" in exchange  # only the small place index is grouped
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = water.water_quality_clean(
        read_table(spark, sf001, "water_samples"), read_table(spark, sf001, "locations"), read_table(spark, sf001, "location_aliases")
    )
    scan = [line for line in _plan(df).split("\n") if "FileScan" in line and "water_samples" in line][0]
    assert "cddept" not in scan and "heureprel" not in scan
    assert "PushedFilters: [IsNotNull(archive), IsNotNull(member)" in scan


def test_station_tables_shuffle_fields_not_json(spark, sf001):
    elements = stations.station_elements(read_table(spark, sf001, "aqicn_raw"))
    tables = [f(stations.ok_payloads(elements)) for f in (stations.station_header, stations.explode_forecast, stations.station_fanout)]
    for df in [*tables, stations.air_quality_rejects(elements)]:
        plan = _plan(df)
        assert len(_hash_exchanges(plan)) == 1
        assert "partial_first(" in plan and not re.search(r"partial_first\((element|raw_json)", plan)
