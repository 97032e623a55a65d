"""Literal cases of the table operators, on small rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import air_quality as aq
from meteoflow.operators import incremental, profiling, stations
from meteoflow.operators import weather as wx
from meteoflow.sources.raw import flatten_batches
from meteoflow.sources.sinks import concat_by_name

RAW = "batch_id bigint, ingested_at timestamp_ntz, raw_json string"


def _raw(spark, rows):
    return spark.createDataFrame([(b, F_ts(t), j) for b, t, j in rows], RAW)


def F_ts(text):
    import datetime as dt

    return dt.datetime.fromisoformat(text)


def _wx(city_id, dt_, **extra):
    e = {"dt": dt_, "id": city_id, "name": f"c{city_id}", "main": {"temp": 1.5, "pressure": 1012.6}, "weather": [{"id": 500, "main": "Rain"}]}
    e.update(extra)
    return e


def test_flatten_skips_empty_null_and_invalid(spark):
    raw = _raw(spark, [(1, "2024-01-01 00:00:00", "[]"), (2, "2024-01-01 00:00:00", None), (3, "2024-01-01 00:00:00", "[{"),
                       (4, "2024-01-01 00:00:00", '{"a": 1}'), (5, "2024-01-01 00:00:00", "[1, 2]")])
    assert [(r.batch_id, r.pos) for r in flatten_batches(raw).collect()] == [(5, 0), (5, 1)]


def test_weather_projection_edges(spark):
    two = _wx(1, 100, weather=[{"id": 1, "main": "A"}, {"id": 2, "main": "B"}])
    empty = _wx(2, 100, weather=[])
    rain = _wx(3, 100, rain={"1h": 0.25})
    raw = _raw(spark, [(1, "2024-01-01 00:00:00", json.dumps([two, empty, rain]))])
    got = {r.city_id: r for r in wx.weather_clean(raw).collect()}
    assert got[1].weather_main == "A" and got[2].weather_main is None and got[2].weather_id is None
    assert got[1].rain_1h is None and got[3].rain_1h == 0.25 and got[3].rain_3h is None
    assert got[1].pressure == 1013


def test_earliest_landed_candidate_wins(spark):
    late = _raw(spark, [(9, "2024-01-02 00:00:00", json.dumps([_wx(1, 100, name="late")])),
                        (7, "2024-01-01 00:00:00", json.dumps([_wx(1, 100, name="first"), _wx(1, 100, name="same poll")])),
                        (8, "2024-01-01 00:00:00", json.dumps([_wx(1, 100, name="higher batch")])),
                        (5, "2024-01-01 00:00:00", json.dumps([{"name": "no id"}])), (6, "2024-01-03 00:00:00", json.dumps([{"name": "no id 2"}]))])
    got = sorted((r.city_id or 0, r.city_name) for r in wx.weather_clean(late).collect())
    assert got == [(0, "no id"), (1, "first")]


def test_dedup_ignores_partitioning(spark):
    rows = [(b, f"2024-01-0{1 + b % 3} 00:00:00", json.dumps([_wx(b % 4, 100 * (b % 5), name=f"b{b}")])) for b in range(40)]
    raw = _raw(spark, rows)
    a = sorted(tuple(r) for r in wx.weather_clean(raw).collect())
    b = sorted(tuple(r) for r in wx.weather_clean(raw.repartition(7)).collect())
    c = sorted(tuple(r) for r in wx.weather_clean(wx.weather_clean(raw).select(F.lit(0).cast("bigint").alias("batch_id"), F.lit("2024-01-01").cast("timestamp_ntz").alias("ingested_at"), F.to_json(F.array(F.struct(F.col("dt"), F.col("city_id").alias("id"), F.col("city_name").alias("name")))).alias("raw_json"))).select("city_id", "dt", "city_name").collect())
    assert a == b
    assert sorted((r[29], r[0], r[30]) for r in a) == sorted((x[0], x[1], x[2]) for x in c)


def test_air_quality_error_payloads_collapse(spark):
    ok = {"status": "ok", "data": {"idx": 1, "aqi": "-", "time": {"v": 1704067200}, "city": {"geo": [48.8566, 2.3522]}, "iaqi": {"pm25": {"v": 12.5}}}}
    errors = [{"status": "error", "message": "Unknown station"}, {"status": "error", "data": "Unknown station"}, {"status": "error"}]
    raw = _raw(spark, [(1, "2024-01-01 00:00:00", json.dumps([ok, *errors]))])
    rows = aq.air_quality_clean(raw).collect()
    assert len(rows) == 2
    good = [r for r in rows if r.station_id == 1][0]
    assert good.aqi is None and good.lat == 49 and good.lon == 2 and good.iaqi_pm25 == 13
    frac = [r for r in aq.air_quality_clean(raw, fractions=True).collect() if r.station_id == 1][0]
    assert frac.lat == 48.8566 and frac.iaqi_pm25 == 12.5
    bad = [r for r in rows if r.station_id is None][0]
    assert bad.status == "error" and bad.dt is None


def test_station_fanout_counts(spark):
    data = {
        "idx": 1, "aqi": 42,
        "iaqi": {"pm25": {"v": 1}, "no2": {"v": 2}, "t": {"v": "-"}},
        "forecast": {"daily": {"o3": [{"day": "2024-01-02", "avg": 1, "max": 2, "min": 0}, {"day": "2024-01-03", "avg": 1, "max": 2, "min": 0}],
                               "pm10": [{"day": "2024-01-02", "avg": 3, "max": 4, "min": 1}, {"day": "2024-01-03", "avg": 1.5, "max": 2, "min": 0}], "uvi": []}},
        "attributions": [{"name": "A", "url": "u"}, {"name": "B", "url": "v", "logo": "l.png"}],
    }
    no_attr = dict(data, attributions=[])
    raw = _raw(spark, [(1, "2024-01-01 00:00:00", json.dumps([{"status": "ok", "data": data}, {"status": "ok", "data": no_attr}, {"status": "error", "message": "x"}])),
                       (1, "2024-01-01 00:00:00", json.dumps([{"status": "ok", "data": data}, {"status": "ok", "data": no_attr}, {"status": "error", "message": "x"}]))])
    payloads = stations.ok_payloads(stations.station_elements(raw))
    fan = stations.station_fanout(payloads)
    counts = {r.pos: r["count"] for r in fan.groupBy("pos").count().collect()}
    assert counts == {0: 24, 1: 12}
    forecast = stations.explode_forecast(payloads).where(F.col("pos") == 0).collect()
    assert len(forecast) == 4 and {r.avg_value for r in forecast if r.pollutant == "pm10"} == {3, 2}
    pollutants = {r.pollutant: r.value for r in stations.explode_pollutants(payloads).where(F.col("pos") == 0).collect()}
    assert pollutants == {"pm25": 1.0, "no2": 2.0, "t": None}
    rejects = stations.air_quality_rejects(stations.station_elements(raw)).collect()
    assert [(r.pos, r.status, r.message) for r in rejects] == [(2, "error", "x")]


def test_not_in_literal_and_null_safe(spark):
    schema = "station_id long, dt long"
    new = spark.createDataFrame([(1, 1), (1, 2), (None, None), (2, 5)], schema)
    stored = spark.createDataFrame([(1, 1), (None, None), (2, None)], schema)
    lit = set(tuple(r) for r in incremental.new_rows_per_station(new, stored, nulls="sql").collect())
    safe = set(tuple(r) for r in incremental.new_rows_per_station(new, stored).collect())
    assert lit == {(1, 2), (None, None)}
    assert safe == {(1, 2), (2, 5)}


def test_describe_matches_pandas_rule(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    r = profiling.describe_numeric(df).collect()[0]
    assert r.n == 4 and r.mean == 4.0 and round(r.std, 4) == 4.0825
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75) and (r.min, r.max) == (1.0, 10.0)
    one = profiling.describe_numeric(spark.createDataFrame([(5,)], "x long")).collect()[0]
    assert one.std is None and one.q50 == 5.0
    empty = profiling.describe_numeric(spark.createDataFrame([(None,)], "x double")).collect()[0]
    assert empty.n == 0 and empty.mean is None and empty.q25 is None


def test_describe_random_against_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    vals = [float(x) for x in rng.integers(0, 50, 301)]
    r = profiling.describe_numeric(spark.createDataFrame([(v,) for v in vals], "x double")).collect()[0]
    q = np.quantile(vals, [0.25, 0.5, 0.75])
    assert [r.q25, r.q50, r.q75] == pytest.approx(list(q))
    assert r.std == pytest.approx(float(np.std(vals, ddof=1)))


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (50.0,), (51.0,), (100.0,)], "x double")
    assert [r["count"] for r in profiling.histogram(df, "x").orderBy("bin").collect()] == [1, 1, 0, 0, 0, 2, 0, 0, 0, 1]
    const = profiling.histogram(spark.createDataFrame([(7.0,), (7.0,)], "x double"), "x").orderBy("bin").collect()
    assert const[0].lower == 6.5 and const[-1].upper == 7.5 and const[5]["count"] == 2 and sum(r["count"] for r in const) == 2
    assert profiling.histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


def test_completeness_and_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "c")], "x double, y string")
    c = profiling.completeness(df).collect()[0]
    assert (c.n_cells, c.n_missing) == (6, 3) and c.pct_complete == pytest.approx(50.0)
    m = {r.column_name: (r.n_missing, r.pct_missing) for r in profiling.missing_by_column(df).collect()}
    assert m["x"][0] == 2 and m["y"] == (1, pytest.approx(100 / 3))
    assert profiling.completeness(df.limit(0)).collect()[0].pct_complete is None


def test_value_ranges_skip_all_missing(spark):
    df = spark.createDataFrame([(1.0, None, "a"), (3.0, None, "b")], "x double, y long, z string")
    assert [(r.column_name, r.min, r.max, r.mean) for r in profiling.value_ranges(df).collect()] == [("x", 1.0, 3.0, 2.0)]


def test_concat_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "b string, a int")
    c = spark.createDataFrame([(3,)], "a int")
    got = sorted(tuple(r) for r in concat_by_name([a, b, c]).collect())
    assert got == [(1, "x"), (2, "y"), (2, "y"), (3, None)]
    with pytest.raises(ValueError):
        concat_by_name([])


def test_describe_many_distinct_values_against_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    vals = list(rng.normal(0, 100, 3000).round(3)) + [42.0] * 1500 + list(rng.integers(-5, 5, 500).astype(float))
    df = spark.createDataFrame([(float(v), int(i % 7)) for i, v in enumerate(vals)], "x double, g long").repartition(5)
    rows = {r.column_name: r for r in profiling.describe_numeric(df).collect()}
    q = np.quantile(vals, [0.25, 0.5, 0.75])
    assert [rows["x"].q25, rows["x"].q50, rows["x"].q75] == pytest.approx(list(q))
    qg = np.quantile([i % 7 for i in range(len(vals))], [0.25, 0.5, 0.75])
    assert [rows["g"].q25, rows["g"].q50, rows["g"].q75] == pytest.approx(list(qg))


def test_named_helpers(spark):
    import datetime as dt

    from meteoflow.functions.bands import aqi_band
    from meteoflow.functions.json import json_path, parse_json_strict
    from meteoflow.functions.time import parse_iso_time
    from meteoflow.operators import collector
    from meteoflow.operators.dedup import dedup_observations
    from meteoflow.operators.matching import keep_known_cities

    df = spark.createDataFrame([('{"rain": {"1h": 0.25}, "p": 12.7}', "2024-01-12", 120.0)], "j string, d string, a double")
    r = df.select(
        json_path(parse_json_strict("j"), '$.rain["1h"]', "double").alias("r"),
        json_path(parse_json_strict("j"), "$.p", "bigint").alias("p"),
        parse_iso_time("d", "date").alias("d"),
        aqi_band("a").alias("b"),
    ).first()
    assert (r.r, r.p, r.d, r.b.color, r.b.label) == (0.25, 13, dt.date(2024, 1, 12), "orange", "Mauvais")
    locations = spark.createDataFrame([(0, "Sorel")], "ord int, name string")
    cities = spark.createDataFrame([("Sorel",), ("sorel",), (None,)], "city string")
    assert [x.city for x in keep_known_cities(cities, "city", locations).collect()] == ["Sorel"]
    dups = spark.createDataFrame([(1, 5, 2), (1, 5, 1), (None, None, 3), (None, None, 4)], "k long, dt long, pos long")
    assert sorted((x.k or 0, x.pos) for x in dedup_observations(dups, ["k", "dt"], ["pos"]).collect()) == [(0, 3), (1, 1)]
    resp = spark.createDataFrame(
        [("aqicn", 1, 0, "A", 200, '{"status": "ok", "data": {"aqi": 5, "iaqi": {"co": {"v": 1}}, "city": {"geo": [1.5, 2]}, "forecast": {"daily": {"o3": [{"day": "2024-01-02", "avg": 1, "max": 2, "min": 0}]}}}}', None),
         ("aqicn", 1, 1, "B", 200, '{"status": "error", "message": "Unknown station"}', None),
         ("aqicn", 1, 2, "C", None, None, "timeout")],
        "source string, batch_id long, seq int, city string, http_status int, body string, error string",
    ).withColumn("finished_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    ok, rejected = collector.split_valid_responses(resp)
    assert [x.city for x in ok.collect()] == ["A"]
    assert sorted((x.city, x.reason, x.detail) for x in rejected.collect()) == [("B", "status_not_ok", "Unknown station"), ("C", "http_error", "timeout")]
    nested = collector.normalize_air_quality(resp).first()
    assert nested.station.geo == [1.5, 2.0] and nested.pollutants == {"co": 1.0} and nested.forecast["o3"][0].day == "2024-01-02"
