"""Comparisons by place and station against plain Python over the clean tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from meteoflow.operators import episodes, matching
from meteoflow.operators.asof import latest_before
from meteoflow.operators.places import AIR_MEASURES, WEATHER_MEASURES
from meteoflow.plans import clean, places, stations, water
from meteoflow.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _near(spots, lat, lon):
    """The nearest spot by the angle between unit vectors."""
    def vector(a, b):
        a, b = math.radians(a), math.radians(b)
        return np.array([math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)])

    return min(spots, key=lambda s: (round(float(np.linalg.norm(vector(lat, lon) - vector(s.lat, s.lon))), 12), s.ord)).name


def _observed(spark, data_dir):
    """Clean weather and air-quality rows by their nearest place."""
    spots, found, known = read_table(spark, data_dir, "locations").collect(), [], {}
    for rows, lat, lon in ((clean.weather_clean_frame(spark, data_dir), "latitude", "longitude"), (clean.air_quality_clean_fractional(spark, data_dir), "lat", "lon")):
        own = defaultdict(list)
        for r in rows.collect():
            if None not in (r.dt, r[lat], r[lon]):
                at = (r[lat], r[lon])
                known[at] = known.get(at) or _near(spots, *at)
                own[known[at]].append(r)
        found.append(own)
    return found


def test_daily_overview_equals_a_plain_merge(spark, data_dir):
    days = defaultdict(lambda: [[], [], []])
    for k, (own, local) in enumerate(zip(_observed(spark, data_dir), ("dt_utc_plus2", "dt_paris"), strict=True)):
        for place, rows in own.items():
            for r in rows:
                days[place, r[local].date()][k].append(r)
    for r in water.water_quality_clean_frame(spark, data_dir).collect():
        for pattern, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%d/%m/%Y")):
            if r.DATE_PLV and re.fullmatch(pattern, r.DATE_PLV):
                days[r.CITY_NAME, dt.datetime.strptime(r.DATE_PLV, form).date()][2].append("N" in (r.CONFORMITE_BACT, r.CONFORMITE_CHIM))
    found = {(r.place, r.day): r for r in places.daily_place_overview(spark, data_dir).collect()}
    assert found.keys() == days.keys()
    assert any(not w and not a for w, a, _ in days.values())
    for key, (weather, air, failed) in days.items():
        r, temperatures = found[key], [w.temperature for w in weather if w.temperature is not None]
        assert (r.n_weather, r.n_air, r.n_water, r.n_water_failed) == (len(weather), len(air), len(failed), sum(failed))
        assert r.mean_temperature == (pytest.approx(np.mean(temperatures)) if temperatures else None)
        assert r.max_aqi == max((a.aqi for a in air if a.aqi is not None), default=None)


def test_correlation_equals_a_plain_pairing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")  # smaller tables hold no weather close enough to a reading
    weather, air = _observed(spark, data_dir)
    pairs = []
    for place, rows in air.items():
        for r in rows:
            before = [w for w in weather[place] if 0 <= r.dt - w.dt <= 3 * 3600]
            if before:
                pairs.append((max(before, key=lambda w: (w.dt, w.city_id is not None, -(w.city_id or 0))), r))
    found = {(r.weather_measure, r.air_measure): r for r in places.weather_pollution_correlation(spark, data_dir).collect()}
    assert len(pairs) > 50 and len(found) == 20
    for w in WEATHER_MEASURES:
        for a in AIR_MEASURES:
            both = np.array([(x[w], y[a]) for x, y in pairs if x[w] is not None and y[a] is not None], float)
            assert found[w, a].n_pairs == len(both)
            assert found[w, a].correlation == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-9)


def test_latest_earlier_row_at_the_edges(spark):
    left = spark.createDataFrame([("a", 100, 1), ("a", 89, 2), ("a", 110, 3), ("a", 111, 4), ("b", 100, 5), (None, 100, 6), ("a", None, 7), ("a", 100, 1), ("a", -5, 8)], "g string, t long, n int")
    right = spark.createDataFrame([("a", 90, 2), ("a", 90, 1), ("a", 100, None), ("a", 100, 9), ("a", -10, 3), (None, 100, 4), ("b", 101, 5)], "g string, t long, v int")
    found = latest_before(left, right, "g", "t", within=10, ties=["v"])
    assert found.columns == ["g", "t", "n", "matched"]
    assert sorted((r.n, r.matched and (r.matched.t, r.matched.v)) for r in found.collect()) == [
        (1, (100, None)), (1, (100, None)), (2, None), (3, (100, None)), (4, None), (5, None), (6, None), (7, None), (8, (-10, 3)),
    ]


def test_measures_that_never_change_have_no_correlation(spark):
    from meteoflow.operators.places import weather_pollution_correlation

    spot = spark.createDataFrame([(0, "x", 1.0, 1.0)], "ord int, name string, lat double, lon double")
    weather = spark.createDataFrame([(i, 1.0, 1.0, 1, 0.1, 5, i, 2.0) for i in range(5)], "dt long, latitude double, longitude double, city_id long, temperature double, humidity long, pressure long, wind_speed double")
    air = spark.createDataFrame([(i, 1.0, 1.0, float(i), 0.1, None, 3.0 if i == 2 else None, 1.0) for i in range(5)], "dt long, lat double, lon double, aqi double, iaqi_pm25 double, iaqi_pm10 double, iaqi_no2 double, iaqi_o3 double")
    found = {(r.weather_measure, r.air_measure): (r.n_pairs, r.correlation) for r in weather_pollution_correlation(weather, air, spot).collect()}
    assert found.pop(("pressure", "aqi")) == (5, pytest.approx(1.0))
    assert {c for _, c in found.values()} == {None} and found["pressure", "iaqi_no2"][0] == 1 and found["pressure", "iaqi_pm10"][0] == 0
    assert len(weather_pollution_correlation(weather.limit(0), air, spot).collect()) == 20


def test_nearest_of_many_places(spark, monkeypatch):
    monkeypatch.setattr(matching, "PLACES_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    spots = [(i, f"p{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(-90, 90, 40), rng.uniform(-180, 180, 40), strict=True))]
    spots.append((40, "twin", *spots[3][2:]))
    places_ = spark.createDataFrame(spots, "ord int, name string, lat double, lon double")
    asked = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60), strict=True)] + [(spots[3][2], spots[3][3]), (None, 1.0)] * 2
    found = matching.nearest_place(spark.createDataFrame(asked, "y double, x double"), "y", "x", places_).collect()
    listed = places_.collect()
    assert len(found) == len(asked) and all(r.place == (None if r.y is None else _near(listed, r.y, r.x)) for r in found)


def _episodes(rows, above, gap):
    out, last = [], {}
    for station, t, aqi in sorted(r for r in rows if None not in r):
        run = last.get(station)
        if aqi > above and run and t - run[2] <= gap:
            run[2], run[3], run[4] = t, run[3] + 1, max(run[4], aqi)
        elif aqi > above:
            last[station] = [station, t, t, 1, aqi]
            out.append(last[station])
        else:
            last[station] = None
    return sorted(map(tuple, out))


def test_episodes_equal_a_plain_scan(spark, data_dir):
    rows = clean.air_quality_clean_frame(spark, data_dir).collect()
    at = {r.dt: r.dt_utc for r in rows}
    wanted = [(s, at[a], at[b], n, peak) for s, a, b, n, peak in _episodes([(r.station_id, r.dt, r.aqi) for r in rows], 100, 10800)]
    assert sorted(map(tuple, places.pollution_episodes(spark, data_dir).collect())) == sorted(wanted) != []


@pytest.mark.parametrize("gap", [1800, 7200, 200_000])
def test_episodes_across_midnight(spark, gap):
    rng = np.random.default_rng(2)
    times = np.unique(rng.integers(0, 10 * 86_400, 600))
    rows = [(int(rng.integers(2)), int(t), int(rng.choice([90, 100, 101, 150, 300], p=[0.05, 0.05, 0.3, 0.3, 0.3]))) for t in times] + [(None, 5, 200), (1, None, 200), (0, 86_400 * 20, None)]
    table = spark.createDataFrame(rows, "station_id long, dt long, aqi long").selectExpr("*", "timestamp_ntz'1970-01-01' + make_interval(0,0,0,0,0,0,dt) as dt_utc")
    start = dt.datetime(1970, 1, 1)
    found = [(r[0], int((r[1] - start).total_seconds()), int((r[2] - start).total_seconds()), r[3], r[4]) for r in episodes.pollution_episodes(table, 100, gap).collect()]
    assert sorted(found) == _episodes(rows, 100, gap)


def test_forecast_accuracy_equals_a_plain_count(spark, data_dir):
    kept = {(r.station_id, r.dt): r.dt_paris.date() for r in clean.air_quality_clean_frame(spark, data_dir).where("status = 'ok' and station_id is not null and dt is not null").collect()}
    order = {}
    elements = stations.st.station_elements(read_table(spark, data_dir, "aqicn_raw")).selectExpr("ingested_at", "batch_id", "pos", "to_json(element) e").collect()
    import json

    for r in sorted(elements, key=lambda r: (r.ingested_at, r.batch_id, r.pos)):
        e = json.loads(r.e)
        data = e.get("data") if isinstance(e, dict) else None
        if isinstance(data, dict):
            order.setdefault((data.get("idx"), (data.get("time") or {}).get("v")), data)
    measured, forecasts = defaultdict(list), []
    for key, day in kept.items():
        for name, reading in (order[key].get("iaqi") or {}).items():
            if isinstance(reading, dict) and isinstance(reading.get("v"), (int, float)):
                measured[key[0], name, day].append(reading["v"])
        for name, entries in ((order[key].get("forecast") or {}).get("daily") or {}).items():
            forecasts += [(key[0], name, dt.date.fromisoformat(x["day"]), day, x["avg"]) for x in entries if x.get("avg") is not None]
    errors = defaultdict(list)
    for station, name, jour, day, value in forecasts:
        if jour > day and measured[station, name, jour]:
            errors[name, (jour - day).days].append(math.floor(value + 0.5) - np.mean(measured[station, name, jour]))
    found = {(r.pollutant, r.lead_days): r for r in stations.forecast_accuracy(spark, data_dir).collect()}
    assert found.keys() == errors.keys() and found
    for key, own in errors.items():
        assert found[key].n_forecasts == len(own)
        assert (found[key].mean_error, found[key].mean_abs_error) == (pytest.approx(np.mean(own)), pytest.approx(np.mean(np.abs(own))))
