"""Collector queries against brute-force Python over the stored fetch log."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from meteoflow.plans import collector as plans


def _strict(text):
    """Python's reading of 'one JSON value with no repeated key', or None."""
    if text is None:
        return None

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def bad_constant(c):
        raise ValueError(c)

    try:
        return json.loads(text, object_pairs_hook=pairs, parse_constant=bad_constant)
    except ValueError:
        return None


def _responses(data_dir):
    return pq.read_table(os.path.join(data_dir, "api_responses.parquet")).to_pylist()


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_poll_metrics(spark, data_dir):
    want = {}
    for r in _responses(data_dir):
        k = (r["source"], r["batch_id"])
        ok = r["http_status"] == 200 and _strict(r["body"]) is not None
        s, f, n, good = want.get(k, (r["started_at"], r["finished_at"], 0, 0))
        want[k] = (min(s, r["started_at"]), max(f, r["finished_at"]), n + 1, good + ok)
    got = {(r.source, r.batch_id): (r.started_at, r.finished_at, r.n_requests, r.n_success, r.n_failed, r.duration_s)
           for r in plans.poll_metrics(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, (s, f, n, good) in want.items():
        assert got[k][:5] == (s, f, n, good, n - good)
        assert got[k][5] == pytest.approx((f - s).total_seconds())


def test_response_validation(spark, data_dir):
    got = {(r.source, r.batch_id, r.seq): (r.accepted, r.reason, r.detail) for r in plans.response_validation(spark, data_dir).collect()}
    for r in _responses(data_dir):
        body = _strict(r["body"])
        if r["http_status"] != 200:
            want = (False, "http_error", r["error"])
        elif body is None:
            want = (False, "invalid_json", None)
        elif r["source"] == "aqicn" and not (isinstance(body, dict) and body.get("status") == "ok"):
            msg = body.get("message") if isinstance(body, dict) else None
            want = (False, "status_not_ok", msg if isinstance(msg, str) else "Status not OK")
        else:
            want = (True, None, None)
        assert got[(r["source"], r["batch_id"], r["seq"])] == want


def test_raw_poll_landing(spark, data_dir):
    runs = {}
    for r in _responses(data_dir):
        runs.setdefault((r["source"], r["batch_id"]), []).append(r)
    got = {(r.source, r.batch_id): r for r in plans.raw_poll_landing(spark, data_dir).collect()}
    assert set(got) == set(runs)
    for k, rows in runs.items():
        landed = [x for x in sorted(rows, key=lambda x: x["seq"]) if x["http_status"] == 200 and _strict(x["body"]) is not None]
        g = got[k]
        assert (g.n_requests, g.n_landed, g.ingested_at) == (len(rows), len(landed), max(x["finished_at"] for x in rows))
        assert json.loads(g.raw_json) == [json.loads(x["body"]) for x in landed]


def _records(data_dir):
    out = []
    for r in _responses(data_dir):
        body = _strict(r["body"])
        if r["source"] != "aqicn" or r["http_status"] != 200 or not isinstance(body, dict):
            continue
        data = body.get("data")
        if body.get("status") != "ok" or not isinstance(data, dict):
            continue
        out.append((r, data))
    return out


def test_air_quality_records_and_rank(spark, data_dir):
    recs = _records(data_dir)
    got = {(r.batch_id, r.seq): r for r in plans.air_quality_records(spark, data_dir).collect()}
    assert len(got) == len(recs)
    for r, data in recs:
        g = got[(r["batch_id"], r["seq"])]
        t = data.get("time") or {}
        assert g.data_timestamp == f"{t.get('s', 'None')}T{t.get('tz', 'None')}" or t.get("s") is None or t.get("tz") is None
        assert g.aqi == _num(data.get("aqi"))
        want_p = {k: _num(v.get("v")) for k, v in (data.get("iaqi") or {}).items() if isinstance(v, dict)}
        assert {k: v for k, v in (g.pollutants or {}).items()} == want_p
        assert g.n_attributions == len(data.get("attributions") or [])
    ranked = plans.rank_by_aqi(spark, data_dir).collect()
    by_batch = {}
    for r in ranked:
        by_batch.setdefault(r.batch_id, []).append(r)
    for rows in by_batch.values():
        order = sorted(rows, key=lambda x: (x.aqi, x.city, x.seq))
        assert [x.aqi_rank for x in order] == list(range(1, len(rows) + 1))


def test_pairs_and_wide_weather(spark, data_dir):
    ok = {}
    for r in _responses(data_dir):
        body = _strict(r["body"])
        if r["http_status"] == 200 and body is not None and r["source"] in ("weather", "air_pollution"):
            ok[(r["source"], r["batch_id"], r["seq"], r["city"])] = (r, body)
    want = {(b, s, c) for (src, b, s, c) in ok if src == "weather" and ("air_pollution", b, s, c) in ok}
    got = {(r.batch_id, r.seq, r.city): r for r in plans.pair_weather_pollution(spark, data_dir).collect()}
    assert set(got) == want
    wide = {(r.batch_id, r.seq, r.city): r for r in plans.widen_weather_pollution(spark, data_dir).collect()}
    for k in want:
        w = ok[("weather", *k)][1]
        p = ok[("air_pollution", *k)][1]
        first = (p.get("list") or [None])[0] or {}
        assert wide[k].temperature == _num((w.get("main") or {}).get("temp"))
        assert wide[k].component_pm2_5 == _num((first.get("components") or {}).get("pm2_5"))
        main = first.get("main") or {}
        assert wide[k].aqi_openweather == (None if _num(main.get("aqi")) is None else int(math.floor(abs(_num(main["aqi"])) + 0.5) * (1 if _num(main["aqi"]) >= 0 else -1)))
    pairs_by_run = {}
    for b, s, c in want:
        pairs_by_run.setdefault((b, c), 0)
        pairs_by_run[(b, c)] += 1
    recs_by_run = {}
    for r, _ in _records(data_dir):
        recs_by_run[(r["batch_id"], r["city"])] = recs_by_run.get((r["batch_id"], r["city"]), 0) + 1
    expected = sum(n * pairs_by_run.get(k, 0) for k, n in recs_by_run.items())
    assert plans.aqi_vs_temperature(spark, data_dir).count() == expected
