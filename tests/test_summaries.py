"""Literal cases of the daily summaries, on small rows built here."""

from __future__ import annotations

import datetime as dt

from meteoflow.operators import summaries

AQ = "station_id bigint, dt bigint, dt_paris timestamp_ntz, aqi double, dominent_pol string, city_name string"


def _t(text):
    return dt.datetime.fromisoformat(text)


def test_daily_air_quality_peak_ties_and_missing_aqi(spark):
    rows = [
        (1, 10, _t("2024-05-01 08:00:00"), 40.0, "pm25", "A"),
        (1, 20, _t("2024-05-01 12:00:00"), 120.0, "o3", "A"),
        (1, 30, _t("2024-05-01 18:00:00"), 120.0, "no2", "A2"),  # ties the peak, later: wins
        (1, 40, _t("2024-05-01 20:00:00"), None, "co", "A3"),  # no AQI: never the peak here
        (1, 50, _t("2024-05-02 00:30:00"), 151.0, None, "A4"),
        (2, 10, _t("2024-05-01 09:00:00"), None, "pm10", "B"),
        (2, 20, _t("2024-05-01 10:00:00"), None, "so2", "B"),
        (None, 10, _t("2024-05-01 09:00:00"), 10.0, "pm25", "none"),
        (3, None, None, 10.0, "pm25", "no time"),
    ]
    got = {(r.station_id, str(r.local_date)): r for r in summaries.daily_air_quality(spark.createDataFrame(rows, AQ)).collect()}
    assert set(got) == {(1, "2024-05-01"), (1, "2024-05-02"), (2, "2024-05-01")}
    day = got[(1, "2024-05-01")]
    assert (day.n_obs, day.n_aqi, day.aqi_min, day.aqi_max) == (4, 3, 40.0, 120.0)
    assert abs(day.aqi_mean - 280.0 / 3) < 1e-9
    assert (day.peak_pollutant, day.city_name, day.peak_band_color, day.peak_band_label) == ("no2", "A3", "orange", "Mauvais")
    late = got[(1, "2024-05-02")]
    assert (late.peak_pollutant, late.peak_band_color, late.peak_band_label) == (None, "red", "Très mauvais")
    empty = got[(2, "2024-05-01")]
    assert (empty.n_aqi, empty.aqi_max, empty.peak_band_color, empty.peak_pollutant) == (0, None, None, "so2")


def test_rain_of_overlapping_hours_counts_once(spark):
    at = lambda minute: (1_714_550_400 + 60 * minute, _t("2024-05-01 10:00:00") + dt.timedelta(minutes=minute))
    rows = [
        (7, *at(0), "A", 10.0, 50, 0.4), (7, *at(30), "A", 12.0, 60, 0.6), (7, *at(45), "B", None, None, None),
        (7, *at(60), "C", 17.0, 70, 1.0), (8, *at(0), "D", None, 40, None), (None, *at(0), "E", 1.0, 1, 1.0),
    ]
    schema = "city_id long, dt long, dt_utc_plus2 timestamp_ntz, city_name string, temperature double, humidity long, rain_1h double"
    got = {r.city_id: tuple(r)[2:] for r in summaries.daily_weather(spark.createDataFrame(rows, schema)).collect()}
    assert got == {7: ("C", 4, 10.0, 17.0, 13.0, 60.0, 1.6), 8: ("D", 1, None, None, None, 40.0, None)}
