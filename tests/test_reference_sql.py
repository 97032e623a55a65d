"""Jobs against the reference SQL that states their results, on two data folders."""

from __future__ import annotations

import os

import pytest

from meteoflow.plans import analysis, clean, loads, reference_sql, stations, water
from tests.oracle import assert_same_rows

JOBS = {
    "weather_clean": clean.weather_clean_frame,
    "air_quality_clean": clean.air_quality_clean_frame,
    "air_quality_clean_fractional": clean.air_quality_clean_fractional,
    "build_dim_city": clean.build_dim_city,
    "weather_latest_by_city": analysis.weather_latest_by_city,
    "air_quality_latest_by_station": analysis.air_quality_latest_by_station,
    "preview": analysis.preview,
    "duplicate_observations": analysis.duplicate_observations,
    "raw_batch_audit": analysis.raw_batch_audit,
    "water_archive_inventory": water.water_archive_inventory,
    "last_loaded_at": water.last_loaded_at,
    "water_quality_clean": water.water_quality_clean_frame,
    "water_quality_clean_exact_match": water.water_quality_clean_exact_match,
    "match_city_names": water.match_city_names,
    "describe_weather": analysis.describe_weather,
    "describe_air_quality": analysis.describe_air_quality,
    "value_ranges": analysis.value_ranges,
    "temperature_histogram": analysis.temperature_histogram,
    "aqi_histogram": analysis.aqi_histogram,
    "station_header": stations.station_header,
    "explode_pollutants": stations.explode_pollutants,
    "explode_forecast": stations.explode_forecast,
    "explode_attributions": stations.explode_attributions,
    "water_conformity_by_city": analysis.water_conformity_by_city,
    "daily_weather_summary": analysis.daily_weather_summary,
    "daily_air_quality_summary": analysis.daily_air_quality_summary,
    "weather_incremental_load": loads.weather_incremental_load,
    "air_quality_incremental_load": loads.air_quality_incremental_load,
    "air_quality_incremental_load_literal": loads.air_quality_incremental_load_literal,
    "station_fanout": stations.station_fanout,
    "table_shape": analysis.table_shape,
    "completeness": analysis.completeness,
    "missing_by_column": analysis.missing_by_column,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    if name == "station_fanout" and folder != "odd":
        pytest.skip("the fan-out has hundreds of thousands of rows here; the odd tables cover it")
    d = os.path.join(data_root, folder)
    assert_same_rows(JOBS[name](spark, d), d, reference_sql.BY_QUERY[name])
