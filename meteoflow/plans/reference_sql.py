"""Reference SQL (DuckDB dialect) stating what several jobs return, as independent checks.

The statements read the stored tables as views named after them (``weather_raw``,
``water_samples``...) with the session time zone set to UTC. They compute from the base
columns with DuckDB's own JSON functions, sharing no code with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

from meteoflow.operators.air_quality import AIR_QUALITY_COLUMNS
from meteoflow.operators.weather import WEATHER_COLUMNS


def _file(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _cols(cols) -> str:
    return ", ".join(cols)


def weather_candidates_sql(raw: str = "weather_raw") -> str:
    """Typed weather candidates (every array element) with batch_id, ingested_at and pos."""
    return _file("weather_candidates.sql").replace("{raw}", raw)


def air_quality_candidates_sql(raw: str = "aqicn_raw", fractions: bool = False) -> str:
    """Typed air-quality candidates; with ``fractions`` readings and coordinates stay doubles."""
    sql = _file("air_quality_candidates.sql").replace("{raw}", raw)
    if fractions:
        rounded = r"TRY_CAST\(round\(TRY_CAST\(json_extract_string\(e, '(\$\.data\.(?:aqi|city\.geo\[\d\]|iaqi\.\w+\.v))'\) AS DECIMAL\(38,18\)\), 0\) AS BIGINT\)"
        sql = re.sub(rounded, r"TRY_CAST(json_extract_string(e, '\1') AS DOUBLE)", sql)
    return sql


def _dedup(candidates: str, keys: str, cols) -> str:
    return (
        f"SELECT {_cols(cols)} FROM ({candidates}) AS c\n"
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY ingested_at, batch_id, pos) = 1"
    )


WEATHER_CLEAN_SQL = _dedup(weather_candidates_sql(), "city_id, dt", WEATHER_COLUMNS)
AIR_QUALITY_CLEAN_SQL = _dedup(air_quality_candidates_sql(), "station_id, dt", AIR_QUALITY_COLUMNS)
AIR_QUALITY_CLEAN_FRACTIONAL_SQL = _dedup(air_quality_candidates_sql(fractions=True), "station_id, dt", AIR_QUALITY_COLUMNS)

BUILD_DIM_CITY_SQL = f"""
SELECT city_id AS CITY_ID, arg_max(city_name, dt) AS CITY_NAME, arg_max(country, dt) AS COUNTRY,
       arg_max(latitude, dt) AS LATITUDE, arg_max(longitude, dt) AS LONGITUDE,
       arg_max(timezone_offset, dt) AS TIMEZONE_OFFSET
FROM ({WEATHER_CLEAN_SQL}) AS w
WHERE city_id IS NOT NULL
GROUP BY city_id
"""

WEATHER_LATEST_BY_CITY_SQL = f"""
SELECT * FROM ({WEATHER_CLEAN_SQL}) AS w
WHERE city_id IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY dt DESC) = 1
"""

AIR_QUALITY_LATEST_BY_STATION_SQL = f"""
SELECT * FROM ({AIR_QUALITY_CLEAN_SQL}) AS a
WHERE station_id IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY dt DESC) = 1
"""

PREVIEW_SQL = f"SELECT * FROM ({WEATHER_CLEAN_SQL}) AS w ORDER BY city_id ASC NULLS LAST, dt ASC LIMIT 5"

DUPLICATE_OBSERVATIONS_SQL = f"""
WITH c AS (
    SELECT 'weather' AS source, city_id AS entity_id, dt, ingested_at, batch_id, pos FROM ({weather_candidates_sql()}) AS w
    UNION ALL
    SELECT 'aqicn', station_id, dt, ingested_at, batch_id, pos FROM ({air_quality_candidates_sql()}) AS a
)
SELECT source, entity_id, dt, count(*) AS n_candidates, count(DISTINCT batch_id) AS n_batches,
       arg_min(batch_id, (ingested_at, batch_id, pos)) AS survivor_batch_id
FROM c GROUP BY source, entity_id, dt HAVING count(*) > 1
"""


def _audit(source: str, raw: str, candidates: str) -> str:
    return f"""
    SELECT '{source}' AS source, r.batch_id, r.ingested_at, r.n_copies, r.valid, r.n_elements,
           make_timestamp(o.max_dt * 1000000) AS max_obs_time,
           CAST(floor((epoch_us(r.ingested_at) - o.max_dt * 1000000) / 1000000.0) AS BIGINT) AS landing_lag_s
    FROM (
        SELECT batch_id, min(ingested_at) AS ingested_at, count(*) AS n_copies,
               bool_or(CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END) AS valid,
               max(CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'ARRAY' THEN json_array_length(raw_json) END) AS n_elements
        FROM {raw} GROUP BY batch_id
    ) AS r
    LEFT JOIN (SELECT batch_id, max(dt) AS max_dt FROM ({candidates}) AS c GROUP BY batch_id) AS o USING (batch_id)"""


RAW_BATCH_AUDIT_SQL = (
    _audit("weather", "weather_raw", weather_candidates_sql().replace("SELECT batch_id, ingested_at, pos, dt,", "SELECT batch_id, ingested_at, pos, dt,"))
    + "\nUNION ALL"
    + _audit("aqicn", "aqicn_raw", air_quality_candidates_sql())
)

WATER_ARCHIVE_INVENTORY_SQL = """
SELECT archive, member,
       contains(archive, 'dis-') AND NOT contains(archive, 'crdownload') AND contains(member, 'PLV') AS selected,
       count(*) AS n_rows, count(DISTINCT referenceprel) AS n_samples
FROM water_samples GROUP BY archive, member
"""

LAST_LOADED_AT_SQL = "SELECT table_name, max(loaded_at) AS last_loaded_at, count(*) AS n_loads FROM load_log GROUP BY table_name"

WATER_QUALITY_CLEAN_SQL = _file("water_quality_clean.sql")
WATER_QUALITY_CLEAN_EXACT_MATCH_SQL = WATER_QUALITY_CLEAN_SQL.replace(
    "position(lower(r.rc) IN lower(l.name)) > 0", "lower(r.rc) = lower(l.name)"
)
MATCH_CITY_NAMES_SQL = _file("match_city_names.sql")


def _numeric(cols_types: dict[str, str]) -> list[str]:
    return [c for c, t in cols_types.items() if t in ("BIGINT", "DOUBLE")]


WEATHER_NUMERIC = [
    "dt", "latitude", "longitude", "weather_id", "temperature", "feels_like", "temp_min", "temp_max", "pressure",
    "humidity", "sea_level", "ground_level", "visibility", "wind_speed", "wind_deg", "rain_1h", "rain_3h",
    "cloudiness", "sys_type", "sys_id", "timezone_offset", "city_id", "status_code",
]
AIR_QUALITY_NUMERIC = [
    "station_id", "dt", "aqi", "lat", "lon", "iaqi_co", "iaqi_no2", "iaqi_o3", "iaqi_pm10", "iaqi_pm25", "iaqi_so2",
    "iaqi_temp", "iaqi_humidity", "iaqi_pressure", "iaqi_wind", "iaqi_wind_gust",
]


def _long(table_sql: str, cols: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM t" for c in cols]
    return f"WITH t AS ({table_sql}) " + " UNION ALL ".join(parts)


def _describe(table_sql: str, cols: list[str]) -> str:
    return f"""
    SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
    FROM ({_long(table_sql, cols)}) AS l GROUP BY column_name"""


DESCRIBE_WEATHER_SQL = _describe(WEATHER_CLEAN_SQL, WEATHER_NUMERIC)
DESCRIBE_AIR_QUALITY_SQL = _describe(AIR_QUALITY_CLEAN_SQL, AIR_QUALITY_NUMERIC)

VALUE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, column_name, min(v) AS min, max(v) AS max, avg(v) AS mean "
    f"FROM ({_long(sql, cols)}) AS l GROUP BY column_name HAVING count(v) > 0"
    for name, sql, cols in (("WEATHER_CLEAN", WEATHER_CLEAN_SQL, WEATHER_NUMERIC), ("AQICN_CLEAN", AIR_QUALITY_CLEAN_SQL, AIR_QUALITY_NUMERIC))
)


def _histogram(table_sql: str, col: str, bins: int = 10) -> str:
    edge = "(s.lo + {k} * s.step)"
    bin_expr = "1 + " + " + ".join(f"CAST(v.x >= {edge.format(k=k)} AS INTEGER)" for k in range(1, bins))
    return f"""
    WITH v AS (SELECT CAST({col} AS DOUBLE) AS x FROM ({table_sql}) AS t WHERE {col} IS NOT NULL),
    r AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
    s AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
                 (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / {bins} AS step
          FROM r WHERE mn IS NOT NULL),
    c AS (SELECT {bin_expr} AS b, count(*) AS n FROM v, s GROUP BY 1)
    SELECT CAST(i AS INTEGER) AS bin, s.lo + (i - 1) * s.step AS lower,
           CASE WHEN i = {bins} THEN s.hi ELSE s.lo + i * s.step END AS upper, coalesce(c.n, 0) AS count
    FROM s, range(1, {bins + 1}) AS g(i) LEFT JOIN c ON c.b = g.i"""


TEMPERATURE_HISTOGRAM_SQL = _histogram(WEATHER_CLEAN_SQL, "temperature")
AQI_HISTOGRAM_SQL = _histogram(AIR_QUALITY_CLEAN_SQL, "aqi")

_STATION_ELEMENTS = """
WITH b AS (SELECT DISTINCT ON (batch_id) batch_id, raw_json FROM aqicn_raw ORDER BY batch_id),
el AS (
    SELECT batch_id, CAST(pos AS INTEGER) AS pos, json_extract(raw_json, '$[' || pos || ']') AS e
    FROM (SELECT batch_id, raw_json, unnest(range(CAST(json_array_length(raw_json) AS BIGINT))) AS pos
          FROM b WHERE json_valid(raw_json) AND json_type(raw_json) = 'ARRAY')
),
ok AS (SELECT *, TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.idx') AS DECIMAL(38,18)), 0) AS BIGINT) AS idx
       FROM el WHERE json_extract_string(e, '$.status') = 'ok' AND json_type(e, '$.status') = 'VARCHAR'
                 AND json_type(e, '$.data') = 'OBJECT')
"""

STATION_HEADER_SQL = _STATION_ELEMENTS + """
SELECT batch_id, pos, idx, json_extract_string(e, '$.data.city.name') AS city_name,
       json_extract_string(e, '$.data.city.url') AS city_url,
       TRY_CAST(json_extract_string(e, '$.data.city.geo[0]') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(e, '$.data.city.geo[1]') AS DOUBLE) AS longitude,
       TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.aqi') AS DECIMAL(38,18)), 0) AS BIGINT) AS aqi,
       json_extract_string(e, '$.data.dominentpol') AS dominent_pol,
       TRY_CAST(json_extract_string(e, '$.data.time.iso') AS TIMESTAMPTZ) AS measurement_time
FROM ok
"""

EXPLODE_POLLUTANTS_SQL = _STATION_ELEMENTS + """
SELECT batch_id, pos, idx, k AS pollutant,
       TRY_CAST(json_extract_string(e, '$.data.iaqi."' || k || '".v') AS DOUBLE) AS value
FROM ok, unnest(json_keys(e, '$.data.iaqi')) AS t(k)
WHERE json_type(e, '$.data.iaqi') = 'OBJECT'
"""

_FORECAST_CTES = """
, keys AS (
    SELECT batch_id, pos, idx, e, k FROM ok, unnest(json_keys(e, '$.data.forecast.daily')) AS t(k)
    WHERE json_type(e, '$.data.forecast.daily') = 'OBJECT'
), entries AS (
    SELECT batch_id, pos, idx, k, j, json_extract(e, '$.data.forecast.daily."' || k || '"[' || j || ']') AS x
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(e, '$.data.forecast.daily."' || k || '"'), 0) AS BIGINT))) AS j FROM keys)
)
"""

_FORECAST_SELECT = """
SELECT batch_id, pos, idx, k AS pollutant, CAST(j AS INTEGER) AS entry_pos,
       TRY_CAST(json_extract_string(x, '$.day') AS DATE) AS jour,
       TRY_CAST(round(TRY_CAST(json_extract_string(x, '$.avg') AS DECIMAL(38,18)), 0) AS BIGINT) AS avg_value,
       TRY_CAST(round(TRY_CAST(json_extract_string(x, '$.max') AS DECIMAL(38,18)), 0) AS BIGINT) AS max_value,
       TRY_CAST(round(TRY_CAST(json_extract_string(x, '$.min') AS DECIMAL(38,18)), 0) AS BIGINT) AS min_value
FROM entries
"""

EXPLODE_FORECAST_SQL = _STATION_ELEMENTS + _FORECAST_CTES + _FORECAST_SELECT

EXPLODE_ATTRIBUTIONS_SQL = _STATION_ELEMENTS + """
SELECT batch_id, pos, idx, CAST(j AS INTEGER) AS attr_pos,
       json_extract_string(e, '$.data.attributions[' || j || '].name') AS source_name,
       json_extract_string(e, '$.data.attributions[' || j || '].url') AS source_url,
       json_extract_string(e, '$.data.attributions[' || j || '].logo') AS source_logo
FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(e, '$.data.attributions'), 0) AS BIGINT))) AS j FROM ok)
"""

WATER_CONFORMITY_BY_CITY_SQL = f"""
WITH w AS ({WATER_QUALITY_CLEAN_SQL}),
d AS (SELECT *, date_trunc('month', coalesce(TRY_STRPTIME(DATE_PLV, '%Y-%m-%d'), TRY_STRPTIME(DATE_PLV, '%d/%m/%Y')))::DATE AS month FROM w)
SELECT CITY_NAME, month, count(*) AS n_samples,
       count(CONFORMITE_BACT) AS n_bact_checked, count(*) FILTER (WHERE CONFORMITE_BACT = 'N') AS n_bact_nonconform,
       count(CONFORMITE_CHIM) AS n_chim_checked, count(*) FILTER (WHERE CONFORMITE_CHIM = 'N') AS n_chim_nonconform,
       CASE WHEN count(CONFORMITE_BACT) > 0 THEN count(*) FILTER (WHERE CONFORMITE_BACT = 'N') * 100.0 / count(CONFORMITE_BACT) END AS pct_bact_nonconform,
       CASE WHEN count(CONFORMITE_CHIM) > 0 THEN count(*) FILTER (WHERE CONFORMITE_CHIM = 'N') * 100.0 / count(CONFORMITE_CHIM) END AS pct_chim_nonconform
FROM d GROUP BY CITY_NAME, month
"""

DAILY_WEATHER_SUMMARY_SQL = f"""
SELECT city_id, CAST(dt_utc_plus2 AS DATE) AS local_date, arg_max(city_name, dt) AS city_name, count(*) AS n_obs,
       min(temperature) AS temp_min, max(temperature) AS temp_max, avg(temperature) AS temp_mean,
       avg(humidity) AS humidity_mean, sum(rain_1h) FILTER (WHERE nth_last = 1) AS rain_1h_total
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, CAST(dt_utc_plus2 AS DATE), dt // 3600 ORDER BY rain_1h IS NULL, dt DESC) AS nth_last
  FROM ({WEATHER_CLEAN_SQL}) AS w
  WHERE city_id IS NOT NULL AND dt IS NOT NULL
) AS r
GROUP BY city_id, CAST(dt_utc_plus2 AS DATE)
"""

DAILY_AIR_QUALITY_SUMMARY_SQL = f"""
SELECT *, CASE WHEN aqi_max IS NULL THEN NULL WHEN aqi_max <= 50 THEN 'green' WHEN aqi_max <= 100 THEN 'yellow'
                 WHEN aqi_max <= 150 THEN 'orange' ELSE 'red' END AS peak_band_color,
          CASE WHEN aqi_max IS NULL THEN NULL WHEN aqi_max <= 50 THEN 'Bon' WHEN aqi_max <= 100 THEN 'Modéré'
               WHEN aqi_max <= 150 THEN 'Mauvais' ELSE 'Très mauvais' END AS peak_band_label
FROM (
    SELECT station_id, CAST(dt_paris AS DATE) AS local_date, arg_max(city_name, dt) AS city_name, count(*) AS n_obs,
           count(aqi) AS n_aqi, min(aqi) AS aqi_min, max(aqi) AS aqi_max, avg(aqi) AS aqi_mean,
           first(dominent_pol ORDER BY aqi DESC NULLS LAST, dt DESC) AS peak_pollutant
    FROM ({AIR_QUALITY_CLEAN_SQL}) AS a
    WHERE station_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY station_id, CAST(dt_paris AS DATE)
) AS d
"""

_CUTOFF = "TIMESTAMP '2025-01-01 00:00:00'"


def _split_clean(raw: str, candidates, keys: str, cols) -> tuple[str, str]:
    old = _dedup(candidates(f"(SELECT * FROM {raw} WHERE ingested_at <= {_CUTOFF}) AS r"), keys, cols)
    new = _dedup(candidates(f"(SELECT * FROM {raw} WHERE ingested_at > {_CUTOFF}) AS r"), keys, cols)
    return old, new


_W_OLD, _W_NEW = _split_clean("weather_raw", weather_candidates_sql, "city_id, dt", WEATHER_COLUMNS)
_A_OLD, _A_NEW = _split_clean("aqicn_raw", air_quality_candidates_sql, "station_id, dt", AIR_QUALITY_COLUMNS)

WEATHER_INCREMENTAL_LOAD_SQL = f"""
WITH old AS ({_W_OLD}), new AS ({_W_NEW})
SELECT * FROM new AS n
WHERE NOT EXISTS (SELECT 1 FROM old AS o WHERE o.city_id IS NOT DISTINCT FROM n.city_id AND o.dt IS NOT DISTINCT FROM n.dt)
"""

AIR_QUALITY_INCREMENTAL_LOAD_SQL = f"""
WITH old AS ({_A_OLD}), new AS ({_A_NEW})
SELECT * FROM new AS n
WHERE NOT EXISTS (SELECT 1 FROM old AS o WHERE o.station_id IS NOT DISTINCT FROM n.station_id AND o.dt IS NOT DISTINCT FROM n.dt)
"""

AIR_QUALITY_INCREMENTAL_LOAD_LITERAL_SQL = f"""
WITH old AS ({_A_OLD}), new AS ({_A_NEW})
SELECT * FROM new AS n
WHERE n.dt NOT IN (SELECT o.dt FROM old AS o WHERE o.station_id = n.station_id)
"""

def _body(sql: str) -> str:
    """The final SELECT of a statement that starts with the shared station CTEs."""
    return sql[len(_STATION_ELEMENTS):]


STATION_FANOUT_SQL = _STATION_ELEMENTS + _FORECAST_CTES + f"""
, h AS ({_body(STATION_HEADER_SQL)}),
p AS ({_body(EXPLODE_POLLUTANTS_SQL)}),
f AS ({_FORECAST_SELECT}),
a AS ({_body(EXPLODE_ATTRIBUTIONS_SQL)})
SELECT h.batch_id, h.pos, h.idx, h.city_name, h.city_url, h.latitude, h.longitude, h.aqi, h.dominent_pol,
       h.measurement_time, p.pollutant AS iaqi_pollutant, p.value AS iaqi_value, f.pollutant AS forecast_pollutant,
       f.jour AS forecast_day, f.avg_value, f.max_value, f.min_value, a.source_name, a.source_url, a.source_logo
FROM h
LEFT JOIN p ON p.batch_id = h.batch_id AND p.pos = h.pos
LEFT JOIN f ON f.batch_id = h.batch_id AND f.pos = h.pos
LEFT JOIN a ON a.batch_id = h.batch_id AND a.pos = h.pos
"""

WATER_COLUMNS = ["DATE_PLV", "CITY_NAME", "CONFORMITE_REF_BACT", "CONFORMITE_REF_CHIM", "CONFORMITE_BACT", "CONFORMITE_CHIM", "CONCLUSION_PLV"]
DIM_CITY_COLUMNS = ["CITY_ID", "CITY_NAME", "COUNTRY", "LATITUDE", "LONGITUDE", "TIMEZONE_OFFSET"]
_CLEAN_TABLES = (
    ("WEATHER_CLEAN", WEATHER_CLEAN_SQL, WEATHER_COLUMNS),
    ("AQICN_CLEAN", AIR_QUALITY_CLEAN_SQL, AIR_QUALITY_COLUMNS),
    ("HUBEAU_CLEAN", WATER_QUALITY_CLEAN_SQL, WATER_COLUMNS),
    ("DIM_CITY", BUILD_DIM_CITY_SQL, DIM_CITY_COLUMNS),
)

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, CAST({len(cols)} AS INTEGER) AS n_columns, '{','.join(cols)}' AS column_names FROM ({sql}) AS t"
    for name, sql, cols in _CLEAN_TABLES
)

COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) * {len(cols)} AS n_cells, "
    f"({' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in cols)}) AS n_missing, "
    f"CASE WHEN count(*) > 0 THEN (1 - ({' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in cols)}) / (count(*) * {len(cols)})::DOUBLE) * 100 END AS pct_complete "
    f"FROM ({sql}) AS t"
    for name, sql, cols in _CLEAN_TABLES
)

MISSING_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
    f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) END AS pct_missing FROM t_{i}"
    for i, (name, sql, cols) in enumerate(_CLEAN_TABLES) for c in cols
)
MISSING_BY_COLUMN_SQL = "WITH " + ", ".join(f"t_{i} AS ({sql})" for i, (_, sql, _) in enumerate(_CLEAN_TABLES)) + " " + MISSING_BY_COLUMN_SQL

# Query name → reference SQL, for the queries whose result SQL states exactly.
BY_QUERY = {
    "weather_clean": WEATHER_CLEAN_SQL,
    "air_quality_clean": AIR_QUALITY_CLEAN_SQL,
    "air_quality_clean_fractional": AIR_QUALITY_CLEAN_FRACTIONAL_SQL,
    "build_dim_city": BUILD_DIM_CITY_SQL,
    "weather_latest_by_city": WEATHER_LATEST_BY_CITY_SQL,
    "air_quality_latest_by_station": AIR_QUALITY_LATEST_BY_STATION_SQL,
    "preview": PREVIEW_SQL,
    "duplicate_observations": DUPLICATE_OBSERVATIONS_SQL,
    "raw_batch_audit": RAW_BATCH_AUDIT_SQL,
    "water_archive_inventory": WATER_ARCHIVE_INVENTORY_SQL,
    "last_loaded_at": LAST_LOADED_AT_SQL,
    "water_quality_clean": WATER_QUALITY_CLEAN_SQL,
    "water_quality_clean_exact_match": WATER_QUALITY_CLEAN_EXACT_MATCH_SQL,
    "match_city_names": MATCH_CITY_NAMES_SQL,
    "describe_weather": DESCRIBE_WEATHER_SQL,
    "describe_air_quality": DESCRIBE_AIR_QUALITY_SQL,
    "value_ranges": VALUE_RANGES_SQL,
    "temperature_histogram": TEMPERATURE_HISTOGRAM_SQL,
    "aqi_histogram": AQI_HISTOGRAM_SQL,
    "station_header": STATION_HEADER_SQL,
    "explode_pollutants": EXPLODE_POLLUTANTS_SQL,
    "explode_forecast": EXPLODE_FORECAST_SQL,
    "explode_attributions": EXPLODE_ATTRIBUTIONS_SQL,
    "water_conformity_by_city": WATER_CONFORMITY_BY_CITY_SQL,
    "daily_weather_summary": DAILY_WEATHER_SUMMARY_SQL,
    "daily_air_quality_summary": DAILY_AIR_QUALITY_SUMMARY_SQL,
    "weather_incremental_load": WEATHER_INCREMENTAL_LOAD_SQL,
    "air_quality_incremental_load": AIR_QUALITY_INCREMENTAL_LOAD_SQL,
    "air_quality_incremental_load_literal": AIR_QUALITY_INCREMENTAL_LOAD_LITERAL_SQL,
    "station_fanout": STATION_FANOUT_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "completeness": COMPLETENESS_SQL,
    "missing_by_column": MISSING_BY_COLUMN_SQL,
}
