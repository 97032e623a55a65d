-- Typed air-quality candidates (one per array element, before deduplication), in DuckDB SQL.
WITH el AS (
    SELECT batch_id, ingested_at, pos, json_extract(raw_json, '$[' || pos || ']') AS e
    FROM (
        SELECT batch_id, ingested_at, raw_json,
               unnest(range(CAST(json_array_length(raw_json) AS BIGINT))) AS pos
        FROM {raw}
        WHERE json_valid(raw_json) AND json_type(raw_json) = 'ARRAY'
    )
), typed AS (
    SELECT batch_id, ingested_at, pos,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.idx') AS DECIMAL(38,18)), 0) AS BIGINT) AS station_id,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.time.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS dt,
        json_extract_string(e, '$.status') AS status,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.aqi') AS DECIMAL(38,18)), 0) AS BIGINT) AS aqi,
        json_extract_string(e, '$.data.dominentpol') AS dominent_pol,
        json_extract_string(e, '$.data.city.name') AS city_name,
        json_extract_string(e, '$.data.city.url') AS city_url,
        json_extract_string(e, '$.data.city.location') AS city_location,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.city.geo[0]') AS DECIMAL(38,18)), 0) AS BIGINT) AS lat,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.city.geo[1]') AS DECIMAL(38,18)), 0) AS BIGINT) AS lon,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.co.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_co,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.no2.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_no2,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.o3.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_o3,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.pm10.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_pm10,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.pm25.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_pm25,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.so2.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_so2,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.t.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_temp,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.h.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_humidity,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.p.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_pressure,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.w.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_wind,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.data.iaqi.wg.v') AS DECIMAL(38,18)), 0) AS BIGINT) AS iaqi_wind_gust,
        json_extract_string(e, '$.data.time.s') AS time_str,
        json_extract_string(e, '$.data.time.tz') AS tz_offset,
        json_extract_string(e, '$.data.time.iso') AS time_iso
    FROM el
)
SELECT batch_id, ingested_at, pos, station_id, dt, make_timestamp(dt * 1000000) AS dt_utc, timezone('Europe/Paris', make_timestamp(dt * 1000000)::TIMESTAMPTZ) AS dt_paris, status, aqi, dominent_pol, city_name, city_url, city_location, lat, lon, iaqi_co, iaqi_no2, iaqi_o3, iaqi_pm10, iaqi_pm25, iaqi_so2, iaqi_temp, iaqi_humidity, iaqi_pressure, iaqi_wind, iaqi_wind_gust, time_str, tz_offset, time_iso
FROM typed
