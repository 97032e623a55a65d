-- Typed weather candidates (one per array element, before deduplication), in DuckDB SQL.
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
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.dt') AS DECIMAL(38,18)), 0) AS BIGINT) AS dt,
        TRY_CAST(json_extract_string(e, '$.coord.lat') AS DOUBLE) AS latitude,
        TRY_CAST(json_extract_string(e, '$.coord.lon') AS DOUBLE) AS longitude,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.weather[0].id') AS DECIMAL(38,18)), 0) AS BIGINT) AS weather_id,
        json_extract_string(e, '$.weather[0].main') AS weather_main,
        json_extract_string(e, '$.weather[0].description') AS weather_description,
        json_extract_string(e, '$.weather[0].icon') AS weather_icon,
        TRY_CAST(json_extract_string(e, '$.main.temp') AS DOUBLE) AS temperature,
        TRY_CAST(json_extract_string(e, '$.main.feels_like') AS DOUBLE) AS feels_like,
        TRY_CAST(json_extract_string(e, '$.main.temp_min') AS DOUBLE) AS temp_min,
        TRY_CAST(json_extract_string(e, '$.main.temp_max') AS DOUBLE) AS temp_max,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.main.pressure') AS DECIMAL(38,18)), 0) AS BIGINT) AS pressure,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.main.humidity') AS DECIMAL(38,18)), 0) AS BIGINT) AS humidity,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.main.sea_level') AS DECIMAL(38,18)), 0) AS BIGINT) AS sea_level,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.main.grnd_level') AS DECIMAL(38,18)), 0) AS BIGINT) AS ground_level,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.visibility') AS DECIMAL(38,18)), 0) AS BIGINT) AS visibility,
        TRY_CAST(json_extract_string(e, '$.wind.speed') AS DOUBLE) AS wind_speed,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.wind.deg') AS DECIMAL(38,18)), 0) AS BIGINT) AS wind_deg,
        TRY_CAST(json_extract_string(e, '$.rain."1h"') AS DOUBLE) AS rain_1h,
        TRY_CAST(json_extract_string(e, '$.rain."3h"') AS DOUBLE) AS rain_3h,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.clouds.all') AS DECIMAL(38,18)), 0) AS BIGINT) AS cloudiness,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.sys.type') AS DECIMAL(38,18)), 0) AS BIGINT) AS sys_type,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.sys.id') AS DECIMAL(38,18)), 0) AS BIGINT) AS sys_id,
        json_extract_string(e, '$.sys.country') AS country,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.sys.sunrise') AS DECIMAL(38,18)), 0) AS BIGINT) AS sunrise_s,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.sys.sunset') AS DECIMAL(38,18)), 0) AS BIGINT) AS sunset_s,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.timezone') AS DECIMAL(38,18)), 0) AS BIGINT) AS timezone_offset,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38,18)), 0) AS BIGINT) AS city_id,
        json_extract_string(e, '$.name') AS city_name,
        TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.cod') AS DECIMAL(38,18)), 0) AS BIGINT) AS status_code,
        json_extract_string(e, '$.base') AS base_source
    FROM el
)
SELECT batch_id, ingested_at, pos, dt,
    make_timestamp(dt * 1000000) AS dt_utc,
    timezone('Europe/Paris', make_timestamp(dt * 1000000)::TIMESTAMPTZ) AS dt_utc_plus2,
    latitude, longitude, weather_id, weather_main, weather_description, weather_icon,
    temperature, feels_like, temp_min, temp_max, pressure, humidity, sea_level, ground_level,
    visibility, wind_speed, wind_deg, rain_1h, rain_3h, cloudiness, sys_type, sys_id, country,
    make_timestamp(sunrise_s * 1000000) AS sunrise, make_timestamp(sunset_s * 1000000) AS sunset,
    timezone_offset, city_id, city_name, status_code, base_source
FROM typed
