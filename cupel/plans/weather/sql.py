"""DuckDB reference SQL that the tests use to verify the weather queries."""

from cupel.plans.duckdb_terms import (
    SPANISH_DAYS,
    double,
    exact_mean,
    integer,
    iso_date,
    json_field,
    minute_timestamp,
    valid_json,
)

_VIEWS = f"""
answers AS (SELECT raw_id, city, ingested_at, {valid_json("payload")} AS doc FROM weather_raw),
observations AS (
    SELECT DISTINCT ON (city, fecha_hora) city,
        {minute_timestamp(json_field("doc", "current.time"))} AS fecha_hora,
        {double(json_field("doc", "current.temperature_2m"))} AS temperatura_c,
        {double(json_field("doc", "current.apparent_temperature"))} AS sensacion_termica_c,
        {integer(json_field("doc", "current.relative_humidity_2m"))} AS humedad_relativa,
        {double(json_field("doc", "current.precipitation"))} AS lluvia_mm,
        {double(json_field("doc", "current.wind_speed_10m"))} AS viento_kmh,
        {integer(json_field("doc", "current.weather_code"))} AS weather_code, raw_id
    FROM answers WHERE fecha_hora IS NOT NULL ORDER BY ingested_at, raw_id),
daily_arrays AS (
    SELECT raw_id, city, ingested_at, {json_field("doc", "daily.time[*]")} AS times,
        {json_field("doc", "daily.temperature_2m_max[*]")} AS highs,
        {json_field("doc", "daily.temperature_2m_min[*]")} AS lows,
        {json_field("doc", "daily.apparent_temperature_max[*]")} AS felt_highs,
        {json_field("doc", "daily.apparent_temperature_min[*]")} AS felt_lows,
        {json_field("doc", "daily.precipitation_sum[*]")} AS rains,
        {json_field("doc", "daily.precipitation_probability_max[*]")} AS chances,
        {json_field("doc", "daily.wind_speed_10m_max[*]")} AS winds,
        {json_field("doc", "daily.weather_code[*]")} AS codes
    FROM answers),
days AS (
    SELECT raw_id, i, i <= list_min([coalesce(len(items), 0) FOR items IN
            [highs, lows, felt_highs, felt_lows, rains, chances, winds, codes]]) AS in_all_arrays,
        city, {iso_date("times[i]")} AS fecha_pronostico, ingested_at AS snapshot_ts,
        {double("highs[i]")} AS temp_max_c, {double("lows[i]")} AS temp_min_c,
        {double("felt_highs[i]")} AS sensacion_max_c, {double("felt_lows[i]")} AS sensacion_min_c,
        {double("rains[i]")} AS lluvia_acumulada_mm,
        {integer("chances[i]")} AS precipitacion_prob_pct,
        {double("winds[i]")} AS viento_max_kmh, {integer("codes[i]")} AS weather_code
    FROM (SELECT *, generate_subscripts(times, 1) AS i FROM daily_arrays)
    WHERE fecha_pronostico IS NOT NULL),
forecasts AS (
    SELECT DISTINCT ON (city, fecha_pronostico) * EXCLUDE (raw_id, i, in_all_arrays)
    FROM days WHERE in_all_arrays ORDER BY snapshot_ts DESC, raw_id DESC, i DESC),
hourly_arrays AS (
    SELECT raw_id, city, ingested_at, {json_field("doc", "hourly.time[*]")} AS times,
        {json_field("doc", "hourly.temperature_2m[*]")} AS temperatures,
        {json_field("doc", "hourly.precipitation[*]")} AS rains,
        {json_field("doc", "hourly.wind_speed_10m[*]")} AS winds
    FROM answers),
hours AS (
    SELECT i, city, {minute_timestamp("times[i]")} AS forecast_time,
        {double("temperatures[i]")} AS temperature_2m, {double("rains[i]")} AS precipitation,
        {double("winds[i]")} AS wind_speed_10m, ingested_at, raw_id AS source_raw_id
    FROM (SELECT *, generate_subscripts(times, 1) AS i FROM hourly_arrays)
    WHERE forecast_time IS NOT NULL),
newest_hours AS (
    SELECT DISTINCT ON (city, forecast_time) * EXCLUDE (i) FROM hours
    WHERE city <> '' AND coalesce(precipitation, 0) >= 0 AND coalesce(wind_speed_10m, 0) >= 0
        AND coalesce(temperature_2m, 0) BETWEEN -80 AND 60
    ORDER BY ingested_at DESC, source_raw_id DESC, i DESC),
observed_days AS (
    SELECT city, fecha_hora::DATE AS fecha, {exact_mean("degrees", 12, 2)} AS temp_promedio_c,
        max(degrees) AS temp_max_real_c, min(degrees) AS temp_min_real_c,
        sum(lluvia_mm::VARCHAR::DECIMAL(12,2))::DECIMAL(12,2) AS lluvia_total_mm,
        CASE WHEN sum(degrees) < 0 THEN 'Frío extremo'
            WHEN sum(degrees) < 10 * count(degrees) THEN 'Frío'
            WHEN sum(degrees) < 18 * count(degrees) THEN 'Fresco'
            WHEN sum(degrees) < 24 * count(degrees) THEN 'Confortable'
            WHEN sum(degrees) < 30 * count(degrees) THEN 'Cálido'
            ELSE 'Calor extremo' END AS confort_termico,
        count(degrees) AS mediciones, last(weather_code ORDER BY fecha_hora) AS weather_code
    FROM (SELECT *, temperatura_c::VARCHAR::DECIMAL(12,2) AS degrees FROM observations)
    GROUP BY 1, 2),
errors AS (
    SELECT o.city, fecha AS fecha_evaluada,
        temp_max_c::VARCHAR::DECIMAL(12,2) AS temp_max_pronosticada,
        temp_max_real_c AS temp_max_real,
        abs(temp_max_pronosticada - temp_max_real)::DECIMAL(12,2) AS error_max_c,
        lluvia_acumulada_mm >= 0.005 OR precipitacion_prob_pct >= 50 AS lluvio_pronostico,
        lluvia_total_mm > 0 AS lluvio_real, lluvio_pronostico = lluvio_real AS acierto_lluvia
    FROM forecasts f JOIN observed_days o ON o.city = f.city AND fecha = fecha_pronostico),
alerts AS (
    SELECT raw_id, (i - 1)::INTEGER AS position, city, fecha_pronostico,
        snapshot_ts AS fecha_extraccion, temp_max_c AS temp_max, temp_min_c AS temp_min,
        lluvia_acumulada_mm AS lluvia_mm, temp_max - temp_min AS amplitud_termica,
        CASE WHEN temp_max > 30 THEN 'Alerta Calor' WHEN temp_min < 5 THEN 'Alerta Frío'
            WHEN lluvia_mm > 10 THEN 'Alerta Lluvia' ELSE 'Normal' END AS alerta_climatica
    FROM days WHERE temp_max + temp_min + lluvia_mm IS NOT NULL),
local_days AS (
    SELECT city,
        timezone('America/Argentina/Buenos_Aires', timezone('UTC', forecast_time))::DATE
            AS forecast_date,
        {exact_mean("degrees", 12, 2)} AS avg_temperature,
        max(degrees)::DECIMAL(12,2) AS max_temperature,
        min(degrees)::DECIMAL(12,2) AS min_temperature,
        (max(degrees) - min(degrees))::DECIMAL(12,2) AS temperature_range,
        coalesce(sum(precipitation::DECIMAL(18,8)), 0)::DECIMAL(12,2) AS total_precipitation,
        count(*) FILTER (precipitation > 0) AS rainy_hours,
        {exact_mean("wind", 12, 2)} AS avg_wind_speed, max(wind)::DECIMAL(12,2) AS max_wind_speed,
        count(*) AS hourly_records
    FROM (SELECT *, temperature_2m::DECIMAL(18,8) AS degrees, wind_speed_10m::DECIMAL(18,8) AS wind
        FROM newest_hours)
    GROUP BY 1, 2),
outdoors AS (
    SELECT *,
        CASE WHEN total_precipitation > 5 OR rainy_hours >= 4 THEN 'lluvioso'
            WHEN max_wind_speed >= 30 THEN 'ventoso' WHEN avg_temperature < 10 THEN 'frio'
            WHEN avg_temperature > 28 THEN 'caluroso' ELSE 'agradable' END AS weather_category,
        100 - if(total_precipitation > 5, 35, 0) - if(rainy_hours >= 4, 20, 0)
            - if(max_wind_speed >= 30, 20, 0)
            - if(avg_temperature NOT BETWEEN 10 AND 28, 15, 0) AS outdoor_score
    FROM local_days)
"""

WEATHER_OBSERVATIONS_LOAD = f"WITH {_VIEWS} SELECT * FROM observations"

WEATHER_FORECAST_UPSERT = f"WITH {_VIEWS} SELECT * FROM forecasts"

WEATHER_CALENDAR_DIMENSION = f"""
WITH {_VIEWS}
SELECT fecha, year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes,
    day(fecha)::INTEGER AS dia, {SPANISH_DAYS}[isodow(fecha)] AS dia_semana,
    isodow(fecha) > 5 AS es_fin_de_semana
FROM (SELECT fecha FROM observed_days UNION SELECT fecha_pronostico FROM forecasts)
"""

WEATHER_DAILY_FACT = (
    f"WITH {_VIEWS} SELECT * EXCLUDE (mediciones, weather_code) FROM observed_days"
)

WEATHER_FORECAST_ERROR_FACT = f"WITH {_VIEWS} SELECT * FROM errors"

WEATHER_FORECAST_ALERTS = f"WITH {_VIEWS} SELECT * FROM alerts"

WEATHER_HOURLY_UPSERT = f"WITH {_VIEWS} SELECT * FROM newest_hours"

WEATHER_OUTDOOR_SCORE = f"""
WITH {_VIEWS}
SELECT *, if(weather_category = 'lluvioso', 'Dia con lluvia: revisar horarios antes de salir',
    if(outdoor_score >= 80, 'Buen dia para actividades al aire libre',
        'Dia aceptable, revisar condiciones')) AS outdoor_recommendation
FROM outdoors
"""


def _round_mean_half_even(total: str, count: str = "1") -> str:
    scaled_mean = f"round_even(({total} * 100)::DOUBLE / nullif({count}, 0), 0)"
    return f"({scaled_mean}::DECIMAL(12,0) * 0.01)::DECIMAL(12,2)"


WEATHER_CITY_SUMMARY = f"""
WITH {_VIEWS},
fresh AS (
    SELECT DISTINCT ON (city, fecha_pronostico) city, temp_max_c::DECIMAL(18,8) AS high,
        temp_min_c::DECIMAL(18,8) AS low, coalesce(lluvia_acumulada_mm, 0)::DECIMAL(18,8) AS rain
    FROM days
    WHERE snapshot_ts >= (SELECT max(ingested_at) - INTERVAL 6 HOUR FROM weather_raw)
        AND coalesce(temp_max_c, temp_min_c) IS NOT NULL
    ORDER BY snapshot_ts DESC, raw_id DESC, i)
SELECT city, count(*) AS days, {_round_mean_half_even("sum(high)", "count(high)")} AS avg_temp_max,
    {_round_mean_half_even("sum(low)", "count(low)")} AS avg_temp_min,
    {_round_mean_half_even("max(high)")} AS max_temp_max, {_round_mean_half_even("min(low)")} AS min_temp_min,
    {_round_mean_half_even("sum(rain)")} AS total_precipitation, count(*) FILTER (rain > 0) AS rainy_days
FROM fresh GROUP BY 1
"""

WEATHER_HOURLY_CLEAN = f"""
WITH {_VIEWS}
SELECT DISTINCT city, forecast_time, temperature_2m + 0 AS temperature, precipitation
FROM hours WHERE temperature_2m IS NOT NULL AND precipitation IS NOT NULL
"""

WEATHER_END_TO_END_RUN = f"""
WITH {_VIEWS},
observed AS (SELECT max(ingested_at) FROM observations JOIN answers USING (raw_id)),
sizes (tabla, capa, filas, dias, loaded) AS (
    SELECT 'weather_raw', 'bronze', count(*), count(DISTINCT ingested_at::DATE), max(ingested_at)
        FROM answers
    UNION ALL SELECT 'weather_observations_load', 'silver', count(*),
        count(DISTINCT fecha_hora::DATE), (FROM observed) FROM observations
    UNION ALL SELECT 'weather_forecast_upsert', 'silver', count(*),
        count(DISTINCT fecha_pronostico), max(snapshot_ts) FROM forecasts
    UNION ALL SELECT 'weather_hourly_upsert', 'silver', count(*),
        count(DISTINCT forecast_time::DATE), max(ingested_at) FROM newest_hours
    UNION ALL SELECT 'weather_daily_fact', 'gold', count(*), count(DISTINCT fecha), (FROM observed)
        FROM observed_days
    UNION ALL SELECT 'weather_forecast_error_fact', 'gold', count(*),
        count(DISTINCT fecha_evaluada),
        greatest((FROM observed), (SELECT max(snapshot_ts) FROM forecasts)) FROM errors
    UNION ALL SELECT 'weather_outdoor_score', 'gold', count(*), count(DISTINCT forecast_date),
        (SELECT max(ingested_at) FROM newest_hours) FROM outdoors),
scores AS (
    SELECT 'weather_forecast_error_fact' AS tabla,
        {exact_mean("error_max_c", 12, 2)} AS error_promedio_c,
        {exact_mean("if(acierto_lluvia, 100, 0)", 4, 1)} AS precision_lluvia_pct
    FROM errors)
SELECT tabla, capa, filas, dias, if(filas > 0, loaded, NULL) AS ultima_ingesta,
    CASE WHEN filas = 0 THEN 'sin datos' WHEN loaded > '2025-04-01 23:00:00' THEN 'verde'
        WHEN loaded > '2025-04-01 21:00:00' THEN 'amarillo' ELSE 'rojo' END AS estado,
    error_promedio_c, precision_lluvia_pct
FROM sizes LEFT JOIN scores USING (tabla)
"""

WEATHER_CURRENT_CONDITIONS = f"""
WITH {_VIEWS}
SELECT *,
    CASE WHEN weather_code IN (0, 1) THEN 'despejado' WHEN weather_code IN (2, 3) THEN 'nublado'
        WHEN weather_code IN (45, 48) THEN 'niebla'
        WHEN weather_code IN (51, 53, 55) THEN 'llovizna'
        WHEN weather_code IN (61, 63, 65, 80, 81, 82) THEN 'lluvia'
        WHEN weather_code IN (71, 73, 75, 77, 85, 86) THEN 'nieve'
        WHEN weather_code IN (95, 96, 99) THEN 'tormenta' END AS categoria,
    weather_code IN (65, 75, 82, 86, 95, 96, 99) AS es_alerta
FROM observed_days WHERE fecha = (SELECT max(fecha) FROM observed_days) AND categoria IS NOT NULL
"""

WEATHER_FORECAST_ACCURACY = f"""
WITH {_VIEWS}
SELECT if(grouping(city) = 1, 'all', 'city') AS scope, coalesce(city, '*') AS city,
    count(*) AS evaluaciones, avg(error_max_c) AS error_promedio_c,
    count(*) FILTER (error_max_c = 0) AS sin_error,
    avg(100 * acierto_lluvia::INTEGER) AS precision_lluvia_pct
FROM errors GROUP BY ROLLUP (city)
"""

_PIVOT_COLUMNS = ", ".join(
    f"max({measure}) FILTER (age = {7 - day}) AS {prefix}_{day}"
    for prefix, measure in [
        ("temp", "avg_temperature"),
        ("rain", "total_precipitation"),
    ]
    for day in range(1, 8)
)

WEATHER_CITY_PIVOT = f"""
WITH {_VIEWS}
SELECT city, {_PIVOT_COLUMNS}, avg(outdoor_score) AS avg_outdoor_score
FROM (SELECT *, max(forecast_date) OVER () - forecast_date AS age FROM outdoors)
WHERE age < 7 GROUP BY 1
"""

WEATHER_ALERT_OVERVIEW = f"""
WITH {_VIEWS}
SELECT city, count(*) AS pronosticos, max(temp_max) AS temp_max_pico,
    min(temp_min) AS temp_min_pico, max(lluvia_mm) AS lluvia_max_mm,
    max(amplitud_termica) AS amplitud_max,
    count(*) FILTER (alerta_climatica = 'Alerta Calor') AS alertas_calor,
    count(*) FILTER (alerta_climatica = 'Alerta Frío') AS alertas_frio,
    count(*) FILTER (alerta_climatica = 'Alerta Lluvia') AS alertas_lluvia
FROM alerts GROUP BY 1
"""

WEATHER_OUTLOOK_KPIS = f"""
SELECT count(*) AS cities, avg(avg_temp_max) AS avg_temp_max, max(max_temp_max) AS max_temp_max,
    sum(total_precipitation) AS total_precipitation,
    first(city ORDER BY rainy_days DESC, city) AS rainiest_city
FROM ({WEATHER_CITY_SUMMARY})
"""

WEATHER_TEMPERATURE_RANGES = f"""
WITH {_VIEWS}
SELECT city, fecha, 'Máxima' AS tipo, temp_max_real_c AS temperatura FROM observed_days
UNION ALL SELECT city, fecha, 'Mínima', temp_min_real_c FROM observed_days
"""

WEATHER_OUTDOOR_KPIS = f"""
WITH {_VIEWS}
SELECT city, count(*) AS days, {exact_mean("avg_temperature", 12, 2)} AS avg_temperature,
    max(max_temperature) AS max_temperature, min(min_temperature) AS min_temperature,
    sum(total_precipitation) AS total_precipitation,
    {exact_mean("avg_wind_speed", 12, 2)} AS avg_wind_speed,
    first(forecast_date ORDER BY outdoor_score DESC, forecast_date) AS best_day
FROM outdoors GROUP BY 1
"""
