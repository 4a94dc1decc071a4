"""DuckDB reference SQL that the tests use to verify the zone queries."""

from cupel.plans.duckdb_terms import exact_mean
from cupel.plans.networks.sql import CONTRACT_VIEWS

_VIEWS = f"""
{CONTRACT_VIEWS},
dim_station AS (
    SELECT DISTINCT ON (station_id) * EXCLUDE (ds),
        format('{{}}_{{}}', coalesce(comuna::VARCHAR, 'sin_comuna'),
            coalesce(replace(lower(barrio), ' ', '_'), 'sin_barrio')) AS zona_id
    FROM placed_stations ORDER BY ds DESC),
classed AS (
    SELECT *, strftime(ts, '%Y%m%d%H')::BIGINT AS time_id,
        3 * free_bikes < 2 * empty_slots AS short, 2 * free_bikes > 3 * empty_slots AS ample
    FROM availability),
occupancy AS (
    SELECT time_id, station_id, network_id, coalesce(zona_id, 'sin_comuna_sin_barrio') AS zona_id,
        count(*) AS cantidad_observaciones,
        {exact_mean("free_bikes", 12, 2)} AS free_bikes_promedio,
        {exact_mean("empty_slots", 12, 2)} AS empty_slots_promedio,
        avg(free_bikes_pct) AS free_bikes_pct_promedio,
        max(free_bikes_pct) AS free_bikes_pct_maxima, min(free_bikes_pct) AS free_bikes_pct_minima,
        {exact_mean("short::INTEGER", 5, 4)} AS porcentaje_tiempo_devolucion,
        {exact_mean("(short = ample)::INTEGER", 5, 4)} AS porcentaje_tiempo_equilibrada,
        {exact_mean("ample::INTEGER", 5, 4)} AS porcentaje_tiempo_alquiler
    FROM classed LEFT JOIN dim_station USING (station_id, network_id)
    WHERE free_bikes_pct IS NOT NULL GROUP BY 1, 2, 3, 4),
current_roles AS (
    SELECT DISTINCT ON (station_id, network_id) station_id, network_id, time_id, ts,
        free_bikes AS free_bikes_actuales, empty_slots AS empty_slots_actuales,
        free_bikes_pct AS free_bikes_pct_actual,
        CASE WHEN short THEN 'Estación de devolución'
            WHEN ample OR free_bikes_pct IS NULL THEN 'Estación de alquiler'
            ELSE 'Estación equilibrada' END AS tipo_estacion_actual,
        coalesce(short OR ample, false) AS estado_critico_actual
    FROM classed ORDER BY ts DESC),
local_hours AS (
    SELECT zona_id, station_id, timezone('America/Argentina/Buenos_Aires',
            timezone('UTC', strptime(time_id::VARCHAR, '%Y%m%d%H'))) AS moment,
        unnest(['free_bikes', 'empty_slots']) AS metrica,
        unnest([free_bikes_promedio, empty_slots_promedio]) AS amount
    FROM occupancy)
"""

ZONE_STATION_DIMENSION = f"WITH {_VIEWS} SELECT * FROM dim_station"

ZONE_HOURLY_OCCUPANCY_FACT = f"WITH {_VIEWS} SELECT * FROM occupancy"

ZONE_STATION_CURRENT_TYPE = f"WITH {_VIEWS} SELECT * FROM current_roles"

ZONE_TIME_BAND_PROFILE = f"""
WITH {_VIEWS}
SELECT zona_id, if(isodow(moment) > 5, 'Fin de semana', 'Semana') AS tipo_dia,
    CASE hour(moment) // 6 WHEN 1 THEN 'Mañana (6-12)' WHEN 2 THEN 'Tarde (12-18)'
        ELSE 'Noche (18-6)' END AS franja,
    metrica, avg(amount) AS promedio
FROM local_hours GROUP BY ALL
"""

ZONE_CRITICAL_HOURS = f"""
WITH {_VIEWS}
SELECT zona_id, metrica, row_number() OVER scarcest::INTEGER AS position, hora, promedio
FROM (
    SELECT zona_id, metrica, hour(moment)::INTEGER AS hora,
        {exact_mean("amount", 12, 2)} AS promedio
    FROM local_hours GROUP BY 1, 2, 3)
WINDOW scarcest AS (PARTITION BY zona_id, metrica ORDER BY promedio, hora)
QUALIFY row_number() OVER scarcest <= 3
"""

ZONE_HOUR_DRILLDOWN = f"""
WITH {_VIEWS},
placed AS (
    SELECT if(isodow(moment) > 5, 'Fin de semana', 'Semana') AS day,
        'Comuna ' || comuna AS district,
        barrio AS place, hour(moment)::INTEGER AS hora, metrica, amount
    FROM local_hours LEFT JOIN dim_station USING (station_id)),
selections AS (
    SELECT if(grouping(day) = 1, 'Todos los días', day) AS tipo_dia,
        if(grouping(district) = 1, 'Todas las comunas', district) AS comuna,
        if(grouping(place) = 1, 'Todos los barrios', place) AS barrio,
        hora, count(*) // 2 AS fact_rows,
        sum(100 * amount) FILTER (metrica = 'free_bikes') / (50 * count(*)) AS avg_free_bikes,
        sum(100 * amount) FILTER (metrica = 'empty_slots') / (50 * count(*)) AS avg_empty_slots
    FROM placed GROUP BY hora, CUBE (day, district, place)),
ranked AS (
    SELECT *,
        row_number() OVER (selection ORDER BY avg_free_bikes, hora)::INTEGER AS bikes,
        row_number() OVER (selection ORDER BY avg_empty_slots, hora)::INTEGER AS slots
    FROM selections WHERE comuna IS NOT NULL AND barrio IS NOT NULL
    WINDOW selection AS (PARTITION BY tipo_dia, comuna, barrio))
SELECT * EXCLUDE (bikes, slots),
    if(bikes <= 3, bikes, NULL) AS bikes_position, if(slots <= 3, slots, NULL) AS slots_position
FROM ranked
"""

ZONE_STATION_ROLE_PROFILE = f"""
WITH {_VIEWS}
SELECT station_id, name AS station_name, barrio, comuna,
    {exact_mean("100 * porcentaje_tiempo_devolucion", 4, 1)} AS pct_tiempo_devolucion,
    {exact_mean("100 * porcentaje_tiempo_equilibrada", 4, 1)} AS pct_tiempo_equilibrada,
    {exact_mean("100 * porcentaje_tiempo_alquiler", 4, 1)} AS pct_tiempo_alquiler,
    {exact_mean("free_bikes_promedio", 11, 1)} AS avg_free_bikes,
    avg(free_bikes_pct_promedio) AS avg_free_bikes_pct
FROM occupancy JOIN dim_station USING (station_id) GROUP BY 1, 2, 3, 4
"""

ZONE_AVAILABILITY_MEANS = f"""
WITH {_VIEWS}
SELECT agrupacion, zona, count(*) AS stations, avg(free_bikes_actuales) AS avg_free_bikes,
    avg(empty_slots_actuales) AS avg_empty_slots
FROM (
    SELECT *, unnest(['barrio', 'comuna']) AS agrupacion,
        unnest([barrio, 'Comuna ' || comuna]) AS zona
    FROM current_roles JOIN dim_station USING (station_id))
WHERE zona IS NOT NULL GROUP BY 1, 2
"""

ZONE_ROLE_LEADERS = f"""
SELECT rol, row_number() OVER longest::INTEGER AS position, station_id, station_name, barrio,
    comuna, pct_tiempo
FROM ({ZONE_STATION_ROLE_PROFILE})
UNPIVOT (pct_tiempo FOR rol IN (pct_tiempo_devolucion AS devolucion,
    pct_tiempo_equilibrada AS equilibrada, pct_tiempo_alquiler AS alquiler))
WINDOW longest AS (PARTITION BY rol ORDER BY pct_tiempo DESC, station_id)
QUALIFY row_number() OVER longest <= 10
"""

ZONE_LIVE_KPIS = f"""
WITH {_VIEWS}
SELECT network_id, count(*) AS stations, sum(free_bikes_actuales)::BIGINT AS free_bikes,
    sum(empty_slots_actuales)::BIGINT AS empty_slots,
    count(*) FILTER (estado_critico_actual) AS unbalanced_stations,
    timezone('America/Argentina/Buenos_Aires', timezone('UTC', max(ts))) AS last_snapshot_local
FROM current_roles GROUP BY 1
"""
