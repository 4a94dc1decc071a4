"""DuckDB reference SQL that the tests use to verify the station queries."""

from cupel.plans.duckdb_terms import (
    double,
    exact_mean,
    divide_half_up,
    integer,
    json_field,
    valid_json,
)


def _normalize_spaces(expr: str) -> str:
    return f"nullif(trim(regexp_replace({expr}, ' +', ' ', 'g'), ' '), '')"


READING_VIEWS = f"""
readings AS (
    SELECT *, {json_field("doc", "name")} AS station_name,
        {double(json_field("doc", "latitude"))} AS latitude,
        {double(json_field("doc", "longitude"))} AS longitude,
        {integer(json_field("doc", "free_bikes"))} AS free_bikes,
        {integer(json_field("doc", "empty_slots"))} AS empty_slots
    FROM (SELECT *, {valid_json("station_payload")} AS doc FROM station_snapshots)),
status AS (
    SELECT station_id, ingested_at AS snapshot_at, network_id, network_name, city, country,
        station_name, latitude, longitude, free_bikes, empty_slots,
        free_bikes + coalesce(empty_slots, 0) AS total_slots,
        {integer(json_field("doc", "extra.ebikes"))} AS ebikes,
        TRY_CAST({json_field("doc", "extra.has_ebikes")} AS BOOLEAN) AS has_ebikes,
        {divide_half_up("free_bikes", "total_slots", 5, 4)} AS occupancy_rate,
        free_bikes = 0 AS is_empty, coalesce(empty_slots, 0) = 0 AS is_full, ingestion_id, doc
    FROM readings
    WHERE free_bikes >= 0 AND (empty_slots < 0) IS NOT TRUE
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND {json_field("doc", "extra.renting")} IS DISTINCT FROM '0'
        AND lower({json_field("doc", "extra.online")}) IS DISTINCT FROM 'false'
    QUALIFY ingestion_id = min(ingestion_id) OVER (PARTITION BY station_id, ingested_at)),
latest AS (
    SELECT DISTINCT ON (station_id) *,
        CASE WHEN occupancy_rate >= 0.67 THEN 'Con bicis'
            WHEN occupancy_rate >= 0.34 THEN 'A medias' ELSE 'Sin bicis' END AS nivel
    FROM status ORDER BY snapshot_at DESC),
dim_network AS (
    SELECT DISTINCT ON (network_id) network_id, network_name, city
    FROM status ORDER BY snapshot_at DESC, station_id),
hourly AS (
    SELECT station_id, network_id, date_trunc('hour', snapshot_at) AS hour_bucket,
        count(*) AS snapshots, {exact_mean("free_bikes", 12, 2)} AS avg_free_bikes,
        min(free_bikes) AS min_free_bikes, max(free_bikes) AS max_free_bikes,
        {exact_mean("empty_slots", 12, 2)} AS avg_empty_slots,
        {exact_mean("occupancy_rate", 5, 4)} AS avg_occupancy,
        {exact_mean("is_empty::INTEGER", 5, 4)} AS pct_time_empty,
        {exact_mean("is_full::INTEGER", 5, 4)} AS pct_time_full
    FROM status GROUP BY 1, 2, 3)
"""

_LANDED_PAYLOADS = f"""
WITH answers AS (
    SELECT *, {valid_json("response_json")} AS doc,
        json_extract(doc, '$.network.stations[*]') AS stations
    FROM bike_responses WHERE endpoint = 'network' AND network_id IS NOT NULL AND status_code = 200)
SELECT response_id, (i - 1)::INTEGER AS position, network_id,
    {json_field("doc", "network.name")} AS network_name,
    {json_field("doc", "network.location.city")} AS city,
    {json_field("doc", "network.location.country")} AS country,
    {json_field("stations[i]", "id")} AS station_id, {json_field("stations[i]", "name")} AS station_name,
    ts AS ingested_at, stations[i]::VARCHAR AS station_payload
FROM (SELECT *, generate_subscripts(stations, 1) AS i FROM answers) WHERE station_id IS NOT NULL
"""

# Exclude the station payload because equivalent JSON can be serialized differently.
LANDED_STATIONS = f"SELECT * EXCLUDE (station_payload) FROM ({_LANDED_PAYLOADS})"

STATION_STATUS_LOAD = (
    f"WITH {READING_VIEWS} SELECT * EXCLUDE (ingestion_id, doc) FROM status"
)

STATION_DIMENSION_MERGE = f"""
WITH {READING_VIEWS}
SELECT station_id, network_id, dim_network.network_name, station_name, latest.city, country,
    latitude, longitude, total_slots, first_seen, snapshot_at AS last_seen
FROM latest JOIN dim_network USING (network_id)
JOIN (SELECT station_id, min(snapshot_at) AS first_seen FROM status GROUP BY 1) USING (station_id)
"""

STATION_CURRENT_STATE = f"""
WITH {READING_VIEWS}
SELECT station_id, network_id, station_name, city, latitude, longitude, free_bikes, empty_slots,
    total_slots, occupancy_rate, snapshot_at, nivel,
    least(greatest(total_slots, 5), 40) * 2.5::DOUBLE AS marker_size
FROM latest
"""

STATION_HOURLY_FACT = f"""
WITH {READING_VIEWS}
SELECT *, hour_bucket >= (
    SELECT date_trunc('hour', max(ingested_at)) - INTERVAL 3 HOUR FROM station_snapshots
) AS refreshed
FROM hourly
"""

# A skipped valid reading is never newer than the latest loaded one, so a run's watermark is the
# timestamp of the latest valid reading from earlier runs.
STATION_INCREMENTAL_REFRESH = f"""
WITH polls AS (FROM station_snapshots),
delivered AS (
    SELECT *, 1 + (ingestion_id >= (
        SELECT ingestion_id FROM polls ORDER BY ingested_at DESC, 1 LIMIT 1))::INTEGER AS run
    FROM polls
    UNION ALL BY NAME
    SELECT * EXCLUDE (station_name), 3 AS run, (SELECT max(ingestion_id) FROM polls)
        + row_number() OVER (ORDER BY response_id, position) AS ingestion_id
    FROM ({_LANDED_PAYLOADS})),
{READING_VIEWS.replace("FROM station_snapshots", "FROM delivered")},
sound AS (SELECT status.*, run AS own_run FROM status JOIN delivered USING (ingestion_id)),
runs AS (
    SELECT run, (SELECT max(snapshot_at) FROM sound WHERE own_run < run) AS watermark,
        (SELECT date_trunc('hour', max(ingested_at)) - INTERVAL 3 HOUR
            FROM delivered WHERE delivered.run <= numbers.run) AS trailing_from
    FROM (VALUES (1), (2), (3)) numbers (run)),
silver AS (
    SELECT sound.*, date_trunc('hour', snapshot_at) AS bucket FROM sound JOIN runs ON run = own_run
    WHERE watermark IS NULL OR snapshot_at > watermark),
written AS (
    SELECT run AS written_in, network_id, station_id, bucket, count(*) AS snapshots
    FROM silver JOIN runs ON own_run <= run AND (run = 1 OR bucket >= trailing_from) GROUP BY ALL),
facts AS (
    SELECT run, network_id, count(*) FILTER (written_in = run) AS facts_written,
        count(*) AS fact_rows, sum(snapshots)::BIGINT AS covered
    FROM (SELECT DISTINCT ON (run, network_id, station_id, bucket) *
        FROM written JOIN runs ON written_in <= run ORDER BY written_in DESC)
    GROUP BY ALL),
live AS (
    SELECT run, network_id, count(*) AS stations, sum(free_bikes)::BIGINT AS bikes
    FROM (SELECT DISTINCT ON (run, station_id) *
        FROM silver JOIN runs ON own_run <= run ORDER BY snapshot_at DESC)
    GROUP BY ALL),
loaded AS (
    SELECT run, network_id, count(*) FILTER (own_run = run) AS inserted, count(*) AS stored
    FROM silver JOIN runs ON own_run <= run GROUP BY ALL),
arrived AS (
    SELECT runs.run, network_id, watermark, count(*) FILTER (delivered.run = runs.run) AS received,
        count(*) FILTER (delivered.run = runs.run AND ingested_at <= watermark) AS skipped
    FROM delivered JOIN runs ON delivered.run <= runs.run GROUP BY ALL)
SELECT arrived.*, coalesce(inserted, 0) AS inserted, coalesce(facts_written, 0) AS facts_written,
    coalesce(stations, 0) AS stations, coalesce(bikes, 0) AS bikes,
    coalesce(fact_rows, 0) AS fact_rows, coalesce(stored, 0) - coalesce(covered, 0) AS uncovered
FROM arrived LEFT JOIN loaded USING (run, network_id) LEFT JOIN live USING (run, network_id)
LEFT JOIN facts USING (run, network_id)
"""

STATION_NETWORK_KPIS = f"""
WITH {READING_VIEWS}
SELECT network_id, count(*) AS stations, sum(free_bikes)::BIGINT AS bikes,
    sum(total_slots)::BIGINT AS slots, max(snapshot_at) AS last_update,
    avg(100 * is_empty::INTEGER) AS pct_empty, avg(100 * is_full::INTEGER) AS pct_full,
    count(*) FILTER (nivel = 'Sin bicis') AS sin_bicis,
    count(*) FILTER (nivel = 'A medias') AS a_medias,
    count(*) FILTER (nivel = 'Con bicis') AS con_bicis,
    if(pct_empty >= pct_full, 'empty', 'full') AS main_problem
FROM latest GROUP BY 1
"""

STATION_SYSTEM_KPIS = f"""
WITH {READING_VIEWS}
SELECT count(DISTINCT network_id) AS networks, count(*) AS stations,
    coalesce(sum(free_bikes), 0)::BIGINT AS bikes,
    {exact_mean("100 * (free_bikes = 0)::INTEGER", 4, 1)} AS pct_empty,
    {exact_mean("100 * (empty_slots = 0)::INTEGER", 4, 1)} AS pct_full
FROM latest
"""

STATION_HOUR_OF_DAY_PATTERN = f"""
WITH {READING_VIEWS}
SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY empty_pct DESC, hora) = 1 AS is_worst
FROM (
    SELECT network_id, hour(hour_bucket)::INTEGER AS hora,
        {exact_mean("100 * avg_occupancy", 4, 1)} AS occupancy_pct,
        {exact_mean("100 * pct_time_empty", 4, 1)} AS empty_pct
    FROM hourly GROUP BY 1, 2)
"""

STATION_CRITICAL_RANKING = f"""
WITH {READING_VIEWS},
boards AS (
    SELECT network_id, 'empty' AS board, station_id,
        {exact_mean("100 * pct_time_empty", 4, 1)} AS pct_time
    FROM hourly GROUP BY 1, 2, 3
    UNION ALL
    SELECT network_id, 'full', station_id, {exact_mean("100 * pct_time_full", 4, 1)}
    FROM hourly GROUP BY 1, 2, 3)
SELECT network_id, board, row_number() OVER worst::INTEGER AS position, station_id, station_name,
    pct_time
FROM boards JOIN (SELECT station_id, station_name FROM latest) USING (station_id)
WHERE network_id IN (
    SELECT network_id FROM hourly GROUP BY 1 HAVING count(DISTINCT hour_bucket) >= 3)
WINDOW worst AS (PARTITION BY network_id, board ORDER BY pct_time DESC, station_id)
QUALIFY row_number() OVER worst <= 10
"""

STATION_CITY_COMPARISON = f"""
WITH {READING_VIEWS}
SELECT city, count(DISTINCT network_id) AS networks, count(DISTINCT station_id) AS stations,
    {exact_mean("100 * avg_occupancy", 4, 1)} AS occupancy_pct
FROM hourly JOIN dim_network USING (network_id) GROUP BY 1
"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"avg(pct_time_empty) FILTER (hour(hour_bucket) = {hour}) AS h{hour:02}"
    for hour in range(24)
)

STATION_EMPTY_HEATMAP = f"""
WITH {READING_VIEWS} SELECT station_id, {_HOUR_PIVOT_COLUMNS} FROM hourly GROUP BY 1
"""

STATION_USAGE_ABT = f"""
WITH {READING_VIEWS},
usage AS (
    SELECT station_id, count(*) AS snapshots, avg(free_bikes) AS avg_free_bikes,
        min(free_bikes) AS min_free_bikes, max(free_bikes) AS max_free_bikes,
        avg(occupancy_rate) AS avg_occupancy, avg(is_empty::INTEGER) AS share_empty,
        avg(is_full::INTEGER) AS share_full,
        coalesce(abs(sum(occupancy_rate - 0.5)) > 0.1 * count(occupancy_rate), false) AS is_critical
    FROM status GROUP BY 1)
SELECT station_id, {_normalize_spaces("station_name")} AS station_name,
    {_normalize_spaces(json_field("doc", "extra.address"))} AS address,
    {integer(json_field("doc", "extra.slots"))} AS slots,
    TRY_CAST({json_field("doc", "extra.virtual")} AS BOOLEAN) AS is_virtual,
    usage.* EXCLUDE (station_id)
FROM latest JOIN usage USING (station_id)
"""
