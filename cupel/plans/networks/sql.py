"""DuckDB reference SQL used to verify the directory and contract queries in tests."""

from cupel.plans.duckdb_terms import double, json_field, valid_json
from cupel.plans.stations.sql import READING_VIEWS

_COORDINATE_RULES = """list_filter([
    if(abs(latitude) > 90, 'latitude_range', NULL),
    if(abs(longitude) > 180, 'longitude_range', NULL),
    if(name IS NULL, 'name_not_null', NULL)], lambda rule: rule IS NOT NULL)"""

CONTRACT_VIEWS = f"""
{READING_VIEWS},
edges AS (
    SELECT barrio_id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM barrios)),
sides AS (
    SELECT *, (x2 - x1) * (latitude - y1) - (longitude - x1) * (y2 - y1) AS side
    FROM (SELECT DISTINCT latitude, longitude FROM readings)
    JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)),
contained AS (
    SELECT latitude, longitude, barrio_id, nombre AS barrio, comuna
    FROM sides JOIN barrios USING (barrio_id) GROUP BY ALL
    HAVING sum(CASE WHEN y2 > latitude AND side > 0 THEN 1
            WHEN y1 > latitude AND side < 0 THEN -1 ELSE 0 END) <> 0
        AND NOT bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))),
judged_networks AS (
    SELECT *, {_COORDINATE_RULES} AS broken
    FROM (SELECT network_id, ts::DATE AS ds, name, city, country,
            {double("latitude")} AS latitude, {double("longitude")} AS longitude, href, ts
        FROM bike_networks QUALIFY ts = max(ts) OVER (PARTITION BY ds))),
closing_polls AS (
    SELECT *, ingested_at::DATE AS ds FROM readings
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY network_id, ds)),
judged_stations AS (
    SELECT DISTINCT ON (station_id, ds) station_id, ds, network_id, station_name AS name,
        latitude, longitude, ingested_at AS ts, {_COORDINATE_RULES} AS broken
    FROM closing_polls ORDER BY ingested_at DESC, ingestion_id),
judged_availability AS (
    SELECT DISTINCT ON (station_id, ts) station_id, ingested_at AS ts, ingested_at::DATE AS ds,
        network_id, free_bikes, empty_slots,
        100 * free_bikes::DOUBLE / nullif(free_bikes::DOUBLE + empty_slots, 0) AS free_bikes_pct,
        {json_field("doc", "timestamp")} AS timestamp_api,
        list_filter([if(free_bikes < 0, 'free_bikes_non_negative', NULL),
            if(empty_slots < 0, 'empty_slots_non_negative', NULL)],
            lambda rule: rule IS NOT NULL) AS broken
    FROM readings ORDER BY ingestion_id),
networks AS (SELECT * EXCLUDE (broken) FROM judged_networks WHERE broken = []),
stations AS (SELECT * EXCLUDE (ts, broken) FROM judged_stations WHERE broken = []),
availability AS (SELECT * EXCLUDE (broken) FROM judged_availability WHERE broken = []),
placed_stations AS (
    SELECT stations.*, barrio, comuna FROM stations
    LEFT JOIN (SELECT DISTINCT ON (latitude, longitude) * FROM contained ORDER BY barrio_id)
        USING (latitude, longitude)),
rule_breaks (target_table, rule_name, entity_id, ts, ds) AS (
    SELECT 'networks', unnest(broken), network_id, ts, ds FROM judged_networks
    UNION ALL SELECT 'stations', unnest(broken), station_id, ts, ds FROM judged_stations
    UNION ALL SELECT 'station_availability', unnest(broken), station_id, ts, ds
        FROM judged_availability)
"""

NETWORK_DIRECTORY_INGEST = f"""
WITH pages AS (
    SELECT response_id, ts, json_extract({valid_json("response_json")}, '$.networks[*]') AS entries
    FROM bike_responses WHERE endpoint = 'networks' AND status_code = 200)
SELECT DISTINCT ON (network_id, ts) {json_field("entry", "id")} AS network_id, ts, ts::DATE AS ds,
    {json_field("entry", "name")} AS name, {json_field("entry", "location.city")} AS city,
    {json_field("entry", "location.country")} AS country,
    {json_field("entry", "location.latitude")} AS latitude,
    {json_field("entry", "location.longitude")} AS longitude,
    {json_field("entry", "href")} AS href, {json_field("entry", "company")} AS company
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS i FROM pages)
WHERE network_id IS NOT NULL ORDER BY response_id DESC, i DESC
"""

NETWORK_ASOF_SNAPSHOT = """
WITH polls AS (
    SELECT network_id, ingested_at AS run_ts, count(*) AS readings
    FROM station_snapshots GROUP BY 1, 2),
timed AS (
    SELECT polls.*, ts FROM polls ASOF JOIN (SELECT DISTINCT ts FROM bike_networks) ON run_ts >= ts)
SELECT network_id, run_ts, ts AS snapshot_ts, entry.ts IS NOT NULL AS listed,
    name, city, country, readings
FROM timed LEFT JOIN bike_networks entry USING (network_id, ts)
"""

STATION_BARRIO_ASSIGNMENT = f"""
WITH {CONTRACT_VIEWS}
SELECT DISTINCT station_id, station_name AS name, latitude, longitude, barrio_id, barrio, comuna
FROM readings LEFT JOIN contained USING (latitude, longitude)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

CONTRACT_DAILY_NETWORKS = f"WITH {CONTRACT_VIEWS} SELECT * FROM networks"

CONTRACT_DAILY_STATIONS = f"WITH {CONTRACT_VIEWS} SELECT * FROM placed_stations"

CONTRACT_STATION_AVAILABILITY = f"WITH {CONTRACT_VIEWS} SELECT * FROM availability"

# The format of a quarantined record is unspecified, so the `record` column is omitted.
RULE_BREAKS = f"WITH {CONTRACT_VIEWS} SELECT * FROM rule_breaks"


def _build_primary_key_check(name: str, table: str, key: str) -> str:
    return f"SELECT '{name}', count(*), count(*) - count(DISTINCT ({key})) FROM {table}"


def _build_foreign_key_check(table: str, parent: str, key: str) -> str:
    orphan_count_sql = f"SELECT count(*) FROM {table} ANTI JOIN {parent} USING ({key})"
    return f"SELECT 'fk_{table}_{parent}', count(*), ({orphan_count_sql}) FROM {table}"


CONTRACT_KEY_INTEGRITY = f"""
WITH {CONTRACT_VIEWS},
audits (check_name, rows_checked, violations) AS (
    {_build_primary_key_check("pk_networks", "networks", "network_id, ds")}
    UNION ALL {_build_primary_key_check("pk_stations", "stations", "station_id, ds")}
    UNION ALL {_build_primary_key_check("pk_availability", "availability", "station_id, ts")}
    UNION ALL {_build_primary_key_check("pk_bronze", "station_snapshots", "station_id, ingested_at")}
    UNION ALL {_build_foreign_key_check("stations", "networks", "network_id, ds")}
    UNION ALL {_build_foreign_key_check("availability", "networks", "network_id, ds")}
    UNION ALL {_build_foreign_key_check("availability", "stations", "station_id, ds")}
    UNION ALL SELECT 'check_availability_pct', count(*),
        count(*) FILTER (free_bikes_pct NOT BETWEEN 0 AND 100) FROM availability)
SELECT *, violations = 0 AS passed FROM audits
"""

CONTRACT_TABLE_BUILD = f"""
WITH {CONTRACT_VIEWS},
requests AS (
    SELECT ts::DATE AS ds, (endpoint NOT IN ('network', 'networks'))::INTEGER
        + ((status_code BETWEEN 100 AND 599) IS NOT TRUE)::INTEGER AS breaks
    FROM bike_responses),
closings AS (
    SELECT ds, arg_max(free_bikes IS NULL, ts)::INTEGER AS breaks
    FROM availability SEMI JOIN stations USING (station_id, ds) GROUP BY station_id, ds),
outcomes (target_table, ds, stored, breaks) AS (
    SELECT 'networks', ds, 1, 0 FROM networks
    UNION ALL SELECT 'stations', ds, 1, 0 FROM stations
    UNION ALL SELECT 'station_availability', ds, 1, 0 FROM availability
    UNION ALL SELECT 'requests', ds, (breaks = 0)::INTEGER, breaks FROM requests
    UNION ALL SELECT 'gold.station_closings', ds, 1 - breaks, breaks FROM closings
    UNION ALL SELECT target_table, ds, 0, 1 FROM rule_breaks)
SELECT target_table, ds, sum(stored)::BIGINT AS stored_rows, sum(breaks)::BIGINT AS rule_breaks
FROM outcomes GROUP BY 1, 2
"""
