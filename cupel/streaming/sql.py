"""DuckDB reference SQL that the tests compare with each streaming query's final output."""

from cupel.plans.sales.sql import SALES_VIEWS
from cupel.plans.stations.sql import READING_VIEWS

STREAM_STATION_STATUS = f"""
WITH {READING_VIEWS}
SELECT station_id, snapshot_at, network_id, free_bikes, empty_slots, total_slots, occupancy_rate,
    is_empty, is_full
FROM status
"""

STREAM_STATION_HOURLY = f"WITH {READING_VIEWS} SELECT * FROM hourly"

STREAM_STATION_CURRENT = f"""
WITH {READING_VIEWS}
SELECT station_id, network_id, station_name, free_bikes, empty_slots, total_slots, occupancy_rate,
    snapshot_at, ingestion_id
FROM latest
"""

STREAM_LATE_READINGS = """
SELECT ingestion_id, network_id, station_id, ingested_at,
    max(ingested_at) OVER earlier AS stream_clock,
    date_trunc('hour', stream_clock) - INTERVAL 3 HOUR AS cutoff
FROM station_snapshots
WINDOW earlier AS (ORDER BY ingestion_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY ingested_at < cutoff
"""

STREAM_NETWORK_ACTIVITY = f"""
WITH {READING_VIEWS}
SELECT network_id, hour_bucket, sum(snapshots)::BIGINT AS readings FROM hourly GROUP BY 1, 2
"""

STREAM_VENTAS_QUARANTINE = f"""
WITH {SALES_VIEWS}
SELECT ingested_at::DATE AS load_date, coalesce(reasons, 'accepted') AS outcome,
    count(*) AS records, 100 * count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS share_pct
FROM judged_sales GROUP BY 1, 2
"""
