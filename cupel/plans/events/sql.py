"""DuckDB reference SQL used by the tests to verify the event queries."""

from cupel.plans.duckdb_terms import trimmed

EVENTS_DAILY_ACTIVITY = f"""
WITH cleaned AS (
    SELECT ts::DATE AS fecha, hour(ts) AS hora, user_id,
        coalesce(lower({trimmed("event_type")}), 'sin dato') AS event_type,
        CASE WHEN isfinite(value) AND value >= 0 THEN value END AS usable
    FROM events WHERE ts IS NOT NULL),
fenced AS (
    SELECT *, quantile_cont(usable, 0.25) OVER kind AS p25,
        quantile_cont(usable, 0.75) OVER kind AS p75,
        count(*) OVER (PARTITION BY fecha, event_type, hora) AS hour_count,
        CASE WHEN p25 = p75 OR usable <= p75 + 1.5 * (p75 - p25) THEN usable END AS kept
    FROM cleaned WINDOW kind AS (PARTITION BY event_type))
SELECT fecha, event_type, count(*) AS event_count, count(DISTINCT user_id) AS users,
    first(hora ORDER BY hour_count DESC, hora)::INTEGER AS peak_hour,
    count(*) - count(kept) AS rejected, count(*) FILTER (kept < 20) AS bajo,
    count(*) FILTER (kept >= 20 AND kept < 50) AS medio, count(*) FILTER (kept >= 50) AS alto,
    avg(kept) AS avg_value, max(kept) AS max_value
FROM fenced GROUP BY 1, 2
"""
