"""DuckDB reference SQL for the exact monitoring results, used to verify the queries in tests."""

from cupel.plans.duckdb_terms import mixed_date, money
from cupel.plans.sales.sql import SALES_VIEWS

_COLUMNS = [
    "venta_id",
    "cliente_id",
    "producto",
    "sucursal",
    "precio",
    "cantidad",
    "total",
    "fecha",
    "cliente_email",
]
_TEXTS = f"[{', '.join(f'{name}::VARCHAR' for name in _COLUMNS)}]"

_PROFILE = f"""
trimmed_rows AS (
    SELECT [nullif(trim(text, ' '), '') FOR text IN {_TEXTS}] AS cells FROM ventas_raw),
tallies AS (
    SELECT column_name, cell, count(*) AS n,
        regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?') AS is_number, {mixed_date("cell")} AS day
    FROM (SELECT unnest({_COLUMNS}) AS column_name, unnest(cells) AS cell FROM trimmed_rows)
    GROUP BY 1, 2),
figures AS (
    SELECT column_name, sum(n) AS total, sum(if(cell IS NULL, 0, n)) AS present,
        count(cell) AS distinct_values, max(n) FILTER (cell IS NOT NULL) AS commonest,
        sum(if(is_number, n, 0)) AS numbers, sum(if(day IS NULL, 0, n)) AS dates,
        min(day) AS first_day, max(day) AS last_day
    FROM tallies GROUP BY 1),
report AS (
    SELECT column_name,
        CASE WHEN 5 * dates >= 4 * total THEN 'date_like'
            WHEN column_name IN ('venta_id', 'cliente_id') OR 5 * numbers >= 4 * total
                THEN 'numeric'
            ELSE 'categorical' END AS role,
        role <> 'date_like' AND 20 * distinct_values >= 19 * total AS id_like,
        (total - present)::BIGINT AS nulls, distinct_values,
        (total - present) / total AS null_rate, distinct_values / total AS unique_ratio,
        CASE role WHEN 'categorical' THEN commonest / present END AS top1_share,
        (present - CASE role WHEN 'numeric' THEN numbers WHEN 'date_like' THEN dates END)::BIGINT
            AS non_parseable,
        CASE role WHEN 'date_like' THEN first_day END AS min_date,
        CASE role WHEN 'date_like' THEN last_day END AS max_date
    FROM figures)
"""

PROFILE_COLUMN_REPORT = f"WITH {_PROFILE} SELECT * FROM report"

PROFILE_TRUST_SCORE = f"""
WITH {_PROFILE},
candidates AS (
    SELECT list(column_name ORDER BY abs(unique_ratio - 0.15), column_name)
            FILTER (role = 'categorical') AS named,
        list(column_name ORDER BY list_position({_COLUMNS}, column_name))
            FILTER (role = 'date_like') AS dated
    FROM report),
keyed AS (
    SELECT cells, (SELECT [named[1], coalesce(dated[1], named[2])] FROM candidates) AS key
    FROM trimmed_rows)
SELECT count(*) AS total_rows, sum(9 - list_count(cells))::BIGINT AS null_cells,
    count(*) - count(DISTINCT cells) AS duplicate_rows,
    any_value(key[1] || ',' || key[2]) AS business_key,
    if(business_key IS NULL, 0, count(*) - count(DISTINCT
        [cells[list_position({_COLUMNS}, name)] FOR name IN key])) AS duplicate_keys,
    greatest(0, 100 * (1 - 0.6 * null_cells / (9 * total_rows) - 0.25 * duplicate_rows / total_rows
        - 0.15 * duplicate_keys / total_rows)) AS trust_score
FROM keyed
"""

PROFILE_NUMERIC_SUMMARY = """
WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT * EXCLUDE (
        id, symbol, name, ath_date, atl_date, last_updated, ingested_at, snapshot_ts)
        FROM crypto_markets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
summary AS (
    SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05,
        quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
        quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max_value
    FROM cells GROUP BY 1)
SELECT summary.*, count(*) FILTER (p75 > p25
    AND x NOT BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)) AS outliers
FROM summary JOIN cells USING (column_name) GROUP BY ALL
"""

QUALITY_SIX_DIMENSIONS = f"""
WITH {SALES_VIEWS},
scores AS (
    SELECT unnest(['completeness', 'uniqueness', 'validity', 'consistency', 'accuracy',
            'freshness']) AS check_name,
        unnest([
            100 * count(cliente_id) / nullif(count(*), 0),
            100 * count(DISTINCT venta_id) / nullif(count(*), 0),
            avg(if(fecha BETWEEN DATE '2020-01-01' AND DATE '2025-04-01', 100, 0)),
            avg(100 * (cliente_id IN (SELECT cliente_id FROM clientes_raw))::INTEGER),
            avg(100 * ({money("total")} = precio::DECIMAL(24,4) * cantidad)::INTEGER),
            epoch(TIMESTAMP '2025-04-01 12:00:00' - max(ingested_at)) / 3600]) AS score,
        unnest([95, 100, 100, 98, 99, 24])::DOUBLE AS threshold
    FROM typed_sales)
SELECT *, if((score >= threshold) <> (check_name = 'freshness'), 'PASS', 'WARN') AS status
FROM scores
"""

_LINES = f"""
SELECT ingested_at::DATE AS load_date,
    array_to_string([coalesce(text, 'None') FOR text IN {_TEXTS}], '|') AS line,
    array_to_string([coalesce(strlen(text) || ':' || text, '-') FOR text IN {_TEXTS}], '') AS sized
FROM ventas_raw
"""

LOAD_FINGERPRINT = f"""
SELECT load_date, count(*) AS row_count,
    upper(sha256('{",".join(_COLUMNS)}' || chr(10) || string_agg(line, chr(10) ORDER BY line))[:8])
        AS fingerprint
FROM ({_LINES}) GROUP BY 1
"""

LOAD_CHECKSUM = f"""
SELECT load_date, count(*) AS row_count,
    printf('%015X', (sum(('0x' || sha256(sized)[:15])::BIGINT) % {16**15})::BIGINT) AS checksum
FROM ({_LINES}) GROUP BY 1
"""
