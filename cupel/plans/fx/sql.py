"""Reference DuckDB SQL that the tests use to verify the exchange-rate queries.

JSON canonicalization only handles objects nested two levels deep, the most the API returns.
"""

from cupel.plans.duckdb_terms import divide_half_up, json_field, valid_json


def _sorted_json_object(document: str, key: str, value: str) -> str:
    members = f"[to_json({key}) || ':' || {value} FOR {key} IN list_sort(json_keys({document}))]"
    return f"'{{' || coalesce(array_to_string({members}, ','), '') || '}}'"


def _json_scalar(value: str) -> str:
    return (
        f"if(json_type({value}) = 'DOUBLE', {value}::DOUBLE::VARCHAR, {value}::VARCHAR)"
    )


_RATES_TEXT = _sorted_json_object(
    "rates", "code", _json_scalar("json_extract(rates, '/' || code)")
)
_TOP_LEVEL_VALUE = _json_scalar("json_extract(doc, '/' || name)")
_CANONICAL = _sorted_json_object(
    "doc", "name", f"if(name = 'rates', rates_text, {_TOP_LEVEL_VALUE})"
)
_ESCAPED = r"[if(unicode(c) > 126, printf('\u%04x', unicode(c)), c) FOR c IN split(canonical, '')]"

_VIEWS = f"""
usable AS (
    SELECT *, {_RATES_TEXT} AS rates_text
    FROM (SELECT response_id, ingested_at, {valid_json("raw_json")} AS doc,
            json_extract(doc, '$.rates') AS rates,
            TRY_CAST({json_field("doc", "timestamp")} AS BIGINT) AS api_timestamp
        FROM fx_responses)
    WHERE json_type(doc, '$.base') = 'VARCHAR' AND json_type(doc, '$.timestamp') = 'UBIGINT'
        AND api_timestamp <= 9999999999 AND json_type(rates) = 'OBJECT'),
payloads AS (
    SELECT DISTINCT ON (canonical) sha256(array_to_string({_ESCAPED}, '')) AS payload_hash,
        response_id, ingested_at, {json_field("doc", "base")} AS base_currency, api_timestamp,
        len(json_keys(rates))::INTEGER AS rate_count, rates
    FROM (SELECT *, {_CANONICAL} AS canonical FROM usable) ORDER BY ingested_at, response_id),
entries AS (
    SELECT *, unnest(json_keys(rates)) AS raw_code, unnest({json_field("rates", "*")}) AS raw_rate
    FROM payloads WHERE trim(base_currency, ' ') <> ''),
silver AS (
    SELECT DISTINCT ON (api_timestamp, currency_code) api_timestamp,
        upper(trim(raw_code, ' ')) AS currency_code, epoch_ms(api_timestamp * 1000) AS clear_ts,
        upper(trim(base_currency, ' ')) AS base_currency,
        TRY_CAST(round(TRY_CAST(raw_rate AS DECIMAL(38,20)), 6) AS DECIMAL(18,6)) AS exchange_rate,
        response_id, payload_hash AS source_payload_hash
    FROM entries WHERE currency_code <> '' AND exchange_rate > 0
    ORDER BY ingested_at, response_id, raw_code),
quotes AS (
    SELECT api_timestamp, own.currency_code, own.clear_ts,
        own.exchange_rate AS rate_per_usd, peso.exchange_rate AS ars_per_usd,
        (rate_per_usd::DECIMAL(30,6) * 1000000)::HUGEINT AS rate,
        (ars_per_usd::DECIMAL(30,6) * 1000000)::HUGEINT AS ars,
        lag(rate) OVER history AS old_rate, lag(ars) OVER history AS old_ars
    FROM silver own JOIN (FROM silver WHERE currency_code = 'ARS') peso USING (api_timestamp)
    WINDOW history AS (PARTITION BY own.currency_code ORDER BY api_timestamp)),
facts AS (
    SELECT api_timestamp, currency_code, clear_ts, hour(clear_ts)::INTEGER AS hour_of_day,
        isodow(clear_ts)::INTEGER AS day_of_week, rate_per_usd, ars_per_usd,
        {divide_half_up("ars", "rate", 24, 8)} AS ars_per_currency,
        {divide_half_up("rate", "ars", 24, 12)} AS currency_per_ars,
        {divide_half_up("100 * (ars * old_rate - old_ars * rate)", "old_ars * rate", 18, 6)}
            AS variation_pct_vs_previous
    FROM quotes)
"""

FX_BRONZE_INGEST = f"WITH {_VIEWS} SELECT * EXCLUDE (rates) FROM payloads"

FX_RATES_LOAD = f"WITH {_VIEWS} SELECT * FROM silver"

FX_CURRENCY_DIMENSION = f"""
WITH {_VIEWS}
SELECT currency_code, min(clear_ts) AS first_seen_at, max(clear_ts) AS last_seen_at,
    currency_code = 'ARS' AS is_ars
FROM silver GROUP BY 1
"""

FX_ARS_FACT = f"WITH {_VIEWS} SELECT * FROM facts"

FX_LATEST_MOVERS = f"""
WITH {_VIEWS},
latest AS (
    SELECT *, variation_pct_vs_previous AS change,
        row_number() OVER (ORDER BY ars_per_currency DESC, currency_code) AS by_price,
        row_number() OVER (ORDER BY abs(change) DESC, currency_code) AS by_change
    FROM facts WHERE api_timestamp = (SELECT max(api_timestamp) FROM facts)),
marked AS (SELECT *, by_change <= 15 AND change IS NOT NULL AS moves FROM latest)
SELECT currency_code, clear_ts, ars_per_currency, variation_pct_vs_previous,
    if(by_price <= 5 AND ars_per_currency IS NOT NULL, by_price, NULL)::INTEGER AS price_position,
    if(moves, by_change, NULL)::INTEGER AS mover_position,
    if(moves, row_number() OVER (PARTITION BY moves ORDER BY change, currency_code), NULL)::INTEGER
        AS chart_position,
    coalesce(abs(change) >= 5, false) AS alert
FROM marked
"""

FX_SELECTED_HISTORY = f"""
WITH {_VIEWS}
SELECT currency_code, clear_ts,
    CASE currency_code WHEN 'EUR' THEN 'Euro' WHEN 'CLP' THEN 'Peso chileno'
        WHEN 'UYU' THEN 'Peso uruguayo' ELSE currency_code END AS currency_name,
    currency_name ILIKE '%peso%' AS matches, ars_per_currency, variation_pct_vs_previous
FROM facts WHERE currency_code IN ('USD', 'EUR', 'BRL', 'CLP', 'UYU', 'GBP')
"""

FX_DAILY_OPEN_CLOSE = f"""
WITH {_VIEWS}
SELECT currency_code, clear_ts::DATE AS fecha, arg_min(exchange_rate, api_timestamp) AS apertura,
    arg_max(exchange_rate, api_timestamp) AS cierre, min(exchange_rate) AS minimo,
    max(exchange_rate) AS maximo, count(*) AS snapshots,
    100 * (cierre - apertura)::DOUBLE / apertura AS variacion_pct,
    if(minimo = maximo, 0, stddev_samp(exchange_rate)) AS volatilidad
FROM silver GROUP BY 1, 2
"""

FX_CROSS_RATES = f"""
WITH {_VIEWS},
closes AS (
    SELECT *, clear_ts::DATE AS fecha FROM silver
    QUALIFY api_timestamp = max(api_timestamp) OVER (PARTITION BY fecha))
SELECT sold.fecha, sold.currency_code AS from_code, bought.currency_code AS to_code, api_timestamp,
    bought.exchange_rate / sold.exchange_rate AS cross_rate
FROM closes sold JOIN closes bought USING (api_timestamp)
WHERE from_code <> to_code
"""
