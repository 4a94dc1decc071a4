"""DuckDB reference SQL used by the tests to verify the market queries."""

from cupel.plans.duckdb_terms import (
    double,
    finite,
    integer,
    json_field,
    minute_timestamp,
    title_case,
    trimmed,
    valid_json,
)
from cupel.plans.market.bronze import CONTRACT

_NUMERIC_COLUMNS = [field.name for field in CONTRACT.columns if field.type == "double"]
_DAY = f"({minute_timestamp('snapshot_ts', ' ')})::DATE"
_TITLE = title_case(trimmed("name"), r"\pL\p{Nd}")
_COIN_COLUMNS = ", ".join(
    f"{double(json_field('coin', name)) if name in _NUMERIC_COLUMNS else json_field('coin', name)} AS {name}"
    for name in CONTRACT.names
)


def _validation_query(bronze: str, tiebreakers: str = "") -> str:
    return f"""
    SELECT *, nullif(concat_ws(',',
        if(symbol IS NULL, 'symbol', NULL), if(name IS NULL, 'name', NULL),
        if(current_price IS NULL, 'current_price', NULL),
        if(last_updated IS NULL, 'last_updated', NULL), if(ds IS NULL, 'ds', NULL)), '') AS reasons
    FROM (
        SELECT id, snapshot_ts, ingested_at, {_DAY} AS ds,
            upper({trimmed("symbol")}) AS symbol, {_TITLE} AS name,
            {trimmed("ath_date")} AS ath_date, {trimmed("atl_date")} AS atl_date,
            {trimmed("last_updated")} AS last_updated,
            {", ".join(f"{finite(name)} AS {name}" for name in _NUMERIC_COLUMNS)}
        FROM {bronze}
        QUALIFY row_number() OVER (
            PARTITION BY id, snapshot_ts ORDER BY ingested_at DESC {tiebreakers}) = 1)"""


MARKET_VIEWS = f"""
judged AS ({_validation_query("crypto_markets")}),
silver AS (SELECT * FROM judged WHERE reasons IS NULL),
facts AS (
    SELECT id AS crypto_id, snapshot_ts, strftime(ds, '%Y%m%d')::INTEGER AS fecha_id,
        quarter(ds)::INTEGER AS trimestre, dayname(ds) AS dia_semana,
        isodow(ds) > 5 AS es_fin_de_semana, current_price, high_24h, low_24h, price_change_24h,
        high_24h - low_24h AS spread_24h, spread_24h / nullif(current_price, 0) * 100 AS spread_pct,
        price_change_percentage_24h, market_cap_change_percentage_24h, market_cap, total_volume,
        fully_diluted_valuation, circulating_supply,
        circulating_supply / nullif(total_supply, 0) AS supply_ratio, market_cap_rank,
        market_cap / nullif(fully_diluted_valuation, 0) AS fdv_ratio,
        ath_change_percentage AS ath_distance_pct, atl_change_percentage AS atl_distance_pct
    FROM silver),
history AS (
    SELECT crypto_id, avg(current_price) AS avg_price,
        coalesce(stddev_samp(current_price), 0) AS price_std,
        avg(spread_pct) AS avg_spread_pct, count(*) AS n_snapshots
    FROM facts GROUP BY 1),
coins AS (
    SELECT crypto_id AS id, current_price, market_cap, total_volume, price_change_percentage_24h,
        market_cap_rank, high_24h, low_24h, spread_24h, spread_pct, circulating_supply,
        supply_ratio, ath_distance_pct, atl_distance_pct, fdv_ratio,
        avg_price, price_std, avg_spread_pct, n_snapshots,
        current_price / nullif(total_volume, 0) AS price_to_volume_ratio,
        round(market_cap / nullif(sum(market_cap) OVER (), 0) * 100, 4) AS market_dominance,
        CASE WHEN abs(price_change_percentage_24h) < 2 THEN 'baja'
            WHEN abs(price_change_percentage_24h) < 5 THEN 'media'
            ELSE 'alta' END AS volatility_category,
        CASE WHEN market_cap_rank <= 10 THEN 'top_10' WHEN market_cap_rank <= 25 THEN 'top_25'
            ELSE 'rest' END AS market_cap_tier,
        CASE WHEN current_price < 1 THEN 'micro' WHEN current_price < 100 THEN 'small'
            WHEN current_price < 10000 THEN 'medium' ELSE 'large' END AS price_tier
    FROM (SELECT DISTINCT ON (crypto_id) * FROM facts ORDER BY snapshot_ts DESC)
    JOIN history USING (crypto_id)),
dim_crypto AS (
    SELECT DISTINCT ON (id) id AS crypto_id, symbol, name, max_supply, total_supply,
        ath, ath_date, atl, atl_date
    FROM silver ORDER BY snapshot_ts DESC)
"""

_LANDED_COINS = f"""
WITH answers AS (
    SELECT response_id, fetched_at, json_extract({valid_json("body")}, '$[*]') AS coins
    FROM market_responses WHERE endpoint = 'markets' AND status_code = 200),
loaded AS (
    SELECT response_id, fetched_at, unnest(coins) AS coin, generate_subscripts(coins, 1) AS place
    FROM answers
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN coins])
        AND list_has_all(flatten([json_keys(item) FOR item IN coins]),
            ['id', 'symbol', 'name', 'current_price', 'last_updated']))
SELECT response_id, place, {_COIN_COLUMNS},
    fetched_at AS ingested_at, date_trunc('minute', fetched_at) AS snapshot_ts
FROM loaded
"""

MARKET_BRONZE_INGEST = f"SELECT * EXCLUDE (place) FROM ({_LANDED_COINS})"

MARKET_GLOBAL_INGEST = f"""
SELECT response_id,
    {integer(json_field("data", "active_cryptocurrencies"), "BIGINT")} AS active_cryptocurrencies,
    {integer(json_field("data", "markets"), "BIGINT")} AS markets,
    {double(json_field("data", "total_market_cap.usd"))} AS total_market_cap_usd,
    {double(json_field("data", "total_volume.usd"))} AS total_volume_usd,
    {double(json_field("data", "market_cap_percentage.btc"))} AS btc_dominance,
    {double(json_field("data", "market_cap_percentage.eth"))} AS eth_dominance,
    {double(json_field("data", "market_cap_change_percentage_24h_usd"))} AS market_cap_change_pct_24h,
    fetched_at AS ingested_at, date_trunc('minute', fetched_at) AS snapshot_ts
FROM (SELECT *, json_extract({valid_json("body")}, '$.data') AS data FROM market_responses)
WHERE endpoint = 'global' AND status_code = 200 AND json_type(data) = 'OBJECT'
"""

MARKET_SILVER_LOAD = f"""
WITH {MARKET_VIEWS}
SELECT id, snapshot_ts, ingested_at, ds, symbol, name, current_price, market_cap, ath_date,
    last_updated, if(reasons IS NULL, 'silver', 'quarantine') AS status, reasons
FROM judged
"""

MARKET_QUALITY_GATE = f"""
WITH {MARKET_VIEWS},
loaded AS (SELECT {_DAY} AS ds, count(*) AS bronze_rows FROM crypto_markets GROUP BY 1)
SELECT ds, bronze_rows, bronze_rows - count(*) AS duplicates,
    count(DISTINCT snapshot_ts) AS snapshots, count(*) - count(reasons) AS silver_rows,
    count(reasons) AS quarantined_rows, 100 * silver_rows / count(*) AS success_pct,
    100 * (2 * count(*) + {" + ".join(f"count({name})" for name in CONTRACT.names)})
        / (26 * count(*)) AS quality_score,
    CASE WHEN quality_score >= 95 THEN 'PROCESS_TO_SILVER'
        WHEN quality_score >= 85 THEN 'PROCESS_WITH_WARNING' ELSE 'HALT_AND_ALERT' END AS decision
FROM judged JOIN loaded USING (ds) GROUP BY 1, 2
"""

MARKET_QUARANTINE_REASONS = f"""
WITH {MARKET_VIEWS}
SELECT ds, coalesce(reasons, 'accepted') AS outcome, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY ds) AS share_pct
FROM judged GROUP BY 1, 2
"""

MARKET_DAY_BACKFILL = f"""
WITH {MARKET_VIEWS},
flagged AS (
    SELECT *, ingested_at[:10] = max(ingested_at[:10]) OVER () AS is_new FROM crypto_markets),
earlier AS ({_validation_query("(SELECT * FROM flagged WHERE NOT is_new)")}),
compared AS (
    SELECT ds, was.ingested_at AS was_at, silver.ingested_at AS is_at
    FROM (SELECT * FROM earlier WHERE reasons IS NULL) was
    FULL JOIN silver USING (ds, id, snapshot_ts)),
days AS (SELECT {_DAY} AS ds, bool_or(is_new) AS rebuilt FROM flagged GROUP BY 1)
SELECT ds, rebuilt, count(was_at) AS rows_before, count(is_at) AS rows_after,
    count(is_at) FILTER (was_at IS NULL) AS added, count(was_at) FILTER (is_at IS NULL) AS removed,
    count(*) FILTER (was_at <> is_at) AS changed
FROM days LEFT JOIN compared USING (ds) WHERE ds IS NOT NULL GROUP BY 1, 2
"""

MARKET_COIN_DIMENSION = f"WITH {MARKET_VIEWS} SELECT * FROM dim_crypto"

MARKET_SNAPSHOT_FACT = f"WITH {MARKET_VIEWS} SELECT * FROM facts"

MARKET_GLOBAL_DAILY_FACT = f"""
SELECT DISTINCT ON (fecha_id) strftime({_DAY}, '%Y%m%d')::INTEGER AS fecha_id,
    total_market_cap_usd, total_volume_usd, btc_dominance, eth_dominance,
    active_cryptocurrencies, markets, market_cap_change_pct_24h
FROM global_market WHERE {_DAY} IS NOT NULL
ORDER BY ingested_at DESC, snapshot_ts DESC
"""

MARKET_ABT = f"""
WITH {MARKET_VIEWS},
whole AS (SELECT * FROM global_market ORDER BY snapshot_ts DESC, ingested_at DESC LIMIT 1)
SELECT coins.*, total_market_cap_usd AS global_total_market_cap,
    btc_dominance AS global_btc_dominance, market_cap_change_pct_24h AS global_market_change_24h,
    round(market_cap / nullif(total_market_cap_usd, 0) * 100, 6) AS real_market_share
FROM coins LEFT JOIN whole ON true
"""

_TIMESTAMPS_AS_TEXT = """* REPLACE (strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at,
    strftime(snapshot_ts, '%Y-%m-%d %H:%M') AS snapshot_ts)"""

MARKET_END_TO_END_RUN = f"""
WITH bronze AS (
    FROM crypto_markets
    UNION ALL BY NAME SELECT {_TIMESTAMPS_AS_TEXT} FROM ({_LANDED_COINS}) WHERE id IS NOT NULL),
whole AS (
    FROM global_market UNION ALL BY NAME SELECT {_TIMESTAMPS_AS_TEXT} FROM ({MARKET_GLOBAL_INGEST})),
judged AS ({_validation_query("bronze", ", response_id DESC, place DESC")}),
silver AS (SELECT * FROM judged WHERE reasons IS NULL),
sizes (tabla, filas, ultima_ingesta, huerfanos) AS (
    SELECT 'bronze.crypto_markets', count(*), max(ingested_at), NULL::BIGINT FROM bronze
    UNION ALL SELECT 'bronze.global_market', count(*), max(ingested_at), NULL FROM whole
    UNION ALL SELECT 'silver.crypto_markets', count(*), max(ingested_at), NULL FROM silver
    UNION ALL SELECT 'silver.quarantine_crypto_markets', count(*), max(ingested_at), NULL
        FROM judged WHERE reasons IS NOT NULL
    UNION ALL SELECT 'gold.dim_crypto', count(DISTINCT id), NULL, NULL FROM silver
    UNION ALL SELECT 'gold.dim_tiempo', count(DISTINCT ds), NULL, NULL FROM silver
    UNION ALL SELECT 'gold.fact_crypto_markets', count(*), NULL, 0 FROM silver
    UNION ALL SELECT 'gold.fact_global_market', count(DISTINCT {_DAY}), NULL, NULL FROM whole
    UNION ALL SELECT 'gold.gold_abt_crypto', count(DISTINCT id), NULL, NULL FROM silver)
SELECT *, if(filas = 0, 'ALERT', 'OK') AS estado FROM sizes
"""

MARKET_OVERVIEW_KPIS = f"""
WITH {MARKET_VIEWS},
tracked AS (
    SELECT count(*) AS coins, sum(market_cap) AS total_market_cap,
        sum(total_volume) AS total_volume, avg(price_change_percentage_24h) AS avg_change_pct
    FROM coins),
whole AS (SELECT * FROM ({MARKET_GLOBAL_DAILY_FACT}) ORDER BY fecha_id DESC LIMIT 1)
SELECT tracked.*, total_market_cap_usd AS global_market_cap, total_volume_usd AS global_volume,
    active_cryptocurrencies, btc_dominance, eth_dominance,
    100 - btc_dominance - eth_dominance AS altcoin_dominance
FROM tracked LEFT JOIN whole ON true
"""


def _leaderboard_query(
    name: str, measure: str, direction: str, limit: int | str, predicate: str = "true"
) -> str:
    return f"""(SELECT '{name}' AS board,
        row_number() OVER (ORDER BY {measure} {direction}, id)::INTEGER AS position,
        id AS crypto_id, {measure} AS value
    FROM coins WHERE {measure} IS NOT NULL AND {predicate} ORDER BY 2 LIMIT {limit})"""


MARKET_LEADERBOARDS = f"""
WITH {MARKET_VIEWS},
boards AS (
    {_leaderboard_query("market_cap", "market_cap", "DESC", 10)}
    UNION ALL {_leaderboard_query("gainers", "price_change_percentage_24h", "DESC", 5)}
    UNION ALL {_leaderboard_query("losers", "price_change_percentage_24h", "ASC", 5)}
    UNION ALL {_leaderboard_query("spread", "spread_pct", "DESC", 15)}
    UNION ALL {_leaderboard_query("ath_distance", "ath_distance_pct", "ASC", 20)}
    UNION ALL {_leaderboard_query("ranking", "market_cap", "DESC", "ALL", "market_cap_rank <= 50")})
SELECT board, position, crypto_id, name, symbol, value FROM boards JOIN dim_crypto USING (crypto_id)
"""

MARKET_PRICE_SCREENER = f"""
WITH {MARKET_VIEWS},
newest AS (SELECT DISTINCT ON (crypto_id) * FROM facts ORDER BY snapshot_ts DESC)
SELECT crypto_id,
    row_number() OVER (ORDER BY market_cap DESC NULLS LAST, crypto_id)::INTEGER AS position,
    market_cap_rank, name, symbol, current_price, market_cap, total_volume,
    price_change_percentage_24h, high_24h, low_24h,
    dense_rank() OVER (ORDER BY name) <= 3 AS compared
FROM newest JOIN (SELECT crypto_id, name, symbol FROM dim_crypto) USING (crypto_id)
WHERE current_price BETWEEN 1 AND 10000 AND market_cap_rank <= 50
"""

MARKET_DOMINANCE_TOP_OTHERS = f"""
WITH {MARKET_VIEWS},
ranked AS (
    SELECT *, least(row_number() OVER (ORDER BY market_dominance DESC, id), 11) AS place
    FROM coins WHERE market_cap IS NOT NULL AND market_dominance IS NOT NULL)
SELECT place::INTEGER AS position, if(place = 11, 'Otros (' || count(*) || ')', min(id)) AS label,
    count(*) AS coins, sum(market_cap) AS market_cap,
    round(sum(market_dominance), 4) AS market_dominance
FROM ranked GROUP BY place
"""

MARKET_TIER_SHARES = f"""
WITH {MARKET_VIEWS},
tiers AS (
    SELECT dimension, unnest(labels) AS category, generate_subscripts(labels, 1) AS place
    FROM (VALUES ('market_cap_tier', ['top_10', 'top_25', 'rest']),
        ('price_tier', ['micro', 'small', 'medium', 'large']),
        ('volatility_category', ['baja', 'media', 'alta'])) listed (dimension, labels))
SELECT dimension, category, place::INTEGER AS position, count(id) AS coins,
    coalesce(sum(market_cap), 0) AS market_cap,
    round(100 * coalesce(sum(market_cap), 0)
        / (SELECT nullif(sum(market_cap), 0) FROM coins), 2) AS share_pct
FROM tiers LEFT JOIN coins ON category IN (market_cap_tier, price_tier, volatility_category)
GROUP BY 1, 2, 3
"""

MARKET_PRICE_DRIFT = f"""
WITH {MARKET_VIEWS},
daily AS (
    SELECT ds, count(*) AS row_count, count(DISTINCT id) AS coins, min(current_price) AS min_price,
        max(current_price) AS max_price, avg(current_price) AS avg_price
    FROM silver GROUP BY 1)
SELECT *, if(lag(ds) OVER days = ds - 1, lag(avg_price) OVER days, NULL) AS previous_avg_price,
    100 * (avg_price - previous_avg_price) / nullif(previous_avg_price, 0) AS drift_pct
FROM daily WINDOW days AS (ORDER BY ds)
"""

MARKET_PANEL_FEATURES = f"""
WITH {MARKET_VIEWS},
closes AS (
    SELECT *, last_value(total_volume IGNORE NULLS) OVER (PARTITION BY id ORDER BY ds) AS volume
    FROM (SELECT DISTINCT ON (id, ds) * FROM silver ORDER BY snapshot_ts DESC))
SELECT id AS crypto_id, ds AS fecha, current_price,
    current_price / nullif(lag(current_price, 1) OVER days, 0) - 1 AS ret_1d,
    current_price / nullif(lag(current_price, 3) OVER days, 0) - 1 AS ret_3d,
    volume / nullif(lag(volume) OVER days, 0) - 1 AS vol_chg, market_cap_rank AS mcap_rank,
    (lead(current_price) OVER days > current_price)::INTEGER AS target_next
FROM closes WINDOW days AS (PARTITION BY id ORDER BY ds)
QUALIFY target_next IS NOT NULL
"""
