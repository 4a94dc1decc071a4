"""DuckDB reference SQL used by the tests to verify the governed metrics query."""

from cupel.plans.market.sql import MARKET_VIEWS
from cupel.plans.sales.sql import SALES_VIEWS

GOVERNED_METRICS = f"""
WITH {SALES_VIEWS}, {MARKET_VIEWS},
sales_periods AS (
    SELECT grain, date_trunc(grain, fecha)::DATE AS period_start, sum(monto)::DOUBLE AS revenue,
        avg(monto) AS avg_ticket, count(DISTINCT cliente_id)::DOUBLE AS customers
    FROM (SELECT *, unnest(['day', 'month', 'quarter']) AS grain FROM accepted_sales)
    GROUP BY 1, 2),
period_closes AS (
    SELECT DISTINCT ON (grain, period_start, id)
        grain, date_trunc(grain, ds)::DATE AS period_start, market_cap
    FROM (SELECT *, unnest(['day', 'month', 'quarter']) AS grain FROM silver)
    ORDER BY snapshot_ts DESC)
SELECT unnest(['revenue', 'avg_ticket', 'customers']) AS metric, grain, period_start,
    unnest([revenue, avg_ticket, customers]) AS value
FROM sales_periods
UNION ALL
SELECT 'market_cap', grain, period_start, sum(market_cap) FROM period_closes GROUP BY 2, 3
"""
