"""DuckDB reference SQL used by the tests to verify the customer queries."""

from cupel.plans.duckdb_terms import exact_mean, trimmed
from cupel.plans.sales.sql import SALES_VIEWS

_AS_OF = "(SELECT max(ingested_at)::DATE FROM ventas_raw)"

_VIEWS = f"""
records AS (
    SELECT cliente_id, nombre, edad, {trimmed("ciudad")} AS ciudad,
        coalesce(upper({trimmed("pais")}), 'SIN DATO') AS pais,
        {trimmed("segmento")} AS segmento, updated_at
    FROM clientes_raw
    QUALIFY change_id = max(change_id) OVER (PARTITION BY cliente_id, updated_at)),
openings AS (
    SELECT * FROM records
    QUALIFY [ciudad, pais, segmento] IS DISTINCT FROM
        lag([ciudad, pais, segmento]) OVER (PARTITION BY cliente_id ORDER BY updated_at)),
versions AS (
    SELECT cliente_id, row_number() OVER life::INTEGER AS version, ciudad, pais, segmento,
        updated_at AS fecha_inicio, lead(updated_at) OVER life AS fecha_fin,
        fecha_fin IS NULL AS version_activa
    FROM openings WINDOW life AS (PARTITION BY cliente_id ORDER BY updated_at))
"""

CUSTOMER_SCD2_HISTORY = f"WITH {_VIEWS} SELECT * FROM versions"

CUSTOMER_SCD_CURRENT = f"""
WITH {_VIEWS},
moves AS (
    SELECT cliente_id, lag(ciudad) OVER life AS ciudad_anterior, updated_at AS ciudad_cambiada_at
    FROM records WINDOW life AS (PARTITION BY cliente_id ORDER BY updated_at)
    QUALIFY row_number() OVER life > 1 AND ciudad IS DISTINCT FROM ciudad_anterior)
SELECT *
FROM (SELECT DISTINCT ON (cliente_id) * FROM records ORDER BY updated_at DESC)
LEFT JOIN (SELECT DISTINCT ON (cliente_id) * FROM moves ORDER BY ciudad_cambiada_at DESC)
    USING (cliente_id)
"""

VENTAS_BY_CUSTOMER_VERSION = f"""
WITH {SALES_VIEWS}, {_VIEWS}
SELECT year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes,
    coalesce(pais, 'SIN DATO') AS pais, coalesce(segmento, 'SIN DATO') AS segmento,
    count(*) AS ventas, count(DISTINCT s.cliente_id) AS clientes, sum(monto) AS monto_total
FROM accepted_sales s
LEFT JOIN versions v ON v.cliente_id = s.cliente_id
    AND fecha_inicio <= fecha::TIMESTAMP AND fecha::TIMESTAMP < coalesce(fecha_fin, 'infinity')
GROUP BY 1, 2, 3, 4
"""


def _most_frequent(column: str) -> str:
    return f"""(SELECT {column} FROM branch_sales own
        WHERE own.cliente_id = totals.cliente_id AND {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


VENTAS_CUSTOMER_FEATURES = f"""
WITH {SALES_VIEWS},
totals AS (
    SELECT cliente_id, count(*) AS num_compras_totales, sum(monto)::DOUBLE AS lifetime_value,
        avg(monto) AS ticket_promedio, min(monto)::DOUBLE AS ticket_minimo,
        max(monto)::DOUBLE AS ticket_maximo, sum(cantidad)::BIGINT AS items_totales_comprados,
        avg(cantidad) AS items_promedio_por_compra, min(fecha) AS primera_compra,
        max(fecha) AS ultima_compra, (max(fecha) - min(fecha))::INTEGER AS dias_como_cliente,
        ({_AS_OF} - max(fecha))::INTEGER AS dias_desde_ultima_compra,
        count(DISTINCT producto) AS productos_distintos_comprados,
        count(DISTINCT sucursal) AS sucursales_distintas_visitadas
    FROM branch_sales WHERE cliente_id IS NOT NULL GROUP BY 1)
SELECT *, {_most_frequent("producto")} AS producto_favorito,
    {_most_frequent("sucursal")} AS sucursal_favorita,
    if(dias_desde_ultima_compra <= 60, 1, 0) AS is_cliente_activo,
    if(lifetime_value > avg(lifetime_value) OVER (), 1, 0) AS is_high_value_customer
FROM totals
"""

VENTAS_CUSTOMER_SEGMENTS = f"""
WITH {SALES_VIEWS}
SELECT cliente_id, count(*) AS total_compras, sum(monto) AS monto_total,
    {exact_mean("monto", 22, 2)} AS ticket_promedio,
    min(fecha) AS primera_compra, max(fecha) AS ultima_compra,
    ({_AS_OF} - max(fecha))::INTEGER AS recencia_dias,
    CASE WHEN monto_total <= 100 THEN 'Bronze' WHEN monto_total <= 1000 THEN 'Silver'
        ELSE 'Gold' END AS segmento_valor
FROM accepted_sales WHERE cliente_id IS NOT NULL GROUP BY 1
"""

CHURN_ABT = f"""
WITH {SALES_VIEWS}, {_VIEWS}
SELECT cliente_id, edad, ciudad, segmento, count(monto) AS total_compras,
    coalesce(sum(monto), 0) AS gasto_total, coalesce(avg(monto), 0) AS ticket_promedio,
    coalesce({_AS_OF} - max(fecha), 999)::INTEGER AS dias_sin_comprar,
    if(coalesce({_AS_OF} - max(fecha), 999) > 60, 1, 0) AS churn
FROM (SELECT DISTINCT ON (cliente_id) * FROM records ORDER BY updated_at DESC)
LEFT JOIN accepted_sales USING (cliente_id)
GROUP BY 1, 2, 3, 4
"""

CUSTOMER_TRAILING_FEATURES = f"""
WITH {SALES_VIEWS},
earlier AS (
    SELECT day.cliente_id, day.fecha, day.fecha - sale.fecha AS age, monto
    FROM (SELECT DISTINCT cliente_id, fecha FROM accepted_sales) day
    JOIN accepted_sales sale ON sale.cliente_id = day.cliente_id AND sale.fecha <= day.fecha)
SELECT cliente_id, fecha,
    count(*) FILTER (age < 30) AS compras_30d, count(*) FILTER (age < 60) AS compras_60d,
    count(*) FILTER (age < 90) AS compras_90d, sum(monto) FILTER (age < 30) AS monto_30d,
    sum(monto) FILTER (age < 60) AS monto_60d, sum(monto) FILTER (age < 90) AS monto_90d,
    min(nullif(age, 0))::INTEGER AS dias_desde_anterior
FROM earlier GROUP BY 1, 2
"""
