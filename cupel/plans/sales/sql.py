"""DuckDB reference SQL that the tests use to validate the sales queries."""

from cupel.plans.duckdb_terms import (
    SPANISH_DAYS,
    iso_date,
    mixed_date,
    money,
    title_case,
    trimmed,
)

_QUANTITY = f"""CASE WHEN {trimmed("cantidad")} IS NULL THEN 1
    WHEN {money("cantidad")} % 1 = 0 THEN ({money("cantidad")})::INTEGER END"""

SALES_VIEWS = f"""
typed_sales AS (
    SELECT * REPLACE (
        {money("precio")} AS precio,
        {_QUANTITY} AS cantidad,
        {mixed_date(trimmed("fecha"))} AS fecha),
        {iso_date(trimmed("fecha"))} AS fecha_iso,
        {title_case("trim(producto, ' ')")} AS titulo
    FROM ventas_raw),
branch_sales AS (
    SELECT venta_id, cliente_id, cantidad, fecha,
        upper({trimmed("producto")}) AS producto, upper({trimmed("sucursal")}) AS sucursal,
        coalesce(precio, 0)::DECIMAL(24,4) * cantidad AS monto
    FROM typed_sales),
read_sales AS (
    SELECT venta_id, cliente_id, titulo AS producto, precio, cantidad, fecha_iso AS fecha,
        lower({trimmed("cliente_email")}) AS cliente_email, ingested_at, fecha AS any_date
    FROM typed_sales),
judged_sales AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN (venta_id > 0) IS NOT TRUE THEN 'venta_id' END,
        CASE WHEN (length(producto) >= 2) IS NOT TRUE THEN 'producto' END,
        CASE WHEN (precio > 0) IS NOT TRUE THEN 'precio' END,
        CASE WHEN (cantidad >= 1) IS NOT TRUE THEN 'cantidad' END,
        CASE WHEN fecha IS NULL THEN 'fecha' END,
        CASE WHEN NOT regexp_full_match(cliente_email, '[^ @]+@[^ @.]+([.][^ @.]+)+')
            THEN 'cliente_email' END), '') AS reasons
    FROM read_sales),
accepted_sales AS (
    SELECT *, precio::DECIMAL(24,4) * cantidad AS monto FROM judged_sales WHERE reasons IS NULL)
"""

VENTAS_BASIC_CLEAN = f"""
WITH {SALES_VIEWS}
SELECT venta_id, cliente_id, coalesce(titulo, 'Desconocido') AS producto, precio, cantidad, fecha,
    coalesce(lower(trim(cliente_email, ' ')), '') AS cliente_email,
    precio IS NOT NULL AS calidad_precio, fecha IS NOT NULL AS calidad_fecha,
    precio IS NOT NULL AND fecha IS NOT NULL AS registro_valido
FROM typed_sales
"""

VENTAS_CONTRACT_SPLIT = f"""
WITH {SALES_VIEWS}
SELECT * EXCLUDE (ingested_at, any_date, reasons),
    if(reasons IS NULL, 'accepted', 'quarantined') AS status, reasons
FROM judged_sales
"""

VENTAS_BRANCH_STAR = f"""
WITH {SALES_VIEWS},
facts AS (
    SELECT venta_id, dense_rank() OVER (ORDER BY sucursal)::INTEGER AS sucursal_id, sucursal,
        round(monto, 2)::DECIMAL(20,2) AS monto_final, cantidad AS items_vendidos, fecha,
        monthname(fecha) AS nombre_mes
    FROM branch_sales WHERE sucursal IS NOT NULL)
SELECT row_number() OVER (
    ORDER BY fecha, sucursal_id, venta_id, monto_final, items_vendidos) AS fact_id, *
FROM facts
"""

VENTAS_PRODUCT_STAR = f"""
WITH {SALES_VIEWS}
SELECT venta_id, cliente_id, dense_rank() OVER (ORDER BY producto)::INTEGER AS producto_id,
    producto, strftime(fecha, '%Y%m%d')::INTEGER AS fecha_id, year(fecha)::INTEGER AS anio,
    month(fecha)::INTEGER AS mes, quarter(fecha)::INTEGER AS trimestre,
    dayname(fecha) AS dia_semana, precio, cantidad, monto::DECIMAL(24,4) AS monto_total
FROM accepted_sales
"""

VENTAS_CONTRACT_REPROCESS = f"""
WITH {SALES_VIEWS},
twice AS (
    SELECT *, precio::DECIMAL(24,4) * cantidad AS monto, reasons IS NULL AS before,
        coalesce(reasons, 'fecha') = 'fecha' AND any_date IS NOT NULL AS sound
    FROM judged_sales),
decided AS (
    SELECT *, sound AND 1 = row_number() OVER (
        PARTITION BY venta_id, sound ORDER BY ingested_at, NOT before, monto) AS after
    FROM twice)
SELECT ingested_at::DATE AS load_date,
    count(*) FILTER (before AND after) AS kept, count(*) FILTER (after > before) AS released,
    count(*) FILTER (before > after) AS withdrawn,
    count(*) FILTER (NOT (before OR after)) AS rejected,
    sum(if(before, monto, 0))::DECIMAL(34,4) AS monto_before,
    sum(if(after, monto, 0))::DECIMAL(34,4) AS monto_after
FROM decided GROUP BY 1
"""

CALENDAR_FULL_DIMENSION = f"""
WITH {SALES_VIEWS},
days AS (
    SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM accepted_sales)
SELECT strftime(fecha, '%Y%m%d')::INTEGER AS fecha_id, fecha, year(fecha)::INTEGER AS anio,
    month(fecha)::INTEGER AS mes, 'Q' || quarter(fecha) AS trimestre,
    {SPANISH_DAYS}[isodow(fecha)] AS dia_semana, isodow(fecha) > 5 AS es_fin_de_semana,
    strftime(fecha, '%m-%d') IN ('01-01', '05-01', '12-25') AS es_feriado,
    count(venta_id) AS ventas
FROM days LEFT JOIN accepted_sales USING (fecha)
GROUP BY fecha
"""

VENTAS_MONTHLY_BEST_SELLERS = f"""
WITH {SALES_VIEWS},
monthly AS (
    SELECT year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes, producto,
        sum(monto) AS monto_total
    FROM accepted_sales GROUP BY ALL)
SELECT anio, mes, row_number() OVER best::INTEGER AS position, producto, monto_total,
    sum(monto_total) OVER (PARTITION BY anio, mes) AS monto_mes,
    100 * monto_total / monto_mes AS share_pct
FROM monthly
WINDOW best AS (PARTITION BY anio, mes ORDER BY monto_total DESC, producto)
QUALIFY row_number() OVER best <= 5
"""
