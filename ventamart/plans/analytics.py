"""Sales, customer, survey and receivables analytics over the invoicing source.

Every report joins lines to headers on the canonical document key. Where the
output groups by header or customer attributes, lines are first aggregated per
document (partial aggregation happens before the shuffle), so the line/header
join moves one row per document. Ranks with ties use the salted two-phase top-k
so a hot group never lands in a single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    canon, date_literal, delay_class, delivery_delay, is_answer, month_label,
    nps_value, quarter_label, semester_label, ts_literal,
)
from ..operators.ranking import global_rank, top_k_with_ties
from ..sources import SalesSource
from .sales import (
    DOC_KEY, code_table, customer_geography, headers, line_totals_per_document, lines,
    product_hierarchy, product_sales,
)


def _doc_join_sql(line_alias: str = "de", doc_alias: str = "d") -> str:
    return (f"upper(rtrim({line_alias}.documento)) = upper(rtrim({doc_alias}.documento)) AND "
            f"upper(rtrim({line_alias}.tipo_doc)) = upper(rtrim({doc_alias}.tipo_doc))")


# ------------------------------------------------------------------ monthly sales by line

def sales_by_month_and_line_df(src: SalesSource) -> DataFrame:
    monthly = product_sales(src, {"anual": F.year("fecha"), "mes": F.month("fecha")})
    hier = product_hierarchy(src).select("prod_k", "linea_desc")
    return (monthly.join(hier, "prod_k", "left")
            .groupBy("anual", "mes", F.col("linea_desc").alias("linea"))
            .agg(F.sum("venta").alias("venta"), F.sum("lineas").alias("lineas")))


def sales_by_month_and_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by product line (null line when any product link is missing)."""
    return sales_by_month_and_line_df(SalesSource(spark, source_dir))


SALES_BY_MONTH_AND_LINE_SQL = f"""
SELECT CAST(year(d.fecha) AS INTEGER) AS anual, CAST(month(d.fecha) AS INTEGER) AS mes,
       l.descripcion AS linea, CAST(sum(de.cantidad * de.prec_unit) AS DECIMAL(38,4)) AS venta,
       count(*) AS lineas
FROM detadoc de JOIN documento d ON {_doc_join_sql()}
LEFT JOIN producto p ON upper(rtrim(p.producto)) = upper(rtrim(de.producto))
LEFT JOIN marca m ON upper(rtrim(m.marca)) = upper(rtrim(p.marca))
LEFT JOIN linea l ON upper(rtrim(l.linea)) = upper(rtrim(m.linea))
GROUP BY 1, 2, 3
"""


# ------------------------------------------------------------------ yearly sales by city

def sales_by_city_and_year_df(src: SalesSource) -> DataFrame:
    per_doc = line_totals_per_document(lines(src))
    docs = headers(src).select(*DOC_KEY, F.year("fecha").alias("anual"), "cli_k")
    # One row per (year, customer) before the customer lookup: a customer holding
    # many documents reaches that join as a few rows.
    per_customer = (per_doc.join(docs, DOC_KEY)
                    .groupBy("anual", "cli_k")
                    .agg(F.sum("venta").alias("venta"), F.count(F.lit(1)).alias("documentos")))
    geo = customer_geography(src).select("cli_k", "ciudad_nombre")
    return (per_customer.join(geo, "cli_k", "left")
            .groupBy("anual", F.col("ciudad_nombre").alias("ciudad"))
            .agg(F.sum("venta").alias("venta"),
                 F.sum("documentos").alias("documentos"),
                 F.countDistinct("cli_k").alias("clientes")))


def sales_by_city_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales, documents with lines and buying customers by customer city."""
    return sales_by_city_and_year_df(SalesSource(spark, source_dir))


SALES_BY_CITY_AND_YEAR_SQL = f"""
SELECT CAST(year(d.fecha) AS INTEGER) AS anual, ci.nombre AS ciudad,
       CAST(sum(de.cantidad * de.prec_unit) AS DECIMAL(38,4)) AS venta,
       count(DISTINCT (d.documento, d.tipo_doc)) AS documentos,
       count(DISTINCT upper(rtrim(d.cliente))) AS clientes
FROM detadoc de JOIN documento d ON {_doc_join_sql()}
LEFT JOIN cliente c ON upper(rtrim(c.cliente)) = upper(rtrim(d.cliente))
LEFT JOIN zona z ON upper(rtrim(z.zona)) = upper(rtrim(c.zona))
LEFT JOIN ciudad ci ON upper(rtrim(ci.id_ciudad)) = upper(rtrim(z.id_ciudad))
GROUP BY 1, 2
"""


# ------------------------------------------------------------------ top products per year

def top_products_by_revenue_per_year_df(src: SalesSource, n: int = 10) -> DataFrame:
    sales = product_sales(src, {"anual": F.year("fecha")}).select(
        "anual", F.col("prod_k").alias("producto"), "venta")
    return top_k_with_ties(sales, ["anual"], "venta", n, key_cols=["producto"])


def top_products_by_revenue_per_year(spark: SparkSession, source_dir: str,
                                     n: int = 10) -> DataFrame:
    """The ``n`` products with the largest sales in each year, ties at the cut included."""
    return top_products_by_revenue_per_year_df(SalesSource(spark, source_dir), n)


TOP_PRODUCTS_BY_REVENUE_PER_YEAR_SQL = f"""
SELECT anual, producto, venta, rnk AS rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY anual ORDER BY venta DESC) AS INTEGER) AS rnk FROM (
    SELECT CAST(year(d.fecha) AS INTEGER) AS anual, upper(rtrim(de.producto)) AS producto,
           CAST(sum(de.cantidad * de.prec_unit) AS DECIMAL(38,4)) AS venta
    FROM detadoc de JOIN documento d ON {_doc_join_sql()}
    GROUP BY 1, 2) WHERE venta IS NOT NULL)
WHERE rnk <= 10
"""


# ------------------------------------------------------------------ top customers per zone

def top_customers_per_zone_df(src: SalesSource, n: int = 5) -> DataFrame:
    per_doc = line_totals_per_document(lines(src))
    per_customer = (per_doc.join(headers(src).select(*DOC_KEY, "cli_k"), DOC_KEY)
                    .groupBy("cli_k").agg(F.sum("venta").alias("venta")))
    cust = src.cliente.select("cliente", canon("cliente").alias("cli_k"),
                              canon("zona").alias("zona"))
    sales = per_customer.join(cust, "cli_k").select("zona", "cliente", "venta")
    return top_k_with_ties(sales, ["zona"], "venta", n, key_cols=["cliente"])


def top_customers_per_zone(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` customers with the largest purchases in each sales zone, ties included."""
    return top_customers_per_zone_df(SalesSource(spark, source_dir), n)


TOP_CUSTOMERS_PER_ZONE_SQL = f"""
SELECT zona, cliente, venta, rnk AS rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY zona ORDER BY venta DESC) AS INTEGER) AS rnk FROM (
    SELECT upper(rtrim(c.zona)) AS zona, c.cliente,
           CAST(sum(de.cantidad * de.prec_unit) AS DECIMAL(38,4)) AS venta
    FROM detadoc de JOIN documento d ON {_doc_join_sql()}
    JOIN cliente c ON upper(rtrim(c.cliente)) = upper(rtrim(d.cliente))
    GROUP BY 1, 2) WHERE venta IS NOT NULL)
WHERE rnk <= 5
"""


# ------------------------------------------------------------------ salesperson ranking

def salesperson_sales_ranking_df(src: SalesSource) -> DataFrame:
    h = headers(src).filter(F.col("personal").isNotNull())
    per_doc = line_totals_per_document(lines(src))
    per_person = (h.select(*DOC_KEY, "per_k").join(per_doc, DOC_KEY, "left")
                  .groupBy(F.col("per_k").alias("personal"))
                  .agg(F.count(F.lit(1)).alias("documentos"), F.sum("venta").alias("venta")))
    staff = (src.personal.groupBy(canon("personal").alias("personal"))
             .agg(F.min("nombre").alias("sectorista")))
    ranked = global_rank(per_person, "venta")
    return (ranked.join(staff, "personal", "left")
            .select("personal", "sectorista", "documentos", "venta", "rank"))


def salesperson_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salespeople ranked by the sales of their documents."""
    return salesperson_sales_ranking_df(SalesSource(spark, source_dir))


SALESPERSON_SALES_RANKING_SQL = f"""
WITH per_doc AS (
  SELECT upper(rtrim(documento)) AS dk, upper(rtrim(tipo_doc)) AS tk,
         sum(cantidad * prec_unit) AS venta FROM detadoc GROUP BY 1, 2),
per_person AS (
  SELECT upper(rtrim(d.personal)) AS personal, count(*) AS documentos,
         CAST(sum(p.venta) AS DECIMAL(38,4)) AS venta
  FROM documento d LEFT JOIN per_doc p
    ON p.dk = upper(rtrim(d.documento)) AND p.tk = upper(rtrim(d.tipo_doc))
  WHERE d.personal IS NOT NULL GROUP BY 1)
SELECT pp.personal, s.sectorista, pp.documentos, pp.venta,
       CASE WHEN pp.venta IS NULL THEN NULL
            ELSE CAST(1 + (SELECT count(*) FROM per_person o WHERE o.venta > pp.venta) AS INTEGER)
       END AS rank
FROM per_person pp LEFT JOIN (
  SELECT upper(rtrim(personal)) AS personal, min(nombre) AS sectorista FROM personal GROUP BY 1) s
  ON s.personal = pp.personal
"""


# ------------------------------------------------------------------ supplier share

def supplier_sales_share_df(src: SalesSource) -> DataFrame:
    hier = product_hierarchy(src).select("prod_k", "prov_k")
    per_product = product_sales(src).join(hier, "prod_k", "left")
    names = (src.proveedor.groupBy(canon("proveedor").alias("prov_k"))
             .agg(F.min("razon_social").alias("razon_social")))
    grouped = (per_product.groupBy("prov_k").agg(F.sum("venta").alias("venta"))
               .join(names, "prov_k", "left")
               .persist())
    # The grand total is one number computed from the (supplier-sized) grouped result.
    total = grouped.agg(F.sum("venta")).first()[0]
    share = (F.col("venta").cast("double") / F.lit(float(total))) if total else F.lit(None)
    return grouped.select(F.col("prov_k").alias("proveedor"), "razon_social", "venta",
                          share.cast("double").alias("share"))


def supplier_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each supplier's sales and share of all sales, through product and brand."""
    return supplier_sales_share_df(SalesSource(spark, source_dir))


SUPPLIER_SALES_SHARE_SQL = f"""
WITH s AS (
  SELECT upper(rtrim(m.proveedor)) AS proveedor, sum(de.cantidad * de.prec_unit) AS venta
  FROM detadoc de JOIN documento d ON {_doc_join_sql()}
  LEFT JOIN producto p ON upper(rtrim(p.producto)) = upper(rtrim(de.producto))
  LEFT JOIN marca m ON upper(rtrim(m.marca)) = upper(rtrim(p.marca))
  GROUP BY 1)
SELECT s.proveedor, n.razon_social, CAST(s.venta AS DECIMAL(38,4)) AS venta,
       CAST(s.venta AS DOUBLE) / (SELECT CAST(sum(venta) AS DOUBLE) FROM s) AS share
FROM s LEFT JOIN (SELECT upper(rtrim(proveedor)) AS pk, min(razon_social) AS razon_social
                  FROM proveedor GROUP BY 1) n ON n.pk = s.proveedor
"""


# ------------------------------------------------------------------ brand year over year

def brand_sales_year_over_year_df(src: SalesSource) -> DataFrame:
    prods = src.producto.select(canon("producto").alias("prod_k"), canon("marca").alias("marca"))
    yearly = (product_sales(src, {"anual": F.year("fecha")}).join(prods, "prod_k")
              .groupBy("marca", "anual").agg(F.sum("venta").alias("venta")))
    previous = yearly.select(F.col("marca").alias("p_marca"),
                             (F.col("anual") + 1).alias("p_anual"),
                             F.col("venta").alias("venta_anterior"))
    cond = (yearly["marca"].eqNullSafe(previous["p_marca"])
            & yearly["anual"].eqNullSafe(previous["p_anual"]))
    growth = F.when(F.col("venta_anterior") != 0,
                    F.col("venta").cast("double") / F.col("venta_anterior").cast("double") - 1)
    return (yearly.join(previous, cond, "left")
            .select("marca", "anual", "venta", "venta_anterior", growth.alias("crecimiento")))


def brand_sales_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per brand with the previous year's sales and the growth rate."""
    return brand_sales_year_over_year_df(SalesSource(spark, source_dir))


BRAND_SALES_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (
  SELECT upper(rtrim(p.marca)) AS marca, CAST(year(d.fecha) AS INTEGER) AS anual,
         CAST(sum(de.cantidad * de.prec_unit) AS DECIMAL(38,4)) AS venta
  FROM detadoc de JOIN documento d ON {_doc_join_sql()}
  JOIN producto p ON upper(rtrim(p.producto)) = upper(rtrim(de.producto))
  GROUP BY 1, 2)
SELECT a.marca, a.anual, a.venta, b.venta AS venta_anterior,
       CASE WHEN b.venta <> 0 THEN CAST(a.venta AS DOUBLE) / CAST(b.venta AS DOUBLE) - 1 END
         AS crecimiento
FROM y a LEFT JOIN y b ON a.marca IS NOT DISTINCT FROM b.marca
                      AND a.anual IS NOT DISTINCT FROM b.anual + 1
"""


# ------------------------------------------------------------------ calendar rollup

def monthly_sales_rollup_df(src: SalesSource) -> DataFrame:
    """Sales at every calendar level; lines are summed per month first, then rolled up."""
    per_doc = line_totals_per_document(lines(src))
    monthly = (per_doc.join(headers(src).select(*DOC_KEY, "fecha"), DOC_KEY)
               .groupBy(F.year("fecha").cast("string").alias("y"),
                        semester_label("fecha").alias("s"),
                        quarter_label("fecha").alias("q"),
                        month_label("fecha").alias("m"))
               .agg(F.sum("venta").alias("venta"), F.sum("lineas").alias("lineas")))
    rolled = (monthly.rollup("y", "s", "q", "m")
              .agg(F.sum("venta").alias("venta"), F.sum("lineas").cast("bigint").alias("lineas"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "mes").when(F.col("gid") == 1, "trimestre")
             .when(F.col("gid") == 3, "semestre").when(F.col("gid") == 7, "anual")
             .otherwise("total"))
    period = (F.when(F.col("gid") == 0, F.col("m")).when(F.col("gid") == 1, F.col("q"))
              .when(F.col("gid") == 3, F.col("s")).when(F.col("gid") == 7, F.col("y"))
              .otherwise(F.lit("ALL")))
    return rolled.select(level.alias("nivel"), period.alias("periodo"), "venta", "lineas")


def monthly_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals per year, semester, quarter, month and overall."""
    return monthly_sales_rollup_df(SalesSource(spark, source_dir))


MONTHLY_SALES_ROLLUP_SQL = f"""
WITH l AS (
  SELECT d.fecha, de.cantidad * de.prec_unit AS importe
  FROM detadoc de JOIN documento d ON {_doc_join_sql()})
SELECT 'total' AS nivel, 'ALL' AS periodo, CAST(sum(importe) AS DECIMAL(38,4)) AS venta,
       count(*) AS lineas FROM l
UNION ALL
SELECT 'anual', CAST(year(fecha) AS VARCHAR), CAST(sum(importe) AS DECIMAL(38,4)), count(*)
FROM l GROUP BY 2
UNION ALL
SELECT 'semestre', CAST(year(fecha) AS VARCHAR) || '-S' || CASE WHEN quarter(fecha) < 3 THEN '1' ELSE '2' END,
       CAST(sum(importe) AS DECIMAL(38,4)), count(*) FROM l GROUP BY 2
UNION ALL
SELECT 'trimestre', CAST(year(fecha) AS VARCHAR) || '-T' || CAST(quarter(fecha) AS VARCHAR),
       CAST(sum(importe) AS DECIMAL(38,4)), count(*) FROM l GROUP BY 2
UNION ALL
SELECT 'mes', strftime(fecha, '%Y-%m'), CAST(sum(importe) AS DECIMAL(38,4)), count(*)
FROM l GROUP BY 2
"""


# ------------------------------------------------------------------ cohorts

def customer_first_purchase_cohorts_df(src: SalesSource) -> DataFrame:
    active = (src.documento
              .filter(F.col("cliente").isNotNull() & F.col("fecha").isNotNull())
              .select(canon("cliente").alias("cli"),
                      (F.year("fecha") * 12 + F.month("fecha") - 1).alias("mi"))
              .distinct())
    first = F.min("mi").over(Window.partitionBy("cli"))
    with_first = active.withColumn("first_mi", first)
    cohort = F.format_string("%04d-%02d", (F.col("first_mi") / 12).cast("int"),
                             (F.col("first_mi") % 12 + 1).cast("int"))
    return (with_first.groupBy(cohort.alias("cohorte"),
                               (F.col("mi") - F.col("first_mi")).cast("int").alias("meses"))
            .agg(F.count(F.lit(1)).alias("clientes")))


def customer_first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of customer cohorts grouped by the month of their first document."""
    return customer_first_purchase_cohorts_df(SalesSource(spark, source_dir))


CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = """
WITH a AS (
  SELECT DISTINCT upper(rtrim(cliente)) AS cli, year(fecha) * 12 + month(fecha) - 1 AS mi
  FROM documento WHERE cliente IS NOT NULL AND fecha IS NOT NULL),
f AS (SELECT cli, min(mi) AS fmi FROM a GROUP BY 1)
SELECT printf('%04d-%02d', f.fmi // 12, f.fmi % 12 + 1) AS cohorte,
       CAST(a.mi - f.fmi AS INTEGER) AS meses, count(*) AS clientes
FROM a JOIN f USING (cli) GROUP BY 1, 2
"""


# ------------------------------------------------------------------ survey

def _answers(src: SalesSource) -> DataFrame:
    return src.documento.filter(is_answer("satisfaccion"))


def _nps_aggs() -> list:
    s = F.col("satisfaccion")
    return [F.count(F.lit(1)).alias("respuestas"),
            F.count(F.when(s >= 9, 1)).alias("promotores"),
            F.count(F.when(s <= 6, 1)).alias("detractores")]


def nps_by_month_df(src: SalesSource) -> DataFrame:
    g = (_answers(src).groupBy(F.year("fecha").alias("anual"), F.month("fecha").alias("mes"))
         .agg(*_nps_aggs()))
    return g.withColumn("nps", nps_value("promotores", "detractores", "respuestas"))


def nps_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly Net Promoter Score from the satisfaction survey on invoices."""
    return nps_by_month_df(SalesSource(spark, source_dir))


_NPS_SELECT = """count(*) AS respuestas,
       count(*) FILTER (WHERE satisfaccion >= 9) AS promotores,
       count(*) FILTER (WHERE satisfaccion <= 6) AS detractores,
       100.0 * (count(*) FILTER (WHERE satisfaccion >= 9) - count(*) FILTER (WHERE satisfaccion <= 6))
         / count(*) AS nps"""

NPS_BY_MONTH_SQL = f"""
SELECT CAST(year(fecha) AS INTEGER) AS anual, CAST(month(fecha) AS INTEGER) AS mes, {_NPS_SELECT}
FROM documento WHERE satisfaccion BETWEEN 0 AND 10 GROUP BY 1, 2
"""


def nps_by_store_df(src: SalesSource) -> DataFrame:
    staff = src.personal.select(canon("personal").alias("per_k"),
                                canon("id_tienda").alias("valor_k"))
    stores = code_table(src, "04").select("valor_k", F.col("valor").alias("id_tienda"),
                                          F.col("descripcion").alias("sucursal"))
    # Counted per salesperson first, so a salesperson with many answers reaches
    # the staff lookup as one row.
    per_person = (_answers(src).groupBy(canon("personal").alias("per_k")).agg(*_nps_aggs()))
    return (per_person.join(staff, "per_k", "left").join(stores, "valor_k", "left")
            .groupBy("id_tienda", "sucursal")
            .agg(*[F.sum(c).alias(c) for c in ("respuestas", "promotores", "detractores")])
            .withColumn("nps", nps_value("promotores", "detractores", "respuestas")))


def nps_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net Promoter Score per store, through the salesperson of each document."""
    return nps_by_store_df(SalesSource(spark, source_dir))


NPS_BY_STORE_SQL = f"""
SELECT m.valor AS id_tienda, m.descripcion AS sucursal, {_NPS_SELECT}
FROM documento d
LEFT JOIN personal p ON upper(rtrim(p.personal)) = upper(rtrim(d.personal))
LEFT JOIN multitabla m ON upper(rtrim(m.tipo)) = '04'
                      AND upper(rtrim(m.valor)) = upper(rtrim(p.id_tienda))
WHERE d.satisfaccion BETWEEN 0 AND 10 GROUP BY 1, 2
"""


def delivery_efficiency_by_month_df(src: SalesSource) -> DataFrame:
    counts = (src.documento
              .groupBy(F.year("fecha").alias("anual"), F.month("fecha").alias("mes"),
                       delay_class(delivery_delay()).alias("tipo_plazo"))
              .agg(F.count(F.lit(1)).alias("documentos")))
    month_total = F.sum("documentos").over(Window.partitionBy("anual", "mes"))
    return counts.withColumn("share", F.col("documentos").cast("double") / month_total)


def delivery_efficiency_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of documents per month in each delivery-efficiency class."""
    return delivery_efficiency_by_month_df(SalesSource(spark, source_dir))


_DELAY_CLASS_SQL = """CASE WHEN date_diff('day', CAST(fecha_programada AS DATE), CAST(fecha_entrega AS DATE)) <= 0 THEN 'BUENO'
     WHEN date_diff('day', CAST(fecha_programada AS DATE), CAST(fecha_entrega AS DATE)) <= 2 THEN 'REGULAR'
     WHEN date_diff('day', CAST(fecha_programada AS DATE), CAST(fecha_entrega AS DATE)) <= 5 THEN 'MALO'
     ELSE 'MUY MALO' END"""

DELIVERY_EFFICIENCY_BY_MONTH_SQL = f"""
SELECT anual, mes, tipo_plazo, documentos,
       CAST(documentos AS DOUBLE) / sum(documentos) OVER (PARTITION BY anual, mes) AS share
FROM (SELECT CAST(year(fecha) AS INTEGER) AS anual, CAST(month(fecha) AS INTEGER) AS mes,
             {_DELAY_CLASS_SQL} AS tipo_plazo, count(*) AS documentos
      FROM documento GROUP BY 1, 2, 3)
"""


def satisfaction_by_delay_band_df(src: SalesSource) -> DataFrame:
    s = F.col("satisfaccion")
    answered = is_answer(s)
    g = (src.documento.groupBy(delay_class(delivery_delay()).alias("tipo_plazo"))
         .agg(F.count(F.lit(1)).alias("documentos"),
              F.count(F.when(answered, 1)).alias("respuestas"),
              F.avg(F.when(answered, s)).cast("double").alias("promedio"),
              F.count(F.when(answered & (s >= 9), 1)).alias("_p"),
              F.count(F.when(answered & (s <= 6), 1)).alias("_d")))
    return (g.withColumn("nps", nps_value("_p", "_d", "respuestas"))
            .select("tipo_plazo", "documentos", "respuestas", "promedio", "nps"))


def satisfaction_by_delay_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satisfaction and Net Promoter Score for each delivery-efficiency class."""
    return satisfaction_by_delay_band_df(SalesSource(spark, source_dir))


SATISFACTION_BY_DELAY_BAND_SQL = f"""
SELECT {_DELAY_CLASS_SQL} AS tipo_plazo, count(*) AS documentos,
       count(*) FILTER (WHERE satisfaccion BETWEEN 0 AND 10) AS respuestas,
       avg(satisfaccion) FILTER (WHERE satisfaccion BETWEEN 0 AND 10) AS promedio,
       CASE WHEN count(*) FILTER (WHERE satisfaccion BETWEEN 0 AND 10) > 0 THEN
         100.0 * (count(*) FILTER (WHERE satisfaccion BETWEEN 9 AND 10)
                  - count(*) FILTER (WHERE satisfaccion BETWEEN 0 AND 6))
         / count(*) FILTER (WHERE satisfaccion BETWEEN 0 AND 10) END AS nps
FROM documento GROUP BY 1
"""


# ------------------------------------------------------------------ receivables

def _open_installments(src: SalesSource, as_of: str) -> DataFrame:
    cut = date_literal(as_of)
    inst = src.keyed("cronograma").distinct()
    return (inst.filter(F.col("fepago").isNull() | (F.to_date("fepago") > cut))
            .select("*", F.datediff(cut, F.col("fecha_vence")).alias("dias")))


def _aging_band(dias) -> F.Column:
    return (F.when(dias <= 0, "POR VENCER").when(dias <= 30, "1-30").when(dias <= 60, "31-60")
            .when(dias <= 90, "61-90").otherwise("MAS DE 90"))


def receivables_aging_df(src: SalesSource, as_of: str = "2011-12-31") -> DataFrame:
    docs = headers(src).select(*DOC_KEY, "cli_k")
    return (_open_installments(src, as_of).join(docs, DOC_KEY, "left")
            .groupBy(F.col("cli_k").alias("cliente"), _aging_band(F.col("dias")).alias("tramo"))
            .agg(F.count(F.lit(1)).alias("cuotas"), F.sum("monto").alias("monto")))


def receivables_aging(spark: SparkSession, source_dir: str, as_of: str = "2011-12-31") -> DataFrame:
    """Open installments per customer in overdue age bands at a cut-off date."""
    return receivables_aging_df(SalesSource(spark, source_dir), as_of)


_OPEN_SQL = """
WITH c AS (SELECT DISTINCT * FROM cronograma),
o AS (SELECT c.*, date_diff('day', c.fecha_vence, DATE '2011-12-31') AS dias
      FROM c WHERE c.fepago IS NULL OR CAST(c.fepago AS DATE) > DATE '2011-12-31')
"""

RECEIVABLES_AGING_SQL = _OPEN_SQL + f"""
SELECT upper(rtrim(d.cliente)) AS cliente,
       CASE WHEN o.dias <= 0 THEN 'POR VENCER' WHEN o.dias <= 30 THEN '1-30'
            WHEN o.dias <= 60 THEN '31-60' WHEN o.dias <= 90 THEN '61-90' ELSE 'MAS DE 90' END AS tramo,
       count(*) AS cuotas, CAST(sum(o.monto) AS DECIMAL(29,4)) AS monto
FROM o LEFT JOIN documento d ON {_doc_join_sql('o', 'd')}
GROUP BY 1, 2
"""


def overdue_credit_customers_df(src: SalesSource, as_of: str = "2011-12-31") -> DataFrame:
    docs = headers(src).select(*DOC_KEY, "cli_k")
    overdue = (_open_installments(src, as_of).filter(F.col("dias") > 30)
               .join(docs, DOC_KEY)
               .groupBy("cli_k")
               .agg(F.count(F.lit(1)).alias("cuotas_vencidas"),
                    F.sum("monto").alias("monto_vencido"),
                    F.max("dias").alias("max_dias")))
    cust = (src.cliente.filter((F.col("credito") == F.lit(True)) & (F.col("saldo") > 0))
            .select("cliente", "nombre", "saldo", canon("cliente").alias("cli_k")))
    return (cust.join(overdue, "cli_k")
            .select("cliente", "nombre", "saldo", "cuotas_vencidas", "monto_vencido",
                    F.col("max_dias").cast("int")))


def overdue_credit_customers(spark: SparkSession, source_dir: str,
                             as_of: str = "2011-12-31") -> DataFrame:
    """Credit customers with a positive balance and installments over 30 days overdue."""
    return overdue_credit_customers_df(SalesSource(spark, source_dir), as_of)


OVERDUE_CREDIT_CUSTOMERS_SQL = _OPEN_SQL + f"""
, v AS (SELECT upper(rtrim(d.cliente)) AS ck, count(*) AS cuotas_vencidas,
             CAST(sum(o.monto) AS DECIMAL(29,4)) AS monto_vencido,
             CAST(max(o.dias) AS INTEGER) AS max_dias
      FROM o JOIN documento d ON {_doc_join_sql('o', 'd')} WHERE o.dias > 30 GROUP BY 1)
SELECT c.cliente, c.nombre, c.saldo, v.cuotas_vencidas, v.monto_vencido, v.max_dias
FROM cliente c JOIN v ON v.ck = upper(rtrim(c.cliente))
WHERE c.credito = true AND c.saldo > 0
"""


def payment_punctuality_by_customer_df(src: SalesSource) -> DataFrame:
    paid = (src.keyed("cronograma").filter(F.col("fepago").isNotNull()).distinct()
            .select(*DOC_KEY, F.datediff(F.to_date("fepago"), F.col("fecha_vence")).alias("dias")))
    docs = headers(src).select(*DOC_KEY, "cli_k")
    return (paid.join(docs, DOC_KEY)
            .groupBy(F.col("cli_k").alias("cliente"))
            .agg(F.count(F.lit(1)).alias("cuotas_pagadas"),
                 F.avg("dias").cast("double").alias("promedio_dias"),
                 F.max("dias").cast("int").alias("max_dias"),
                 (F.lit(100.0) * F.avg(F.when(F.col("dias") <= 0, 1.0).otherwise(0.0)))
                 .alias("a_tiempo_pct")))


def payment_punctuality_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """How early or late each customer pays installments."""
    return payment_punctuality_by_customer_df(SalesSource(spark, source_dir))


PAYMENT_PUNCTUALITY_BY_CUSTOMER_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM cronograma WHERE fepago IS NOT NULL)
SELECT upper(rtrim(d.cliente)) AS cliente, count(*) AS cuotas_pagadas,
       avg(date_diff('day', p.fecha_vence, CAST(p.fepago AS DATE))) AS promedio_dias,
       CAST(max(date_diff('day', p.fecha_vence, CAST(p.fepago AS DATE))) AS INTEGER) AS max_dias,
       100.0 * avg(CASE WHEN date_diff('day', p.fecha_vence, CAST(p.fepago AS DATE)) <= 0
                        THEN 1.0 ELSE 0.0 END) AS a_tiempo_pct
FROM p JOIN documento d ON {_doc_join_sql('p', 'd')}
GROUP BY 1
"""


# ------------------------------------------------------------------ customers

def customer_rfm_df(src: SalesSource, as_of: str = "2012-01-01") -> DataFrame:
    per_doc = line_totals_per_document(lines(src))
    docs = headers(src).filter(F.col("cliente").isNotNull()).select(*DOC_KEY, "cli_k", "fecha")
    return (docs.join(per_doc, DOC_KEY, "left")
            .groupBy(F.col("cli_k").alias("cliente"))
            .agg(F.max("fecha").alias("ultima_compra"),
                 F.count(F.lit(1)).alias("frecuencia"),
                 F.sum("venta").alias("monto"))
            .select("cliente", "ultima_compra",
                    F.datediff(date_literal(as_of), F.to_date("ultima_compra"))
                    .cast("int").alias("recencia_dias"),
                    "frecuencia", "monto"))


def customer_rfm(spark: SparkSession, source_dir: str, as_of: str = "2012-01-01") -> DataFrame:
    """Recency, frequency and monetary value of each buying customer at a cut-off date."""
    return customer_rfm_df(SalesSource(spark, source_dir), as_of)


CUSTOMER_RFM_SQL = """
WITH per_doc AS (
  SELECT upper(rtrim(documento)) AS dk, upper(rtrim(tipo_doc)) AS tk,
         sum(cantidad * prec_unit) AS venta FROM detadoc GROUP BY 1, 2)
SELECT upper(rtrim(d.cliente)) AS cliente, max(d.fecha) AS ultima_compra,
       CAST(date_diff('day', CAST(max(d.fecha) AS DATE), DATE '2012-01-01') AS INTEGER) AS recencia_dias,
       count(*) AS frecuencia, CAST(sum(p.venta) AS DECIMAL(38,4)) AS monto
FROM documento d LEFT JOIN per_doc p
  ON p.dk = upper(rtrim(d.documento)) AND p.tk = upper(rtrim(d.tipo_doc))
WHERE d.cliente IS NOT NULL GROUP BY 1
"""


def inactive_customers_df(src: SalesSource, as_of: str = "2011-12-31") -> DataFrame:
    cutoff = (_dt.date.fromisoformat(as_of) - _dt.timedelta(days=365)).isoformat()
    last = (src.documento.groupBy(canon("cliente").alias("cli_k"))
            .agg(F.max("fecha").alias("ultima_compra")))
    return (src.cliente.select("cliente", "nombre", canon("cliente").alias("cli_k"))
            .join(last, "cli_k", "left")
            .filter(F.col("ultima_compra").isNull()
                    | (F.col("ultima_compra") < ts_literal(f"{cutoff} 00:00:00")))
            .select("cliente", "nombre", "ultima_compra"))


def inactive_customers(spark: SparkSession, source_dir: str, as_of: str = "2011-12-31") -> DataFrame:
    """Customers with no document in the year before a cut-off date, never-buyers included."""
    return inactive_customers_df(SalesSource(spark, source_dir), as_of)


INACTIVE_CUSTOMERS_SQL = """
WITH l AS (SELECT upper(rtrim(cliente)) AS ck, max(fecha) AS ultima_compra FROM documento GROUP BY 1)
SELECT c.cliente, c.nombre, l.ultima_compra
FROM cliente c LEFT JOIN l ON l.ck = upper(rtrim(c.cliente))
WHERE l.ultima_compra IS NULL OR l.ultima_compra < TIMESTAMP '2010-12-31 00:00:00'
"""


def daily_sales_running_total_df(src: SalesSource) -> DataFrame:
    per_doc = line_totals_per_document(lines(src))
    daily = (per_doc.join(headers(src).select(*DOC_KEY, "fecha"), DOC_KEY)
             .groupBy(F.to_date("fecha").alias("fecha"))
             .agg(F.sum("venta").alias("venta_dia")))
    running = (Window.partitionBy(F.year("fecha")).orderBy("fecha")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn(
        "acumulado_anual",
        F.sum(F.coalesce(F.col("venta_dia"), F.lit(0).cast("decimal(38,4)"))).over(running)
        .cast("decimal(38,4)"))


def daily_sales_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales with a running total within each year."""
    return daily_sales_running_total_df(SalesSource(spark, source_dir))


DAILY_SALES_RUNNING_TOTAL_SQL = f"""
WITH d AS (
  SELECT CAST(d.fecha AS DATE) AS fecha, sum(de.cantidad * de.prec_unit) AS venta_dia
  FROM detadoc de JOIN documento d ON {_doc_join_sql()} GROUP BY 1)
SELECT fecha, CAST(venta_dia AS DECIMAL(38,4)) AS venta_dia,
       CAST(sum(coalesce(venta_dia, 0)) OVER (PARTITION BY year(fecha) ORDER BY fecha
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS acumulado_anual
FROM d
"""



# ------------------------------------------------------------------ credit notes

def credit_note_ratio_by_customer_df(src: SalesSource) -> DataFrame:
    """Per customer and year: invoiced amount, credit-note amount and their ratio."""
    per_doc = line_totals_per_document(lines(src))
    docs = (headers(src).filter(F.col("cliente").isNotNull())
            .select(*DOC_KEY, "cli_k", F.year("fecha").alias("anual")))
    credit = F.col("tipo_k") == "NC"
    g = (per_doc.join(docs, DOC_KEY)
         .groupBy(F.col("cli_k").alias("cliente"), "anual")
         .agg(F.sum(F.when(~credit, F.col("venta"))).alias("facturado"),
              (-F.sum(F.when(credit, F.col("venta")))).alias("notas_credito")))
    ratio = F.when(F.col("facturado") != 0,
                   F.col("notas_credito").cast("double") / F.col("facturado").cast("double"))
    return g.withColumn("ratio", ratio)


def credit_note_ratio_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit notes as a share of invoiced sales, per customer and year, to spot unusual returns."""
    return credit_note_ratio_by_customer_df(SalesSource(spark, source_dir))


CREDIT_NOTE_RATIO_BY_CUSTOMER_SQL = f"""
WITH l AS (
  SELECT upper(rtrim(d.cliente)) AS cliente, CAST(year(d.fecha) AS INTEGER) AS anual,
         upper(rtrim(d.tipo_doc)) AS tk, de.cantidad * de.prec_unit AS importe
  FROM detadoc de JOIN documento d ON {_doc_join_sql()}
  WHERE d.cliente IS NOT NULL)
SELECT cliente, anual,
       CAST(sum(importe) FILTER (WHERE tk <> 'NC') AS DECIMAL(38,4)) AS facturado,
       CAST(-sum(importe) FILTER (WHERE tk = 'NC') AS DECIMAL(38,4)) AS notas_credito,
       CASE WHEN sum(importe) FILTER (WHERE tk <> 'NC') <> 0 THEN
         CAST(-sum(importe) FILTER (WHERE tk = 'NC') AS DOUBLE)
         / CAST(sum(importe) FILTER (WHERE tk <> 'NC') AS DOUBLE) END AS ratio
FROM l GROUP BY 1, 2
"""


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOB_NAMES = (
    "sales_by_month_and_line",
    "sales_by_city_and_year",
    "top_products_by_revenue_per_year",
    "top_customers_per_zone",
    "salesperson_sales_ranking",
    "supplier_sales_share",
    "brand_sales_year_over_year",
    "monthly_sales_rollup",
    "customer_first_purchase_cohorts",
    "nps_by_month",
    "nps_by_store",
    "delivery_efficiency_by_month",
    "satisfaction_by_delay_band",
    "receivables_aging",
    "overdue_credit_customers",
    "payment_punctuality_by_customer",
    "customer_rfm",
    "inactive_customers",
    "daily_sales_running_total",
    "credit_note_ratio_by_customer",
)
