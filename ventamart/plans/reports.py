"""Parameterized sales reports over the invoicing source.

Each report has a DataFrame-level function taking a :class:`SalesSource` and a job
function taking ``(spark, source_dir, **params)``. Reference SQL (DuckDB dialect,
tables as views under their names) states what a report returns and is used by
the tests as an independent check.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (
    amount, canon, grade_label, in_period, quarter_range, weekday_name, year_range,
)
from ..operators.expand import repeat_rows
from ..operators.skew import HEADERS_PER_TASK, hot_keys, salted_lookup_join, small_side
from ..sources import SalesSource
from .sales import DOC_KEY, headers, line_totals_per_document, lines, product_sales, products


# ------------------------------------------------------------------ lines in a band

def lines_in_amount_band_df(src: SalesSource, product: str = "PR01",
                            lo: int | str = 20000, hi: int | str = 100000) -> DataFrame:
    """Lines of one product with ``lo < cantidad * prec_unit < hi`` (both strict)."""
    importe = amount()
    return (src.detadoc
            .filter(canon("producto") == canon(F.lit(product)))
            .filter((importe > F.lit(Decimal(str(lo)))) & (importe < F.lit(Decimal(str(hi)))))
            .select("cantidad", "documento", "producto", "prec_unit",
                    importe.alias("importe")))


def lines_in_amount_band(spark: SparkSession, source_dir: str, product: str = "PR01",
                         lo: int | str = 20000, hi: int | str = 100000) -> DataFrame:
    """Invoice lines of one product whose amount lies strictly inside a band."""
    return lines_in_amount_band_df(SalesSource(spark, source_dir), product, lo, hi)


LINES_IN_AMOUNT_BAND_SQL = """
SELECT cantidad, documento, producto, prec_unit,
       CAST(cantidad * prec_unit AS DECIMAL(30,4)) AS importe
FROM detadoc
WHERE upper(rtrim(producto)) = 'PR01'
  AND cantidad * prec_unit > 20000 AND cantidad * prec_unit < 100000
"""


# ------------------------------------------------------------------ one customer's months

def customer_purchases_in_months_df(src: SalesSource, customer: str = "CL10",
                                    months: tuple[int, ...] = (1, 6, 12)) -> DataFrame:
    """Lines bought by one customer in chosen calendar months of any year.

    Header and line are matched on the document number only, so a line pairs with
    every header of that number whatever its type; a line whose product is missing
    gives no row.
    """
    target = canon(F.lit(customer))
    cust = src.cliente.filter(canon("cliente") == target).select(
        "nombre", "ruc", canon("cliente").alias("cli_k"))
    docs = (src.documento
            .filter(canon("cliente") == target)
            .filter(F.month("fecha").isin(list(months)))
            .select("fecha", canon("cliente").alias("cli_k"), canon("documento").alias("doc_k")))
    det = src.detadoc.select("producto", canon("documento").alias("doc_k"),
                             canon("producto").alias("prod_k"))
    prod = src.producto.select(canon("producto").alias("prod_k"))
    # One customer's documents all have the same key: a shuffle on it would put them in
    # one task, so the customer's row is broadcast after its size is checked.
    return (docs.join(small_side(cust), "cli_k")
            .join(det, "doc_k")
            .join(prod, "prod_k")
            .select("nombre", "ruc", "fecha", "producto"))


def customer_purchases_in_months(spark: SparkSession, source_dir: str, customer: str = "CL10",
                                 months: tuple[int, ...] = (1, 6, 12)) -> DataFrame:
    """Products bought by one customer in chosen months of any year, with name and tax id."""
    return customer_purchases_in_months_df(SalesSource(spark, source_dir), customer, months)


CUSTOMER_PURCHASES_IN_MONTHS_SQL = """
SELECT c.nombre, c.ruc, d.fecha, de.producto
FROM cliente c
JOIN documento d ON upper(rtrim(d.cliente)) = upper(rtrim(c.cliente))
JOIN detadoc de ON upper(rtrim(de.documento)) = upper(rtrim(d.documento))
JOIN producto p ON upper(rtrim(p.producto)) = upper(rtrim(de.producto))
WHERE upper(rtrim(c.cliente)) = 'CL10' AND month(d.fecha) IN (1, 6, 12)
"""


# ------------------------------------------------------------------ sales detail of a year

def sales_detail_for_year_df(src: SalesSource, year: int = 2009,
                             match_doc_type: bool = False) -> DataFrame:
    """Line-level detail of one year's headers with product description and customer name.

    ``match_doc_type=False`` joins header and line on the document number only, so a
    line also pairs with headers of other types sharing the number; ``True`` also
    requires the same document type.
    """
    start, end = year_range(year)
    # The keys are read as stored if the source is bucketed on them, so that nothing is shuffled.
    docs = (src.keyed("documento").filter(in_period("fecha", start, end))
            .select("documento", "tipo_doc", "fecha", *DOC_KEY, canon("cliente").alias("cli_k")))
    det = src.keyed("detadoc").select("producto", "cantidad", "prec_unit", *DOC_KEY)
    keys = DOC_KEY if match_doc_type else ["doc_k"]
    if not match_doc_type:
        det = det.drop("tipo_k")
    prod = src.producto.select(canon("producto").alias("prod_k"), "descripcion")
    cust = src.cliente.select(canon("cliente").alias("cli_k"), F.col("nombre").alias("cliente"))
    # One row per line: the product and customer lookups are salted joins, so a
    # product or customer on a large share of the lines is spread over many tasks.
    # Both are counted before headers and lines meet, so that the two are joined once.
    hot_products = hot_keys(det.select(canon("producto").alias("prod_k")), "prod_k")["prod_k"]
    hot_customers = hot_keys(docs, "cli_k", rows_per_task=HEADERS_PER_TASK)["cli_k"]
    sold = docs.join(det, keys).withColumn("prod_k", canon("producto"))
    with_product = salted_lookup_join(sold, prod, "prod_k", hot_products, how="inner")
    return (salted_lookup_join(with_product, cust, "cli_k", hot_customers, how="inner")
            .select("documento", "tipo_doc", "producto", "descripcion", "cantidad",
                    (F.col("prec_unit") * F.col("cantidad")).alias("subtotal"),
                    "cliente", "fecha"))


def sales_detail_for_year(spark: SparkSession, source_dir: str, year: int = 2009) -> DataFrame:
    """Sales detail of one year, header and line matched on the document number only."""
    return sales_detail_for_year_df(SalesSource(spark, source_dir), year, match_doc_type=False)


def sales_detail_for_year_by_doc_type(spark: SparkSession, source_dir: str,
                                      year: int = 2009) -> DataFrame:
    """Sales detail of one year, each line matched only to the header of its own type."""
    return sales_detail_for_year_df(SalesSource(spark, source_dir), year, match_doc_type=True)


_SALES_DETAIL_SQL = """
SELECT d.documento, d.tipo_doc, de.producto, p.descripcion, de.cantidad,
       CAST(de.prec_unit * de.cantidad AS DECIMAL(30,4)) AS subtotal,
       c.nombre AS cliente, d.fecha
FROM documento d
JOIN detadoc de ON upper(rtrim(de.documento)) = upper(rtrim(d.documento)) {extra}
JOIN producto p ON upper(rtrim(p.producto)) = upper(rtrim(de.producto))
JOIN cliente c ON upper(rtrim(c.cliente)) = upper(rtrim(d.cliente))
WHERE d.fecha >= TIMESTAMP '2009-01-01' AND d.fecha < TIMESTAMP '2010-01-01'
"""
SALES_DETAIL_FOR_YEAR_SQL = _SALES_DETAIL_SQL.format(extra="")
SALES_DETAIL_FOR_YEAR_BY_DOC_TYPE_SQL = _SALES_DETAIL_SQL.format(
    extra="AND upper(rtrim(de.tipo_doc)) = upper(rtrim(d.tipo_doc))")


# ------------------------------------------------------------------ credit customers

def credit_customers_with_balance_df(src: SalesSource) -> DataFrame:
    """Credit customers with a positive balance, once per document they hold.

    The repetition per document is the report's definition. Documents are counted
    per customer first (a partial aggregation, so a customer holding a large share
    of documents costs no skew), the counts are joined to the customers, and each
    customer row is repeated in bounded chunks spread over tasks.
    """
    cust = (src.cliente
            .filter((F.col("credito") == F.lit(True)) & (F.col("saldo") > 0))
            .select("cliente", "saldo", "calificacion", "credito",
                    canon("cliente").alias("cli_k")))
    per_customer = (src.documento.filter(F.col("cliente").isNotNull())
                    .groupBy(canon("cliente").alias("cli_k"))
                    .agg(F.count(F.lit(1)).alias("_docs")))
    counted = cust.join(per_customer, "cli_k").drop("cli_k")
    return (repeat_rows(counted, "_docs")
            .select("cliente", F.col("cliente").alias("nombre"), "saldo", "calificacion",
                    "credito"))


def credit_customers_with_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit customers with a positive balance, listed once per document they hold."""
    return credit_customers_with_balance_df(SalesSource(spark, source_dir))


CREDIT_CUSTOMERS_WITH_BALANCE_SQL = """
SELECT c.cliente, c.cliente AS nombre, c.saldo, c.calificacion, c.credito
FROM cliente c JOIN documento d ON upper(rtrim(d.cliente)) = upper(rtrim(c.cliente))
WHERE c.credito = true AND c.saldo > 0
"""


# ------------------------------------------------------------------ customer classification

def customer_classification_df(src: SalesSource) -> DataFrame:
    """Customers of a known type (code table '01') with zone, grade label and raw type."""
    cust = src.cliente.select("nombre", "cliente", "calificacion", "tipo_cliente",
                              canon("zona").alias("zona_k"),
                              canon("tipo_cliente").alias("tipo_k"))
    zones = src.zona.select(canon("zona").alias("zona_k"), F.col("descripcion").alias("zona"))
    types = (src.multitabla.filter(canon("tipo") == "01")
             .select(canon("valor").alias("tipo_k")))
    return (cust.join(zones, "zona_k")
            .join(types, "tipo_k", "left_semi")
            .select("nombre", "zona", F.col("cliente").alias("id_cliente"),
                    grade_label("calificacion", "OPTIMO", "BUENA").alias("calificacion"),
                    "tipo_cliente"))


def customer_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer of a known type with zone description, grade label and raw type code."""
    return customer_classification_df(SalesSource(spark, source_dir))


CUSTOMER_CLASSIFICATION_SQL = """
SELECT c.nombre, z.descripcion AS zona, c.cliente AS id_cliente,
       CASE WHEN upper(rtrim(c.calificacion)) = 'A' THEN 'OPTIMO'
            WHEN upper(rtrim(c.calificacion)) = 'B' THEN 'BUENA' ELSE 'NORMAL' END AS calificacion,
       c.tipo_cliente
FROM cliente c JOIN zona z ON upper(rtrim(z.zona)) = upper(rtrim(c.zona))
WHERE EXISTS (SELECT 1 FROM multitabla m WHERE upper(rtrim(m.tipo)) = '01'
              AND upper(rtrim(m.valor)) = upper(rtrim(c.tipo_cliente)))
"""


# ------------------------------------------------------------------ weekday reports

def weekday_sales_df(src: SalesSource, year: int = 2006, quarter: int = 1,
                     brand: str = "M1") -> DataFrame:
    """Sales of one brand in one quarter summed by English weekday name of the header date."""
    per_product = product_sales(src, {"dia_semana": weekday_name("fecha")},
                                where=in_period("fecha", *quarter_range(year, quarter)))
    of_brand = products(src).filter(F.col("marca_k") == canon(F.lit(brand))).select("prod_k")
    return (per_product.join(of_brand, "prod_k")
            .groupBy("dia_semana").agg(F.sum("venta").alias("venta")))


def weekday_sales_above(spark: SparkSession, source_dir: str, year: int = 2006,
                        quarter: int = 1, brand: str = "M1",
                        threshold: str = "491050.1368") -> DataFrame:
    """Weekdays whose sales of one brand in one quarter exceed a threshold, largest first."""
    sums = weekday_sales_df(SalesSource(spark, source_dir), year, quarter, brand)
    return (sums.filter(F.col("venta") > F.lit(Decimal(str(threshold))))
            .orderBy(F.col("venta").desc(), "dia_semana"))


def top_weekdays_by_sales(spark: SparkSession, source_dir: str, year: int = 2006,
                          quarter: int = 1, brand: str = "M1", n: int = 3) -> DataFrame:
    """The ``n`` weekdays with the largest sales of one brand in one quarter.

    Ties at the cut are broken by weekday name so the answer is reproducible.
    """
    sums = weekday_sales_df(SalesSource(spark, source_dir), year, quarter, brand)
    return sums.orderBy(F.col("venta").desc_nulls_last(), "dia_semana").limit(n)


_WEEKDAY_SQL = """
SELECT strftime(d.fecha, '%A') AS dia_semana, CAST(sum(de.cantidad * de.prec_unit) AS DECIMAL(38,4)) AS venta
FROM documento d
JOIN detadoc de ON upper(rtrim(de.documento)) = upper(rtrim(d.documento))
               AND upper(rtrim(de.tipo_doc)) = upper(rtrim(d.tipo_doc))
JOIN producto p ON upper(rtrim(p.producto)) = upper(rtrim(de.producto))
WHERE d.fecha >= TIMESTAMP '2006-01-01' AND d.fecha < TIMESTAMP '2006-04-01'
  AND upper(rtrim(p.marca)) = 'M1'
GROUP BY 1
"""
WEEKDAY_SALES_ABOVE_SQL = _WEEKDAY_SQL + "HAVING sum(de.cantidad * de.prec_unit) > 491050.1368\n"
TOP_WEEKDAYS_BY_SALES_SQL = ("SELECT * FROM (" + _WEEKDAY_SQL
                             + ") ORDER BY venta DESC NULLS LAST, dia_semana LIMIT 3")


def weekday_sales_by_brand_quarter_df(src: SalesSource) -> DataFrame:
    """Sales by (brand, year, quarter, weekday) over all data in one pass.

    Lines are summed per (year, quarter, weekday, product) before the product
    lookup, so a hot product reaches that join as a few rows.
    """
    per_product = product_sales(src, {"anual": F.year("fecha"), "trimestre": F.quarter("fecha"),
                                      "dia_semana": weekday_name("fecha")})
    prods = products(src).select("prod_k", "marca_k")
    return (per_product.join(prods, "prod_k")
            .groupBy(F.col("marca_k").alias("marca"), "anual", "trimestre", "dia_semana")
            .agg(F.sum("venta").alias("venta"), F.sum("lineas").alias("lineas")))


def weekday_sales_by_brand_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekday report for every brand and quarter at once."""
    return weekday_sales_by_brand_quarter_df(SalesSource(spark, source_dir))


WEEKDAY_SALES_BY_BRAND_QUARTER_SQL = """
SELECT upper(rtrim(p.marca)) AS marca, CAST(year(d.fecha) AS INTEGER) AS anual,
       CAST(quarter(d.fecha) AS INTEGER) AS trimestre, strftime(d.fecha, '%A') AS dia_semana,
       CAST(sum(de.cantidad * de.prec_unit) AS DECIMAL(38,4)) AS venta, count(*) AS lineas
FROM detadoc de
JOIN documento d ON upper(rtrim(de.documento)) = upper(rtrim(d.documento))
                AND upper(rtrim(de.tipo_doc)) = upper(rtrim(d.tipo_doc))
JOIN producto p ON upper(rtrim(p.producto)) = upper(rtrim(de.producto))
GROUP BY 1, 2, 3, 4
"""


# ------------------------------------------------------------------ document totals

def document_totals_df(src: SalesSource) -> DataFrame:
    """Each header with its number of lines and total amount (lines pre-aggregated)."""
    per_doc = line_totals_per_document(lines(src))
    return (headers(src).join(per_doc, DOC_KEY, "left")
            .select("documento", "tipo_doc", "cliente", "fecha",
                    F.coalesce(F.col("lineas"), F.lit(0)).cast("bigint").alias("lineas"),
                    F.col("venta").alias("total")))


def document_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each invoice header with its number of lines and total amount."""
    return document_totals_df(SalesSource(spark, source_dir))


DOCUMENT_TOTALS_SQL = """
SELECT d.documento, d.tipo_doc, d.cliente, d.fecha, coalesce(l.lineas, 0) AS lineas,
       CAST(l.total AS DECIMAL(38,4)) AS total
FROM documento d LEFT JOIN (
  SELECT upper(rtrim(documento)) AS dk, upper(rtrim(tipo_doc)) AS tk, count(*) AS lineas,
         sum(cantidad * prec_unit) AS total
  FROM detadoc GROUP BY 1, 2) l
ON l.dk = upper(rtrim(d.documento)) AND l.tk = upper(rtrim(d.tipo_doc))
"""


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOB_NAMES = (
    "lines_in_amount_band",
    "customer_purchases_in_months",
    "sales_detail_for_year",
    "sales_detail_for_year_by_doc_type",
    "credit_customers_with_balance",
    "customer_classification",
    "weekday_sales_above",
    "top_weekdays_by_sales",
    "weekday_sales_by_brand_quarter",
    "document_totals",
)
