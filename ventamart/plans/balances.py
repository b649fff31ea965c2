"""Figures that build up over time: customer accounts, open deliveries, restated sales.

Each report first sums its changes per day or month, so the running totals work on at
most one row per key and calendar day, however many documents a hot customer or store has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions import canon, date_literal, month_label
from ..operators.spread import dealt_out
from ..sources import SalesSource
from .sales import DOC_KEY, document_parts, headers, line_totals_per_document, lines

JOB_NAMES = ("customer_credit_ledger", "delivery_backlog_by_day", "sales_restatement_by_month")

MONEY = "decimal(38,4)"


def _money(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast(MONEY)


def _up_to_now(key: str, order: str) -> WindowSpec:
    return (Window.partitionBy(key).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


# ------------------------------------------------------------------ customer accounts

def customer_credit_ledger_df(src: SalesSource) -> DataFrame:
    docs = (headers(src).filter(F.col("fecha").isNotNull() & F.col("cliente").isNotNull())
            .select(*DOC_KEY, F.col("cli_k").alias("cliente"), F.to_date("fecha").alias("cargo_en")))
    parts = document_parts(src, "cronograma", "documento")
    # Repeated installments are dropped after the join, whose partitioning serves both.
    installments = (dealt_out(src.keyed("cronograma").filter(F.col("monto").isNotNull()), parts, *DOC_KEY)
                    .join(dealt_out(docs, parts, *DOC_KEY), DOC_KEY).distinct())
    nothing = F.lit(None).cast("decimal(19,4)")
    entries = F.array(
        F.struct(F.col("cargo_en").alias("fecha"), F.col("monto").alias("cargo"),
                 nothing.alias("abono")),
        F.struct(F.to_date("fepago").alias("fecha"), nothing.alias("cargo"),
                 F.col("monto").alias("abono")))
    daily = (installments.select("cliente", F.inline(entries))
             .filter(F.col("fecha").isNotNull())
             .groupBy("cliente", "fecha")
             .agg(F.sum("cargo").alias("cargos"), F.sum("abono").alias("abonos"))
             .select("cliente", "fecha", _money("cargos").alias("cargos"),
                     _money("abonos").alias("abonos")))
    balance = F.sum(F.col("cargos") - F.col("abonos")).over(_up_to_now("cliente", "fecha"))
    return daily.withColumn("saldo", balance.cast(MONEY))


def customer_credit_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments charged and paid per customer and day, with the running balance."""
    return customer_credit_ledger_df(SalesSource(spark, source_dir))


CUSTOMER_CREDIT_LEDGER_SQL = """
WITH c AS (SELECT DISTINCT * FROM cronograma WHERE monto IS NOT NULL),
i AS (
  SELECT upper(rtrim(d.cliente)) AS cliente, CAST(d.fecha AS DATE) AS cargo_en,
         CAST(c.fepago AS DATE) AS abono_en, c.monto
  FROM c JOIN documento d ON upper(rtrim(c.documento)) = upper(rtrim(d.documento))
                         AND upper(rtrim(c.tipo_doc)) = upper(rtrim(d.tipo_doc))
  WHERE d.fecha IS NOT NULL AND d.cliente IS NOT NULL),
e AS (
  SELECT cliente, cargo_en AS fecha, monto AS cargo, 0 AS abono FROM i
  UNION ALL SELECT cliente, abono_en, 0, monto FROM i WHERE abono_en IS NOT NULL),
g AS (SELECT cliente, fecha, sum(cargo) AS cargos, sum(abono) AS abonos FROM e GROUP BY 1, 2)
SELECT cliente, fecha, CAST(cargos AS DECIMAL(38,4)) AS cargos, CAST(abonos AS DECIMAL(38,4)) AS abonos,
       CAST(sum(cargos - abonos) OVER (PARTITION BY cliente ORDER BY fecha) AS DECIMAL(38,4)) AS saldo
FROM g
"""


# ------------------------------------------------------------------ open deliveries

def delivery_backlog_by_day_df(src: SalesSource, until: str = "2011-12-31") -> DataFrame:
    end = F.date_add(date_literal(until), 1)
    opened = F.to_date("fecha")
    closed = F.least(F.coalesce(F.to_date("fecha_entrega"), end), end)
    late = F.greatest(opened, F.date_add(F.to_date("fecha_programada"), 1))
    spans = (headers(src).select("per_k", opened.alias("abierto"), closed.alias("cerrado"),
                                 F.when(F.col("fecha_programada").isNotNull(), late).alias("atraso"))
             .filter(F.col("abierto") < F.col("cerrado")))
    # An open document is two changes of the count, not a row per day.
    was_late = F.col("atraso") < F.col("cerrado")
    changes = F.array(
        F.struct(F.col("abierto").alias("dia"), F.lit(1).alias("abre"), F.lit(0).alias("atrasa")),
        F.struct(F.when(was_late, F.col("atraso")).alias("dia"), F.lit(0).alias("abre"),
                 F.lit(1).alias("atrasa")),
        F.struct(F.col("cerrado").alias("dia"), F.lit(-1).alias("abre"),
                 F.when(was_late, -1).otherwise(0).alias("atrasa")))
    sums = [F.sum("abre").alias("abre"), F.sum("atrasa").alias("atrasa")]
    by_person = (spans.select("per_k", F.inline(changes)).filter(F.col("dia").isNotNull())
                 .groupBy("per_k", "dia").agg(*sums))
    stores = src.personal.select(canon("personal").alias("per_k"), canon("id_tienda").alias("id_tienda"))
    by_store = by_person.join(stores, "per_k", "left").groupBy("id_tienda", "dia").agg(*sums)
    running = _up_to_now("id_tienda", "dia")
    next_change = F.lead("dia").over(Window.partitionBy("id_tienda").orderBy("dia"))
    return (by_store.select("id_tienda", "dia", F.sum("abre").over(running).alias("abiertos"),
                            F.sum("atrasa").over(running).alias("atrasados"),
                            next_change.alias("siguiente"))
            .filter(F.col("abiertos") > 0)
            .select("id_tienda",
                    F.explode(F.sequence("dia", F.date_sub("siguiente", 1))).alias("dia"),
                    "abiertos", "atrasados"))


def delivery_backlog_by_day(spark: SparkSession, source_dir: str, until: str = "2011-12-31") -> DataFrame:
    """Undelivered and overdue documents per store on every day up to ``until``."""
    return delivery_backlog_by_day_df(SalesSource(spark, source_dir), until)


DELIVERY_BACKLOG_BY_DAY_SQL = """
WITH dias AS (
  SELECT CAST(unnest(generate_series((SELECT min(fecha)::DATE FROM documento)::TIMESTAMP,
                                     TIMESTAMP '2011-12-31', INTERVAL 1 DAY)) AS DATE) AS dia)
SELECT upper(rtrim(p.id_tienda)) AS id_tienda, dia, count(*) AS abiertos,
       count(*) FILTER (WHERE CAST(d.fecha_programada AS DATE) < dia) AS atrasados
FROM documento d
JOIN dias ON dia >= CAST(d.fecha AS DATE)
         AND (d.fecha_entrega IS NULL OR dia < CAST(d.fecha_entrega AS DATE))
LEFT JOIN personal p ON upper(rtrim(p.personal)) = upper(rtrim(d.personal))
GROUP BY 1, 2
"""


# ------------------------------------------------------------------ restated sales

def sales_restatement_by_month_df(src: SalesSource) -> DataFrame:
    months = 12 * (F.year("fecha_registro") - F.year("fecha")) + F.month("fecha_registro") - F.month("fecha")
    docs = (headers(src).filter(F.col("fecha").isNotNull() & F.col("fecha_registro").isNotNull())
            .select(*DOC_KEY, month_label("fecha").alias("mes"), months.alias("rezago")))
    by_lag = (line_totals_per_document(lines(src)).join(docs, DOC_KEY)
              .groupBy("mes", "rezago", *DOC_KEY).agg(F.sum("venta").alias("venta"))
              .groupBy("mes", "rezago")
              .agg(F.count(F.lit(1)).alias("documentos"), F.sum("venta").alias("venta"))
              .withColumn("venta", _money("venta")))
    total = F.sum("venta").over(Window.partitionBy("mes"))
    return (by_lag.withColumn("acumulado", F.sum("venta").over(_up_to_now("mes", "rezago")).cast(MONEY))
            .withColumn("_total", total)
            .withColumn("conocido", F.when(F.col("_total") != 0, F.col("acumulado").cast("double")
                                           / F.col("_total").cast("double")))
            .drop("_total"))


def sales_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales by how many months later their documents were registered."""
    return sales_restatement_by_month_df(SalesSource(spark, source_dir))


SALES_RESTATEMENT_BY_MONTH_SQL = """
WITH g AS (
  SELECT strftime(d.fecha, '%Y-%m') AS mes,
         CAST(date_diff('month', d.fecha, d.fecha_registro) AS INTEGER) AS rezago,
         count(DISTINCT (upper(rtrim(d.documento)), upper(rtrim(d.tipo_doc)))) AS documentos,
         coalesce(sum(l.cantidad * l.prec_unit), 0) AS venta
  FROM detadoc l JOIN documento d ON upper(rtrim(l.documento)) = upper(rtrim(d.documento))
                                 AND upper(rtrim(l.tipo_doc)) = upper(rtrim(d.tipo_doc))
  WHERE d.fecha IS NOT NULL AND d.fecha_registro IS NOT NULL
  GROUP BY 1, 2),
t AS (SELECT *, sum(venta) OVER (PARTITION BY mes ORDER BY rezago) AS acumulado,
             sum(venta) OVER (PARTITION BY mes) AS total FROM g)
SELECT mes, rezago, documentos, CAST(venta AS DECIMAL(38,4)) AS venta,
       CAST(acumulado AS DECIMAL(38,4)) AS acumulado,
       CASE WHEN total <> 0 THEN CAST(acumulado AS DOUBLE) / CAST(total AS DOUBLE) END AS conocido
FROM t
"""
