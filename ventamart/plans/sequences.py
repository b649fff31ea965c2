"""The orders in which customers take up product lines."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.indexing import stable
from ..operators.skew import small_side
from ..operators.spread import dealt_out
from ..sources import SalesSource
from .sales import DOC_KEY, brands, document_parts, headers, lines, products

JOB_NAMES = ("purchase_sequences",)


def first_purchases(src: SalesSource) -> DataFrame:
    """When each customer first bought each product line (cliente, linea, desde).

    Purchases are reduced to one row per customer and product before the product's line is
    looked up, so a product on very many lines is no hot key there.
    """
    docs = headers(src).where("cli_k is not null and fecha is not null").select(*DOC_KEY, "cli_k", "fecha")
    parts = document_parts(src, "detadoc", "documento")
    sold = dealt_out(lines(src).where("prod_k is not null").select(*DOC_KEY, "prod_k"), parts, *DOC_KEY)
    bought = (dealt_out(sold.join(dealt_out(docs, parts, *DOC_KEY), DOC_KEY), parts, "cli_k", "prod_k")
              .groupBy("cli_k", "prod_k").agg(F.min("fecha").alias("fecha")))
    line_of = (products(src).select("prod_k", "marca_k").join(brands(src).select("marca_k", "linea_k"), "marca_k")
               .where("linea_k is not null").select("prod_k", "linea_k"))
    # By customer alone, as their lines are put in order next.
    return (dealt_out(bought.join(small_side(line_of), "prod_k"), parts, "cli_k").groupBy(F.col("cli_k").alias("cliente"), F.col("linea_k").alias("linea"))
            .agg(F.min("fecha").alias("desde")))


def frequent_sequences(taken: DataFrame, min_share: str = "0.05") -> DataFrame:
    """Sequences of lines that at least ``min_share`` of all customers took up in that order.

    ``taken`` holds each customer's first purchase of a line (cliente, linea, desde). Sequences
    grow by one line at a time, and only from frequent ones, as no other can become frequent.
    Customers who followed the same sequence and have the same lines ahead of them are one row with their number,
    so the rows follow the variety of orders, not the customers. A customer's list is no longer
    than the number of product lines.
    """
    turn = F.dense_rank().over(Window.partitionBy("cliente").orderBy("desde"))
    ahead = (taken.select("cliente", F.struct(turn.alias("turno"), "linea").alias("paso"))
             .groupBy("cliente").agg(F.array_sort(F.collect_list("paso")).alias("resto")))
    no_lines = F.array().cast("array<string>")
    state = stable(ahead.groupBy("resto").agg(F.count(F.lit(1)).alias("n")).withColumn("lineas", no_lines))
    customers = state.agg(F.sum("n")).first()[0] or 0
    least = F.lit(Decimal(min_share) * customers)

    levels = [state.limit(0).select("lineas", F.col("n").alias("clientes"))]
    while True:
        grown = state.select("n", "lineas", "resto", F.explode("resto").alias("paso")).select(
            "n", F.concat("lineas", F.array("paso.linea")).alias("lineas"),
            F.filter("resto", lambda later: later.turno > F.col("paso.turno")).alias("resto"))
        frequent = stable(grown.groupBy("lineas").agg(F.sum("n").alias("clientes")).where(F.col("clientes") >= least))
        if frequent.isEmpty():
            break
        levels.append(frequent)
        state = stable(grown.where(F.size("resto") > 0).join(small_side(frequent.select("lineas")), "lineas", "left_semi")
                       .groupBy("lineas", "resto").agg(F.sum("n").alias("n")))
    share = F.col("clientes") / F.lit(float(customers or 1))
    return reduce(DataFrame.unionByName, levels).select("lineas", "clientes", share.alias("soporte"))


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product lines in the order in which at least one customer in twenty took them up."""
    return frequent_sequences(first_purchases(SalesSource(spark, source_dir)))


PURCHASE_SEQUENCES_SQL = """
WITH RECURSIVE lineas AS (
    SELECT upper(rtrim(d.cliente)) AS cliente, upper(rtrim(m.linea)) AS linea, min(d.fecha) AS desde
    FROM documento d
    JOIN detadoc l ON upper(rtrim(l.documento)) = upper(rtrim(d.documento))
                  AND upper(rtrim(l.tipo_doc)) = upper(rtrim(d.tipo_doc))
    JOIN producto p ON upper(rtrim(p.producto)) = upper(rtrim(l.producto))
    JOIN marca m ON upper(rtrim(m.marca)) = upper(rtrim(p.marca))
    WHERE d.cliente IS NOT NULL AND d.fecha IS NOT NULL AND m.linea IS NOT NULL
    GROUP BY 1, 2),
seguidas AS (
    SELECT cliente, [linea] AS lineas, desde FROM lineas
    UNION ALL
    SELECT cliente, list_append(s.lineas, l.linea), l.desde FROM seguidas s JOIN lineas l USING (cliente)
    WHERE l.desde > s.desde),
todos AS (SELECT count(DISTINCT cliente) AS n FROM lineas)
SELECT lineas, count(*) AS clientes, count(*) / any_value(n) AS soporte
FROM seguidas, todos GROUP BY lineas HAVING count(*) >= 0.05 * any_value(n)
"""
