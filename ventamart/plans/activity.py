"""How many customers are active on every day, and how that number changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import canon, date_literal
from ..sources import SalesSource

JOB_NAMES = ("active_customers_trailing_30_days",)


def active_customers_df(src: SalesSource, end: str = "2011-12-31", days: int = 30) -> DataFrame:
    """Active customers per day up to ``end``, with those won, won back and lost that day.

    A customer is active on the day of a document and on the ``days - 1`` days after it. Only
    the days on which a customer's activity begins or ends are counted; the number of active
    customers is their running balance, exact without comparing windows of documents. Every
    day from the first document on has a row.
    """
    bought = (src.documento.select(canon("cliente").alias("cliente"), F.to_date("fecha").alias("dia"))
              .where(F.col("cliente").isNotNull() & (F.col("dia") <= date_literal(end))).distinct())
    in_turn = Window.partitionBy("cliente").orderBy("dia")
    gaps = bought.select("dia", F.lag("dia").over(in_turn).alias("antes"), F.lead("dia").over(in_turn).alias("luego"))
    expires = F.date_add("dia", days)
    one = lambda name, day, condition: F.when(condition, F.struct(day.alias("dia"), F.lit(name).alias("cambio")))
    changes = F.array_compact(F.array(
        one("nuevos", F.col("dia"), F.col("antes").isNull()),
        one("recuperados", F.col("dia"), F.date_add("antes", days) < F.col("dia")),
        one("perdidos", expires, F.coalesce(F.col("luego") > expires, F.lit(True)))))
    count = lambda name: F.count(F.when(F.col("c.cambio") == name, 1)).alias(name)
    per_day = (gaps.select(F.explode(changes).alias("c")).groupBy("c.dia")
               .agg(*map(count, ("nuevos", "recuperados", "perdidos"))))
    calendar = (bought.agg(F.min("dia").alias("first")).where("first is not null")
                .select(F.explode(F.sequence("first", date_literal(end))).alias("dia")))
    # One row per calendar day: the running balance is a small window.
    filled = calendar.join(per_day, "dia", "left").na.fill(0)
    so_far = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.col("nuevos") + F.col("recuperados") - F.col("perdidos")).over(so_far)
    return filled.select("dia", balance.alias("activos"), "nuevos", "recuperados", "perdidos")


def active_customers_trailing_30_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with a document in the last 30 days, for every day, with the day's changes."""
    return active_customers_df(SalesSource(spark, source_dir))


ACTIVE_CUSTOMERS_TRAILING_30_DAYS_SQL = """
WITH compras AS (
    SELECT DISTINCT upper(rtrim(cliente)) AS cliente, CAST(fecha AS DATE) AS dia FROM documento
    WHERE cliente IS NOT NULL AND fecha IS NOT NULL AND fecha < TIMESTAMP '2012-01-01'),
dias AS (SELECT CAST(unnest(generate_series(min(dia), DATE '2011-12-31', INTERVAL 1 DAY)) AS DATE) AS dia FROM compras),
activos AS (SELECT DISTINCT d.dia, c.cliente FROM dias d JOIN compras c ON c.dia BETWEEN d.dia - 29 AND d.dia),
primeros AS (SELECT cliente, min(dia) AS primero FROM compras GROUP BY cliente),
cambios AS (
    SELECT coalesce(h.dia, a.dia + 1) AS dia, h.cliente IS NOT NULL AS hoy, a.cliente IS NOT NULL AS ayer,
           p.primero = h.dia AS primera
    FROM activos h FULL JOIN activos a ON a.cliente = h.cliente AND a.dia + 1 = h.dia
    LEFT JOIN primeros p ON p.cliente = h.cliente)
SELECT d.dia, count(*) FILTER (hoy) AS activos, count(*) FILTER (hoy AND primera) AS nuevos,
       count(*) FILTER (hoy AND NOT ayer AND NOT primera) AS recuperados,
       count(*) FILTER (ayer AND NOT hoy) AS perdidos
FROM dias d LEFT JOIN cambios c ON c.dia = d.dia
GROUP BY d.dia
"""
