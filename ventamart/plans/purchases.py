"""Sales against purchases: gross margin, first-in, first-out stock values and what to order.

The first two reports follow each product through time. A hot product can hold a tenth of all
lines and purchases, so no step orders one product's rows as a whole: the days of a
product are ordered first (a few thousand rows at most), then the rows within each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import canon, date_literal
from ..operators.indexing import stable
from ..sources import SalesSource
from .sales import DOC_KEY, brands, headers, lines, products

JOB_NAMES = ("gross_margin_report", "fifo_inventory_valuation", "replenishment_proposal")

MONEY = "decimal(38,4)"


def _zero_if_null(value: Column, kind: str) -> Column:
    return F.coalesce(value, F.lit(0)).cast(kind)


# ------------------------------------------------------------------ gross margin

def with_unit_cost(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """``sales`` (prod_k, momento, ...) with ``unitario``, the cost in force at ``momento``.

    ``costs`` holds prod_k, momento, compra and costo_unit; the latest at or before a sale
    counts, of equal times the larger ``compra``. ``unitario`` is null before the first.
    ``sales`` is read twice, so pass a stored table.
    """
    day = F.to_date("momento").alias("dia")
    closing = costs.groupBy("prod_k", day).agg(
        F.max_by("costo_unit", F.struct("momento", "compra")).alias("cierre"))
    days = (closing.unionByName(sales.select("prod_k", day).distinct(), allowMissingColumns=True)
            .groupBy("prod_k", "dia").agg(F.max("cierre").alias("cierre")))
    before = (Window.partitionBy("prod_k").orderBy("dia")
              .rowsBetween(Window.unboundedPreceding, -1))
    opening = (days.select("prod_k", "dia", F.last("cierre", ignorenulls=True).over(before)
                           .alias("costo_unit"), F.lit(0).alias("_orden"))
               .filter(F.col("costo_unit").isNotNull()))
    timeline = (sales.select("*", day, F.lit(2).alias("_orden"))
                .unionByName(costs.select("*", day, F.lit(1).alias("_orden")), allowMissingColumns=True)
                .unionByName(opening.withColumn("momento", F.col("dia").cast("timestamp_ntz")),
                             allowMissingColumns=True))
    so_far = (Window.partitionBy("prod_k", "dia").orderBy("momento", "_orden", "compra")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (timeline.withColumn("unitario", F.last("costo_unit", ignorenulls=True).over(so_far))
            .filter(F.col("_orden") == 2).select(*sales.columns, "unitario"))


def gross_margin_report_df(src: SalesSource) -> DataFrame:
    docs = headers(src).filter(F.col("fecha").isNotNull()).select(*DOC_KEY, F.col("fecha").alias("momento"))
    sales = stable(lines(src).select(*DOC_KEY, "prod_k", "cantidad", "importe").join(docs, DOC_KEY)
                   .groupBy("prod_k", "momento")
                   .agg(F.sum("importe").alias("importe"),
                        F.sum(F.when(F.col("importe").isNotNull(), F.col("cantidad"))).alias("unidades")))
    costs = (src.compra.filter((F.col("cantidad") >= 1) & F.col("costo_unit").isNotNull()
                               & F.col("fecha_recepcion").isNotNull() & F.col("producto").isNotNull())
             .select(canon("producto").alias("prod_k"), F.col("fecha_recepcion").alias("momento"),
                     "compra", "costo_unit"))
    known = F.col("unitario").isNotNull()
    yearly = (with_unit_cost(sales, costs).groupBy("prod_k", F.year("momento").alias("anual"))
              .agg(F.sum(F.when(known, F.col("importe"))).alias("venta"),
                   F.sum(F.col("unidades") * F.col("unitario")).alias("costo"),
                   F.sum(F.when(~known, F.col("importe"))).alias("sin_costo")))
    codes = (products(src).select("prod_k", "marca_k")
             .join(brands(src).select("marca_k", "linea_k", "prov_k"), "marca_k"))
    levels = F.array(*[F.struct(F.lit(level).alias("nivel"), F.col(code).alias("codigo"))
                       for level, code in (("producto", "prod_k"), ("linea", "linea_k"),
                                           ("proveedor", "prov_k"))])
    sums = {name: _zero_if_null(F.sum(name), MONEY) for name in ("venta", "costo", "sin_costo")}
    return (yearly.join(codes, "prod_k", "left")
            .select("anual", "venta", "costo", "sin_costo", F.inline(levels))
            .groupBy("nivel", "codigo", "anual")
            .agg(sums["venta"].alias("venta"), sums["costo"].alias("costo"),
                 (sums["venta"] - sums["costo"]).cast(MONEY).alias("margen"),
                 sums["sin_costo"].alias("venta_sin_costo")))


def gross_margin_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales, cost and margin by product, line and supplier, at the cost of the day."""
    return gross_margin_report_df(SalesSource(spark, source_dir))


GROSS_MARGIN_REPORT_SQL = """
WITH k AS (
  SELECT upper(rtrim(producto)) AS pk, fecha_recepcion AS desde, costo_unit FROM compra
  WHERE cantidad >= 1 AND costo_unit IS NOT NULL AND fecha_recepcion IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pk, fecha_recepcion ORDER BY compra DESC) = 1),
s AS (
  SELECT upper(rtrim(l.producto)) AS pk, d.fecha, l.cantidad, l.cantidad * l.prec_unit AS importe
  FROM detadoc l JOIN documento d ON upper(rtrim(l.documento)) = upper(rtrim(d.documento))
                                 AND upper(rtrim(l.tipo_doc)) = upper(rtrim(d.tipo_doc))
  WHERE d.fecha IS NOT NULL),
c AS (
  SELECT s.*, k.costo_unit, upper(rtrim(m.linea)) AS linea, upper(rtrim(m.proveedor)) AS proveedor
  FROM s ASOF LEFT JOIN k ON s.pk = k.pk AND s.fecha >= k.desde
  LEFT JOIN producto p ON upper(rtrim(p.producto)) = s.pk
  LEFT JOIN marca m ON upper(rtrim(m.marca)) = upper(rtrim(p.marca))),
n AS (
  SELECT 'producto' AS nivel, pk AS codigo, * FROM c
  UNION ALL SELECT 'linea', linea, * FROM c
  UNION ALL SELECT 'proveedor', proveedor, * FROM c),
g AS (
  SELECT nivel, codigo, CAST(year(fecha) AS INTEGER) AS anual,
         coalesce(sum(importe) FILTER (WHERE costo_unit IS NOT NULL), 0) AS venta,
         coalesce(sum(cantidad * costo_unit) FILTER (WHERE importe IS NOT NULL), 0) AS costo,
         coalesce(sum(importe) FILTER (WHERE costo_unit IS NULL), 0) AS sin_costo
  FROM n GROUP BY 1, 2, 3)
SELECT nivel, codigo, anual, CAST(venta AS DECIMAL(38,4)) AS venta, CAST(costo AS DECIMAL(38,4)) AS costo,
       CAST(venta - costo AS DECIMAL(38,4)) AS margen, CAST(sin_costo AS DECIMAL(38,4)) AS venta_sin_costo
FROM g
"""


# ------------------------------------------------------------------ first in, first out

def cost_of_first_units(bought: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cost of each product's first ``unidades`` purchased units: ``wanted`` plus ``costo``.

    ``bought`` holds prod_k, momento, compra, cantidad and costo_unit; ``wanted`` holds
    prod_k, anual and unidades, a few rows per product. Asking for no units, or for more
    than were bought, gives no row.
    """
    day = F.to_date("momento")
    earlier = (Window.partitionBy("prod_k").orderBy("dia")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = (bought.groupBy("prod_k", day.alias("dia"))
            .agg(F.sum("cantidad").alias("del_dia"),
                 F.sum(F.col("cantidad") * F.col("costo_unit")).alias("costo_dia"))
            .withColumn("antes", _zero_if_null(F.sum("del_dia").over(earlier), "bigint"))
            .withColumn("costo_antes", _zero_if_null(F.sum("costo_dia").over(earlier), MONEY)))
    # The day on which the last wanted unit was bought; only that day is taken apart.
    reached = (wanted.join(days, "prod_k")
               .filter((F.col("antes") < F.col("unidades"))
                       & (F.col("unidades") <= F.col("antes") + F.col("del_dia")))
               .select("prod_k", "anual", "unidades", "dia", "antes", "costo_antes"))
    within = (Window.partitionBy("prod_k", "dia", "anual").orderBy("momento", "compra")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = (F.col("unidades") - F.col("antes")
            - F.coalesce(F.sum("cantidad").over(within), F.lit(0)))
    parts = (bought.withColumn("dia", day).join(reached, ["prod_k", "dia"])
             .withColumn("_toma", F.greatest(F.lit(0), F.least(left, F.col("cantidad")))))
    return (parts.groupBy("prod_k", "anual", "unidades")
            .agg((F.max("costo_antes") + F.sum(F.col("_toma") * F.col("costo_unit")))
                 .cast(MONEY).alias("costo")))


def units_bought(src: SalesSource) -> DataFrame:
    """Complete purchases of at least one unit: prod_k, momento, compra, cantidad, costo_unit."""
    complete = F.col("cantidad") > 0
    for name in ("compra", "producto", "fecha_recepcion", "costo_unit"):
        complete &= F.col(name).isNotNull()
    return src.compra.filter(complete).select(
        canon("producto").alias("prod_k"), F.col("fecha_recepcion").alias("momento"), "compra",
        "cantidad", "costo_unit")


def units_sold(src: SalesSource, period: Column) -> DataFrame:
    """Units sold per product and ``period``, an expression over the header named by its alias."""
    docs = headers(src).filter(F.col("fecha").isNotNull()).select(*DOC_KEY, period)
    group = ["prod_k", docs.columns[-1]]
    return (lines(src).filter((F.col("cantidad") > 0) & F.col("producto").isNotNull())
            .select(*DOC_KEY, "prod_k", "cantidad").join(docs, DOC_KEY)
            .groupBy(*group).agg(F.sum("cantidad").alias("vendidas")))


def fifo_inventory_valuation_df(src: SalesSource) -> DataFrame:
    bought = units_bought(src)
    sold = units_sold(src, F.year("fecha").alias("anual"))
    years = (bought.groupBy("prod_k", F.year("momento").alias("anual"))
             .agg(F.sum("cantidad").alias("compradas"),
                  F.sum(F.col("cantidad") * F.col("costo_unit")).alias("costo_compras"))
             .join(sold, ["prod_k", "anual"], "full")
             .select("prod_k", "anual", _zero_if_null(F.col("compradas"), "bigint").alias("compradas"),
                     _zero_if_null(F.col("vendidas"), "bigint").alias("vendidas"),
                     _zero_if_null(F.col("costo_compras"), MONEY).alias("costo_compras")))
    product = Window.partitionBy("prod_k")
    so_far = product.orderBy("anual").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A few rows per product, read twice below.
    years = stable(years.select(
        "*", F.sum("compradas").over(so_far).alias("entradas"),
        F.sum("vendidas").over(so_far).alias("salidas"),
        F.sum("costo_compras").over(so_far).cast(MONEY).alias("costo_entradas"),
        F.sum("compradas").over(product).alias("todas"),
        F.sum("costo_compras").over(product).cast(MONEY).alias("costo_todas")))
    costs = cost_of_first_units(bought, years.select("prod_k", "anual", F.col("salidas").alias("unidades")))
    out = (F.when(F.col("salidas") >= F.col("todas"), F.col("costo_todas"))
           .otherwise(_zero_if_null(F.col("costo"), MONEY)))
    beyond = F.greatest(F.col("salidas") - F.col("todas"), F.lit(0))
    previous = product.orderBy("anual")
    return (years.join(costs.select("prod_k", "anual", "costo"), ["prod_k", "anual"], "left")
            .withColumn("costo_salidas", out).withColumn("faltan", beyond)
            .select(F.col("prod_k").alias("producto"), "anual", "compradas", "vendidas",
                    (F.col("costo_salidas") - F.coalesce(F.lag("costo_salidas").over(previous), F.lit(0)))
                    .cast(MONEY).alias("costo_ventas"),
                    (F.col("faltan") - F.coalesce(F.lag("faltan").over(previous), F.lit(0)))
                    .alias("sin_costo"),
                    (F.col("entradas") - F.col("salidas")).alias("existencia"),
                    F.when(F.col("entradas") > F.col("salidas"),
                           F.col("costo_entradas") - F.col("costo_salidas"))
                    .otherwise(0).cast(MONEY).alias("valor_existencia")))


def fifo_inventory_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of the units sold and value of the stock per product and year, first in, first out."""
    return fifo_inventory_valuation_df(SalesSource(spark, source_dir))


FIFO_INVENTORY_VALUATION_SQL = """
WITH b AS (
  SELECT upper(rtrim(producto)) AS pk, fecha_recepcion AS f, cantidad AS q, costo_unit AS c,
         sum(cantidad) OVER (PARTITION BY upper(rtrim(producto)) ORDER BY fecha_recepcion, compra
                             ROWS UNBOUNDED PRECEDING) AS hasta
  FROM compra WHERE cantidad > 0 AND compra IS NOT NULL AND producto IS NOT NULL
                AND fecha_recepcion IS NOT NULL AND costo_unit IS NOT NULL),
s AS (
  SELECT upper(rtrim(l.producto)) AS pk, year(d.fecha) AS anual, sum(l.cantidad) AS q
  FROM detadoc l JOIN documento d ON upper(rtrim(l.documento)) = upper(rtrim(d.documento))
                                 AND upper(rtrim(l.tipo_doc)) = upper(rtrim(d.tipo_doc))
  WHERE l.producto IS NOT NULL AND l.cantidad > 0 AND d.fecha IS NOT NULL GROUP BY 1, 2),
y AS (
  SELECT pk, anual, sum(e) AS e, sum(v) AS v
  FROM (SELECT pk, year(f) AS anual, q AS e, 0 AS v FROM b UNION ALL SELECT pk, anual, 0, q FROM s)
  GROUP BY 1, 2),
z AS (SELECT *, sum(v) OVER w AS vendido, sum(v) OVER w - v AS vendido_antes, sum(e) OVER w AS comprado,
             sum(e) OVER (PARTITION BY pk) AS total
      FROM y WINDOW w AS (PARTITION BY pk ORDER BY anual))
SELECT z.pk AS producto, CAST(anual AS INTEGER) AS anual, CAST(e AS BIGINT) AS compradas,
       CAST(v AS BIGINT) AS vendidas,
       CAST(coalesce(sum(greatest(0, least(hasta, vendido) - greatest(hasta - b.q, vendido_antes)) * c), 0)
            AS DECIMAL(38,4)) AS costo_ventas,
       CAST(greatest(vendido - total, 0) - greatest(vendido_antes - total, 0) AS BIGINT) AS sin_costo,
       CAST(comprado - vendido AS BIGINT) AS existencia,
       CAST(coalesce(sum(CASE WHEN year(f) <= anual THEN greatest(0, hasta - greatest(hasta - b.q, vendido)) * c
                         END), 0) AS DECIMAL(38,4)) AS valor_existencia
FROM z LEFT JOIN b ON b.pk = z.pk
GROUP BY z.pk, anual, e, v, vendido, vendido_antes, total, comprado
"""


# ------------------------------------------------------------------ what to order

def replenishment_proposal_df(src: SalesSource, day: str = "2011-12-31") -> DataFrame:
    """Products whose stock on ``day`` is below a third of the units sold in the 90 days up to it.

    Purchases and sales are summed per product, sales per day, before they meet.
    """
    today = date_literal(day)
    bought = (units_bought(src).filter(F.to_date("momento") <= today).groupBy("prod_k")
              .agg(F.sum("cantidad").alias("compradas"),
                   F.max_by("costo_unit", F.struct("momento", "compra")).alias("costo_unit")))
    recent = F.col("dia") > F.date_sub(today, 90)
    sold = (units_sold(src, F.to_date("fecha").alias("dia")).filter(F.col("dia") <= today).groupBy("prod_k")
            .agg(F.sum("vendidas").alias("vendidas"), F.sum(F.when(recent, F.col("vendidas"))).alias("recientes")))
    units = lambda name: _zero_if_null(F.col(name), "bigint")
    stock = bought.join(sold, "prod_k", "full").select(
        "prod_k", "costo_unit", (units("compradas") - units("vendidas")).alias("existencia"),
        units("recientes").alias("vendidas_90"))
    # Three times the missing units, so that a third of the sales stays a whole number.
    missing = F.col("vendidas_90") - F.col("existencia") * 3
    order = F.ceil(missing / 3).cast("bigint")
    suppliers = (products(src).select("prod_k", "marca_k")
                 .join(brands(src).select("marca_k", F.col("prov_k").alias("proveedor")), "marca_k"))
    return (stock.filter(missing > 0).withColumn("pedir", order).join(suppliers, "prod_k", "left")
            .select("proveedor", F.col("prod_k").alias("producto"), "existencia", "vendidas_90", "pedir", "costo_unit",
                    (F.col("pedir") * F.col("costo_unit")).cast(MONEY).alias("importe")))


def replenishment_proposal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to order from each supplier so that stock covers the next 30 days of sales."""
    return replenishment_proposal_df(SalesSource(spark, source_dir))


REPLENISHMENT_PROPOSAL_SQL = """
WITH movimientos AS (
    SELECT upper(rtrim(producto)) AS pk, fecha_recepcion AS f, cantidad AS entra, 0 AS sale, compra, costo_unit
    FROM compra WHERE cantidad > 0 AND compra IS NOT NULL AND producto IS NOT NULL
                  AND fecha_recepcion IS NOT NULL AND costo_unit IS NOT NULL
    UNION ALL
    SELECT upper(rtrim(l.producto)), d.fecha, 0, l.cantidad, NULL, NULL
    FROM detadoc l JOIN documento d ON upper(rtrim(l.documento)) = upper(rtrim(d.documento))
                                   AND upper(rtrim(l.tipo_doc)) = upper(rtrim(d.tipo_doc))
    WHERE l.producto IS NOT NULL AND l.cantidad > 0 AND d.fecha IS NOT NULL),
s AS (
    SELECT pk, sum(entra - sale) AS existencia,
           coalesce(sum(sale) FILTER (f >= DATE '2011-10-03'), 0) AS vendidas_90,
           last(costo_unit ORDER BY f, compra) FILTER (compra IS NOT NULL) AS costo_unit
    FROM movimientos WHERE f < DATE '2012-01-01' GROUP BY pk)
SELECT upper(rtrim(m.proveedor)) AS proveedor, pk AS producto, CAST(existencia AS BIGINT) AS existencia,
       CAST(vendidas_90 AS BIGINT) AS vendidas_90,
       CAST(ceil((vendidas_90 - 3 * existencia) / 3) AS BIGINT) AS pedir, costo_unit,
       CAST(ceil((vendidas_90 - 3 * existencia) / 3) AS BIGINT) * costo_unit AS importe
FROM s LEFT JOIN producto p ON upper(rtrim(p.producto)) = pk
LEFT JOIN marca m ON upper(rtrim(m.marca)) = upper(rtrim(p.marca))
WHERE 3 * existencia < vendidas_90
"""
