"""Days on which a store sold far more or far less than it usually does on that weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import canon
from ..sources import SalesSource
from .sales import DOC_KEY, headers, line_totals_per_document, lines

JOB_NAMES = ("unusual_sales_days_by_store",)

MONEY = "decimal(38,4)"


def _twice_median(values: Column) -> Column:
    """Twice the median: the sum of the middle two values, exact for amounts of money."""
    ordered, size = F.array_sort(values), F.size(values)
    return F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))


def store_sales_by_day(src: SalesSource) -> DataFrame:
    """Sales per store and day (id_tienda, dia, venta) of the days with any amount.

    Documents are summed per salesperson and day before their store is looked up.
    """
    dated = headers(src).select(*DOC_KEY, "per_k", F.to_date("fecha").alias("dia")).where("dia is not null")
    by_person = (dated.join(line_totals_per_document(lines(src)), DOC_KEY).where("venta is not null")
                 .groupBy("per_k", "dia").agg(F.sum("venta").alias("venta")))
    stores = (src.personal.select(canon("personal").alias("per_k"), canon("id_tienda").alias("id_tienda"))
              .where("id_tienda is not null"))
    return by_person.join(stores, "per_k").groupBy("id_tienda", "dia").agg(F.sum("venta").cast(MONEY).alias("venta"))


def unusual_days(daily: DataFrame, days: int = 364, least: int = 8, factor: int = 10) -> DataFrame:
    """The rows of ``daily`` that lie over ``factor`` median deviations from the median of their weekday.

    A day is compared with the same weekdays of its store in the ``days`` before it, of which
    there must be ``least``. At most one value a week is gathered per day, however large the store.
    Medians stay undisturbed by earlier unusual days.
    """
    number = F.datediff("dia", F.lit("1970-01-01").cast("date"))
    earlier = Window.partitionBy("id_tienda", F.weekday("dia")).orderBy(number).rangeBetween(-days, -1)
    compared = daily.withColumn("_values", F.collect_list("venta").over(earlier)).where(F.size("_values") >= least)
    level = compared.withColumn("_level2", _twice_median(F.col("_values")))
    # Twice the distances, so that no value is halved before the comparison.
    distances = F.transform("_values", lambda value: F.abs(value + value - F.col("_level2")))
    spread = level.withColumn("_spread4", _twice_median(distances))
    distance = F.abs(F.col("venta") + F.col("venta") - F.col("_level2"))
    return (spread.where(distance + distance > F.col("_spread4") * factor)
            .select("id_tienda", "dia", "venta", (F.col("_level2").cast("double") / 2).alias("nivel"),
                    (F.col("_spread4").cast("double") / 4).alias("desviacion"),
                    F.size("_values").cast("bigint").alias("comparados")))


def unusual_sales_days_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with sales far from what is normal for the store and weekday."""
    return unusual_days(store_sales_by_day(SalesSource(spark, source_dir)))


UNUSUAL_SALES_DAYS_BY_STORE_SQL = """
WITH dias AS (
    SELECT upper(rtrim(p.id_tienda)) AS id_tienda, CAST(d.fecha AS DATE) AS dia, sum(l.cantidad * l.prec_unit) AS venta
    FROM documento d
    JOIN detadoc l ON upper(rtrim(l.documento)) = upper(rtrim(d.documento))
                  AND upper(rtrim(l.tipo_doc)) = upper(rtrim(d.tipo_doc))
    JOIN personal p ON upper(rtrim(p.personal)) = upper(rtrim(d.personal))
    WHERE p.id_tienda IS NOT NULL AND d.fecha IS NOT NULL
    GROUP BY 1, 2 HAVING venta IS NOT NULL),
pares AS (
    SELECT a.*, CAST(b.venta AS DOUBLE) AS otra
    FROM dias a JOIN dias b ON a.id_tienda = b.id_tienda AND b.dia BETWEEN a.dia - 364 AND a.dia - 1
                           AND dayofweek(a.dia) = dayofweek(b.dia)),
niveles AS (SELECT id_tienda, dia, median(otra) AS nivel, count(*) AS comparados FROM pares GROUP BY 1, 2)
SELECT id_tienda, dia, CAST(any_value(venta) AS DECIMAL(38,4)) AS venta, any_value(nivel) AS nivel,
       median(abs(otra - nivel)) AS desviacion, any_value(comparados) AS comparados
FROM pares JOIN niveles USING (id_tienda, dia)
WHERE comparados >= 8
GROUP BY 1, 2
HAVING abs(CAST(any_value(venta) AS DOUBLE) - any_value(nivel)) > 10 * median(abs(otra - nivel)) + 1e-7
"""
