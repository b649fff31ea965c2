"""Monthly sales per product, kept current from one source extract to the next.

Two tables lie at a location, each with a folder per change that was applied:

* ``aportes``: what every document adds to a product and month, as differences. Their sum is the
  extract that was applied last, so a change stores the documents that differ and nothing else.
* ``totales``: the totals after the change, beside those before it and the reasons for the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_label
from ..operators.loading import table_exists
from ..operators.spread import dealt_out, parts_for
from ..sources import SalesSource
from .sales import DOC_KEY, document_parts, headers, lines

SHARES, TOTALS = "aportes", "totales"
MONEY = "decimal(38,4)"
GROUP = ["producto", "mes"]
REASONS = ["altas", "bajas", "cambios"]
SHARE_SCHEMA = f"doc_k string, tipo_k string, producto string, mes string, importe {MONEY}, lineas bigint, cabeceras bigint"
TOTAL_SCHEMA = f"producto string, mes string, antes {MONEY}, altas {MONEY}, bajas {MONEY}, cambios {MONEY}, total {MONEY}, lineas bigint"


def _stored(spark: SparkSession, location: str, table: str, schema: str) -> DataFrame:
    path = f"{location.rstrip('/')}/{table}"
    schema += ", cambio int"
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def _last_change(spark: SparkSession, location: str) -> int:
    return _stored(spark, location, TOTALS, TOTAL_SCHEMA).agg(F.max("cambio")).first()[0] or 0


def document_shares(src: SalesSource) -> DataFrame:
    """What each line adds to its product and month, and a row without product for each header.

    Lines without header, date or product add nothing; a line without amount counts as a line.
    """
    docs = headers(src).select(*DOC_KEY, month_label("fecha").alias("mes"))
    zero = F.lit(0)
    parts = document_parts(src, "detadoc", "documento")
    amounts = (dealt_out(lines(src).where("prod_k is not null"), parts, *DOC_KEY)
               .join(dealt_out(docs.where("mes is not null"), parts, *DOC_KEY), DOC_KEY)
               .select(*DOC_KEY, F.col("prod_k").alias("producto"), "mes",
                       F.coalesce("importe", zero).cast(MONEY).alias("importe"),
                       F.lit(1).cast("bigint").alias("lineas"), zero.cast("bigint").alias("cabeceras")))
    nothing = F.lit(None).cast("string")
    present = docs.select(*DOC_KEY, nothing.alias("producto"), nothing.alias("mes"), zero.cast(MONEY).alias("importe"),
                          zero.cast("bigint").alias("lineas"), F.lit(1).cast("bigint").alias("cabeceras"))
    return amounts.unionByName(present)


def apply_sales_extract(spark: SparkSession, src: SalesSource, location: str) -> None:
    """Bring the totals at ``location`` up to the extract ``src``.

    An extract equal to the one applied last changes nothing. A change counts once its totals are
    written; one that stopped before that is done anew and replaces what it left.
    """
    last = _last_change(spark, location)
    known = _stored(spark, location, SHARES, SHARE_SCHEMA).where(F.col("cambio") <= last).drop("cambio")
    values = ["importe", "lineas", "cabeceras"]
    withdrawn = known.select(*DOC_KEY, *GROUP, *[(-F.col(name)).alias(name) for name in values])
    # Partitioned by document once, for the sums per product and month of a document.
    parts = parts_for(src.detadoc.count(), src.documento.count(), known.count())
    differences = (dealt_out(document_shares(src).unionByName(withdrawn).repartition(*DOC_KEY), parts, *DOC_KEY)
                   .groupBy(*DOC_KEY, *GROUP).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in
                                                    zip(values, (MONEY, "bigint", "bigint"))])
                   .where("importe <> 0 or lineas <> 0 or cabeceras <> 0"))
    part = f"{location.rstrip('/')}/{SHARES}/cambio={last + 1}"
    differences.write.mode("overwrite").parquet(part)

    differing = spark.read.schema(SHARE_SCHEMA).parquet(part)
    if differing.isEmpty():
        return
    # A header's own row is left only if the header is in one of the two extracts.
    moved = differing.where("cabeceras <> 0").select(*DOC_KEY, F.col("cabeceras").alias("_moved"))
    reason = F.when(F.col("_moved") > 0, "altas").when(F.col("_moved") < 0, "bajas").otherwise("cambios")
    change = (differing.where("producto is not null").join(moved, DOC_KEY, "left").groupBy(*GROUP)
              .agg(*[F.sum(F.when(reason == name, F.col("importe"))).alias(name) for name in REASONS],
                   F.sum("lineas").alias("_lineas")))
    before = (_stored(spark, location, TOTALS, TOTAL_SCHEMA).where((F.col("cambio") == last) & (F.col("lineas") > 0))
              .select(*GROUP, F.col("total").alias("antes"), "lineas"))
    amount = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(MONEY)
    total = sum((amount(name) for name in REASONS), amount("antes")).cast(MONEY)
    (before.join(change, GROUP, "full_outer")
     .select(*GROUP, *[amount(name).alias(name) for name in ("antes", *REASONS)], total.alias("total"),
             (F.coalesce("lineas", F.lit(0)) + F.coalesce("_lineas", F.lit(0))).alias("lineas"))
     .write.mode("overwrite").parquet(f"{location.rstrip('/')}/{TOTALS}/cambio={last + 1}"))


def stored_sales_totals(spark: SparkSession, location: str) -> DataFrame:
    """Totals per product and month before and after the last change, split by its reasons.

    ``altas`` and ``bajas`` come from documents that were added and withdrawn, ``cambios`` from
    those in both extracts.
    """
    last = _last_change(spark, location)
    return (_stored(spark, location, TOTALS, TOTAL_SCHEMA).where(F.col("cambio") == last)
            .select(*GROUP, "antes", *REASONS, "total"))


def incremental_sales_totals(spark: SparkSession, source_dir: str, location: str) -> DataFrame:
    """Apply the extract in ``source_dir`` to the totals at ``location`` and return them."""
    apply_sales_extract(spark, SalesSource(spark, source_dir), location)
    return stored_sales_totals(spark, location)
