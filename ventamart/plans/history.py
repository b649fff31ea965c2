"""Every version of the customer dimension's labels, and sales under the labels of their day.

Each customer extract is compared with the versions that were open before it. A customer that is
new or has other labels gets a new version with a surrogate key of its own; the version that was
open until then is closed, and so are those of customers that the extract lacks. Nothing stored
is rewritten: an extract adds one folder with the versions it opens, one with those it closes
and one with the candidates that break a mart rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import canon
from ..operators.indexing import stable, with_row_index
from ..operators.loading import table_exists
from ..operators.rules import split_rejected_rows
from ..sources import SalesSource
from .dimensions import DIM_CLIENTE, customer_candidates
from .sales import DOC_KEY, headers, line_totals_per_document, lines

OPENED, CLOSED, REJECTED = "cliente_versiones", "cliente_cierres", "cliente_rechazados"
LABELS = [name for name in DIM_CLIENTE.attribute_names if name != DIM_CLIENTE.natural_key]


def _part(location: str, table: str, day: dt.date) -> str:
    return f"{location.rstrip('/')}/{table}/extracto={day.isoformat()}"


def customer_versions(spark: SparkSession, location: str, before: dt.date | None = None) -> DataFrame:
    """All versions (key_version, id_cliente, labels, desde, hasta); ``hasta`` is null while open.

    ``before`` gives the versions as they stood before the extract of that day.
    """
    key, natural = "key_version", DIM_CLIENTE.natural_key
    columns = ", ".join(f"{name} string" for name in (natural, *LABELS))
    schemas = {OPENED: f"{key} bigint, {columns}, extracto date", CLOSED: f"{key} bigint, extracto date"}

    def stored(table: str) -> DataFrame:
        path = f"{location.rstrip('/')}/{table}"
        found = (spark.read.schema(schemas[table]).parquet(path) if table_exists(spark, path)
                 else spark.createDataFrame([], schemas[table]))
        return found if before is None else found.where(F.col("extracto") < F.lit(before))

    closed = stored(CLOSED).select(key, F.col("extracto").alias("hasta"))
    return (stored(OPENED).join(closed, key, "left")
            .select(key, natural, *LABELS, F.col("extracto").alias("desde"), "hasta"))


def apply_customer_extract(spark: SparkSession, src: SalesSource, location: str, day: dt.date,
                           cliente: DataFrame | None = None) -> None:
    """Bring the versions at ``location`` up to the customer extract of ``day``.

    Extracts are applied in the order of their days. One that is stored changes nothing when it
    is applied again; one that stopped half-way is done anew, as its opened versions are
    written last. Candidates that break a rule of the dimension are stored with their reasons
    and open no version; a version that is open for such a customer stays open.
    """
    if table_exists(spark, _part(location, OPENED, day)):
        return
    natural = DIM_CLIENTE.natural_key
    # A repeated code in a lookup table gives a customer several candidates: the first counts.
    good, bad = split_rejected_rows(customer_candidates(src, cliente).distinct(), DIM_CLIENTE)
    labels = F.struct(*LABELS)
    fresh = good.groupBy(natural).agg(F.min(labels).alias("_new"))
    known = customer_versions(spark, location, before=day)
    now_open = known.where("hasta is null").select("key_version", natural, labels.alias("_old"))
    compared = stable(fresh.join(now_open, natural, "full_outer"))
    last_key = known.agg(F.coalesce(F.max("key_version"), F.lit(0))).first()[0]

    bad.write.mode("overwrite").parquet(_part(location, REJECTED, day))
    ended = compared.where("_old is not null and not (_new <=> _old)")
    set_aside = bad.select(natural).distinct()
    ended = ended.where("_new is not null").unionByName(
        ended.where("_new is null").join(set_aside, natural, "left_anti"))
    ended.select("key_version").write.mode("overwrite").parquet(_part(location, CLOSED, day))
    opened = compared.where("_new is not null and not (_new <=> _old)").select(natural, "_new.*")
    (with_row_index(opened, "key_version", last_key + 1, [natural]).select("key_version", natural, *LABELS)
     .write.mode("overwrite").parquet(_part(location, OPENED, day)))


def sales_by_version(src: SalesSource, versions: DataFrame) -> DataFrame:
    """Each version with the documents and sales of its customer while it was valid.

    Documents are summed per customer and day first, so a customer with very many of them
    reaches the versions as a few thousand rows.
    """
    dated = headers(src).select(*DOC_KEY, "cli_k", F.to_date("fecha").alias("_dia")).where("_dia is not null")
    daily = (dated.join(line_totals_per_document(lines(src)), DOC_KEY, "left").groupBy("cli_k", "_dia")
             .agg(F.count(F.lit(1)).alias("_documentos"), F.sum("venta").alias("_venta")))
    natural = DIM_CLIENTE.natural_key
    of_day = (F.col("cli_k") == canon(natural)) & (F.col("_dia") >= F.col("desde")) & (
        F.col("hasta").isNull() | (F.col("_dia") < F.col("hasta")))
    columns = [natural, "desde", "hasta", *LABELS]
    return (versions.join(daily, of_day, "left").groupBy(*columns)
            .agg(F.coalesce(F.sum("_documentos"), F.lit(0)).alias("documentos"),
                 F.coalesce(F.sum("_venta"), F.lit(0)).cast("decimal(38,4)").alias("venta")))


def customer_dimension_history(spark: SparkSession, source_dir: str, location: str,
                               day: str | None = None) -> DataFrame:
    """Store the extract in ``source_dir`` as of ``day`` (today by default); all versions with their sales."""
    src = SalesSource(spark, source_dir)
    apply_customer_extract(spark, src, location, dt.date.fromisoformat(day) if day else dt.date.today())
    return sales_by_version(src, customer_versions(spark, location))
