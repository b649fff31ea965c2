"""Approximate dashboards and audit samples over large document volumes.

The approximate aggregates are Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles): each task builds a
partial sketch, only sketches are shuffled, so a hot group costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import canon, delivery_delay
from ..operators.sampling import stratified_exact_sample
from ..operators.skew import hot_keys, salted_lookup_join
from ..sources import SalesSource
from .reports import document_totals_df

# Relative standard deviation of the distinct-count sketch (about 1% typical error).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month_df(src: SalesSource) -> DataFrame:
    g = (src.documento
         .groupBy(F.year("fecha").alias("anual"), F.month("fecha").alias("mes"))
         .agg(F.count(F.lit(1)).alias("documentos"),
              F.approx_count_distinct(canon("cliente"), DISTINCT_RSD).alias("_aprox")))
    return g.select("anual", "mes", "documentos",
                    F.least(F.col("_aprox"), F.col("documentos")).cast("bigint")
                    .alias("clientes_aprox"))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct buying customers per month."""
    return approx_distinct_customers_by_month_df(SalesSource(spark, source_dir))


def _quantiles(col: str, cast: str) -> list:
    q = F.percentile_approx(col, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return [q[0].cast(cast).alias("p50"), q[1].cast(cast).alias("p90"),
            q[2].cast(cast).alias("p99")]


def approx_ticket_quantiles_by_zone_df(src: SalesSource) -> DataFrame:
    tickets = document_totals_df(src).filter(F.col("total").isNotNull()).select(
        canon("cliente").alias("cli_k"), "total")
    zones = (src.cliente.groupBy(canon("cliente").alias("cli_k"))
             .agg(F.min(canon("zona")).alias("zona")))
    hot = hot_keys(src.documento.select(canon("cliente").alias("cli_k")), "cli_k")["cli_k"]
    return (salted_lookup_join(tickets, zones, "cli_k", hot)
            .groupBy("zona")
            .agg(F.count(F.lit(1)).alias("tickets"), *_quantiles("total", "decimal(38,4)")))


def approx_ticket_quantiles_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of document totals per customer zone."""
    return approx_ticket_quantiles_by_zone_df(SalesSource(spark, source_dir))


def approx_delivery_delay_quantiles_df(src: SalesSource) -> DataFrame:
    delays = (src.documento.select(F.year("fecha").alias("anual"), delivery_delay().alias("plazo"))
              .filter(F.col("plazo").isNotNull()))
    return (delays.groupBy("anual")
            .agg(F.count(F.lit(1)).alias("documentos"), *_quantiles("plazo", "int")))


def approx_delivery_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and tail of delivery delay per year."""
    return approx_delivery_delay_quantiles_df(SalesSource(spark, source_dir))


def heavy_hitter_products_df(src: SalesSource, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all lines, with their line counts.

    One scan of the lines: counts per product are built with a map-side partial
    aggregation; the total N is summed from those (product-sized) counts.
    """
    counts = (src.detadoc.filter(F.col("producto").isNotNull())
              .groupBy(canon("producto").alias("producto"))
              .agg(F.count(F.lit(1)).alias("lineas_aprox"))
              .persist())
    total = counts.agg(F.sum("lineas_aprox")).first()[0] or 0
    return counts.filter(F.col("lineas_aprox") >= F.lit(min_share * total))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that appear on at least one percent of all invoice lines."""
    return heavy_hitter_products_df(SalesSource(spark, source_dir))


APPROX_HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT upper(rtrim(producto)) AS producto, count(*) AS lineas_aprox
           FROM detadoc WHERE producto IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE lineas_aprox >= 0.01 * (SELECT sum(lineas_aprox) FROM c)
"""


def stratified_document_sample_df(src: SalesSource, fraction: float = 0.01,
                                   seed: int = 42) -> DataFrame:
    docs = src.documento
    return stratified_exact_sample(docs, [F.year("fecha"), F.col("tipo_doc")], fraction, seed,
                                   key_cols=["documento", "tipo_doc"])


def stratified_document_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of headers, exact in size per (year, type) stratum."""
    return stratified_document_sample_df(SalesSource(spark, source_dir), fraction, seed)


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOB_NAMES = (
    "approx_distinct_customers_by_month",
    "approx_ticket_quantiles_by_zone",
    "approx_heavy_hitter_products",
    "approx_delivery_delay_quantiles",
    "stratified_document_sample",
)
