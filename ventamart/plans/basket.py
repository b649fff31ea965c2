"""Market-basket analysis: product pairs bought together and frequent product sets.

A basket is the set of distinct canonical product codes on one header that has
lines. Candidate generation follows the support bound (Apriori): a set can only
be frequent if every product in it is frequent, and the number of frequent
products is bounded by ``average basket size / min_support`` whatever the data
volume, so the frequent-product table is safe to broadcast.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import SalesSource
from .sales import DOC_KEY, headers, lines

# Frequent-product tables above this many rows are joined without a broadcast.
MAX_BROADCAST_ITEMS = 200_000


def basket_items(src: SalesSource) -> tuple[DataFrame, DataFrame]:
    """(distinct (basket, product) pairs, baskets): baskets are headers with lines."""
    # Kept for the jobs' several actions (basket count, item counts, pairs); the
    # cache holds three narrow columns and recomputes from the source if lost.
    joined = lines(src).select(*DOC_KEY, "prod_k").join(
        headers(src).select(*DOC_KEY).distinct(), DOC_KEY).persist()
    baskets = joined.select(*DOC_KEY).distinct()
    items = joined.filter(F.col("prod_k").isNotNull()).select(*DOC_KEY, "prod_k").distinct()
    return items, baskets


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_ITEMS else df


def product_pair_copurchase_df(src: SalesSource, min_support: float = 0.001) -> DataFrame:
    items, baskets = basket_items(src)
    items = items.persist()
    n = baskets.count()
    if n == 0:
        return items.sparkSession.createDataFrame(
            [], "producto_a string, producto_b string, documentos bigint, soporte double, "
                "confianza double, lift double")
    min_count = min_support * n
    item_counts = items.groupBy("prod_k").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = item_counts.filter(F.col("n_item") >= F.lit(min_count)).persist()
    n_frequent = frequent.count()
    f = _maybe_broadcast(frequent.select("prod_k"), n_frequent)
    kept = items.join(f, "prod_k", "left_semi")
    a = kept.select(*DOC_KEY, F.col("prod_k").alias("producto_a"))
    b = kept.select(*DOC_KEY, F.col("prod_k").alias("producto_b"))
    pairs = (a.join(b, DOC_KEY).filter(F.col("producto_a") < F.col("producto_b"))
             .groupBy("producto_a", "producto_b").agg(F.count(F.lit(1)).alias("documentos"))
             .filter(F.col("documentos") >= F.lit(min_count)))
    fa = _maybe_broadcast(frequent.select(F.col("prod_k").alias("producto_a"),
                                          F.col("n_item").alias("n_a")), n_frequent)
    fb = _maybe_broadcast(frequent.select(F.col("prod_k").alias("producto_b"),
                                          F.col("n_item").alias("n_b")), n_frequent)
    total = F.lit(float(n))
    return (pairs.join(fa, "producto_a").join(fb, "producto_b")
            .select("producto_a", "producto_b", "documentos",
                    (F.col("documentos") / total).alias("soporte"),
                    (F.col("documentos") / F.col("n_a")).cast("double").alias("confianza"),
                    ((F.col("documentos") / total)
                     / ((F.col("n_a") / total) * (F.col("n_b") / total))).alias("lift")))


def product_pair_copurchase(spark: SparkSession, source_dir: str,
                            min_support: float = 0.001) -> DataFrame:
    """Pairs of products often bought on the same document, with support, confidence and lift."""
    return product_pair_copurchase_df(SalesSource(spark, source_dir), min_support)


PRODUCT_PAIR_COPURCHASE_SQL = """
WITH j AS (
  SELECT DISTINCT upper(rtrim(de.documento)) AS dk, upper(rtrim(de.tipo_doc)) AS tk,
         upper(rtrim(de.producto)) AS p
  FROM detadoc de JOIN documento d
    ON upper(rtrim(de.documento)) = upper(rtrim(d.documento))
   AND upper(rtrim(de.tipo_doc)) = upper(rtrim(d.tipo_doc))),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT dk, tk FROM j)),
i AS (SELECT * FROM j WHERE p IS NOT NULL),
c AS (SELECT p, count(*) AS cnt FROM i GROUP BY p),
pr AS (SELECT a.p AS producto_a, b.p AS producto_b, count(*) AS documentos
       FROM i a JOIN i b ON a.dk = b.dk AND a.tk = b.tk AND a.p < b.p GROUP BY 1, 2)
SELECT pr.producto_a, pr.producto_b, pr.documentos,
       pr.documentos / n.n AS soporte, pr.documentos / ca.cnt AS confianza,
       (pr.documentos / n.n) / ((ca.cnt / n.n) * (cb.cnt / n.n)) AS lift
FROM pr, n, c ca, c cb
WHERE ca.p = pr.producto_a AND cb.p = pr.producto_b AND pr.documentos >= 0.001 * n.n
"""


def frequent_product_sets_df(src: SalesSource, min_support: float = 0.005) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the baskets (FP-growth)."""
    items, baskets = basket_items(src)
    n = baskets.count()
    per_basket = items.groupBy(*DOC_KEY).agg(F.collect_set("prod_k").alias("items"))
    # Headers whose lines all lack a product code are baskets with no items.
    empty = (baskets.join(per_basket.select(*DOC_KEY), DOC_KEY, "left_anti")
             .select(*DOC_KEY, F.array().cast("array<string>").alias("items")))
    transactions = per_basket.unionByName(empty)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(transactions)
    total = F.lit(float(n)) if n else F.lit(None).cast("double")
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("documentos"),
                                     (F.col("freq") / total).alias("soporte"))


def frequent_product_sets(spark: SparkSession, source_dir: str,
                          min_support: float = 0.005) -> DataFrame:
    """All sets of products bought together on at least half a percent of documents."""
    return frequent_product_sets_df(SalesSource(spark, source_dir), min_support)


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOB_NAMES = (
    "product_pair_copurchase",
    "frequent_product_sets",
)
