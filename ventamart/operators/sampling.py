"""Exact-size stratified sampling without collecting a stratum into one task.

Each row gets a seeded hash ``r`` of its key columns; taking the ``k`` rows with
the smallest ``r`` in a stratum draws a uniformly random ``k``-subset. To avoid
sorting whole strata, rows are first filtered with a per-stratum threshold that
keeps about ``k + 6*sqrt(k) + 10`` rows; a stratum that falls short (very
unlikely) is re-run without a threshold. The survivors are then ranked with a
distributed sort and dense row index, so even a hot stratum spreads over many
tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .indexing import stable, with_row_index
from .skew import small_side

_SPAN = 1 << 62


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_s_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(renamed[f"_s_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_s_{c}" for c in cols])


def stratified_exact_sample(df: DataFrame, strata: list[Column], fraction: float, seed: int,
                            key_cols: list[str], slack: float = 6.0) -> DataFrame:
    """``max(1, round(fraction * n))`` distinct rows from every stratum of ``n`` rows.

    ``strata`` are column expressions (null values form their own stratum);
    ``key_cols`` identify a row. The same seed and input give the same sample.
    """
    names = [f"_st{i}" for i in range(len(strata))]
    base = df.select("*", *[s.alias(n) for s, n in zip(strata, names)],
                     F.pmod(F.xxhash64(F.lit(f"sample:{seed}"), *[F.col(c) for c in key_cols]),
                            F.lit(_SPAN)).alias("_r"))
    sizes = (base.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_k", F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction)))
                         .cast("bigint")))
    expected = F.col("_k") + F.lit(slack) * F.sqrt(F.col("_k")) + F.lit(10)
    sizes = sizes.withColumn(
        "_t", F.greatest(F.lit(0.0), F.least(F.lit(float(_SPAN)),
                                             expected / F.col("_n") * F.lit(float(_SPAN))))
        .cast("long"))
    sizes = small_side(stable(sizes))
    joined = _null_safe_join(base, sizes, names)
    # The candidates (about k per stratum) are materialized once; the shortfall
    # check and the ranking read them, not the whole input.
    candidates = stable(joined.filter(F.col("_r") <= F.col("_t")))
    got = candidates.groupBy(*names).agg(F.count(F.lit(1)).alias("_got"))
    short = (_null_safe_join(sizes.select(*names, "_k"), got, names, "left")
             .filter(F.coalesce(F.col("_got"), F.lit(0)) < F.col("_k")))
    if not short.isEmpty():
        # Re-run the short strata without a threshold (keeps every row of them).
        flagged = short.select(*names).withColumn("_all", F.lit(True))
        candidates = stable(_null_safe_join(joined, flagged, names, "left")
                            .filter((F.col("_r") <= F.col("_t")) | F.col("_all").isNotNull())
                            .drop("_all"))
    ordered = with_row_index(candidates, "_idx",
                             order_by=[*[F.col(n).asc_nulls_first() for n in names], "_r",
                                       *key_cols])
    first = ordered.groupBy(*names).agg(F.min("_idx").alias("_first"))
    picked = (_null_safe_join(ordered, first, names)
              .filter(F.col("_idx") - F.col("_first") < F.col("_k")))
    return picked.select(*df.columns)
