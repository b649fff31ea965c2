"""Referential-integrity checks run after a bulk load with no enforced foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import canon


def find_orphans(child: DataFrame, parent: DataFrame, child_cols: list[str],
                 parent_cols: list[str], canonical: bool = True) -> DataFrame:
    """Child rows whose (non-null) reference finds no parent row.

    A reference with any null part passes. With ``canonical`` codes compare
    ignoring case and trailing spaces. An anti join: no parent row is ever paired
    with more than one child key, so a hot child key only costs its own rows.
    """
    norm = canon if canonical else F.col
    keys = [f"_k{i}" for i in range(len(child_cols))]
    present = child
    for c in child_cols:
        present = present.filter(F.col(c).isNotNull())
    left = present.select("*", *[norm(c).alias(k) for c, k in zip(child_cols, keys)])
    right = parent.select(*[norm(c).alias(k) for c, k in zip(parent_cols, keys)]).distinct()
    return left.join(right, keys, "left_anti").drop(*keys)


def orphan_counts(child: DataFrame, parent: DataFrame, child_cols: list[str],
                  parent_cols: list[str], relationship: str, canonical: bool = True) -> DataFrame:
    """One row: relationship, child rows with a full reference, orphan rows, orphan keys."""
    norm = canon if canonical else F.col
    present = child
    for c in child_cols:
        present = present.filter(F.col(c).isNotNull())
    keys = [f"_k{i}" for i in range(len(child_cols))]
    refs = present.select(*[norm(c).alias(k) for c, k in zip(child_cols, keys)])
    parents = parent.select(*[norm(c).alias(k) for c, k in zip(parent_cols, keys)]).distinct()
    per_key = refs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    marked = per_key.join(parents.withColumn("_found", F.lit(True)), keys, "left")
    return marked.agg(
        F.lit(relationship).alias("relationship"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
        F.count(F.when(F.col("_found").isNull(), 1)).cast("bigint").alias("orphan_keys"))
