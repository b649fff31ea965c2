"""Ranking with ties: ``rank = 1 + number of rows with a larger value``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .indexing import stable, with_row_index

# Salt buckets for the first ranking phase of ``top_k_with_ties``.
DEFAULT_SALT_BUCKETS = 64


def top_k_with_ties(df: DataFrame, group_cols: list[str], value_col: str, k: int,
                    rank_col: str = "rank", key_cols: list[str] | None = None,
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Rows whose rank within their group is at most ``k`` (all ties at the cut kept).

    Rows with a null value are dropped. Two phases keep a hot group from landing
    in one task: first rank inside (group, salt) buckets and keep local rank <= k,
    then rank the survivors per group. A row of global rank r has local rank <= r,
    and every row larger than it also survives, so the second phase's rank is the
    exact global rank.
    """
    key_cols = key_cols or [c for c in df.columns if c not in group_cols + [value_col]]
    ranked = df.filter(F.col(value_col).isNotNull())
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(F.col(value_col).desc())
    survivors = (ranked.withColumn("_salt", salt)
                 .withColumn("_local_rank", F.rank().over(local))
                 .filter(F.col("_local_rank") <= k)
                 .drop("_salt", "_local_rank"))
    final = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return (survivors.withColumn(rank_col, F.rank().over(final).cast("int"))
            .filter(F.col(rank_col) <= k))


def global_rank(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Rank every row over the whole frame by ``value_col`` descending; null gives null.

    Uses a distributed sort and dense row index rather than a single-partition
    window: the rank of a value is the smallest row number among its rows.
    """
    # Materialize the input once: the sort's sampling, the numbering and the final
    # join all read it.
    base = stable(df)
    valued = base.filter(F.col(value_col).isNotNull())
    indexed = with_row_index(valued.select(value_col), "_idx",
                             order_by=[F.col(value_col).desc()])
    first_index = indexed.groupBy(value_col).agg(F.min("_idx").cast("int").alias(rank_col))
    return base.join(first_index, value_col, "left")
