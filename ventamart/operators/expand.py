"""Repeating rows a counted number of times without putting a hot row in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most copies one task produces for one row.
DEFAULT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row ``count_col`` times (the count column dropped).

    A row is first split into ``ceil(count / chunk)`` chunk rows, which are spread
    over tasks by a shuffle; each task then emits at most ``chunk`` copies per
    chunk row. So a row repeated a billion times becomes ten thousand tasks' worth
    of work instead of one.
    """
    n = F.col(count_col)
    chunks = (df.filter(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                         ((n - 1) / chunk).cast("bigint"))))
              .withColumn("_size", F.least(F.lit(chunk).cast("bigint"),
                                           n - F.col("_chunk") * chunk)))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                            F.col("_size"))))
            .drop("_chunk", "_size", "_copy", count_col))
