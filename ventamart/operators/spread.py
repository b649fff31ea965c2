"""Shuffles with as many partitions as their rows need.

Spark divides a shuffle into a fixed number of partitions, so a task's share, and the memory to
sort or group it, grows with the table. Large tables are dealt out by their number of rows instead.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups at most, if the keys are even.
ROWS_PER_TASK = 500_000


def parts_for(*row_counts: int) -> int:
    """Partitions that keep the rows of tables with ``row_counts`` rows within a task's share."""
    return ceil(sum(row_counts) / ROWS_PER_TASK)


def dealt_out(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``df`` in ``parts`` partitions by ``keys``, or as it is if the session's cores alone ask for more."""
    return df.repartition(parts, *keys) if parts > df.sparkSession.sparkContext.defaultParallelism else df
