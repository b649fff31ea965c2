"""Dense, distributed row numbering.

A global ``row_number()`` window has no partition key, so Spark runs it in a
single task. Instead the rows are materialized once (a reliable checkpoint in the
shared folder, so partition contents are stable), each partition is counted, the
partition counts (one row per partition, the only data that reaches the driver)
get exclusive running offsets, and each row's number is its partition offset plus
its position inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint so its partitions stay fixed.

    The checkpoint lives in the session's shared folder, which survives the loss of
    an executor, unlike a local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def indexed_rows(df: DataFrame, name: str = "row_index", start: int = 1,
                 order_by: list[Column | str] | None = None,
                 materialized: bool = False) -> tuple[DataFrame, int]:
    """``df`` with ``name`` = start, start+1, ... over all rows, and the row count.

    With ``order_by`` the numbering follows that global order (a range-partitioned
    sort); otherwise it follows the stored order. ``materialized`` says ``df`` is
    already a reliable checkpoint (see :func:`stable`).
    """
    if order_by:
        df = df.orderBy(*order_by)
    spark = df.sparkSession
    base = df if materialized and not order_by else stable(df)
    tagged = base.select("*", F.spark_partition_id().alias("_pid"),
                         F.monotonically_increasing_id().alias("_mid"))
    counts = sorted((r._pid, r._n, r._base) for r in
                    tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_mid").alias("_base")).collect())
    total = sum(n for _, n, _ in counts)
    offsets = [0, *accumulate(n for _, n, _ in counts)][:-1]
    if not counts:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("bigint")), 0
    table = spark.createDataFrame(
        [(pid, base, start + off) for (pid, _, base), off in zip(counts, offsets)],
        "_pid int, _base bigint, _first bigint")
    # One row per partition: a broadcast of proven size.
    numbered = (tagged.join(F.broadcast(table), "_pid")
                .withColumn(name, (F.col("_first") + F.col("_mid") - F.col("_base")).cast("bigint"))
                .drop("_pid", "_mid", "_base", "_first"))
    return numbered, total


def with_row_index(df: DataFrame, name: str = "row_index", start: int = 1,
                   order_by: list[Column | str] | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... densely over all rows (see ``indexed_rows``)."""
    return indexed_rows(df, name, start, order_by)[0]
