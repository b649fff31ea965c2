"""Foreign keys for generated tables: sampling parents and taking the first parents.

The parent set is numbered densely (1..m) and a child row draws a number. When
the parent ids already are exactly 1..m (as every generated table's are), the
drawn number is the id and no join is needed; otherwise the parents are numbered
once with the distributed row index and the child equi-joins on the number.
Only counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .indexing import indexed_rows, with_row_index


@dataclass
class ParentIndex:
    """Parents with a dense 1..count number in ``_pidx``; ``dense`` when that number is the id."""
    rows: DataFrame
    count: int
    id_col: str
    dense: bool


def index_parents(parent: DataFrame, order_col: str) -> ParentIndex:
    """Number the parents 1..m in ``order_col`` order."""
    stats = parent.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                       F.count(F.lit(1)).alias("n"),
                       F.countDistinct(order_col).alias("distinct")).first()
    if stats.n == 0:
        return ParentIndex(parent.withColumn("_pidx", F.lit(None).cast("bigint")), 0, order_col, True)
    if stats.lo == 1 and stats.hi == stats.n == stats.distinct:
        return ParentIndex(parent.withColumn("_pidx", F.col(order_col).cast("bigint")),
                           stats.n, order_col, True)
    rows, n = indexed_rows(parent, "_pidx", order_by=[order_col])
    return ParentIndex(rows, n, order_col, False)


def sample_parent(child: DataFrame, draw_index: Column, parents: ParentIndex,
                  keep: list[str]) -> DataFrame:
    """Attach to each child row a parent drawn uniformly with replacement.

    ``draw_index`` is a function of the child's row id returning 1..count. When
    only the id is kept and the ids are dense, the draw is the id: no join.
    """
    if parents.dense and keep == [parents.id_col]:
        return child.withColumn(parents.id_col, draw_index.cast("bigint"))
    return child.withColumn("_pidx", draw_index.cast("bigint")).join(
        parents.rows.select("_pidx", *keep), "_pidx").drop("_pidx")


def take_parents(parent: DataFrame, order_col: str, cap: int, name: str) -> DataFrame:
    """The first ``min(cap, count)`` parents in ``order_col`` order, numbered 1.. in ``name``."""
    indexed = with_row_index(parent, name, order_by=[order_col])
    return indexed.filter(F.col(name) <= cap)
