"""Joining a large table to a one-row-per-key lookup when a few keys are hot.

A key holding very many rows (one customer, one product, or no key at all) puts all its
rows in one task of a shuffle join. Such keys are counted first, over the rows that are
joined; each gets as many salts as its rows need tasks, its rows spread over them by a
hash of their columns, and only its lookup row is repeated once per salt. All other keys
join as they are.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that one task of a join gets at most.
ROWS_PER_TASK = 1_000_000
#: Keys that are spread at most, the most frequent first. A key beyond them holds less than
#: this fraction of all rows, no more than an ordinary partition.
MAX_HOT_KEYS = 10_000
#: Tables of at most this many rows are broadcast.
SMALL_ROWS = 100_000


#: Headers of one customer whose lines fill a task: a header brings a few lines.
HEADERS_PER_TASK = ROWS_PER_TASK // 4


def small_side(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``max_rows`` rows.

    The rows are counted (up to the limit); a larger table is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def rows_matching(table: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a large ``table`` whose ``keys`` occur in ``batch``.

    The keys of a small batch are broadcast, so the table is filtered where it is read.
    """
    return table.join(small_side(batch.select(*keys).distinct()), keys, "left_semi")


def hot_keys(rows: DataFrame, *keys: str,
             rows_per_task: int = ROWS_PER_TASK) -> dict[str, list[tuple[str | None, int]]]:
    """For each key column, its (value, salts) with more than ``rows_per_task`` rows.

    One job with a map-side partial count serves all columns. Values are given as text; null
    counts as a value.
    """
    pairs = F.array(*[F.struct(F.lit(key).alias("name"), F.col(key).cast("string").alias("value"))
                      for key in keys])
    counts = (rows.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > rows_per_task).orderBy(F.desc("n")).limit(MAX_HOT_KEYS).collect())
    return {key: [(row.pair.value, ceil(row.n / rows_per_task)) for row in counts
                  if row.pair.name == key] for key in keys}


def salted_lookup_join(big: DataFrame, lookup: DataFrame, key: str,
                       hot: list[tuple[str | None, int]], how: str = "left") -> DataFrame:
    """``big.join(lookup, key, how)`` with the rows of ``hot`` (value, salts) spread over tasks.

    ``key`` holds text or whole numbers, ``hot`` its values as text. ``how`` is ``left`` or ``inner``.
    """
    if not hot:
        return big.join(lookup, key, how)
    # At most MAX_HOT_KEYS rows: a broadcast of proven size.
    salts = F.broadcast(big.sparkSession.createDataFrame(hot, "_hot string, _salts int"))
    is_hot = F.equal_null(F.col(key).cast("string"), "_hot")
    number = F.coalesce("_salts", F.lit(1))
    spread_big = (big.join(salts, is_hot, "left")
                  .withColumn("_salt", F.pmod(F.xxhash64(*big.columns), number).cast("int"))
                  .drop("_hot", "_salts"))
    spread_lookup = (lookup.join(salts, is_hot, "left")
                     .withColumn("_salt", F.explode(F.sequence(F.lit(0), number - 1)))
                     .drop("_hot", "_salts"))
    return spread_big.join(spread_lookup, [key, "_salt"], how).drop("_salt")
