"""Exact search of the largest inner products, with norm buckets.

Vectors are sorted by length and cut into buckets. A query goes through the buckets from
the longest vectors down. The lowest score it holds so far, divided by its own length and
the bucket's, is the cosine a vector needs there: above one, all further buckets are
skipped; if high, only vectors whose value in the query's main coordinate allows such a
cosine are multiplied; else only those that are long enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_table
from .vectors import NO_ID, numbered, unpack, vector_tiles

#: Components are multiplied by this and rounded down before they are compared.
SCALE = 1024
#: From this local cosine on, a coordinate leaves out more vectors than the length does.
COORDINATE_FROM = 0.5
BUCKETS_PER_TASK = 16
_HITS = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()),
                   ("score", pa.int64())])


def scaled(matrix: np.ndarray) -> np.ndarray:
    return np.floor(matrix * SCALE)


class Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, tile: dict):
        rows, ids, data = unpack(tile)
        lengths = np.sqrt((data ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.rows, self.ids, self.data, self.lengths = rows[order], ids[order], data[order], lengths[order]
        self.longest = float(lengths.max(initial=0.0))
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def by_coordinate(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        """Order and sorted values of one coordinate of the vectors at length 1."""
        if axis not in self.sorted:
            values = self.data[:, axis] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(values)
            self.sorted[axis] = order, values[order]
        return self.sorted[axis]

    def candidates(self, query: np.ndarray, length: float, least: float) -> np.ndarray | slice | None:
        """Vectors that may score at least ``least``; None if neither these nor shorter ones can."""
        if least <= 0:
            return slice(None)
        reach = length * self.longest
        cosine = least / reach * (1 - 1e-9) if reach else 2.0
        if cosine > 1:
            return None
        if cosine >= COORDINATE_FROM:
            axis = int(np.abs(query).argmax())
            main = query[axis] / length
            spread = np.sqrt(max(1 - main * main, 0.0) * (1 - cosine * cosine)) + 1e-9
            # With a higher cosine the range's inner end only moves towards the query.
            order, values = self.by_coordinate(axis)
            if main >= 0:
                return order[np.searchsorted(values, main * cosine - spread):]
            return order[:np.searchsorted(values, main * cosine + spread, "right")]
        return slice(0, int(np.searchsorted(-self.lengths, -least / length * (1 - 1e-9), "right")))


def best_of(buckets: list[Bucket], row: int, query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """(score, id) of the query's best vectors other than itself, ties to the smaller id."""
    length = float(np.sqrt((query ** 2).sum()))
    scores, ids, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0.0
    for bucket in buckets:
        chosen = bucket.candidates(query, length, least)
        if chosen is None:
            break
        others = bucket.rows[chosen] != row
        data = bucket.data[chosen][others]
        # Every partial sum is a whole number below the lengths' product: exact up to 2^53.
        exact = length * bucket.longest < 2 ** 53
        found = data @ query if exact else data.astype(np.int64) @ query.astype(np.int64)
        scores = np.concatenate((scores, found.astype(np.int64)))
        ids = np.concatenate((ids, bucket.ids[chosen][others]))
        best = np.lexsort((ids, -scores))[:count]
        scores, ids = scores[best], ids[best]
        least = float(scores[-1]) if len(scores) == count else 0.0
    return list(zip(scores.tolist(), ids.tolist()))


def _search(count: int):
    def search(group: pa.Table) -> pa.Table:
        tiles = group.to_pylist()
        found = []
        for block in (tile for tile in tiles if tile["asks"]):
            buckets = sorted((Bucket(tile) for tile in tiles
                              if not tile["asks"] and tile["dim"] == block["dim"]),
                             key=lambda bucket: -bucket.longest)
            for row, query_id, query in zip(*unpack(block)):
                found += [(int(row), int(query_id), number, score)
                          for score, number in best_of(buckets, row, query, count)]
        return pa.table([list(column) for column in zip(*found)] or [[]] * 4, schema=_HITS)

    return search


def top_products(vectors: DataFrame, asks: Column, count: int = 10, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """The ``count`` highest inner products of each query: query_id, rank, vec_id, score.

    Queries are the rows for which ``asks``, a condition on ``id``, holds. A query meets
    all rows but its own (others of the same id included); ties go to the smaller id.
    Null vectors and those with null or non-finite numbers take no part, and vectors of
    different dimensions do not meet. Components are compared as whole 1024ths.
    """
    rows = numbered(vectors, vec_id, embedding)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    buckets, bucket_count = vector_tiles(rows.orderBy(F.desc(length)), scaled)
    blocks, block_count = vector_tiles(rows.where(asks), scaled)
    parts = -(-bucket_count // BUCKETS_PER_TASK)
    every = lambda number: F.explode(F.sequence(*(F.lit(end).cast("bigint") for end in (
        0, max(number - 1, 0)))))
    columns = ["block", "part", "dim", "rows", "ids", "data"]
    # A part takes every so many-th bucket, so that each has long vectors to begin with.
    met = buckets.withColumn("part", F.col("tile") % max(parts, 1)).withColumn("block", every(block_count))
    asked = blocks.withColumnRenamed("tile", "block").withColumn("part", every(parts))
    hits = (met.select(*columns, F.lit(False).alias("asks"))
            .union(asked.select(*columns, F.lit(True).alias("asks"))).groupBy("block", "part")
            .applyInArrow(_search(count), "query bigint, query_id bigint, vec_id bigint, score bigint"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    known = lambda name: F.when(F.col(name) != NO_ID, F.col(name)).alias(name)
    return (hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
            .select(known("query_id"), "rank", known("vec_id"), "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_products(read_table(spark, source_dir, "embeddings"), F.col("id") % 100 == 0)
