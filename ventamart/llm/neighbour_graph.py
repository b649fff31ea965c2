"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

The vectors are dealt into shards of bounded size. A shard's graph has layers: the lowest
holds every vector, each higher one a sample of the layer below. A search starts in the
highest layer, walks towards the query from neighbour to neighbour, and takes the best
vectors it met as its start one layer down. The graph is stored as one flat neighbour array
for all layers. Every query searches every shard, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_table
from .vectors import NO_ID, numbered, unpack, vector_tiles

SHARD_ROWS = 8192
#: Neighbours that a vector chooses; as many may be added that chose it.
LINKS = 16
#: A layer has this many times the vectors of the next higher one.
LAYER_RATIO = 16
#: Vectors a search keeps on its way; more find more of the true neighbours.
BEAM = 160
#: Vectors whose neighbours are looked at in one step.
AT_ONCE = 4
#: Queries that walk together, and blocks of them that one task searches a shard for.
QUERY_ROWS = 256
BLOCKS_PER_TASK = 8
_SHARD = ("tile bigint, dim int, rows binary, ids binary, data binary, nodes binary, links binary")
_HITS = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()),
                   ("score", pa.float64())])


def without_zeros(matrix: np.ndarray) -> np.ndarray:
    """The matrix, with NaN for rows of zeros."""
    return np.where((matrix != 0).any(1, keepdims=True), matrix, np.nan)


def on_a_sphere(matrix: np.ndarray) -> np.ndarray:
    """Rows with one more coordinate that gives all the same length, 1.

    The nearest of these points to a query are then those with the largest inner product.
    """
    # The largest number goes out first, so that no square overflows.
    matrix = matrix / max(np.abs(matrix).max(initial=0.0), 1e-300)
    squares = (matrix ** 2).sum(1)
    longest = squares.max(initial=0.0)
    lifted = np.column_stack((matrix, np.sqrt(np.maximum(longest - squares, 0.0))))
    return (lifted / np.sqrt(max(longest, 1e-300))).astype(np.float32)


def layer_sizes(count: int) -> list[int]:
    """Sizes of the layers from the lowest to the highest; a layer is the first so many points."""
    sizes = [count]
    while sizes[-1] > 4 * LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    return sizes


def choose_links(points: np.ndarray, first: int, last: int) -> np.ndarray:
    """Neighbours of the points from ``first`` to ``last``, by closeness and in different directions.

    A point that is nearer to a chosen neighbour than to the point itself is reached through
    that neighbour; such points only fill what is left.
    """
    near = points[first:last] @ points.T
    near[np.arange(last - first), np.arange(first, last)] = -np.inf
    reach = min(3 * LINKS, len(points) - 1)
    pool = np.argpartition(-near, reach - 1, 1)[:, :reach]
    close = np.take_along_axis(near, pool, 1)
    order = np.argsort(-close, 1)
    pool, close = np.take_along_axis(pool, order, 1), np.take_along_axis(close, order, 1)
    between = points[pool] @ points[pool].transpose(0, 2, 1)
    kept = np.zeros(pool.shape, bool)
    for place in range(reach):
        kept[:, place] = ~((between[:, place] >= close[:, place, None]) & kept).any(1)
    return np.take_along_axis(pool, np.argsort(~kept, 1, kind="stable")[:, :LINKS], 1)


def link_layer(points: np.ndarray) -> np.ndarray:
    """For each point of a layer ``2 * LINKS`` neighbours; the point itself fills empty places."""
    count = len(points)
    links = np.repeat(np.arange(count, dtype=np.int32)[:, None], 2 * LINKS, 1)
    if count < 2:
        return links
    for first in range(0, count, 512):
        last = min(first + 512, count)
        chosen = choose_links(points, first, last)
        links[first:last, :chosen.shape[1]] = chosen
    # Those that chose a point become its neighbours too, as far as there is room.
    chosen = links[:, :LINKS]
    source = np.repeat(np.arange(count, dtype=np.int32), LINKS)
    order = np.argsort(chosen.ravel(), kind="stable")
    target, source = chosen.ravel()[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    room = place < LINKS
    links[target[room], LINKS + place[room]] = source[room]
    return links


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add its graph to every tile of vectors. Equal vectors share one point of the graph."""
    for batch in batches:
        for tile in batch.to_pylist():
            data = unpack(tile)[2]
            distinct, nodes = np.unique(data, axis=0, return_inverse=True)
            # A point's place decides its highest layer, so the places are shuffled.
            places = np.random.default_rng(0).permutation(len(distinct))
            points = on_a_sphere(distinct)[np.argsort(places)]
            links = [link_layer(points[:size]) for size in layer_sizes(len(points))]
            tile |= {"nodes": places[nodes.ravel()].astype(np.int32).tobytes(),
                     "links": np.concatenate(links).tobytes()}
            yield pa.RecordBatch.from_pylist([{name: tile[name] for name in (
                "tile", "dim", "rows", "ids", "data", "nodes", "links")}], schema=pa.schema(
                [("tile", pa.int64()), ("dim", pa.int32()), *((name, pa.binary()) for name in (
                    "rows", "ids", "data", "nodes", "links"))]))


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
         beam: int) -> np.ndarray:
    """The ``beam`` best points that each query meets in a layer, best first; -1 fills the rest."""
    line = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)  # the last column is for -1
    seen[line, start] = True
    found = start
    scores = np.where(start >= 0, np.einsum("qkd,qd->qk", points[start], queries), -np.inf)
    fresh = start >= 0
    while fresh.any():
        worth = np.where(fresh, scores, -np.inf)
        picked = np.argsort(-worth, 1)[:, :AT_ONCE]
        ahead = np.where(np.take_along_axis(fresh, picked, 1), np.take_along_axis(found, picked, 1), -1)
        fresh[line, picked] = False
        met = np.where(ahead[:, :, None] >= 0, links[ahead], -1).reshape(len(queries), -1)
        met.sort(1)
        known = seen[line, met] | (met < 0)
        known[:, 1:] |= met[:, 1:] == met[:, :-1]
        seen[line, met] = True
        gained = np.where(known, -np.inf, np.einsum("qkd,qd->qk", points[met], queries))
        found = np.concatenate((found, np.where(known, -1, met)), 1)
        scores = np.concatenate((scores, gained), 1)
        fresh = np.concatenate((fresh, ~known), 1)
        best = np.argsort(-scores, 1)[:, :beam]
        found, scores, fresh = (np.take_along_axis(part, best, 1) for part in (found, scores, fresh))
    return found


class Shard:
    """A tile of vectors with its graph, ready to be searched."""

    def __init__(self, tile: dict):
        self.rows, self.ids, self.data = unpack(tile)
        nodes = np.frombuffer(tile["nodes"], np.int32)
        # The vectors of a point, by id, stand together from ``begins`` on.
        self.order = np.lexsort((self.ids, nodes))
        self.begins = np.searchsorted(nodes[self.order], np.arange(nodes.max(initial=-1) + 2))
        self.points = on_a_sphere(self.data)[self.order[self.begins[:-1]]]
        sizes = layer_sizes(len(self.points))
        links = np.frombuffer(tile["links"], np.int32).reshape(-1, 2 * LINKS)
        self.layers = np.split(links, np.cumsum(sizes)[:-1])

    def nearest(self, queries: np.ndarray, count: int, beam: int) -> np.ndarray:
        """Points with the largest inner products found for each query, best first."""
        lengths = np.abs(queries).max(1, keepdims=True)
        queries = np.column_stack((queries / lengths, np.zeros(len(queries)))).astype(np.float32)
        start = np.repeat(np.arange(len(self.layers[-1]))[None], len(queries), 0)
        for layer in reversed(self.layers[1:]):
            start = walk(self.points[:len(layer)], layer, queries, start, beam // 8)
        return walk(self.points, self.layers[0], queries, start[:, :beam], max(beam, 2 * count))

    def hits(self, asked: tuple[np.ndarray, np.ndarray, np.ndarray], count: int,
             beam: int) -> Iterator[pa.Table]:
        """(query, query_id, vec_id, score): the ``count`` best of the shard for each query."""
        for row, query_id, query, points in zip(*asked, self.nearest(asked[2], count, beam)):
            # Of equal vectors only the smallest ids can count, and one more for the query itself.
            places = np.concatenate([self.order[self.begins[p]:min(self.begins[p + 1], self.begins[p] + count + 1)]
                                     for p in points[points >= 0]])
            places = places[self.rows[places] != row]
            scores = (self.data[places] * query).sum(1)
            best = np.lexsort((self.ids[places], -scores))[:count]
            yield pa.table([np.full(len(best), row), np.full(len(best), query_id),
                            self.ids[places[best]], scores[best]], schema=_HITS)


def _search(count: int, beam: int):
    def search(group: pa.Table) -> pa.Table:
        tiles = group.to_pylist()
        found = [_HITS.empty_table()]
        for shard in (tile for tile in tiles if tile["links"] is not None):
            ready = Shard(shard)
            for block in tiles:
                if block["links"] is None and block["dim"] == shard["dim"] and block["rows"]:
                    found += ready.hits(unpack(block), count, beam)
        return pa.concat_tables(found)

    return search


def nearest_vectors(vectors: DataFrame, asks: Column, count: int = 20, vec_id: str = "vec_id",
                    embedding: str = "embedding", shard_rows: int = SHARD_ROWS,
                    beam: int = BEAM) -> DataFrame:
    """The ``count`` vectors found nearest to each query: query_id, rank, vec_id, score.

    Nearness is the inner product in double precision. Queries are the rows for which
    ``asks``, a condition on ``id``, holds. A query meets all rows but its own (others of the
    same id included); ties go to the smaller id. Null vectors, zero vectors and those with
    null or non-finite numbers take no part, and vectors of different dimensions do not meet.
    The search is approximate: a larger ``beam`` finds more of the true neighbours.
    """
    rows = numbered(vectors, vec_id, embedding)
    asked = rows.where(asks)
    # Few partitions, so that tiles are full.
    filled = lambda df, size: df.repartition(max(-(-df.count() // size), 1))
    shards, shard_count = vector_tiles(filled(rows, shard_rows), without_zeros, shard_rows)
    blocks, block_count = vector_tiles(filled(asked, QUERY_ROWS), without_zeros, QUERY_ROWS)
    parts = max(-(-block_count // BLOCKS_PER_TASK), 1)
    every = lambda number: F.explode(F.sequence(*(F.lit(end).cast("bigint") for end in (
        0, max(number - 1, 0)))))
    columns = ["tile", "part", "dim", "rows", "ids", "data", "nodes", "links"]
    # A shard's graph is built once, then meets each part of the query blocks.
    indexed = shards.where(F.length("rows") > 0).select("tile", "dim", "rows", "ids", "data").mapInArrow(
        _index, _SHARD).withColumn("part", every(parts))
    met = (blocks.withColumn("part", F.col("tile") % parts).withColumn("tile", every(shard_count))
           .withColumns({name: F.lit(None).cast("binary") for name in ("nodes", "links")}))
    hits = (indexed.select(columns).union(met.select(columns)).groupBy("tile", "part")
            .applyInArrow(_search(count, beam), "query bigint, query_id bigint, vec_id bigint, score double"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    known = lambda name: F.when(F.col(name) != NO_ID, F.col(name)).alias(name)
    return (hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
            .select(known("query_id"), "rank", known("vec_id"), "score"))


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth embedding."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("id") % 20 == 0)
