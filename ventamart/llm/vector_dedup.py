"""Near-duplicate embeddings: int8 tile products with error bounds, then exact cosines.

Unit vectors are rounded to int8 with a scale each. The length of each rounding error is
known, so the product of two rounded vectors is off by a known amount at most. Only pairs
that may reach the threshold within that amount are multiplied again in double precision.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.indexing import stable
from .corpus import read_table
from .vectors import numbered, unpack, vector_tiles

MIN_COSINE = 0.95
#: Blocks that the vectors are dealt into at least, so that there are tasks for many cores.
MIN_BLOCKS = 8
#: Size that a block of tiles has about at most. A task compares two blocks.
BLOCK_BYTES = 16 << 20
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows at length 1; NaN for rows of zeros."""
    largest = np.abs(matrix).max(1, keepdims=True, initial=0.0)
    scaled = np.divide(matrix, largest, out=np.full_like(matrix, np.nan), where=largest > 0)
    return scaled / np.sqrt((scaled ** 2).sum(1, keepdims=True))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales, and the lengths of what rounding took away."""
    scales = np.abs(units).max(1, initial=0.0) / 127
    rounded = np.rint(units / scales[:, None]).astype(np.int8)
    return rounded, scales, np.sqrt(((units - rounded * scales[:, None]) ** 2).sum(1))


def similar_pairs(left: np.ndarray, right: np.ndarray,
                  min_cosine: float = MIN_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (of left, of right) of all pairs of unit rows with at least the cosine."""
    (a, a_scale, a_error), (b, b_scale, b_error) = quantised(left), quantised(right)
    # Sums of int8 products are exact in single precision up to 1040 dimensions.
    kind = np.float32 if left.shape[1] <= 1040 else np.float64
    products = a.astype(kind) @ b.astype(kind).T
    products *= b_scale.astype(kind)
    # |u.v - u'.v'| <= |u - u'| |v'| + |u| |v - v'|, and |v'| <= 1 + |v - v'|.
    most = b_error.max(initial=0.0)
    slack = a_error * (1 + most) + most + 1e-6
    rows, columns = np.nonzero(products >= ((min_cosine - slack) / a_scale).astype(kind)[:, None])
    keep = [np.einsum("ij,ij->i", left[rows[at:at + 65536]], right[columns[at:at + 65536]]) >= min_cosine
            for at in range(0, len(rows), 65536)]
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return rows[keep], columns[keep]


def spanning_links(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> list[tuple[int, int]]:
    """Few of the (row, column) links that connect all that the links connect."""
    linked = np.zeros(shape, bool)
    linked[rows, columns] = True
    fresh_rows, fresh_columns, tree = linked.any(1), linked.any(0), []
    for first in np.flatnonzero(fresh_rows):
        queue = [(0, first)] if fresh_rows[first] else []
        fresh_rows[first] = False
        while queue:
            side, place = queue.pop()
            fresh, line = (fresh_rows, linked[:, place]) if side else (fresh_columns, linked[place])
            for other in np.flatnonzero(line & fresh).tolist():
                tree.append((other, place) if side else (place, other))
                queue.append((1 - side, other))
            fresh[line] = False
    return tree


def _directions(matrix: np.ndarray) -> np.ndarray:
    """The rows that have a direction; NaN for rows of zeros."""
    return np.where(matrix.any(1, keepdims=True), matrix, np.nan)


def _compare(group: pa.Table) -> pa.Table:
    """Links between the tiles of the blocks ``one`` and ``other``, which can be the same.

    Rows with ``b`` are links that connect; rows without count the links of ``a``.
    """
    one, other = group["one"][0].as_py(), group["other"][0].as_py()
    tiles = []
    for tile in group.select(["block", "tile", "dim", "rows", "ids", "data"]).to_pylist():
        rows, _, matrix = unpack(tile)
        tiles.append((tile["block"], tile["tile"], rows, unit_rows(matrix), np.zeros(len(rows), np.int64)))
    above: dict[int, int] = {}

    def top(row: int) -> int:
        while row in above:
            above[row] = above.get(above[row], above[row])
            row = above[row]
        return row

    for block, number, rows, left, links in tiles:
        for beside, further, others, right, more in tiles:
            if (block, beside) != (one, other) or left.shape[1] != right.shape[1] or (
                    one == other and further < number):
                continue
            i, j = similar_pairs(left, right)
            if further == number:
                i, j = i[i != j], j[i != j]
            else:
                more += np.bincount(j, minlength=len(more))
            links += np.bincount(i, minlength=len(links))
            for x, y in spanning_links(i, j, (len(left), len(right))):
                a, b = top(int(rows[x])), top(int(others[y]))
                if a != b:
                    above[b] = a
    linked = np.concatenate([rows[links > 0] for _, _, rows, _, links in tiles])
    counts = np.concatenate([links[links > 0] for *_, links in tiles])
    return pa.table([[*above, *linked.tolist()], [*above.values(), *[None] * len(linked)],
                     [*[0] * len(above), *counts.tolist()]], schema=_FOUND)


def block_pairs(tiles: DataFrame) -> DataFrame:
    """The tiles of every two blocks, ``one`` and ``other``, that one task compares.

    A tile is repeated once per block. Blocks are few, as each holds as much as a task can.
    """
    size = tiles.agg(F.sum(F.length("data"))).first()[0] or 0
    blocks = max(MIN_BLOCKS, ceil(size / BLOCK_BYTES))
    met = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return (tiles.withColumn("block", F.pmod("tile", F.lit(blocks)).cast("int")).withColumn("met", met)
            .select(F.least("block", "met").alias("one"), F.greatest("block", "met").alias("other"),
                    "block", "tile", "dim", "rows", "ids", "data"))


def embedding_groups(vectors: DataFrame, vec_id: str = "vec_id",
                     embedding: str = "embedding") -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id, kept.

    Two vectors are linked at a cosine of 0.95 or more. Null vectors, zero vectors and
    vectors with null or non-finite numbers are linked with nothing; so are vectors of
    different dimensions. The component id is the smallest id that links reach.
    """
    rows = numbered(vectors, vec_id, embedding)
    tiles, _ = vector_tiles(rows, _directions)
    found = block_pairs(tiles).groupBy("one", "other").applyInArrow(_compare, "a bigint, b bigint, links bigint")
    found = stable(found)
    links = found.where("b is null").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    named = roots.join(rows.select("row", "id"), F.col("node") == F.col("row"))
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    groups = named.join(smallest, "root").select("row", "component")
    return (rows.select("row", "id").join(links, "row", "left").join(groups, "row", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.equal_null("vec_id", "component_id")))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_groups(read_table(spark, source_dir, "embeddings"))
