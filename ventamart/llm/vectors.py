"""Embedding vectors packed into tiles: matrices of bounded size that tasks multiply."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.indexing import indexed_rows
from ..session import ship_package

TILE_ROWS = 2048
#: Stands for a null id inside a tile; no real id is larger.
NO_ID = np.iinfo(np.int64).max
_TILE = "dim int, size double, rows binary, ids binary, data binary"


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places and values of the vectors that are neither null nor hold a null or non-finite number."""
    found = [(place, vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
             for place, vector in enumerate(column) if vector.is_valid and not vector.values.null_count]
    found = [(place, values) for place, values in found if np.isfinite(values).all()]
    return np.array([place for place, _ in found], np.int64), [values for _, values in found]


def _packed(data: np.ndarray) -> bytes:
    """The numbers in single precision if that holds them exactly, else in double precision."""
    with np.errstate(over="ignore"):
        single = data.astype(np.float32)
    return (single if np.array_equal(single, data) else data).tobytes()


def vector_tiles(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray],
                 tile_rows: int = TILE_ROWS) -> tuple[DataFrame, int]:
    """Tiles of ``vectors`` (row, id, vector), numbered from 0 by ``tile``, and their number.

    ``prepare`` turns a matrix of vectors into the one to keep; rows it makes NaN are
    left out. A tile holds vectors of one dimension in the order of the input's
    partitions; ``size`` is its longest vector's length.
    """
    ship_package(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, int, np.ndarray]]] = {}

        def tile(dim: int) -> pa.RecordBatch:
            rows, ids, values = zip(*waiting.pop(dim))
            data = prepare(np.stack(values))
            keep = ~np.isnan(data).any(1)
            length = np.sqrt((data[keep] ** 2).sum(1)).max(initial=0.0)
            return pa.RecordBatch.from_pylist([{
                "dim": dim, "size": float(length), "rows": np.array(rows, np.int64)[keep].tobytes(),
                "ids": np.array(ids, np.int64)[keep].tobytes(), "data": _packed(data[keep])}],
                schema=pa.schema([("dim", pa.int32()), ("size", pa.float64()), ("rows", pa.binary()),
                                  ("ids", pa.binary()), ("data", pa.binary())]))

        for batch in batches:
            rows = batch.column(0).to_pylist()
            ids = [NO_ID if number is None else number for number in batch.column(1).to_pylist()]
            for place, values in zip(*whole_vectors(batch.column(2))):
                held = waiting.setdefault(len(values), [])
                held.append((rows[place], ids[place], values))
                if len(held) == tile_rows:
                    yield tile(len(values))
        for dim in list(waiting):
            yield tile(dim)

    return indexed_rows(vectors.mapInArrow(pack, _TILE), "tile", start=0)


def unpack(tile: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, ids and matrix of a tile."""
    rows = np.frombuffer(tile["rows"], np.int64)
    kind = np.float32 if len(tile["data"]) == 4 * len(rows) * tile["dim"] else np.float64
    return (rows, np.frombuffer(tile["ids"], np.int64),
            np.frombuffer(tile["data"], kind).astype(np.float64, copy=False).reshape(len(rows), tile["dim"]))


def numbered(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(row, id, vector) of all rows; ``row`` tells rows with equal ids apart."""
    return indexed_rows(vectors.select(F.col(vec_id).cast("bigint").alias("id"),
                                       F.col(embedding).alias("vector")), "row")[0].select(
        "row", "id", "vector")
