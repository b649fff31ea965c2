"""The neighbour graph against comparing with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ventamart.llm import neighbour_graph


def exact(ids, data, query, count):
    scores = data @ data[query]
    order = [place for place in np.lexsort((ids, -scores)) if place != query][:count]
    return [int(ids[place]) for place in order], scores[order]


def search(spark, rows, **settings):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, query_id string, data string")
    found = {}
    for row in neighbour_graph.nearest_vectors(df, F.col("id") % 10 == 0, **settings).orderBy("rank").collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    return found


@pytest.mark.parametrize("stretched", [False, True])
def test_recall(spark, stretched):
    random = np.random.default_rng(13)
    data = random.normal(size=(40, 24))[random.integers(0, 40, 3000)] + 0.4 * random.normal(size=(3000, 24))
    if stretched:  # vectors of very different lengths
        data *= random.lognormal(size=(3000, 1))
    found = search(spark, [(i, row, "x", "y") for i, row in enumerate(data.tolist())], shard_rows=1200)
    hits, ids = 0, np.arange(3000)
    assert set(found) == set(range(0, 3000, 10))
    for query, results in found.items():
        assert [rank for rank, _, _ in results] == list(range(1, 21))
        wanted, _ = exact(ids, data, query, 20)
        hits += len({number for _, number, _ in results} & set(wanted))
        assert np.allclose([score for _, _, score in results], [data[n] @ data[query] for _, n, _ in results])
    assert hits >= 0.95 * 20 * len(found)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0], "x", "y") for i in range(100, 400)] + [(i, [0.0, 1.0 + i], "x", "y") for i in range(30)]
    rows += [(40, None, "x", "y"), (50, [0.0, 0.0], "x", "y"), (60, [1.0, None], "x", "y"),
             (70, [float("nan"), 1.0], "x", "y"), (80, [1.0, 2.0, 3.0], "x", "y"), (None, [1.0, 0.0], "x", "y"),
             (90, [1.0, 0.0], "x", "y"), (90, [1.0, 0.0], "x", "y")]
    found = search(spark, rows, count=5)
    assert not set(found) & {40, 50, 60, 70, 80, None}
    assert [n for _, n, _ in found[100]] == [90, 90, 101, 102, 103]
    assert [n for _, n, _ in found[0]] == [29, 28, 27, 26, 25]
    # Two rows share the id 90; each finds the other one first.
    assert sorted(n for _, n, _ in found[90]) == [90, 90, 100, 100, 101, 101, 102, 102, 103, 103]
    assert search(spark, rows[:0]) == {}
    assert search(spark, rows[:1]) == {}
