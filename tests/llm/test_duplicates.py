"""SimHash groups and embedding groups against comparing all pairs."""

import random

import numpy as np
import pytest
import xxhash

from ventamart.llm import simhash, vector_dedup, vector_search, vectors
from ventamart.operators.components import connected_components


def groups_of(count, linked):
    """Smallest member that links reach, for members 0..count-1."""
    root = list(range(count))
    for start in range(count):
        if root[start] == start:
            queue = [start]
            while queue:
                node = queue.pop()
                for other in range(count):
                    if root[other] == other and other > start and linked(node, other):
                        root[other] = start
                        queue.append(other)
    return root


def plain_fingerprint(text):
    table = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for blank in "\t\n\r\x0b\x0c":
        table[ord(blank)] = " "
    words = [word for word in (text or "").translate(table).split(" ") if word]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in (None, "", " \n", "One", "A b C d", "É é a b c  d\te f g h", "x y " * 500):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("small_key, block", [(32, 4096), (3, 4096), (3, 16)])
def test_links_connect_like_all_pairs(spark, monkeypatch, small_key, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    random.seed(5)
    prints = {random.getrandbits(64) for _ in range(60)} | {0, 2 ** 64 - 1}
    for base in list(prints)[:8]:  # dense and loose groups around some of them
        for _ in range(40):
            prints.add(base ^ sum({1 << random.randrange(64) for _ in range(random.randint(1, 5))}))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "p long"))
    pairs = {(a % 2 ** 64, b % 2 ** 64) for a, b in links.collect()}
    assert pairs and all((a ^ b).bit_count() <= 4 for a, b in pairs)
    near = groups_of(len(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    both = pairs | {(b, a) for a, b in pairs}
    assert groups_of(len(prints), lambda a, b: (prints[a], prints[b]) in both) == near


def test_document_groups_and_the_one_that_stays(documents):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(5, long, "en", "a"), (2, long, "en", "b"), (2, long, "en", "b"), (9, long + " end", None, None),
            (7, None, "en", "a"), (3, "", "en", "a"), (8, "something else entirely here", "en", "a"),
            (None, "no id but a text of its own", "en", "a"), (None, "another one without any id", "en", "a")]
    folder, docs = documents(rows)
    found = simhash.near_duplicate_groups(docs).collect()
    prints = [simhash.fingerprint(text) for _, text, _, _ in rows]
    expected = []
    for (number, *_), mine in zip(rows, prints):
        ids = [other for (other, *_), its in zip(rows, prints) if (mine ^ its).bit_count() <= 4]
        expected.append((number, min((i for i in ids if i is not None), default=None)))
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in found))) == sorted(map(str, expected))
    kept = simhash.keep_one_of_each_group(docs.sparkSession, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "8", "None", "None"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def odd_vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    near = np.repeat(base[:4], 12, 0) + rng.normal(scale=0.12, size=(48, 16))
    rows = [(i, vector.tolist()) for i, vector in enumerate(np.vstack([base, near, base[:3] * 50]))]
    return rows + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0, None] * 8),
                   (104, [1.0, 2.0]), (3, base[0].tolist()), (200, base[5].tolist()), (None, base[6].tolist())]


def test_embedding_groups_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr("ventamart.llm.vectors.TILE_ROWS", 16)
    rows = odd_vectors()
    found = vector_dedup.embedding_groups(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)).collect()

    def linked(a, b):
        x, y = rows[a][1], rows[b][1]
        if not x or not y or len(x) != len(y) or None in x + y or not any(x) or not any(y):
            return False
        return float(np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y)) >= 0.95

    root = groups_of(len(rows), linked)
    expected = []
    for at, (number, _) in enumerate(rows):
        ids = [rows[other][0] for other in range(len(rows)) if root[other] == root[at]]
        links = sum(other != at and linked(at, other) for other in range(len(rows)))
        expected.append((number, links, min((i for i in ids if i is not None), default=None)))
    assert sorted(map(str, ((r.vec_id, r.n_links, r.component_id) for r in found))) == sorted(map(str, expected))
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_dedup.embedding_groups(empty).count() == 0


def test_vectors_move_once_per_block(spark):
    tiles = spark.range(60).selectExpr("id as tile", "1 as dim", "binary('') as rows", "binary('') as ids",
                                       "binary('12345678') as data")
    pairs = vector_dedup.block_pairs(tiles)
    assert pairs.count() == 60 * vector_dedup.MIN_BLOCKS
    met = {(row.one, row.other) for row in pairs.collect()}
    assert met == {(a, b) for a in range(vector_dedup.MIN_BLOCKS) for b in range(a, vector_dedup.MIN_BLOCKS)}


def test_single_precision_vectors_take_half_the_room(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.1, 0.2])]
    for (number, vector), width in zip(rows, (4, 8)):
        frame = spark.createDataFrame([(number, number, vector)], "row long, id long, vector array<double>")
        tile = vectors.vector_tiles(frame, lambda matrix: matrix)[0].first().asDict()
        assert len(tile["data"]) == 2 * width
        assert vectors.unpack(tile)[2].tolist() == [vector]


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKETS_PER_TASK", 2)
    rows = odd_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6)
    found = {tuple(r) for r in vector_search.top_products(
        frame, vector_search.F.col("id") % 4 == 0, count=5).collect()}
    whole = [(i, np.floor(np.array(v, float) * 1024)) for i, v in rows
             if v and None not in v and np.isfinite(v).all()]
    expected = set()
    for at, (number, query) in enumerate(whole):
        if number is None or number % 4:
            continue
        scores = sorted((-int(v @ query), 2 ** 63 if i is None else i) for other, (i, v) in enumerate(whole)
                        if other != at and len(v) == len(query))[:5]
        expected |= {(number, rank, None if i == 2 ** 63 else i, -score)
                     for rank, (score, i) in enumerate(scores, 1)}
    assert found == expected
    assert vector_search.top_products(frame.limit(0), vector_search.F.lit(True)).count() == 0
