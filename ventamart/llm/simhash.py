"""Near-duplicate documents by 64-bit SimHash fingerprints, joined by pigeonring filtering.

Fingerprints are cut into a ring of five segments. If two fingerprints differ in at
most four bits, then from some segment on every chain of l consecutive segments
differs in at most l * 4/5 bits: the first segment is equal and the next one differs
in at most one bit, so one of its halves is equal too. Equal first segment plus equal
half is the join key; the longer chains prune the candidates, and the full Hamming
distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.indexing import stable
from ..session import ship_package
from .corpus import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Bits of the ring's segments, from the highest bit on.
SEGMENTS = (13, 13, 13, 13, 12)
#: Most fingerprints of one join key that one task compares with each other.
BLOCK = 4096
#: Keys with at most this many fingerprints are compared by shifted arrays.
SMALL_KEY = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the whole text's word shingles, repeats included; 0 if it has no word."""
    # On bytes, lower() and split() know exactly the ASCII letters and white space.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = ends - [len(word) + 1 for word in words]
    last = max(len(words) - shingle_words + 1, 1)
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
              zip(starts[:last].tolist(), (ends[min(shingle_words, len(words)) - 1:] - 1).tolist())]
    total = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = np.array(hashes[at:at + (1 << 16)], ">u8")
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * total > last).tobytes(), "big")


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the SimHash of ``text`` as a signed 64-bit number."""
    ship_package(df.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return df.withColumn(name, fingerprints(F.col(text)))


#: Where each segment begins, and the bits of every chain of 1 to 5 segments from it.
_OFFSETS = np.cumsum((0, *SEGMENTS[:-1])).astype(np.uint64)
_CHAINS = np.array([np.cumsum(SEGMENTS[i:] + SEGMENTS[:i]) for i in range(len(SEGMENTS))], np.uint64)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ten (key, ring) rows of each fingerprint.

    ``ring`` is the fingerprint rotated so that it begins with the chain's first
    segment. The key holds the number of that segment, its bits, and the upper or the
    lower half of the next segment.
    """
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for number, bits in enumerate(SEGMENTS):
            ring = _rotate(prints, _OFFSETS[number])
            first = ring >> np.uint64(64 - bits)
            two = ring >> np.uint64(64 - _CHAINS[number, 1])
            upper = two >> np.uint64(6) & np.uint64(127)
            for half, value in enumerate((upper, two & np.uint64(63))):
                name = np.uint64(2 * number + half) << np.uint64(32)
                key = name | first << np.uint64(7) | value
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ring.view(np.int64))], ["key", "ring"])


def _rotate(prints: np.ndarray, left: np.ndarray | np.uint64) -> np.ndarray:
    return prints << left | prints >> (np.uint64(64) - left) % np.uint64(64)


def _similar(start: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indexes of the pairs within the distance; the budgets of growing chains prune first."""
    differ, alive = a ^ b, np.arange(len(a))
    for length in range(2, len(SEGMENTS) + 1):
        beyond = np.uint64(64) - _CHAINS[start[alive], length - 1]
        bits = np.bitwise_count(differ[alive] >> beyond)
        alive = alive[bits <= length * MAX_DISTANCE // len(SEGMENTS)]
    return alive


def _tree(ring: np.ndarray, start: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect one key's fingerprints as all their links would (breadth first)."""
    left, queue, found = ring, [], []
    while left.size or queue:
        if not queue:
            queue, left = [left[0]], left[1:]
        node = queue.pop()
        hits = _similar(np.full(len(left), start), np.full(len(left), node), left)
        if hits.size:
            found.append((np.full(len(hits), node), left[hits]))
            queue.extend(left[hits])
            left = np.delete(left, hits)
    return found


def _links(keys: np.ndarray, rings: np.ndarray) -> pa.RecordBatch:
    """Links within runs of equal cells: all of them in small runs, a tree in large ones."""
    starts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
    starts = np.concatenate(([0], starts))
    sizes = np.diff(np.append(starts, len(keys)))
    run = np.repeat(np.arange(len(starts)), sizes)
    segment = (keys[:, 0] >> 33).astype(np.int64)
    found = []
    small = np.flatnonzero(sizes[run] <= SMALL_KEY)
    for shift in range(1, min(SMALL_KEY, int(sizes.max(initial=1)))):
        here = small[:-shift][run[small[:-shift]] == run[small[shift:]]]
        there = here + shift
        hits = _similar(segment[here], rings[here], rings[there])
        found.append((segment[here[hits]], rings[here[hits]], rings[there[hits]]))
    for at in np.flatnonzero(sizes > SMALL_KEY):
        number = int(segment[starts[at]])
        for a, b in _tree(rings[starts[at]:starts[at] + sizes[at]], number):
            found.append((np.full(len(a), number), a, b))
    columns = [np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64)
               for i in range(3)]
    back = (np.uint64(64) - _OFFSETS[columns[0].astype(np.int64)]) % np.uint64(64)
    ends = [_rotate(c.astype(np.uint64), back).view(np.int64) for c in columns[1:]]
    return pa.RecordBatch.from_arrays([pa.array(end) for end in ends], ["a", "b"])


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by cell; a cell that goes on in the next batch waits for it."""
    keys, rings = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        key, cell, ring = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        keys = np.concatenate((keys, np.stack((key, cell), 1)))
        rings = np.concatenate((rings, ring.view(np.uint64)))
        whole = np.flatnonzero(np.any(keys != keys[-1:], axis=1))
        cut = whole[-1] + 1 if whole.size else 0
        if cut:
            yield _links(keys[:cut], rings[:cut])
            keys, rings = keys[cut:], rings[cut:]
    if len(keys):
        yield _links(keys, rings)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints as all pairs within four bits do.

    ``prints`` has one column of distinct 64-bit numbers. A key that very many
    fingerprints share is cut into blocks, and every two of its blocks are compared
    in a cell of their own, so that no task gets more than two blocks of it.
    """
    ship_package(prints.sparkSession)
    keyed = prints.mapInArrow(_keyed, "key bigint, ring bigint")
    crowded = stable(keyed.groupBy("key").count().where(F.col("count") > BLOCK)
                     .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    if crowded.isEmpty():
        cells = keyed.select("key", F.lit(0).cast("bigint").alias("cell"), "ring")
    else:
        blocks = F.coalesce(F.col("blocks"), F.lit(1))
        own = F.pmod(F.xxhash64("ring"), blocks)
        other = F.explode(F.sequence(F.lit(0), blocks - 1))
        cells = (keyed.join(crowded, "key", "left").select("key", "ring", "blocks", own.alias("own"),
                                                          other.alias("other"))
                 .select("key", (F.least("own", "other") * F.lit(1 << 31) + F.greatest("own", "other"))
                         .cast("bigint").alias("cell"), "ring"))
    return (cells.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(_link_cells, "a bigint, b bigint"))


def near_duplicate_groups(documents: DataFrame, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """``documents``' ids with ``fingerprint`` (number) and ``component_id``.

    Two documents are linked when their fingerprints differ in at most four bits; the
    component id is the smallest document id that links reach. Null and empty texts
    have fingerprint zero and are linked like any other; equal fingerprints are
    compared once, whatever their number.
    """
    rows = stable(with_fingerprint(documents.select(F.col(doc_id), F.col(text).alias("_text")),
                                   "_text").select(doc_id, "fingerprint"))
    return rows.join(fingerprint_classes(rows, doc_id), "fingerprint").select(
        doc_id, "fingerprint", "component_id")


def fingerprint_classes(rows: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """(fingerprint, component_id, root) for every distinct fingerprint of ``rows``.

    ``root`` is the group's smallest fingerprint: it tells groups apart whose documents
    have no id.
    """
    first = rows.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("fingerprint")))
    linked = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return linked.join(smallest, "root").select("fingerprint", "component_id", "root")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame,
                           source_dir: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group, columns unchanged.

    The one with the smallest id stays (a null id counts as the largest); of rows
    that repeat an id, one stays.
    """
    content = F.xxhash64("text")
    rows = stable(with_fingerprint(documents.select("doc_id", "text", content.alias("_content")))
                  .select("doc_id", "_content", "fingerprint"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_content")
    kept = (rows.join(fingerprint_classes(rows), "fingerprint")
            .groupBy("root").agg(F.min(order).alias("first"))
            .select(F.col("first.doc_id").alias("_id"), F.col("first._content").alias("_kept")))
    return (documents.select(F.struct("*").alias("document"), "doc_id", content.alias("_content"))
            .join(kept, F.equal_null("doc_id", "_id") & F.equal_null("_content", "_kept"), "left_semi")
            .dropDuplicates(["doc_id", "_content"]).select("document.*"))
