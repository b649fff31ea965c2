"""Mixing sources to target weights along a training run (a time-varying curriculum).

Every source has a weight schedule over training time 0..1. Its integral is the words
the source has delivered by a time; the inverse of that integral gives each document,
which stands at some word offset of its source, its training position. Sorting by
position lays out the run. A source that must deliver more words than it has is
repeated; one that delivers less is cut at its last document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.indexing import stable
from .corpus import read_table

#: No source, and so no document, is taken more often than this.
MAX_REPEATS = 3
#: Rows that share a source and a hash bucket are summed in one window.
ROWS_PER_BUCKET = 2_000


@dataclass(frozen=True)
class Share:
    """A source's weight in the mix and its delivery rate over training time 0..1.

    The rate goes linearly from ``start`` to ``end``. Only their ratio matters, as the
    weight sets the amount: (1, 1) is a constant rate, (0, 1) grows from nothing.
    """

    weight: float
    start: float = 1.0
    end: float = 1.0


#: Given to the sources in turn: heavy ones early, light ones late.
SHARES = (Share(5.0, 1.5, 0.5), Share(2.0), Share(1.0, 0.5, 1.5))
#: A source table of at most this many rows is broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, shares: tuple[Share, ...] = SHARES,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words the mix takes of each source.

    Sources in code point order, null last, get the shares in turn and split the sum
    of all sizes by weight. No target exceeds ``max_repeats`` times its source; the
    excess goes to the others by weight. The sources that reach their limit are those
    with the smallest limit per weight, so one pass in that order finds them. ``start``
    and ``end`` are the share's rates. Works on one row per source.
    """
    by_name = F.col("source").cast("binary").asc_nulls_last()
    turn = ((F.row_number().over(Window.orderBy(by_name)) - 1) % len(shares)).cast("int")
    of_turn = lambda field: F.get(F.array(*(F.lit(getattr(s, field)) for s in shares)), turn)
    rows = sizes.select("source", "source_size", of_turn("weight").alias("weight"),
                        of_turn("start").alias("start"), of_turn("end").alias("end"),
                        (F.col("source_size") * float(max_repeats)).alias("limit"))
    in_order = Window.orderBy(F.col("limit") / F.col("weight"), by_name)
    before, everything = in_order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = lambda name, taken: (F.sum(name).over(everything)
                                - F.coalesce(F.sum(taken).over(before), F.lit(0.0)))
    rows = rows.withColumn("number", F.row_number().over(in_order)).withColumn(
        "level", left("source_size", "limit") / left("weight", "weight"))
    # The first source that stays below its limit sets the words per weight of the rest.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("number", "level"))
    level = F.min(fits).over(everything)["level"]
    target = F.coalesce(F.least("limit", level * F.col("weight")), "limit")
    return rows.select("source", "source_size", target.alias("target"), "start", "end")


def _position(offset: Column, target: Column, start: Column, end: Column) -> Column:
    """The training time by which a source has delivered ``offset`` words of its target.

    The delivered share of a linear rate is a quadratic in time; this is its inverse.
    """
    area = (start + end) * offset / target
    return area / (start + F.sqrt(F.greatest(start * start + (end - start) * area, F.lit(0.0))))


def training_positions(rows: DataFrame, shares: tuple[Share, ...] = SHARES,
                       max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``rows`` (order, source, size) with its source's size and target and ``positions``.

    ``positions`` holds a training time from 0 to 1 for each time that the mix takes the
    document: a document stands at the words that precede it in its source, in the
    order of ``order`` (an evenly spread hash), and again one source size later.
    A document is taken while the target reaches its middle, so a source misses its
    target by less than one document. Documents without words are never taken.
    ``rows`` is read several times.
    """
    per_source = rows.groupBy("source").agg(
        F.sum("size").cast("bigint").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    per_source = stable(per_source)
    known = stable(source_targets(per_source, shares, max_repeats).join(
        per_source.select(F.col("source").alias("_source"),
                          F.ceil(F.col("rows") / ROWS_PER_BUCKET).alias("_buckets")),
        F.equal_null("source", "_source")).drop("source"))
    if known.count() <= BROADCAST_SOURCES:
        known = F.broadcast(known)
    # A source of any size spreads over many windows: one for each of its hash buckets.
    bucket = F.floor((F.col("order") / 2.0 ** 64 + 0.5) * F.col("_buckets"))
    placed = rows.join(known, F.equal_null("source", "_source")).withColumn("_bucket", bucket)
    earlier = (Window.partitionBy("_source").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words")).select(
        F.col("_source").alias("_s"), F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_first"))
    inside = (Window.partitionBy("_source", "_bucket").orderBy("order")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.equal_null("_source", "_s") & (F.col("_bucket") == F.col("_b")))
    middle = F.col("_first") + F.col("_inside") + F.col("size") / 2
    offsets = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                          lambda turn: middle + turn * F.col("source_size"))
    taken = F.filter(offsets, lambda offset: (offset <= F.col("target")) & (F.col("size") > 0))
    positions = F.transform(taken, lambda offset: _position(
        offset, F.col("target"), F.col("start"), F.col("end")))
    return placed.select(*rows.columns, "source_size", "target", positions.alias("positions"))


def _measured(documents: DataFrame) -> DataFrame:
    """Id, source, size and a hash of its content for each document, without the text."""
    return stable(documents.select(
        F.xxhash64("doc_id", "source", "text").alias("order"), "doc_id", "source",
        word_count(F.col("text")).alias("size")))


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words the mix takes.

    Sorted by the document's first position in the run; those never taken come last.
    """
    placed = training_positions(_measured(read_table(spark, source_dir, "documents")))
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.size("positions") * F.col("size")).alias("taken"), "source", "positions"
                         ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def lay_out_training_run(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: the mix in training order, a row for each time a document is taken."""
    placed = training_positions(_measured(documents))
    # Rows that are equal in every respect share their positions.
    places = placed.groupBy("order").agg(F.flatten(F.collect_list("positions")).alias("_positions"))
    content = F.xxhash64("doc_id", "source", "text")
    found = (documents.select(F.struct("*").alias("document"), content.alias("order"))
             .join(places.where(F.size("_positions") > 0), "order").dropDuplicates(["order"]))
    return (found.select("document", F.explode("_positions").alias("position"))
            .orderBy("position", "document.doc_id").select("document.*"))
