"""How far the word use of a language's sources differs, and by which terms.

Identical texts of a language are collapsed first: each is tokenised once, and its counts are
weighted by how often each source holds it. The divergence of a source from another one sums
``(p - q)^2 / q`` over the language's terms. Most terms are missing in most sources, and
missing terms all have the same share, so only terms that two sources have in common are
compared one by one; the others come from sums kept per source.

All numbers are whole: a share of 1 is 1,000,000,000.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.indexing import stable
from ..operators.skew import small_side
from ..session import new_work_location, ship_package
from .corpus import read_table

#: A term counts if it stands in this many documents of its language.
MIN_DOCUMENTS = 3
#: Terms listed per source.
TOP_TERMS = 200
SHARE = 1_000_000_000
#: (source, term) entries that a task sums up before it passes them on, about 100 MB.
HELD = 1_000_000

#: ASCII letters in lower case; all other ASCII characters separate terms.
_LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if code >= 128 or 97 <= code <= 122 else 32
                 for code in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("documents", pa.int64())])


def terms(text: str) -> list[bytes]:
    """The terms in order: runs of letters and non-ASCII characters, with A-Z in lower case."""
    # In UTF-8 every byte of a non-ASCII character is 128 or more.
    return text.encode("utf-8").translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted counts from rows (lang, source, copies, text); equal texts stand together."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size, last, found, distinct = 0, None, [], set()

    def release() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in held.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                pa.array(map(documents.__getitem__, counts), pa.int64())], schema=_COUNTS)
        held.clear()

    for batch in batches:
        for lang, source, copies, text in zip(*(column.to_pylist() for column in batch.columns)):
            if text != last:
                last, found = text, terms(text)
                distinct = set(found)
            counts, documents = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(counts)
            if copies == 1:
                counts.update(found)
                documents.update(distinct)
            else:
                for term, n in Counter(found).items():
                    counts[term] += n * copies
                    documents[term] += copies
            size += len(counts)
            if size > HELD:
                yield from release()
                size = 0
    yield from release()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) of all documents; nulls are read as empty."""
    ship_package(documents.sparkSession)
    texts = documents.select(*(F.coalesce(F.col(name), F.lit("")).alias(name)
                               for name in ("lang", "source", "text")))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    distinct = texts.groupBy("lang", "digest").agg(F.min("text").alias("text"))
    copies = texts.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
    return (distinct.join(copies, ["lang", "digest"]).select("lang", "source", "copies", "text")
            .mapInArrow(_count_terms, "lang string, source string, term string, n bigint, documents bigint")
            # Dealt out by term, counts move once for the sums by source and those by language.
            .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(n: Column, total: Column, size: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences among ``size`` terms."""
    whole = lambda value: value.cast("decimal(19,0)")
    small = n < 9_000_000_000  # the product fits a bigint
    return F.lit(1) + F.when(small, F.call_function("div", SHARE * (n + 1), total + size)).otherwise(
        F.call_function("div", F.lit(SHARE).cast("decimal(10,0)") * whole(n + 1), whole(total + size)))


def difference(p: Column, q: Column) -> Column:
    """``(p - q)^2 / q``, rounded down. Shares are at most 10^9 + 1, so the square fits a bigint."""
    return F.call_function("div", (p - q) * (p - q), q)


def divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
               top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of every source: lang, source, part, item, value, rank.

    Part ``pair`` has every other source of the language, with the divergence from it; part
    ``term`` the terms the source uses more than its language does, at most ``top_terms``.
    Ranks go by falling value, then by item. Null texts, languages and sources are read as
    empty ones; sources without any term take part with equal shares. Without documents the
    result is empty.
    """
    spark = documents.sparkSession
    folder = new_work_location(spark, "terms")
    # A term's list has one entry per source, and the report has a row for every two of them.
    (term_counts(documents).groupBy("lang", "term")
     .agg(F.sum("documents").alias("held"), F.sum("n").alias("lang_n"),
          F.collect_list(F.struct("source", "n")).alias("users"))
     .where(F.col("held") >= min_documents).drop("held").write.parquet(folder))
    kept = spark.read.parquet(folder)
    used = (kept.select("lang", F.explode("users").alias("user")).groupBy("lang", "user.source")
            .agg(F.sum("user.n").alias("total"), F.count(F.lit(1)).alias("own")))
    totals = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.sum("lang_n").alias("lang_total"))
    groups = documents.select(*(F.coalesce(F.col(name), F.lit("")).alias(name)
                                for name in ("lang", "source"))).distinct()
    groups = stable(
        groups.join(used, ["lang", "source"], "left").join(totals, "lang", "left")
        .na.fill(0, ["total", "own", "size", "lang_total"])
        # The share of every term that the source lacks; a language without terms has none.
        .withColumn("missing", F.when(F.col("size") > 0, share(F.lit(0), F.col("total"), F.col("size")))))
    return _pairs(kept, groups).unionByName(_terms(kept, groups, top_terms))


def _shares(kept: DataFrame, groups: DataFrame, *more: str) -> DataFrame:
    """One row for each term of each source: ``lang``, ``source``, its share ``p``, and ``more``."""
    users = kept.select("*", F.explode("users").alias("user")).withColumn("source", F.col("user.source"))
    return (users.join(small_side(groups), ["lang", "source"])
            .select("lang", "source", share(F.col("user.n"), F.col("total"), F.col("size")).alias("p"), *more))


def _terms(kept: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    """The terms that each source uses most beyond its language."""
    lang_p = share(F.col("lang_n"), F.col("lang_total"), F.col("size")).alias("lang_p")
    found = (_shares(kept, groups, F.col("term").alias("item"), lang_p).where("p > lang_p")
             .withColumn("value", difference(F.col("p"), F.col("lang_p"))))
    # Values are counted by size first, so that only those near the top are sorted.
    step = F.floor(F.log2(F.col("value") + 1) * 8)
    above = Window.partitionBy("lang", "source").orderBy(F.desc("step"))
    least = (found.groupBy("lang", "source", step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("before", F.sum("n").over(above) - F.col("n")).where(F.col("before") < top_terms)
             .groupBy("lang", "source").agg(F.min("step").alias("least")))
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (found.join(small_side(least), ["lang", "source"]).where(step >= F.col("least"))
            .select("lang", "source", F.lit("term").alias("part"), "item", "value")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top_terms))


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """All ordered pairs of a language's sources.

    With a the terms of one source and b those of the other, the sum over all terms is that
    over a with b's missing share, plus that over b with a's missing share, plus the terms
    in neither, corrected for the terms in both.
    """
    one, other = (groups.select("lang", F.col("source").alias(name), F.col("own").alias(f"{name}_own"),
                                F.col("missing").alias(f"{name}_missing"), *more)
                  for name, more in (("source", ["size"]), ("item", [])))
    # Terms with equal shares add equal amounts, and a source has few different shares.
    alike = small_side(stable(_shares(kept, groups).groupBy("lang", "source", "p")
                              .agg(F.count(F.lit(1)).alias("alike"))))
    add = lambda value: F.sum(F.col("alike") * value)
    mine = (other.join(alike, "lang").where("source <> item").groupBy("lang", "source", "item")
            .agg(add(difference(F.col("p"), F.col("item_missing"))).alias("of_source")))
    theirs = (one.join(alike.withColumnRenamed("source", "item"), "lang").where("source <> item")
              .groupBy("lang", "source", "item")
              .agg(add(difference(F.col("source_missing"), F.col("p"))).alias("of_item")))
    small = small_side(groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"),
                                     F.col("missing").alias("item_missing")))
    both = (_shares(kept, groups, "missing", "size", F.explode("users").alias("b"))
            .withColumn("item", F.col("b.source")).where("source <> item").join(small, ["lang", "item"])
            .withColumn("q", share(F.col("b.n"), F.col("item_total"), F.col("size"))))
    p, q = F.col("p"), F.col("q")
    both = both.groupBy("lang", "source", "item").agg(
        F.count(F.lit(1)).alias("common"),
        F.sum(difference(p, q) - difference(p, F.col("item_missing")) - difference(F.col("missing"), q))
        .alias("change"))
    found = (one.join(other, "lang").where("source <> item").join(both, ["lang", "source", "item"], "left")
             .join(mine, ["lang", "source", "item"], "left").join(theirs, ["lang", "source", "item"], "left")
             .na.fill(0, ["common", "change", "of_source", "of_item"]))
    neither = F.col("size") - F.col("source_own") - F.col("item_own") + F.col("common")
    value = (F.col("of_source") + F.col("of_item") + F.col("change")
             + neither * F.coalesce(difference(F.col("source_missing"), F.col("item_missing")), F.lit(0)))
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (found.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
            .withColumn("rank", F.row_number().over(first)))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence between the sources of every language, and the terms that mark each source."""
    return divergence(read_table(spark, source_dir, "documents"))
