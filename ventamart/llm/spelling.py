"""Spelling variants: rare words grouped under the common word one edit away.

All words form a trie. One letter of a word is left out or replaced at every place, which
gives the first frontier of (word, letters to go, trie node, edits) states with one edit
spent. Level by level the frontier is joined with the trie's edges, which lie distributed as a
table; a state that reaches the end of another word has found a neighbour. An edge spans
several letters: each level takes the highest digit, in base 4, of the letters to go, so even
words of thousands of letters need few joins, and most states end at their first one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.indexing import stable
from ..session import new_work_location, ship_package
from .corpus import read_table

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word is a variant of one that occurs at least this many times as often.
TIMES = 2
#: One in so many occurrences, chosen by a checksum, is read with a letter missing.
MISSED_ONE_IN = 97
_RUN = "[A-Za-zÀ-ÿ]+"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = pa.schema([("word", pa.int64()), ("before", pa.int64()), ("letter", pa.int32()),
                     ("node", pa.int64()), ("to_go", pa.int32()), ("labels", pa.list_(pa.int64())),
                     ("child", pa.int64()), ("child_to_go", pa.int32())])


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z in lower case."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all texts and how often they occur.

    A word is a run of Latin letters with A-Z in lower case. By a checksum of the document's id
    and the run, some occurrences lose one letter, as if mistyped; the report then has variants
    of a known kind. Null texts have no words.
    """
    runs = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                            F.explode(F.regexp_extract_all("text", F.lit(_RUN), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= min_letters).select("id", lower_ascii(F.col("run")).alias("run"))
    checksum = F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))
    runs = runs.withColumn("checksum", checksum)
    place = (F.col("checksum") % F.length("run")).cast("int")
    mistyped = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.length("run")))
    word = F.when(F.col("checksum") % MISSED_ONE_IN == 0, mistyped).otherwise(F.col("run"))
    return (runs.select(word.alias("word")).where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


class Letters:
    """The letters of many words in one line, with a hash for any part of it."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.lengths)
        mixed = (self.codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        powers = lambda base: np.cumprod(np.concatenate(
            (np.ones(1, np.uint64), np.full(len(mixed), base, np.uint64))), dtype=np.uint64)
        self.back = powers(np.uint64(pow(int(_BASE), -1, 2 ** 64)))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * powers(_BASE)[:-1], dtype=np.uint64)))

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the parts from ``first`` up to ``last``; equal letters have equal ones."""
        return ((self.sums[last] - self.sums[first]) * self.back[first]).view(np.int64)


def next_step(to_go: np.ndarray) -> np.ndarray:
    """Letters that the next edge spans: the highest base-4 digit of the letters to go."""
    unit = np.ones_like(to_go)
    while (larger := unit * 4 <= to_go).any():
        unit = np.where(larger, unit * 4, unit)
    return to_go // unit * unit


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to (word, n) the trie node of the whole word."""
    for batch in batches:
        letters = Letters(batch.column(0).to_pylist())
        nodes = letters.hashes(letters.ends - letters.lengths, letters.ends)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes)], ["word", "n", "node"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every place of every word, its ends included, the trie's node there and the way on."""
    for batch in batches:
        letters = Letters(batch.column(0).to_pylist())
        owner = np.repeat(np.arange(len(letters.lengths)), letters.lengths + 1)
        start = (letters.ends - letters.lengths)[owner]
        depth = np.arange(len(owner)) - start - owner
        at, end = start + depth, letters.ends[owner]
        labels, steps, place = [], [], at
        while (step := next_step(end - place)).any():
            labels.append(letters.hashes(place, place + step))
            steps.append(step)
            place = place + step
        used = np.stack(steps, 1) > 0
        ways = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(used.sum(1)))).astype(np.int32),
                                        pa.array(np.stack(labels, 1)[used]))
        inner = depth > 0
        child = at + steps[0]
        yield pa.RecordBatch.from_arrays([
            pa.array(letters.hashes(start, end)),
            pa.array(letters.hashes(start, np.where(inner, at - 1, at)), mask=~inner),
            pa.array(letters.codes[np.where(inner, at - 1, 0)].astype(np.int32), mask=~inner),
            pa.array(letters.hashes(start, at)), pa.array((end - at).astype(np.int32)), ways,
            pa.array(letters.hashes(start, child)), pa.array((end - child).astype(np.int32))], schema=_PLACES)


def neighbours(words: DataFrame) -> DataFrame:
    """(a, b): trie nodes of words (word, node) that may be one edit apart, each pair once or more.

    No such pair is missing; equal hashes can add others. ``words`` must be stored.
    """
    ship_package(words.sparkSession)
    places = words.select("word").mapInArrow(
        _places, "word bigint, before bigint, letter int, node bigint, to_go int, labels array<bigint>,"
                 "child bigint, child_to_go int")
    step = lambda node: F.xxhash64(node, "to_go", F.get("labels", F.lit(0))).alias("step")
    edges = places.select(step("node"), F.lit(None).cast("int").alias("instead"), "child", "child_to_go")
    edited = places.where("before is not null")
    # A letter is left out where an edge goes on from the node before it, and replaced where
    # one goes on behind another letter. Each pair needs to be found from one side only.
    replaced = edited.select(step("before"), F.col("letter").alias("instead"), "child", "child_to_go")
    # Dealt out by the join's key first, edges move once for both. They take far more room than
    # the words, whose size would have them broadcast.
    once = lambda df: df.repartition("step").distinct().hint("merge")
    after = lambda states: states.select(
        "word", F.col("child").alias("node"), F.col("child_to_go").alias("to_go"),
        F.slice("labels", F.lit(2), F.greatest(F.size("labels"), F.lit(1))).alias("labels"))
    states = after(edited.select("word", "letter", "labels", step("before"))
                   .join(once(edges.union(replaced)), "step")
                   .where("instead is null or instead > letter"))
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    edges = once(edges.drop("instead"))
    while longest >= 4:
        # A state at the end of a word stays there.
        states = after(states.select("word", "labels", step("node")).join(edges, "step"))
        longest //= 4
    return states.select(F.col("word").alias("a"), F.col("node").alias("b")).distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms (word, form) that begins at a word ends."""
    roots = stable(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        # Every round doubles the part of the chain that is behind.
        longer = stable(roots.join(ahead.hint("merge"), "root", "left"))
        roots = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """Every word with the more common word it is a variant of: word, n, n_near, form, form_n, root.

    ``n`` counts occurrences and ``n_near`` the words one inserted, deleted or replaced letter
    away. ``form`` is the most frequent of these (ties: the first in code point order) if it
    occurs at least ``times`` times as often, else null; ``root`` is the last of the chain of
    forms, the word itself if it has none. Null texts have no words, and repeated documents
    count again. Without words the result is empty.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_work_location(spark, "words")
    (count_words(documents, min_letters, min_count)
     .mapInArrow(_number, "word string, n bigint, node bigint").write.parquet(folder))
    words = spark.read.parquet(folder)
    # All words are too many to broadcast, however small their compressed files are.
    side = lambda name: words.select(F.col("node").alias(name), F.struct("word", "n").alias(f"{name}_word")).hint("merge")
    pairs = (neighbours(words).join(side("a"), "a").join(side("b"), "b")
             .where(F.levenshtein("a_word.word", "b_word.word", 1) == 1))
    near = pairs.select(F.explode(F.array(F.struct(F.col("a_word").alias("own"), F.col("b_word").alias("other")),
                                          F.struct(F.col("b_word").alias("own"), F.col("a_word").alias("other"))))
                        .alias("pair")).select("pair.*")
    best = near.groupBy(F.col("own.word").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other.n")).alias("minus_n"), F.col("other.word").alias("word"))).alias("best"))
    common = -F.col("best.minus_n") >= times * F.col("n")
    found = stable(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.minus_n")).alias("form_n")))
    roots = _follow(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, source_dir, "documents"))
