"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log probabilities, one row per n-gram bucket and one column per
language. Its size does not depend on the corpus, so it is broadcast; a document is scored
by adding up the rows of its n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .corpus import held_out, read_table

BUCKET_BITS = 15
LENGTHS = (1, 2, 3)
#: About this many documents of each language are learned from, chosen by a hash of their
#: id; a language with fewer is learned from all of them.
DOCUMENTS_PER_LANGUAGE = 5_000
UNKNOWN = "und"
#: Characters whose n-grams are counted at once.
STEP = 1 << 20
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of the lower-cased text; other signs count as spaces.

    They come in arrays of bounded size, however long the text.
    """
    letters = f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "
    for at in range(0, len(letters), STEP):
        # An n-gram belongs to the piece that it begins in.
        piece = letters[at:at + STEP + max(LENGTHS) - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        found, mixed = [], np.zeros(len(codes), np.uint64)
        for length in range(1, max(LENGTHS) + 1):
            mixed = mixed[:len(codes) - length + 1] * np.uint64(0x100000001B3) + codes[length - 1:]
            if length in LENGTHS:
                spread = (mixed[:STEP] + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
                found.append((spread >> np.uint64(64 - BUCKET_BITS)).astype(np.intp))
        yield np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray
    priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of the whole text and its probability."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        totals = self.priors.astype(np.float64)
        for buckets in ngrams(text):
            totals = totals + self.log_probabilities[buckets].sum(0, np.float64)
        best = int(totals.argmax())
        return self.languages[best], float(1 / np.exp(totals - totals[best]).sum())


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for language, text in zip(frame["lang"], frame["text"]):
            mine = counts.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
            for buckets in ngrams(text):
                buckets, number = np.unique(buckets, return_counts=True)
                mine[buckets] += number
    for language, mine in counts.items():
        buckets = np.flatnonzero(mine)
        yield pd.DataFrame({"lang": language, "bucket": buckets, "n": mine[buckets]})


def _column(frame: pd.DataFrame) -> pd.DataFrame:
    counts = np.full(1 << BUCKET_BITS, 0.5)
    counts[frame["bucket"]] += frame["n"]
    return pd.DataFrame({"lang": [frame["lang"].iloc[0]],
                         "logs": [np.log(counts / counts.sum()).astype(np.float32).tobytes()]})


def train_language_model(documents: DataFrame,
                         per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the documents that are not held out.

    Rows without text, language or id are not learned from.
    """
    ship_package(documents.sparkSession)
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()
                            & F.col("doc_id").isNotNull() & ~held_out())
    sizes = known.groupBy("lang").count().orderBy("lang").collect()  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    share = F.create_map(*(F.lit(x) for row in sizes
                           for x in (row["lang"], min(1.0, per_language / row["count"]))))
    chance = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5
    counts = (known.where(chance <= share[F.col("lang")]).select("lang", "text")
              .mapInPandas(_count, "lang string, bucket bigint, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    # A group has at most one row per bucket.
    columns = {row.lang: np.frombuffer(row.logs, np.float32) for row in
               counts.groupBy("lang").applyInPandas(_column, "lang string, logs binary").collect()}
    languages = [row["lang"] for row in sizes if row["lang"] in columns]
    total = sum(row["count"] for row in sizes)
    priors = np.log([row["count"] / total for row in sizes if row["lang"] in columns])
    return LanguageModel(languages, np.stack([columns[name] for name in languages], 1), priors)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text",
                  name: str = "language") -> DataFrame:
    """``df`` with ``name``: the predicted ``lang`` and its ``score`` (0 to 1) of each text.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()),
             pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return df.withColumn(name, predict(F.col(text)))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, source_dir, "documents")
    found = with_language(documents.select("doc_id", "text"), train_language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
