"""Document quality: hashed word n-gram logistic regression trained with FTRL-proximal.

A document's features are its words and its word shapes (``Abc!!`` has the shape
``Aa!``), each alone and in adjacent pairs, hashed into a fixed number of buckets
and weighted by relative frequency. The model is a weight per bucket, so scoring a
document is one sparse dot product and the broadcast has the same size whatever the
corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .corpus import held_out, read_table

BUCKET_BITS = 18
#: Labelled documents the model is fitted on at most, chosen by a hash of their id.
MAX_TRAINING_DOCUMENTS = 10_000
#: Score from which a document counts as good.
GOOD_FROM = 0.7


def _shape_table() -> bytes:
    """Byte translation to character kinds: letters, capitals, digits, white space, itself."""
    kinds = bytearray(range(256))
    for code in range(256):
        char = chr(code)
        if code >= 128 or "a" <= char <= "z":
            kinds[code] = ord("a")
        elif "A" <= char <= "Z":
            kinds[code] = ord("A")
        elif "0" <= char <= "9":
            kinds[code] = ord("0")
        elif char in " \t\n\r\x0b\x0c":
            kinds[code] = ord(" ")
    return bytes(kinds)


_SHAPES = _shape_table()


def _buckets(hashes: np.ndarray, salt: int) -> np.ndarray:
    mixed = (hashes + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """The bucket of every word, word pair, shape and shape pair of the whole text."""
    data = (text or "").encode("utf-8", "replace")
    kinds = np.frombuffer(data.translate(_SHAPES), np.uint8)
    if not kinds.size:
        return np.zeros(0, np.int64)
    changes = np.concatenate(([True], kinds[1:] != kinds[:-1]))
    found = []
    for salt, words in ((1, data.split()), (3, kinds[changes].tobytes().split())):
        hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        found.append(_buckets(hashes, salt))
        found.append(_buckets(hashes[:-1] * np.uint64(31) + hashes[1:], salt + 1))
    return np.concatenate(found)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    @property
    def trained(self) -> bool:
        """Whether there was anything to learn from."""
        return bool(self.bias or self.weights.any())

    def score(self, text: str | None) -> float:
        """Probability that the text is good; an empty text scores by the bias alone."""
        index = features(text)
        margin = self.bias + (float(self.weights[index].mean()) * SCALE if index.size else 0.0)
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -60, 60))))


#: Relative frequencies are multiplied by this, so that typical feature values are near 1.
SCALE = 100.0


def fit_ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 0.2,
             beta: float = 1.0, l1: float = 0.05, l2: float = 1.0) -> QualityModel:
    """Follow-the-regularised-leader over (buckets, label) examples, in the given order.

    Each bucket keeps its own learning rate; the L1 term leaves rarely useful
    buckets at exactly zero. The bias is an unregularised extra bucket.
    """
    size = 1 << BUCKET_BITS
    gradient_sum, square_sum = np.zeros(size + 1), np.zeros(size + 1)
    l1_terms, l2_terms = np.full(size + 1, l1), np.full(size + 1, l2)
    l1_terms[size] = l2_terms[size] = 0.0

    def current(index: np.ndarray) -> np.ndarray:
        pull = gradient_sum[index]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - l1_terms[index], 0.0)
        return -shrunk / ((beta + np.sqrt(square_sum[index])) / alpha + l2_terms[index])

    prepared = []
    for buckets, label in examples:
        index, count = np.unique(buckets, return_counts=True)
        value = count * (SCALE / max(len(buckets), 1))
        prepared.append((np.append(index, size), np.append(value, 1.0), label))
    for _ in range(epochs):
        for index, value, label in prepared:
            weight = current(index)
            margin = np.clip(weight @ value, -60, 60)
            step = (1.0 / (1.0 + np.exp(-margin)) - label) * value
            squares = square_sum[index]
            grown = squares + step * step
            gradient_sum[index] += step - (np.sqrt(grown) - np.sqrt(squares)) / alpha * weight
            square_sum[index] = grown
    weights = current(np.arange(size + 1))
    return QualityModel(weights[:size].astype(np.float32), float(weights[size]))


def _fit_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    examples = [(features(text), int(label)) for frame in frames
                for text, label in zip(frame["text"], frame["quality"])]
    if examples:
        model = fit_ftrl(examples)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def train_quality_model(documents: DataFrame, labels: DataFrame,
                        max_documents: int = MAX_TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents that are not held out.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). Rows without an id or a label are ignored; of
    repeated ids the smallest label and text count. FTRL is a sequential method, so
    the bounded sample is learned in one task. Without any label every document
    scores one half.
    """
    ship_package(documents.sparkSession)
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    # At most max_documents ids with a label: a broadcast of proven size.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality"))
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
            .select("text", "quality"))
    fitted = rows.mapInPandas(_fit_partition, "weights binary, bias double").collect()
    if not fitted:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted[0].weights, np.float32), fitted[0].bias)


def with_quality_score(df: DataFrame, model: QualityModel, text: str = "text",
                       name: str = "score") -> DataFrame:
    """``df`` with the probability that each row's whole text is good.

    A null text scores like an empty one. All other columns stay as they are; an
    existing column called ``name`` is replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return df.withColumn(name, score(F.col(text)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and predicted label (1 good, 0 bad) of every document."""
    documents = read_table(spark, source_dir, "documents")
    model = train_quality_model(documents, read_table(spark, source_dir, "labels"))
    return (with_quality_score(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))


def keep_good_documents(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: the documents that the quality model accepts, columns unchanged.

    All documents are kept if there is no label to learn from.
    """
    model = train_quality_model(documents, read_table(spark, source_dir, "labels"))
    if not model.trained:
        return documents
    scored = with_quality_score(documents.select(F.struct("*").alias("document")), model, "document.text")
    return scored.where(F.col("score") >= GOOD_FROM).select("document.*")
