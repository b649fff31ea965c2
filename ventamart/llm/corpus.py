"""Readers of the corpus tables and the split that keeps rows for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` of a folder that holds ``<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn from.

    The choice depends on the id alone; rows without an id are never held out.
    """
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
