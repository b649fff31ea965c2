"""Staging the source as bucketed catalog tables for shuffle-free document joins.

Every report joins lines to headers on the canonical document key and most
aggregate lines per document first. Stored bucketed and sorted on that key (the
same bucket count for headers, lines and installments), those joins and
aggregations read matching buckets side by side instead of shuffling the two
largest tables on every run. Open the result with ``SalesSource(spark,
"catalog:<database>")``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .tables import DOC_KEY_COLUMNS, DOCUMENT_KEYED, SalesSource
from .schemas import SOURCE_TABLES

# Buckets for the document-keyed tables; size them so one bucket of the lines
# table is a few hundred megabytes at the target volume.
DEFAULT_BUCKETS = 64


def stage_bucketed(spark: SparkSession, source_dir: str, database: str,
                   buckets: int = DEFAULT_BUCKETS, tables: tuple[str, ...] = tuple(SOURCE_TABLES),
                   location: str | None = None) -> str:
    """Write ``tables`` into ``database``; returns the root to open them with.

    A new database lies in ``location``, by default in the session's warehouse.
    """
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{place}")
    src = SalesSource(spark, source_dir)
    for name in tables:
        if name in DOCUMENT_KEYED:
            # Partitioned like the buckets, so that each bucket is one file.
            keyed = src.keyed(name).repartition(buckets, *DOC_KEY_COLUMNS)
            writer = keyed.write.bucketBy(buckets, *DOC_KEY_COLUMNS).sortBy(*DOC_KEY_COLUMNS)
        else:
            writer = src.table(name).write
        writer.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
    return f"catalog:{database}"
