"""Reading the sales source: Parquet tables under a root folder, or a bucketed catalog.

A root of the form ``catalog:<database>`` names tables staged by
:func:`ventamart.sources.staging.stage_bucketed`: headers, lines and installments
stored bucketed on their canonical document key, so joins and aggregations on
that key read co-located buckets instead of shuffling.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SOURCE_SCHEMAS, SOURCE_TABLES

CATALOG_PREFIX = "catalog:"
# Tables keyed by document; bucketed staging stores their canonical key columns.
DOCUMENT_KEYED = ("documento", "detadoc", "cronograma")
DOC_KEY_COLUMNS = ("doc_k", "tipo_k")


def table_path(root: str, name: str) -> str:
    """Location of one source table: ``<root>/<name>.parquet`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Declaring the schema skips schema inference over every file footer and pins the
    column types the jobs rely on.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


class SalesSource:
    """Lazy accessors for the twelve source tables under one root folder.

    Nothing is read until a plan that uses a table runs; each accessor returns the
    same DataFrame object on repeated use, so a plan that reads a table twice
    shares its scan (Spark reuses the exchange).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.database = root[len(CATALOG_PREFIX):] if root.startswith(CATALOG_PREFIX) else None

    def table(self, name: str) -> DataFrame:
        """A source table with exactly its declared columns."""
        if self.database:
            return self.spark.table(f"{self.database}.{name}").select(
                *SOURCE_SCHEMAS[name].fieldNames())
        return read_table(self.spark, self.root, name)

    def keyed(self, name: str) -> DataFrame:
        """A document-keyed table plus its canonical key columns ``doc_k`` and ``tipo_k``.

        From a bucketed catalog the stored key columns are used, which keeps the
        bucketing visible to the planner; otherwise they are computed.
        """
        if self.database and name in DOCUMENT_KEYED:
            return self.spark.table(f"{self.database}.{name}").select(
                *SOURCE_SCHEMAS[name].fieldNames(), *DOC_KEY_COLUMNS)
        return self.table(name).select(
            "*", F.upper(F.rtrim("documento")).alias("doc_k"),
            F.upper(F.rtrim("tipo_doc")).alias("tipo_k"))

    @cached_property
    def documento(self) -> DataFrame:
        return self.table("documento")

    @cached_property
    def detadoc(self) -> DataFrame:
        return self.table("detadoc")

    @cached_property
    def cronograma(self) -> DataFrame:
        return self.table("cronograma")

    @cached_property
    def compra(self) -> DataFrame:
        return self.table("compra")

    @cached_property
    def cliente(self) -> DataFrame:
        return self.table("cliente")

    @cached_property
    def producto(self) -> DataFrame:
        return self.table("producto")

    @cached_property
    def marca(self) -> DataFrame:
        return self.table("marca")

    @cached_property
    def linea(self) -> DataFrame:
        return self.table("linea")

    @cached_property
    def proveedor(self) -> DataFrame:
        return self.table("proveedor")

    @cached_property
    def zona(self) -> DataFrame:
        return self.table("zona")

    @cached_property
    def ciudad(self) -> DataFrame:
        return self.table("ciudad")

    @cached_property
    def personal(self) -> DataFrame:
        return self.table("personal")

    @cached_property
    def multitabla(self) -> DataFrame:
        return self.table("multitabla")


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Register the twelve source tables as temporary views for ad-hoc SQL.

    Views are lazy: each query scans only the columns and row groups it needs.
    """
    names = []
    for name in SOURCE_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names
