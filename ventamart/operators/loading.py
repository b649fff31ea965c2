"""Insert-only loading: surrogate keys, anti-join merge, appends and resets.

Parquet tables have no identity columns and no ``MERGE``. An insert-only merge
(slowly changing dimension type 0) is an anti join on the natural key, a rule
check, key assignment after the largest stored key, and one append. Stored rows
are never updated or deleted, so a rerun adds nothing.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ..functions import canon
from .indexing import indexed_rows, stable, with_row_index
from .rules import RuleViolation, TableSpec, violation_summary


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table (even an empty one) is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def read_stored(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema(nullable=True)).parquet(path)


def declared(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` in the table's column order, with every column declared not null.

    The rows have passed the not-null rule, so the stand-in values are never stored; they
    only tell Spark that the columns cannot be null.
    """
    stand_in = lambda field: (F.lit(datetime.date(1970, 1, 1)) if isinstance(field.dataType, DateType)
                              else F.lit(0).cast(field.dataType))
    return df.select(*[F.coalesce(F.col(field.name).cast(field.dataType), stand_in(field))
                       .alias(field.name) for field in spec.schema().fields])


def next_key(stored: DataFrame, key_col: str) -> int:
    """The surrogate key the next inserted row receives: largest stored key + 1 (1 if empty)."""
    current = stored.agg(F.max(key_col)).first()[0]
    return 1 if current is None else int(current) + 1


def assign_surrogate_keys(new_rows: DataFrame, key_col: str, start: int,
                          order_by: list[Column | str] | None = None) -> DataFrame:
    """Give new rows dense keys ``start, start+1, ...`` (distributed; see ``with_row_index``)."""
    return with_row_index(new_rows, key_col, start=start, order_by=order_by)


def missing_rows(stored: DataFrame, candidates: DataFrame, natural_key: str,
                 canonical: bool = False) -> DataFrame:
    """Candidates whose natural key is not stored yet (``WHEN NOT MATCHED``).

    Every candidate with a new key is kept, even when several share it, as an
    insert-only merge would insert them all. With ``canonical`` the keys are
    compared ignoring case and trailing spaces.
    """
    if canonical:
        left = candidates.withColumn("_nk", canon(natural_key))
        right = stored.select(canon(natural_key).alias("_nk"))
        return left.join(right, "_nk", "left_anti").drop("_nk")
    right = stored.select(natural_key)
    return candidates.join(right, candidates[natural_key].eqNullSafe(right[natural_key]),
                           "left_anti")


def merge_insert_missing(spark: SparkSession, path: str, spec: TableSpec,
                         candidates: DataFrame, validate: bool = True) -> int:
    """Append the candidates whose natural key is not stored, with new surrogate keys.

    Checks the rules first; if any candidate breaks one, raises
    :class:`RuleViolation` and writes nothing. Returns the number of rows appended.
    """
    stored = read_stored(spark, path, spec)
    new_rows = stable(missing_rows(stored, candidates.select(*spec.attribute_names),
                                   spec.natural_key))
    if validate:
        broken = violation_summary(new_rows, spec)
        if broken:
            raise RuleViolation(spec.name, broken)
    start = next_key(stored, spec.key)
    keyed, inserted = indexed_rows(new_rows, spec.key, start, materialized=True)
    if inserted:
        declared(keyed, spec).write.mode("append").parquet(path)
    return inserted


def bulk_append(df: DataFrame, path: str) -> None:
    """Append rows to a stored table, columns matched by name; an empty batch writes nothing.

    Appending is not idempotent: the same batch appended twice is stored twice.
    """
    if df.isEmpty():
        return
    if table_exists(df.sparkSession, path):
        target_cols = df.sparkSession.read.parquet(path).columns
        df = df.select(*target_cols)
    df.write.mode("append").parquet(path)


def empty_table(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Replace a stored table by an empty one with the same schema (keys restart at 1)."""
    spark.createDataFrame([], spec.schema()).write.mode("overwrite").parquet(path)
