"""Table specs and mart rules: not null, maximum length, value range, key uniqueness.

Spark's Parquet tables accept nulls in a column declared not null, so the rules
are checked explicitly before any write. Both checks are single passes: the rule
counts are one conditional aggregation, and the rejected-row split tags each row
with an array of its broken rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: DataType
    max_length: int | None = None
    value_range: tuple[int, int] | None = None


@dataclass(frozen=True)
class TableSpec:
    """A mart table: surrogate key, attribute columns and natural key (last column)."""
    name: str
    key: str
    columns: tuple[ColumnSpec, ...]
    natural_key: str

    @property
    def attribute_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self, nullable: bool = False) -> StructType:
        """Declared schema: every column not null."""
        return StructType([StructField(self.key, LongType(), nullable)]
                          + [StructField(c.name, c.dtype, nullable) for c in self.columns])

    def rules(self) -> list[tuple[str, str, object]]:
        """(column, rule, Column that is true when a row breaks the rule)."""
        out = []
        for c in self.columns:
            col = F.col(c.name)
            out.append((c.name, "not_null", col.isNull()))
            if c.max_length is not None:
                out.append((c.name, "max_length", F.char_length(col) > c.max_length))
            if c.value_range is not None:
                lo, hi = c.value_range
                out.append((c.name, "range", (col < lo) | (col > hi)))
        return out


class RuleViolation(Exception):
    """Raised when rows to be loaded break a table's rules; nothing was written."""

    def __init__(self, table: str, violations: dict[tuple[str, str], int]):
        self.table = table
        self.violations = violations
        broken = ", ".join(f"{rule}:{col}={n}" for (col, rule), n in sorted(violations.items()))
        super().__init__(f"{table}: rows break the mart rules ({broken}); nothing was written")


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violation count per (column, rule) in one aggregation; rules with 0 are listed too."""
    rules = spec.rules()
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"_{i}")
                      for i, (_, _, cond) in enumerate(rules)])
    spark = df.sparkSession
    labels = spark.createDataFrame(
        [(i, spec.name, col, rule) for i, (col, rule, _) in enumerate(rules)],
        "i int, dimension string, column_name string, rule string")
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f"_{i}").cast("bigint").alias("violations"))
        for i in range(len(rules))])).alias("v")).select("v.*")
    return labels.join(stacked, "i").select("dimension", "column_name", "rule", "violations")


def rejection_reasons(spec: TableSpec) -> F.Column:
    """Sorted array of the rules a row breaks, as ``rule:column``; empty when none."""
    tags = [F.when(cond, F.lit(f"{rule}:{col}")) for col, rule, cond in spec.rules()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*tags))))


def split_rejected_rows(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(rows that pass, rows that break at least one rule with a ``reasons`` column)."""
    tagged = df.withColumn("reasons", rejection_reasons(spec))
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = tagged.filter(F.size("reasons") > 0)
    return good, bad


def violation_summary(df: DataFrame, spec: TableSpec) -> dict[tuple[str, str], int]:
    """Broken rules and their counts (rules with no violation are left out)."""
    rows = check_constraints(df, spec).filter(F.col("violations") > 0).collect()
    return {(r.column_name, r.rule): r.violations for r in rows}


def duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Key values held by more than one row (primary-key uniqueness check)."""
    return df.groupBy(*key_cols).count().filter(F.col("count") > 1)


def check_stored_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rule violations of a stored table, including uniqueness of its surrogate key.

    The uniqueness count is the number of rows sharing a key with another row;
    counting per key is a partial aggregation, so a repeated key costs no skew.
    """
    repeated = (duplicate_keys(df, [spec.key]).agg(F.coalesce(F.sum("count"), F.lit(0))
                                                   .cast("bigint").alias("violations"))
                .select(F.lit(spec.name).alias("dimension"), F.lit(spec.key).alias("column_name"),
                        F.lit("unique").alias("rule"), "violations"))
    return check_constraints(df, spec).unionByName(repeated)


def empty_frame(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema(nullable=True))
