"""Reading the sales source from, and appending rows to, a relational database over JDBC.

Reads are split into parallel range queries on a numeric column, so a large table
is not pulled through one connection; writes are task-parallel batched inserts.
The JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCE_SCHEMAS

# Rows per JDBC insert batch.
INSERT_BATCH_SIZE = 10_000


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 64) -> DataFrame:
    """Read one table; with ``partition_column`` the read runs as ``num_partitions`` range queries."""
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    if table.lower() in SOURCE_SCHEMAS:
        schema = SOURCE_SCHEMAS[table.lower()]
        lowered = {c.lower(): c for c in df.columns}
        df = df.select(*[df[lowered[f.name.lower()]].cast(f.dataType).alias(f.name)
                         for f in schema.fields])
    return df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = INSERT_BATCH_SIZE) -> None:
    """Append rows to a database table in batched inserts; an empty frame writes nothing."""
    if df.isEmpty():
        return
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append",
                                                  properties=properties)
