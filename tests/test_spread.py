"""Large document tables are dealt out by their number of rows, with the same results."""

import pytest

from ventamart.operators import spread
from ventamart.plans import balances, sales_totals, sequences
from ventamart.session import new_work_location

from .oracle import spark_rows


def test_partitions_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    table = spark.range(1000).withColumnRenamed("id", "k")
    parts = spread.parts_for(table.count(), 5)
    assert parts == 101
    assert spread.dealt_out(table, parts, "k").rdd.getNumPartitions() == 101
    assert spread.dealt_out(table, 1, "k") is table


@pytest.mark.parametrize("job", [
    balances.customer_credit_ledger, sequences.purchase_sequences,
    lambda spark, source: sales_totals.incremental_sales_totals(spark, source, new_work_location(spark, "totals"))],
    ids=["credit_ledger", "purchase_sequences", "sales_totals"])
def test_large_tables_give_the_same_rows(spark, sf0001, monkeypatch, job):
    expected = spark_rows(job(spark, sf0001))
    counted = []
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 150)
    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition",
                        lambda df, *args: counted.append(args[0]) or repartition(df, *args))
    assert spark_rows(job(spark, sf0001)) == expected
    assert any(isinstance(parts, int) for parts in counted)
