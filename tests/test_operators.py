"""Operators against brute force, and plan checks (pushdown, no Python UDFs, no global windows)."""

import re
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ventamart.operators.expand import repeat_rows
from ventamart.operators.indexing import with_row_index
from ventamart.operators.integrity import find_orphans, orphan_counts
from ventamart.operators.ranking import global_rank, top_k_with_ties
from ventamart.operators.sampling import stratified_exact_sample
from ventamart.operators.skew import hot_keys, rows_matching, salted_lookup_join
from ventamart.plans import analytics, reports


def test_row_index_is_dense_and_follows_order(spark):
    df = spark.range(0, 5000, 1, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    out = with_row_index(df, "i", start=11, order_by=["v"]).collect()
    assert sorted(r.i for r in out) == list(range(11, 5011))
    assert all(r.i == r.v + 11 for r in out)


def test_top_k_with_ties_matches_a_plain_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), f"k{i}", rnd.choice([1, 2, 3, 3, 5, 8, None])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    got = sorted(tuple(r) for r in top_k_with_ties(df, ["g"], "v", 4, key_cols=["k"],
                                                    salt_buckets=5).collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = sorted(tuple(r) for r in df.filter(F.col("v").isNotNull())
                  .withColumn("rank", F.rank().over(w).cast("int")).filter("rank <= 4").collect())
    assert got == want


def test_global_rank_counts_larger_values(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", None), ("e", 1)], "p string, v int")
    got = {r.p: r["rank"] for r in global_rank(df, "v").collect()}
    assert got == {"b": 1, "a": 2, "c": 2, "e": 4, "d": None}


def test_exact_stratified_sample_sizes(spark):
    rows = [(i, "x" if i % 3 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, s string")
    sample = stratified_exact_sample(df, [F.col("s")], 0.05, seed=3, key_cols=["id"])
    sizes = {r.s: r["count"] for r in sample.groupBy("s").count().collect()}
    assert sizes == {"x": round(0.05 * 1333), None: round(0.05 * 667)}
    again = stratified_exact_sample(df, [F.col("s")], 0.05, seed=3, key_cols=["id"])
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in again.collect())


def test_orphans_pass_null_references(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in find_orphans(child, parent, ["k"], ["k"], canonical=False).collect()] == [2]
    r = orphan_counts(child, parent, ["k"], ["k"], "c.k->p.k", canonical=False).first()
    assert (r.child_rows, r.orphan_rows, r.orphan_keys) == (2, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(reports.sales_detail_for_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha" in plan
    plan = _plan(reports.top_weekdays_by_sales(spark, sf001))
    assert "GreaterThanOrEqual(fecha" in plan and "LessThan(fecha" in plan


def test_reports_run_without_python_udfs_or_global_windows(spark, sf001):
    for job in (reports.document_totals, analytics.top_products_by_revenue_per_year,
                analytics.daily_sales_running_total, analytics.sales_by_city_and_year):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.lines_in_amount_band(spark, sf001))
    assert "ReadSchema: struct<documento:string,producto:string,cantidad:int,prec_unit:decimal(19,4)>" in plan


def test_repeat_rows_in_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 3), ("d", 25)], "k string, n long")
    got = sorted(r.k for r in repeat_rows(df, "n", chunk=4).collect())
    assert got == ["a"] * 7 + ["c"] * 3 + ["d"] * 25


def test_salted_lookup_join_equals_plain_join(spark):
    rows = [("hot", i) for i in range(300)] + [("c", i) for i in range(5)] + [(None, i) for i in range(150)] + [("z", 2)]
    big = spark.createDataFrame(rows, "k string, v int")
    lookup = spark.createDataFrame([("hot", 10), ("c", 20), ("y", 30)], "k string, w int")
    hot = hot_keys(big, "k", rows_per_task=100)["k"]
    assert sorted(hot, key=str) == [("hot", 3), (None, 2)]
    for how in ("left", "inner"):
        joined = salted_lookup_join(big, lookup, "k", hot, how)
        want = sorted(map(tuple, big.join(lookup, "k", how).collect()), key=str)
        assert sorted(map(tuple, joined.collect()), key=str) == want
    assert hot_keys(big, "k")["k"] == []


def test_salted_lookup_join_takes_whole_number_keys(spark):
    big = spark.createDataFrame([(7, i) for i in range(300)] + [(None, i) for i in range(150)] + [(8, 1)], "k int, v int")
    lookup = spark.createDataFrame([(7, "a"), (8, "b")], "k int, w string")
    hot = hot_keys(big, "k", rows_per_task=100)["k"]
    assert hot == [("7", 3), (None, 2)]
    joined = salted_lookup_join(big, lookup, "k", hot)
    assert joined.schema["k"].dataType.typeName() == "integer"
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, big.join(lookup, "k", "left").collect()), key=str)


def test_sample_short_strata_fall_back_to_all_rows(spark):
    rows = [(i, "x" if i % 3 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, s string")
    sample = stratified_exact_sample(df, [F.col("s")], 0.05, seed=5, key_cols=["id"], slack=-1000.0)
    sizes = {r.s: r["count"] for r in sample.groupBy("s").count().collect()}
    assert sizes == {"x": round(0.05 * 400), None: round(0.05 * 200)}
    assert sample.select("id").distinct().count() == sample.count()


def test_large_table_is_filtered_by_a_batch_before_any_shuffle(spark):
    table = spark.range(1000).selectExpr("id % 100 as a", "id as b")
    batch = spark.createDataFrame([(3, "x"), (3, "y"), (None, "z"), (700, "w")], "a long, c string")
    found = rows_matching(table, batch, ["a"])
    assert found.count() == 10 and found.columns == ["a", "b"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
