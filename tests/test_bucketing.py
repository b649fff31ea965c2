"""Bucketed staging: same results, and no shuffle of lines or headers on the document key."""

from ventamart.plans import analytics, reports, staging
from ventamart.sources.staging import stage_bucketed

from .oracle import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_source_gives_same_results_without_document_shuffles(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = stage_bucketed(spark, sf001, "ventas_bucketed", buckets=8)
        for job in (reports.document_totals, analytics.daily_sales_running_total,
                    analytics.customer_rfm):
            assert spark_rows(job(spark, root)) == spark_rows(job(spark, sf001))
        plan = _plan(reports.document_totals(spark, root))
        assert "Exchange hashpartitioning(doc_k" not in plan
        assert "Exchange hashpartitioning(doc_k" in _plan(reports.document_totals(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_staging_report_finds_no_difference(spark, sf0001):
    rows = {r.informe: r for r in staging.bucketed_staging_report(spark, sf0001).collect()}
    assert set(rows) == set(staging.REPORTS)
    assert all(r.filas == r.filas_extracto and r.diferencias == 0 for r in rows.values())
    totals = [r.total for r in reports.document_totals(spark, sf0001).collect() if r.total is not None]
    assert rows["document_totals"].importe == sum(totals)


def test_unmatched_rows_count_repeats_and_nulls(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "a int, b string")
    left = frame((1, "x"), (1, "x"), (None, None), (2, "y"))
    assert staging.unmatched_rows(left, frame((1, "x"), (None, None), (3, "z"))) == 3
    assert staging.unmatched_rows(left, left) == 0


def test_sales_detail_reads_buckets_side_by_side(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = stage_bucketed(spark, sf0001, "ventas_bucketed_detail", buckets=4)
        assert "Exchange hashpartitioning(doc_k" not in _plan(reports.sales_detail_for_year_by_doc_type(spark, root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
