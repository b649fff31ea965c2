"""Sales totals kept current over several extracts. All documents are made up."""

import pytest

from ventamart.plans import sales_totals
from ventamart.sources import SalesSource

from .helpers import doc, line, make_source


@pytest.fixture(scope="module")
def extracts(spark):
    jan, feb = "2010-01-05", "2010-02-05"
    old = make_source(
        spark, documento=[doc("1", "FA", jan), doc("2", "FA", jan), doc("3", "FA", feb), doc("5", "FA"), doc("6", "FA", jan)],
        detadoc=[line("1", "fa", "p1 ", 2, 10), line("1", "FA", "P1", 2, 10), line("2", "FA", "P1", 1, 5), line("3", "FA", "P2", 1, 7),
                 line("5", "FA", "P1", 9, 9), line("9", "FA", "P1", 9, 9), line("6", "FA", None, 9, 9), line("6", "FA", "P3", 1, None)])
    new = make_source(
        spark, documento=[doc("1", "FA", jan), doc("2", "FA", feb), doc("4", "FA", jan), doc("5", "FA", feb), doc("6", "FA", jan)],
        detadoc=[line("1", "FA", "P1", 2, 10), line("2", "FA", "P1", 1, 5), line("4", "FA", "P1", 1, 3), line("5", "FA", "P1", 1, 2)])
    return [SalesSource(spark, path) for path in (old, new)]


def totals(spark, location):
    return sorted((r[0], r[1], *map(int, r[2:])) for r in sales_totals.stored_sales_totals(spark, location).collect())


FIRST = [("P1", "2010-01", 0, 45, 0, 0, 45), ("P2", "2010-02", 0, 7, 0, 0, 7), ("P3", "2010-01", 0, 0, 0, 0, 0)]
SECOND = [("P1", "2010-01", 45, 3, 0, -25, 23), ("P1", "2010-02", 0, 0, 0, 7, 7), ("P2", "2010-02", 7, 0, -7, 0, 0),
          ("P3", "2010-01", 0, 0, 0, 0, 0)]


def test_added_withdrawn_and_changed_documents(spark, extracts, scratch_dir):
    old, new = extracts
    for extract, expected in ((old, FIRST), (old, FIRST), (new, SECOND), (new, SECOND)):
        sales_totals.apply_sales_extract(spark, extract, scratch_dir)
        assert totals(spark, scratch_dir) == expected
    # Only documents that differ were stored: 1, 2, 3, 4, 5 and 6 but no row of line or header that stayed.
    stored = spark.read.parquet(f"{scratch_dir}/{sales_totals.SHARES}/cambio=2")
    assert stored.where("doc_k = '1'").count() == 1 and stored.where("producto is null").count() == 2
    sales_totals.apply_sales_extract(spark, old, scratch_dir)
    assert [row[-1] for row in totals(spark, scratch_dir)] == [45, 0, 7, 0]


def test_a_change_that_stopped_half_way_is_done_anew(spark, extracts, scratch_dir):
    old, new = extracts
    sales_totals.apply_sales_extract(spark, old, scratch_dir)
    # Left by a run that stopped before it wrote its totals.
    sales_totals.document_shares(old).write.parquet(f"{scratch_dir}/{sales_totals.SHARES}/cambio=2")
    sales_totals.apply_sales_extract(spark, new, scratch_dir)
    assert totals(spark, scratch_dir) == SECOND
