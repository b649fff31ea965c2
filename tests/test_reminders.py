"""Reminders over several arrivals and days. All documents and installments are made up."""

import datetime as dt
import os
from decimal import Decimal

from ventamart.sources.schemas import SOURCE_SCHEMAS
from ventamart.streaming import reminders

from .helpers import doc, make_source, ts


def arrive(spark, source, *rows):
    """Add a file of installments (documento, cuota, fecha_vence, fepago, monto)."""
    full = [(n, "fa ", cuota, due and dt.date.fromisoformat(due), paid and ts(paid), Decimal(amount))
            for n, cuota, due, paid, amount in rows]
    (spark.createDataFrame(full, SOURCE_SCHEMAS["cronograma"]).coalesce(1).write.mode("append")
     .parquet(os.path.join(source, "cronograma.parquet")))


def log_rows(spark, location):
    rows = spark.read.parquet(f"{location}/{reminders.LOG}").orderBy("paso", "doc_k", "cuota", "dias").collect()
    return [(r.doc_k, r.cuota, r.dias, r.enviado) for r in rows]


def test_each_reminder_is_sent_once_and_withdrawn_if_paid(spark, scratch_dir):
    source = make_source(spark, documento=[doc("D1", "FA", "2010-01-01", "c1 ")])
    run = lambda day: sorted(
        (r.documento, r.cuota, r.dias, str(r.dia_aviso), r.cliente, int(r.monto))
        for r in reminders.installment_reminders_to(spark, source, scratch_dir, day, max_files_per_trigger=1).collect())
    arrive(spark, source, ("d1", 1, "2010-02-01", None, 10), ("D2", 1, "2010-02-01", "2010-02-02T09:00", 5), ("D3", 1, None, None, 5))
    first = ("D1", 1, 1, "2010-02-02", "C1", 10)
    assert run("2010-02-10") == [first]  # paid on the day of the reminder: none for D2
    assert run("2010-02-10") == [first]
    assert log_rows(spark, scratch_dir) == [("D1", 1, 1, True)]
    # No new row, but a month has passed.
    month = ("D1", 1, 31, "2010-03-04", "C1", 10)
    assert run("2010-03-04") == [first, month]
    # A payment that was known late, and another customer's installment.
    arrive(spark, source, ("D1 ", 1, "2010-02-01", "2010-02-20T00:00", 12), ("D4", 2, "2010-03-01", None, 7))
    final = [("D1", 1, 1, "2010-02-02", "C1", 12), ("D4", 2, 1, "2010-03-02", None, 7)]
    assert run("2010-03-04") == final and run("2010-03-04") == final
    assert log_rows(spark, scratch_dir) == [("D1", 1, 1, True), ("D1", 1, 31, True), ("D1", 1, 31, False), ("D4", 2, 1, True)]
