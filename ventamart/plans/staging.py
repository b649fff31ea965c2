"""Checking the bucketed staging: its reports must equal those of the plain extract."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_location
from ..sources.staging import stage_bucketed
from .quality import orphan_document_lines
from .reports import document_totals, sales_detail_for_year_by_doc_type

log = logging.getLogger(__name__)

#: The reports that match lines to headers, each with the amount of one of its rows.
REPORTS = {
    "document_totals": (document_totals, "total"),
    "orphan_document_lines": (orphan_document_lines, "cantidad * prec_unit"),
    "sales_detail_for_year_by_doc_type": (sales_detail_for_year_by_doc_type, "subtotal"),
}
TABLES = ("documento", "detadoc", "producto", "cliente")


def unmatched_rows(left: DataFrame, right: DataFrame) -> int:
    """Rows of either side without an equal partner in the other, repeats counted, nulls equal.

    Rows meet by two checksums of 64 bits, which take less room than the rows themselves.
    """
    # A checksum passes over nulls, so it also covers where they are.
    values = [*map(F.col, left.columns), *[F.col(name).isNull() for name in left.columns]]
    checksums = [F.xxhash64(*values).alias("_one"), F.xxhash64(F.lit(1), *values).alias("_other")]
    sides = left.select(*checksums, F.lit(1).alias("_n")).union(right.select(*checksums, F.lit(-1).alias("_n")))
    surplus = sides.groupBy("_one", "_other").agg(F.abs(F.sum("_n")).alias("_n"))
    return surplus.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]


def bucketed_staging_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run each document-level report from bucketed staging and from the extract, and compare.

    One row per report: its rows from either source, its amount, and the rows that differ.
    The run times of both are logged.
    """
    folder = new_work_location(spark, "staging")
    staged = stage_bucketed(spark, source_dir, f"staging_{uuid.uuid4().hex[:12]}", tables=TABLES,
                            location=f"{folder}/tables")
    rows = []
    for name, (report, amount) in REPORTS.items():
        results = []
        for kind, root in (("staging", staged), ("extract", source_dir)):
            begun = time.monotonic()
            report(spark, root).write.parquet(f"{folder}/{name}/{kind}")
            log.info("%s from %s: %.1f s", name, kind, time.monotonic() - begun)
            results.append(spark.read.parquet(f"{folder}/{name}/{kind}"))
        total = results[0].agg(F.sum(F.expr(amount)).cast("decimal(38,4)")).first()[0]
        rows.append((name, results[0].count(), results[1].count(), total, unmatched_rows(*results)))
    return spark.createDataFrame(rows, "informe string, filas bigint, filas_extracto bigint, "
                                       "importe decimal(38,4), diferencias bigint")


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOB_NAMES = ("bucketed_staging_report",)
