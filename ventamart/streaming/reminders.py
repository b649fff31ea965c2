"""Payment reminders for credit installments, each sent once.

Two tables lie at a location. ``cuotas`` holds what every micro-batch said about its installments;
these partial values merge to the same installment in whatever order rows arrive. ``avisos`` is the
log of reminders sent and withdrawn. A batch compares only its own installments with the log. As
time passes reminders fall due without any new row; :func:`remind` finds those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import canon, date_literal
from ..operators.loading import table_exists
from ..operators.skew import rows_matching
from ..plans.sales import DOC_KEY, headers
from ..session import new_work_location
from ..sources import SalesSource
from .jobs import read_stream, run_stream

INSTALLMENTS, LOG = "cuotas", "avisos"
KEY = [*DOC_KEY, "cuota"]
#: Days after the due date on which an unpaid installment enters the next age band.
REMINDER_DAYS = (1, 31, 61, 91)
INSTALLMENT_SCHEMA = "doc_k string, tipo_k string, cuota smallint, vence date, pago date, monto decimal(19,4), _batch int"
LOG_SCHEMA = "doc_k string, tipo_k string, cuota smallint, dias int, enviado boolean, paso string"

JOB_NAMES = ("installment_reminders_stream",)


def _stored(spark: SparkSession, location: str, table: str, schema: str) -> DataFrame:
    path = f"{location}/{table}"
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def _merged(rows: DataFrame) -> DataFrame:
    """One row per installment: earliest due date, earliest payment and largest amount."""
    return rows.groupBy(*KEY).agg(F.min("vence").alias("vence"), F.min("pago").alias("pago"), F.max("monto").alias("monto"))


def reminders_due(installments: DataFrame, day: str) -> DataFrame:
    """The reminders (dias, dia_aviso) of each installment up to ``day`` that no payment came before."""
    return (installments.withColumn("dias", F.explode(F.array(*map(F.lit, REMINDER_DAYS))))
            .withColumn("dia_aviso", F.date_add("vence", F.col("dias")))
            .where((F.col("dia_aviso") <= date_literal(day)) & (F.col("pago").isNull() | (F.col("pago") > F.col("dia_aviso")))))


def _log_changes(location: str, step: str, installments: DataFrame, log: DataFrame, day: str) -> None:
    """Log the reminders that are due but not sent, and those sent that turned out not to be due.

    Steps are named in their order. One that runs again after a stop sees the log as it was before
    it and replaces what it wrote.
    """
    sent = _sent(log.where(F.col("paso") < step)).withColumn("_sent", F.lit(True))
    due = reminders_due(_merged(installments), day).select(*KEY, "dias", F.lit(True).alias("_due"))
    (due.join(sent, [*KEY, "dias"], "full_outer").where("_due is null or _sent is null")
     .select(*KEY, "dias", F.col("_due").isNotNull().alias("enviado"))
     .write.mode("overwrite").parquet(f"{location}/{LOG}/paso={step}"))


def _sent(log: DataFrame) -> DataFrame:
    """The reminders that were sent and not withdrawn since."""
    return (log.groupBy(*KEY, "dias").agg(F.max_by("enviado", "paso").alias("enviado"))
            .where("enviado").drop("enviado"))


def _step(batch_id: int) -> str:
    return f"lote-{batch_id:010d}"


def remind(spark: SparkSession, location: str, day: str) -> None:
    """Send the reminders that fell due by ``day``, whether or not rows of their installments arrived."""
    installments = _stored(spark, location, INSTALLMENTS, INSTALLMENT_SCHEMA)
    last = installments.agg(F.max("_batch")).first()[0]
    if last is not None:
        _log_changes(location, f"{_step(last)}-{day}", installments, _stored(spark, location, LOG, LOG_SCHEMA), day)


def installment_reminders_to(spark: SparkSession, source_dir: str, location: str, day: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Take in the installments that arrived and send what is due on ``day``; all reminders in force."""
    def batch(df: DataFrame, batch_id: int) -> None:
        part = f"{location}/{INSTALLMENTS}/_batch={batch_id}"
        rows = df.select(canon("documento").alias("doc_k"), canon("tipo_doc").alias("tipo_k"), "cuota",
                         F.col("fecha_vence").alias("vence"), F.to_date("fepago").alias("pago"), "monto")
        _merged(rows).write.mode("overwrite").parquet(part)
        arrived = spark.read.schema(INSTALLMENT_SCHEMA).parquet(part)
        own = lambda table, schema: rows_matching(_stored(spark, location, table, schema), arrived, KEY)
        _log_changes(location, _step(batch_id), own(INSTALLMENTS, INSTALLMENT_SCHEMA), own(LOG, LOG_SCHEMA), day)

    continued = table_exists(spark, f"{location}/{LOG}")
    run_stream(read_stream(spark, source_dir, "cronograma", max_files_per_trigger), batch,
               f"{location}/_checkpoints/reminders", available_now)
    if continued:
        remind(spark, location, day)
    return reminders_in_force(SalesSource(spark, source_dir), location)


def reminders_in_force(src: SalesSource, location: str) -> DataFrame:
    """Every reminder sent and not withdrawn, with its installment's amount and customer as known now."""
    installments = _merged(_stored(src.spark, location, INSTALLMENTS, INSTALLMENT_SCHEMA))
    customers = headers(src).select(*DOC_KEY, F.col("cli_k").alias("cliente"))
    return (_sent(_stored(src.spark, location, LOG, LOG_SCHEMA)).join(installments, KEY)
            .join(customers, DOC_KEY, "left")
            .select(F.col("doc_k").alias("documento"), F.col("tipo_k").alias("tipo_doc"), "cuota", "dias",
                    F.date_add("vence", F.col("dias")).alias("dia_aviso"), "cliente", "monto"))


def installment_reminders_stream(spark: SparkSession, source_dir: str, location: str | None = None,
                                 day: str = "2011-12-31") -> DataFrame:
    """Reminders for installments 1, 31, 61 and 91 days overdue on ``day``."""
    return installment_reminders_to(spark, source_dir, location or new_work_location(spark, "stream"), day)


INSTALLMENT_REMINDERS_STREAM_SQL = """
WITH cuotas AS (
    SELECT upper(rtrim(documento)) AS documento, upper(rtrim(tipo_doc)) AS tipo_doc, cuota,
           min(fecha_vence) AS vence, CAST(min(fepago) AS DATE) AS pago, max(monto) AS monto
    FROM cronograma GROUP BY 1, 2, 3),
avisos AS (SELECT *, vence + dias AS dia_aviso FROM cuotas, (SELECT unnest([1, 31, 61, 91]) AS dias))
SELECT a.documento, a.tipo_doc, cuota, dias, dia_aviso, upper(rtrim(d.cliente)) AS cliente, monto
FROM avisos a LEFT JOIN documento d ON upper(rtrim(d.documento)) = a.documento AND upper(rtrim(d.tipo_doc)) = a.tipo_doc
WHERE dia_aviso <= DATE '2011-12-31' AND (pago IS NULL OR pago > dia_aviso)
"""
