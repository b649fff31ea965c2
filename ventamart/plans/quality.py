"""Data-quality jobs over the sales source: profiles, orphans, repeats, spellings, ingest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import canon
from ..operators.integrity import orphan_counts
from ..session import new_work_location
from ..sources import REQUIRED_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES, SalesSource
from ..sources.tables import table_path


# ------------------------------------------------------------------ null profile

def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and nulls of every column of one table, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return (wide.select(F.col("_rows").alias("rows"), F.explode(pairs).alias("p"))
            .select(F.lit(table_name).alias("table_name"), "p.column_name",
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col("p.nulls").cast("bigint").alias("nulls")))


def null_profile_sales_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows and nulls for every column of the twelve source tables."""
    src = SalesSource(spark, source_dir)
    out = None
    for name in SOURCE_TABLES:
        prof = null_profile(src.table(name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def _null_profile_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        for col in SOURCE_SCHEMAS[name].fieldNames():
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {col} IS NULL) AS nulls FROM {name}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SALES_SOURCE_SQL = _null_profile_sql()


# ------------------------------------------------------------------ orphan and repeated lines

def orphan_document_lines_df(src: SalesSource) -> DataFrame:
    """Lines (repeats kept) whose (documento, tipo_doc) has no header."""
    keys = src.keyed("documento").select("doc_k", "tipo_k").distinct()
    return src.keyed("detadoc").join(keys, ["doc_k", "tipo_k"], "left_anti").drop("doc_k", "tipo_k")


def orphan_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines whose document header does not exist."""
    return orphan_document_lines_df(SalesSource(spark, source_dir))


ORPHAN_DOCUMENT_LINES_SQL = """
SELECT de.* FROM detadoc de
WHERE NOT EXISTS (SELECT 1 FROM documento d
                  WHERE upper(rtrim(d.documento)) = upper(rtrim(de.documento))
                    AND upper(rtrim(d.tipo_doc)) = upper(rtrim(de.tipo_doc)))
"""


def repeated_document_lines_df(src: SalesSource) -> DataFrame:
    """Distinct lines stored more than once, with their number of copies (nulls group together)."""
    cols = src.detadoc.columns
    return (src.detadoc.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def repeated_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines that occur more than once as identical rows."""
    return repeated_document_lines_df(SalesSource(spark, source_dir))


REPEATED_DOCUMENT_LINES_SQL = """
SELECT documento, tipo_doc, item, producto, cantidad, prec_unit, count(*) AS copies
FROM detadoc GROUP BY ALL HAVING count(*) > 1
"""


# ------------------------------------------------------------------ code spellings

CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "documento": ("documento", "tipo_doc", "cliente", "personal", "condicion_pago"),
    "detadoc": ("documento", "tipo_doc", "producto"),
    "cronograma": ("documento", "tipo_doc"),
    "cliente": ("cliente", "zona", "tipo_cliente", "calificacion"),
    "producto": ("producto", "marca"),
    "marca": ("marca", "linea", "proveedor"),
    "zona": ("zona", "id_ciudad"),
    "personal": ("personal", "id_tienda"),
    "multitabla": ("tipo", "valor"),
    "ciudad": ("id_ciudad",),
    "linea": ("linea",),
    "proveedor": ("proveedor",),
}


def inconsistent_code_spellings_df(src: SalesSource) -> DataFrame:
    """Stored code values that differ from their canonical spelling, with row counts.

    Each table is scanned once: its code columns are unpivoted into
    (column, value) pairs and counted with a partial aggregation.
    """
    out = None
    for table, columns in CODE_COLUMNS.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).alias("stored_value")) for c in columns]))
        counted = (src.table(table).select(pairs.alias("p")).select("p.*")
                   .filter(F.col("stored_value").isNotNull()
                           & (F.col("stored_value") != canon("stored_value")))
                   .groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(table).alias("table_name"), "column_name", "stored_value",
                           canon("stored_value").alias("canonical_value"), "rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def inconsistent_code_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code values in a non-canonical spelling (lower case or trailing spaces)."""
    return inconsistent_code_spellings_df(SalesSource(spark, source_dir))


def _spellings_sql() -> str:
    parts = []
    for table, columns in CODE_COLUMNS.items():
        for c in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS stored_value, "
                f"upper(rtrim({c})) AS canonical_value, count(*) AS rows FROM {table} "
                f"WHERE {c} IS NOT NULL AND {c} <> upper(rtrim({c})) GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


INCONSISTENT_CODE_SPELLINGS_SQL = _spellings_sql()


# ------------------------------------------------------------------ referential integrity

def referential_integrity_report_df(src: SalesSource) -> DataFrame:
    """Orphan counts for each relationship of the source, codes compared canonically."""
    mt = src.multitabla
    checks = [
        ("documento.cliente->cliente.cliente", src.documento, src.cliente, ["cliente"], ["cliente"]),
        ("documento.personal->personal.personal", src.documento, src.personal,
         ["personal"], ["personal"]),
        ("detadoc.documento+tipo_doc->documento.documento+tipo_doc", src.detadoc, src.documento,
         ["documento", "tipo_doc"], ["documento", "tipo_doc"]),
        ("cronograma.documento+tipo_doc->documento.documento+tipo_doc", src.cronograma,
         src.documento, ["documento", "tipo_doc"], ["documento", "tipo_doc"]),
        ("detadoc.producto->producto.producto", src.detadoc, src.producto,
         ["producto"], ["producto"]),
        ("producto.marca->marca.marca", src.producto, src.marca, ["marca"], ["marca"]),
        ("marca.linea->linea.linea", src.marca, src.linea, ["linea"], ["linea"]),
        ("marca.proveedor->proveedor.proveedor", src.marca, src.proveedor,
         ["proveedor"], ["proveedor"]),
        ("cliente.zona->zona.zona", src.cliente, src.zona, ["zona"], ["zona"]),
        ("zona.id_ciudad->ciudad.id_ciudad", src.zona, src.ciudad, ["id_ciudad"], ["id_ciudad"]),
        ("cliente.tipo_cliente->multitabla.valor[01]", src.cliente,
         mt.filter(canon("tipo") == "01"), ["tipo_cliente"], ["valor"]),
        ("personal.id_tienda->multitabla.valor[04]", src.personal,
         mt.filter(canon("tipo") == "04"), ["id_tienda"], ["valor"]),
    ]
    out = None
    for name, child, parent, ccols, pcols in checks:
        counts = orphan_counts(child, parent, ccols, pcols, name)
        out = counts if out is None else out.unionByName(counts)
    return out


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each source relationship, the child rows whose reference finds no parent."""
    return referential_integrity_report_df(SalesSource(spark, source_dir))


def _ri_sql() -> str:
    def one(name, child, parent, ccols, pcols, pfilter=""):
        present = " AND ".join(f"c.{c} IS NOT NULL" for c in ccols)
        match = " AND ".join(f"upper(rtrim(p.{pc})) = upper(rtrim(c.{cc}))"
                             for cc, pc in zip(ccols, pcols))
        key = ", ".join(f"upper(rtrim(c.{c}))" for c in ccols)
        return (f"SELECT '{name}' AS relationship, count(*) AS child_rows, "
                f"count(*) FILTER (WHERE NOT found) AS orphan_rows, "
                f"count(DISTINCT CASE WHEN NOT found THEN ({key}) END) AS orphan_keys FROM "
                f"(SELECT c.*, EXISTS (SELECT 1 FROM {parent} p WHERE {match}{pfilter}) AS found "
                f"FROM {child} c WHERE {present}) c")
    t01 = " AND upper(rtrim(p.tipo)) = '01'"
    t04 = " AND upper(rtrim(p.tipo)) = '04'"
    parts = [
        one("documento.cliente->cliente.cliente", "documento", "cliente", ["cliente"], ["cliente"]),
        one("documento.personal->personal.personal", "documento", "personal",
            ["personal"], ["personal"]),
        one("detadoc.documento+tipo_doc->documento.documento+tipo_doc", "detadoc", "documento",
            ["documento", "tipo_doc"], ["documento", "tipo_doc"]),
        one("cronograma.documento+tipo_doc->documento.documento+tipo_doc", "cronograma",
            "documento", ["documento", "tipo_doc"], ["documento", "tipo_doc"]),
        one("detadoc.producto->producto.producto", "detadoc", "producto", ["producto"], ["producto"]),
        one("producto.marca->marca.marca", "producto", "marca", ["marca"], ["marca"]),
        one("marca.linea->linea.linea", "marca", "linea", ["linea"], ["linea"]),
        one("marca.proveedor->proveedor.proveedor", "marca", "proveedor",
            ["proveedor"], ["proveedor"]),
        one("cliente.zona->zona.zona", "cliente", "zona", ["zona"], ["zona"]),
        one("zona.id_ciudad->ciudad.id_ciudad", "zona", "ciudad", ["id_ciudad"], ["id_ciudad"]),
        one("cliente.tipo_cliente->multitabla.valor[01]", "cliente", "multitabla",
            ["tipo_cliente"], ["valor"], t01),
        one("personal.id_tienda->multitabla.valor[04]", "personal", "multitabla",
            ["id_tienda"], ["valor"], t04),
    ]
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = _ri_sql()


# ------------------------------------------------------------------ ingest

class SchemaMismatch(Exception):
    """A source table lacks a declared column or stores it with another type."""


def validate_schemas(spark: SparkSession, source_dir: str) -> None:
    """Fail before anything is written if a table's stored schema differs from the declared one."""
    problems = []
    for name in SOURCE_TABLES:
        stored = {f.name: f.dataType for f in spark.read.parquet(table_path(source_dir, name)).schema}
        for field in SOURCE_SCHEMAS[name]:
            if field.name not in stored:
                problems.append(f"{name}.{field.name} missing")
            elif stored[field.name] != field.dataType:
                problems.append(f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def ingest_sales_source_to(spark: SparkSession, source_dir: str, staging_dir: str) -> DataFrame:
    """Validate the raw extract and write staged copies plus a quarantine of rejected rows.

    A row is rejected when a column the source promises never null is null. Every
    other row is staged unchanged (no deduplication or re-spelling). A rerun
    replaces the staged copies. Returns read, rejected and staged counts per table.
    """
    validate_schemas(spark, source_dir)
    src = SalesSource(spark, source_dir)

    def stage(name: str) -> tuple[str, int, int, int]:
        df = src.table(name)
        bad = None
        for c in REQUIRED_COLUMNS[name]:
            cond = F.col(c).isNull()
            bad = cond if bad is None else (bad | cond)
        staged_path = f"{staging_dir}/staged/{name}"
        rejected_path = f"{staging_dir}/quarantine/{name}"
        df.filter(~bad).write.mode("overwrite").parquet(staged_path)
        df.filter(bad).write.mode("overwrite").parquet(rejected_path)
        staged = spark.read.parquet(staged_path).count()
        rejected = spark.read.parquet(rejected_path).count()
        return name, staged + rejected, rejected, staged

    # The twelve tables are independent: stage them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(stage, SOURCE_TABLES))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_rejected bigint, rows_staged bigint")


def ingest_sales_source(spark: SparkSession, source_dir: str,
                        staging_dir: str | None = None) -> DataFrame:
    """Nightly entry point: validate and stage the source (fresh staging folder by default)."""
    return ingest_sales_source_to(spark, source_dir,
                                  staging_dir or new_work_location(spark, "staging"))


def _ingest_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        bad = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[name])
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
                     f"count(*) FILTER (WHERE {bad}) AS rows_rejected, "
                     f"count(*) FILTER (WHERE NOT ({bad})) AS rows_staged FROM {name}")
    return "\nUNION ALL\n".join(parts)


INGEST_SALES_SOURCE_SQL = _ingest_sql()


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOB_NAMES = (
    "null_profile_sales_source",
    "orphan_document_lines",
    "repeated_document_lines",
    "inconsistent_code_spellings",
    "referential_integrity_report",
    "ingest_sales_source",
)
