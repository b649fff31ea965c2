"""Sales data mart: creation, insert-only dimension loads, refresh, reset and the fact table.

A mart is a folder holding one Parquet table per dimension (``<mart>/dim_cliente``
...), a quarantine table of rejected candidates and the sales fact. Loads are
insert-only: candidates whose natural key is stored are skipped, new rows get
surrogate keys after the largest stored key, and stored rows never change.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import amount, canon, delivery_delay, quarter_label
from ..operators.loading import (
    empty_table, merge_insert_missing, next_key, read_stored, table_exists,
)
from ..operators.indexing import stable
from ..operators.rules import TableSpec, check_constraints, rejection_reasons
from ..operators.skew import hot_keys, rows_matching, salted_lookup_join, small_side
from ..session import new_work_location, shared_dir
from ..sources import SalesSource
from .dimensions import CANDIDATES, DIM_SPECS, calendar_from_dates_df
from .sales import DOC_KEY, headers, line_totals_per_document, lines

DIMENSION_ORDER = ("dim_cliente", "dim_eficiencia", "dim_organizacion", "dim_producto",
                   "dim_satisfaccion", "dim_tiempo")
QUARANTINE = "cuarentena"
FACT = "fact_ventas"


def dim_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def _schema_rows(spark: SparkSession, location: str) -> DataFrame:
    rows = []
    for name in DIMENSION_ORDER:
        stored = spark.read.parquet(dim_path(location, name))
        for i, f in enumerate(stored.schema.fields, start=1):
            rows.append((name, f.name, f.dataType.simpleString(), i))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, ordinal int")


# ------------------------------------------------------------------ creation and reset

def create_mart(spark: SparkSession, location: str) -> DataFrame:
    """Create the six empty, typed dimension tables; one row per created column.

    Fails, changing nothing, if any of the six tables already exists there.
    """
    existing = [n for n in DIMENSION_ORDER if table_exists(spark, dim_path(location, n))]
    if existing:
        raise FileExistsError(f"mart tables already exist at {location}: {', '.join(existing)}")
    for name in DIMENSION_ORDER:
        spec = DIM_SPECS[name]
        (spark.createDataFrame([], spec.schema(nullable=False))
         .write.mode("errorifexists").parquet(dim_path(location, name)))
    return _schema_rows(spark, location)


def ensure_mart(spark: SparkSession, location: str) -> None:
    """Create whichever dimension tables are missing."""
    for name in DIMENSION_ORDER:
        path = dim_path(location, name)
        if not table_exists(spark, path):
            spark.createDataFrame([], DIM_SPECS[name].schema()).write.parquet(path)


def reset_mart(spark: SparkSession, location: str) -> DataFrame:
    """Empty the six dimensions, keeping their schemas, so keys restart at 1."""
    rows = []
    for name in DIMENSION_ORDER:
        spec = DIM_SPECS[name]
        empty_table(spark, dim_path(location, name), spec)
        stored = read_stored(spark, dim_path(location, name), spec)
        rows.append((name, stored.count(), next_key(stored, spec.key)))
    return spark.createDataFrame(rows, "dimension string, stored_rows bigint, next_key bigint")


# ------------------------------------------------------------------ loads

def dimension_candidates(src: SalesSource, name: str) -> DataFrame:
    return CANDIDATES[name](src)


def load_dimension(spark: SparkSession, src: SalesSource, location: str, name: str) -> int:
    """Insert-only load of one dimension; raises RuleViolation (writing nothing) on a broken rule."""
    spec = DIM_SPECS[name]
    return merge_insert_missing(spark, dim_path(location, name), spec,
                                dimension_candidates(src, name))


def read_dimension(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_stored(spark, dim_path(location, name), DIM_SPECS[name])


def _load_job(spark: SparkSession, source_dir: str, name: str,
              location: str | None = None) -> DataFrame:
    """Load one dimension and read it back; a broken rule raises RuleViolation."""
    location = location or new_work_location(spark, "mart")
    ensure_mart(spark, location)
    load_dimension(spark, SalesSource(spark, source_dir), location, name)
    return read_dimension(spark, location, name)


def load_dim_customer(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Insert-only load of the customer dimension; returns the stored dimension."""
    return _load_job(spark, source_dir, "dim_cliente", location)


def load_dim_delivery_efficiency(spark: SparkSession, source_dir: str,
                                 location: str | None = None) -> DataFrame:
    """Insert-only load of the delivery-efficiency dimension; returns the stored dimension."""
    return _load_job(spark, source_dir, "dim_eficiencia", location)


def load_dim_organization(spark: SparkSession, source_dir: str,
                          location: str | None = None) -> DataFrame:
    """Insert-only load of the organization dimension; returns the stored dimension."""
    return _load_job(spark, source_dir, "dim_organizacion", location)


def load_dim_product(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Insert-only load of the product dimension; returns the stored dimension."""
    return _load_job(spark, source_dir, "dim_producto", location)


def load_dim_satisfaction(spark: SparkSession, source_dir: str,
                          location: str | None = None) -> DataFrame:
    """Insert-only load of the satisfaction dimension; returns the stored dimension."""
    return _load_job(spark, source_dir, "dim_satisfaccion", location)


def load_dim_time(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Insert-only load of the time dimension; returns the stored dimension."""
    return _load_job(spark, source_dir, "dim_tiempo", location)


def create_mart_job(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Create an empty mart (at a fresh location under the shared folder by default)."""
    return create_mart(spark, location or new_work_location(spark, "mart"))


def calendar_from_dates(spark: SparkSession, source_dir: str, lang: str = "en") -> DataFrame:
    """Sparse calendar of document and payment days with period labels."""
    return calendar_from_dates_df(SalesSource(spark, source_dir), lang)


CALENDAR_FROM_DATES_SQL = """
WITH d AS (SELECT CAST(fecha AS DATE) AS id_fecha FROM documento
           UNION SELECT CAST(fepago AS DATE) FROM cronograma WHERE fepago IS NOT NULL)
SELECT CAST(year(id_fecha) AS INTEGER) AS anual,
       CAST(year(id_fecha) AS VARCHAR) || '-S' || CASE WHEN quarter(id_fecha) < 3 THEN '1' ELSE '2' END AS semestre,
       CAST(year(id_fecha) AS VARCHAR) || '-T' || CAST(quarter(id_fecha) AS VARCHAR) AS trimestre,
       strftime(id_fecha, '%B') AS mes, strftime(id_fecha, '%A') AS dia_semana, id_fecha
FROM d
"""


# ------------------------------------------------------------------ rules over candidates

def check_dimension_constraints_df(src: SalesSource) -> DataFrame:
    """Violations per (dimension, column, rule) over every dimension's candidates."""
    out = None
    for name in DIMENSION_ORDER:
        counts = check_constraints(dimension_candidates(src, name), DIM_SPECS[name])
        out = counts if out is None else out.unionByName(counts)
    return out


def check_dimension_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the candidate rows that would break each mart rule if loaded."""
    return check_dimension_constraints_df(SalesSource(spark, source_dir))


_CANDIDATES_SQL = {
    "dim_cliente": """
        SELECT c.nombre AS razon_social, m.descripcion AS tipo_cliente,
               CASE WHEN upper(rtrim(c.calificacion)) = 'A' THEN 'ALTA'
                    WHEN upper(rtrim(c.calificacion)) = 'B' THEN 'MEDIA' ELSE 'NORMAL' END AS categoria,
               z.descripcion AS zona, ci.nombre AS ciudad, c.cliente AS id_cliente
        FROM cliente c
        JOIN zona z ON upper(rtrim(z.zona)) = upper(rtrim(c.zona))
        JOIN ciudad ci ON upper(rtrim(ci.id_ciudad)) = upper(rtrim(z.id_ciudad))
        JOIN multitabla m ON upper(rtrim(m.tipo)) = '01'
                         AND upper(rtrim(m.valor)) = upper(rtrim(c.tipo_cliente))""",
    "dim_eficiencia": """
        SELECT CASE WHEN plazo <= 0 THEN 'BUENO' WHEN plazo <= 2 THEN 'REGULAR'
                    WHEN plazo <= 5 THEN 'MALO' ELSE 'MUY MALO' END AS tipo_plazo,
               plazo, plazo AS id_plazo
        FROM (SELECT DISTINCT date_diff('day', CAST(fecha_programada AS DATE),
                                        CAST(fecha_entrega AS DATE)) AS plazo FROM documento)""",
    "dim_organizacion": """
        SELECT p.nombre AS sectorista, m.descripcion AS sucursal, p.personal AS id_personal
        FROM personal p JOIN multitabla m ON upper(rtrim(m.tipo)) = '04'
                                         AND upper(rtrim(m.valor)) = upper(rtrim(p.id_tienda))""",
    "dim_producto": """
        SELECT b.descripcion AS marca, l.descripcion AS linea, v.razon_social AS proveedor,
               p.descripcion AS producto, p.producto AS id_producto
        FROM producto p
        JOIN marca b ON upper(rtrim(b.marca)) = upper(rtrim(p.marca))
        JOIN linea l ON upper(rtrim(l.linea)) = upper(rtrim(b.linea))
        JOIN proveedor v ON upper(rtrim(v.proveedor)) = upper(rtrim(b.proveedor))""",
    "dim_satisfaccion": """
        SELECT CASE WHEN valor < 7 THEN 'DETRACTORES' WHEN valor < 9 THEN 'REGULARES'
                    ELSE 'PROMOTORES' END AS nps, valor, valor AS id_valor
        FROM (SELECT DISTINCT satisfaccion AS valor FROM documento)""",
    "dim_tiempo": CALENDAR_FROM_DATES_SQL,
}


def _check_constraints_sql() -> str:
    parts = []
    for name in DIMENSION_ORDER:
        for column in DIM_SPECS[name].columns:
            c = column.name
            rules = [("not_null", f"{c} IS NULL")]
            if column.max_length is not None:
                rules.append(("max_length", f"length({c}) > {column.max_length}"))
            if column.value_range is not None:
                lo, hi = column.value_range
                rules.append(("range", f"({c} < {lo} OR {c} > {hi})"))
            for rule, cond in rules:
                parts.append(f"SELECT '{name}' AS dimension, '{c}' AS column_name, "
                             f"'{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations "
                             f"FROM ({_CANDIDATES_SQL[name]})")
    return "\nUNION ALL\n".join(parts)


CHECK_DIMENSION_CONSTRAINTS_SQL = _check_constraints_sql()


def _reasons_sql(name: str) -> str:
    """A DuckDB list of the rules a candidate breaks, as sorted 'rule:column' texts."""
    tags = []
    for column in DIM_SPECS[name].columns:
        c = column.name
        tags.append(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END")
        if column.max_length is not None:
            tags.append(f"CASE WHEN length({c}) > {column.max_length} THEN 'max_length:{c}' END")
        if column.value_range is not None:
            lo, hi = column.value_range
            tags.append(f"CASE WHEN {c} < {lo} OR {c} > {hi} THEN 'range:{c}' END")
    return f"list_sort(list_filter([{', '.join(tags)}], lambda x: x IS NOT NULL))"


def _quarantine_sql() -> str:
    parts = []
    for name in DIMENSION_ORDER:
        key = DIM_SPECS[name].natural_key
        parts.append(f"SELECT '{name}' AS dimension, CAST({key} AS VARCHAR) AS natural_key, "
                     f"{_reasons_sql(name)} AS reasons FROM ({_CANDIDATES_SQL[name]})")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE len(reasons) > 0"


QUARANTINE_REJECTED_DIMENSION_ROWS_SQL = _quarantine_sql()


def _refresh_sql() -> str:
    parts = []
    for name in DIMENSION_ORDER:
        parts.append(
            f"SELECT '{name}' AS dimension, count(*) AS candidate_rows, "
            f"count(*) FILTER (WHERE len({_reasons_sql(name)}) > 0) AS rejected_rows, "
            f"count(*) FILTER (WHERE len({_reasons_sql(name)}) = 0) AS inserted_rows, "
            f"count(*) FILTER (WHERE len({_reasons_sql(name)}) = 0) AS total_rows "
            f"FROM ({_CANDIDATES_SQL[name]})")
    return "\nUNION ALL\n".join(parts)


REFRESH_MART_SQL = _refresh_sql()


def rejected_candidates(candidates: DataFrame, spec: TableSpec) -> DataFrame:
    """Candidates breaking at least one rule: dimension, natural key as text, sorted reasons."""
    return (candidates.withColumn("reasons", rejection_reasons(spec))
            .filter(F.size("reasons") > 0)
            .select(F.lit(spec.name).alias("dimension"),
                    F.col(spec.natural_key).cast("string").alias("natural_key"), "reasons"))


def rejected_dimension_rows_df(src: SalesSource) -> DataFrame:
    out = None
    for name in DIMENSION_ORDER:
        rejected = rejected_candidates(dimension_candidates(src, name), DIM_SPECS[name])
        out = rejected if out is None else out.unionByName(rejected)
    return out


def quarantine_rejected_dimension_rows(spark: SparkSession, source_dir: str,
                                       location: str | None = None) -> DataFrame:
    """Write every rule-breaking dimension candidate with its reasons to a quarantine table."""
    location = location or new_work_location(spark, "mart")
    path = dim_path(location, QUARANTINE)
    rejected_dimension_rows_df(SalesSource(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _refresh_dimension(spark: SparkSession, src: SalesSource, location: str, name: str):
    """Load one dimension, setting rule-breaking candidates aside; returns counts and rejects."""
    spec = DIM_SPECS[name]
    tagged = stable(dimension_candidates(src, name).withColumn("reasons", rejection_reasons(spec)))
    counts = tagged.agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(F.size("reasons") > 0, 1)).alias("bad")).first()
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    inserted = merge_insert_missing(spark, dim_path(location, name), spec, good, validate=False)
    total = read_dimension(spark, location, name).count()
    rejected = tagged.filter(F.size("reasons") > 0).select(
        F.lit(name).alias("dimension"), F.col(spec.natural_key).cast("string").alias("natural_key"),
        "reasons")
    return (name, counts.n, counts.bad, inserted, total), rejected


def refresh_mart(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Load all six dimensions, diverting rule-breaking candidates to the quarantine."""
    return refresh_dimensions(spark, SalesSource(spark, source_dir),
                              location or new_work_location(spark, "mart"))


def refresh_dimensions(spark: SparkSession, src: SalesSource, location: str) -> DataFrame:
    """Insert the new candidates of all six dimensions and set rule-breaking ones aside.

    The six loads are independent, so they run as concurrent Spark jobs. Returns
    one row per dimension: candidate, rejected, inserted and stored rows. A second
    run on the same source inserts nothing and changes no stored row.
    """
    ensure_mart(spark, location)
    # Resolve the checkpoint folder once, before the concurrent loads use it.
    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=len(DIMENSION_ORDER)) as pool:
        outcomes = list(pool.map(lambda n: _refresh_dimension(spark, src, location, n),
                                 DIMENSION_ORDER))
    quarantine = reduce(DataFrame.unionByName, [rejected for _, rejected in outcomes])
    quarantine.write.mode("overwrite").parquet(dim_path(location, QUARANTINE))
    return spark.createDataFrame(
        [counts for counts, _ in outcomes],
        "dimension string, candidate_rows bigint, rejected_rows bigint, "
        "inserted_rows bigint, total_rows bigint")


# ------------------------------------------------------------------ resume and drift

def resume_dim_load(spark: SparkSession, source_dir: str, location: str,
                    name: str = "dim_tiempo") -> DataFrame:
    """Rerun a stopped insert-only load: keeps stored keys, inserts only missing keys.

    Raises RuleViolation, leaving the stored rows as they were, if a missing
    candidate breaks a rule.
    """
    load_dimension(spark, SalesSource(spark, source_dir), location, name)
    return read_dimension(spark, location, name)


DRIFT_COLUMNS = ("razon_social", "tipo_cliente", "categoria", "zona", "ciudad")


def dimension_drift(stored: DataFrame, current: DataFrame, natural_key: str = "id_cliente",
                    columns: tuple[str, ...] = DRIFT_COLUMNS) -> DataFrame:
    """Stored dimension rows whose current source values differ, one row per changed column.

    Keys match ignoring case and trailing spaces; rows only on one side are not
    listed. The comparison is exact text comparison. Nothing is written.
    """
    s = stored.select(F.col(natural_key), canon(natural_key).alias("_k"),
                      *[F.col(c).cast("string").alias(f"s_{c}") for c in columns])
    c = current.select(canon(natural_key).alias("_k"),
                       *[F.col(c).cast("string").alias(f"c_{c}") for c in columns])
    both = s.join(c, "_k")
    changes = F.array(*[F.struct(F.lit(col).alias("column_name"),
                                 F.col(f"s_{col}").alias("stored_value"),
                                 F.col(f"c_{col}").alias("source_value")) for col in columns])
    return (both.select(natural_key, F.explode(changes).alias("ch"))
            .select(natural_key, "ch.*")
            .filter(~F.col("stored_value").eqNullSafe(F.col("source_value"))))


def dimension_drift_report(spark: SparkSession, source_dir: str, location: str) -> DataFrame:
    """Customer-dimension rows stored at ``location`` whose source attributes have changed."""
    stored = read_dimension(spark, location, "dim_cliente")
    current = CANDIDATES["dim_cliente"](SalesSource(spark, source_dir))
    return dimension_drift(stored, current)


# ------------------------------------------------------------------ fact table

def _same(c):
    return c


def _dim_lookup(spark: SparkSession, location: str, name: str, key_expr, alias: str) -> DataFrame:
    """One surrogate key per (canonical) natural key: the smallest, if several share it."""
    spec = DIM_SPECS[name]
    return (read_dimension(spark, location, name)
            .groupBy(key_expr(F.col(spec.natural_key)).alias(alias))
            .agg(F.min(spec.key).alias(spec.key)))


#: The column with each dimension's natural key in the rows that get surrogate keys.
NATURAL_KEYS = {"dim_cliente": "cli_k", "dim_eficiencia": "_plazo", "dim_organizacion": "per_k",
                "dim_producto": "prod_k", "dim_satisfaccion": "_sat", "dim_tiempo": "_fecha"}
FACT_COLUMNS = ("documento", "tipo_doc", "item", "key_tiempo", "key_cliente", "key_producto",
                "key_organizacion", "key_eficiencia", "key_satisfaccion", "cantidad", "importe")


def fact_headers(src: SalesSource) -> DataFrame:
    """Document key, registration time and the natural keys that lines take from their header."""
    return headers(src).select(*DOC_KEY, "fecha_registro", F.to_date("fecha").alias("_fecha"), "cli_k",
                               "per_k", delivery_delay().alias("_plazo"),
                               F.col("satisfaccion").alias("_sat"))


def with_surrogate_keys(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """``rows`` with the surrogate key of each dimension whose natural key they hold.

    A key is null where the dimension has no row. The customer and product lookups are salted
    joins: a customer or product holding very many of the rows is spread over many tasks.
    Headers and lines get their keys before they meet, so that a large dimension moves the
    headers or the lines, never both of them joined.
    """
    held = {name: key for name, key in NATURAL_KEYS.items() if key in rows.columns}
    hot = hot_keys(rows, *[key for key in ("cli_k", "prod_k") if key in rows.columns])
    for name, key in held.items():
        lookup = _dim_lookup(spark, location, name, _same if key.startswith("_") else canon, key)
        rows = (salted_lookup_join(rows, lookup, key, hot[key]) if key in hot
                else rows.join(lookup, key, "left"))
    return rows


def sales_fact_df(spark: SparkSession, src: SalesSource, location: str,
                  stored: DataFrame | None = None) -> DataFrame:
    """Every line with a header, with the surrogate keys of its six dimensions.

    Documents in ``stored`` (canonical document keys) are left out.
    """
    docs = fact_headers(src).drop("fecha_registro")
    if stored is not None:
        docs = docs.join(stored, DOC_KEY, "left_anti")
    ln = lines(src).select("documento", "tipo_doc", "item", "cantidad", "importe", *DOC_KEY, "prod_k")
    return (with_surrogate_keys(spark, ln, location)
            .join(with_surrogate_keys(spark, docs, location), DOC_KEY).select(*FACT_COLUMNS))


def load_sales_fact(spark: SparkSession, source_dir: str, location: str) -> DataFrame:
    """Write the sales fact to the mart, replacing any previous one; returns it read back."""
    path = dim_path(location, FACT)
    sales_fact_df(spark, SalesSource(spark, source_dir), location).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def append_sales_fact(spark: SparkSession, src: SalesSource, location: str) -> tuple[int, int]:
    """Add the lines of all headers that the fact has no line of; its rows before and after.

    All lines of a document go to one file, and a file is stored whole or not at all. A
    run that stops while writing so leaves whole documents, and the next run adds the rest.
    """
    path = dim_path(location, FACT)
    stored, before = None, 0
    if table_exists(spark, path):
        fact = spark.read.parquet(path)
        before = fact.count()
        stored = fact.select(canon("documento").alias("doc_k"), canon("tipo_doc").alias("tipo_k")).distinct()
    (sales_fact_df(spark, src, location, stored).repartition(canon("documento"), canon("tipo_doc"))
     .write.mode("append").parquet(path))
    return before, spark.read.parquet(path).count()


def update_mart(spark: SparkSession, src: SalesSource, location: str) -> DataFrame:
    """Bring dimensions and fact up to date; per stored table its rows before, added and in all.

    Stored rows keep their values and keys. A further run on the same source adds nothing.
    """
    dimensions = refresh_dimensions(spark, src, location).select(
        F.col("dimension").alias("tabla"), (F.col("total_rows") - F.col("inserted_rows")).alias("filas_antes"),
        F.col("inserted_rows").alias("filas_nuevas"), F.col("total_rows").alias("filas_total"))
    before, after = append_sales_fact(spark, src, location)
    return dimensions.union(spark.createDataFrame([(FACT, before, after - before, after)], dimensions.schema))


def incremental_mart_load(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Bring a lasting mart up to date with the documents registered since its last run."""
    return update_mart(spark, SalesSource(spark, source_dir), location or new_work_location(spark, "mart"))


# ------------------------------------------------------------------ lines that wait for their keys

def _missing(name: str, natural_key: str) -> Column:
    """The dimension's name if it has no row for a natural key, else null."""
    return F.when(F.col(natural_key).isNotNull() & F.col(DIM_SPECS[name].key).isNull(), F.lit(name))


def matched_lines(spark: SparkSession, src: SalesSource, line_df: DataFrame, location: str) -> DataFrame:
    """``line_df`` with amount, surrogate keys and ``falta``: what each line still waits for.

    ``falta`` is ``documento`` for a line without a header, else the sorted dimensions that
    lack a row for one of its natural keys. Of repeated headers the latest registration counts.
    """
    doc_keys = line_df.select(canon("documento").alias("doc_k"), canon("tipo_doc").alias("tipo_k"))
    header = F.max(F.struct("fecha_registro", "_fecha", "cli_k", "per_k", "_plazo", "_sat"))
    # Only the headers of these lines are read on, once for the counts and the join.
    docs = stable(rows_matching(fact_headers(src), doc_keys, DOC_KEY).groupBy(*DOC_KEY)
                  .agg(header.alias("_header")).select(*DOC_KEY, "_header.*"))
    of_header = [name for name in DIMENSION_ORDER if name != "dim_producto"]
    docs = with_surrogate_keys(spark, docs, location).select(
        *DOC_KEY, *[DIM_SPECS[name].key for name in of_header],
        F.array_compact(F.array(*[_missing(name, NATURAL_KEYS[name]) for name in of_header])).alias("_falta"))
    # Lines move with their own columns and the product's key only; the rest is computed after.
    keyed = with_surrogate_keys(spark, line_df.withColumn("prod_k", canon("producto")), location).drop("prod_k")
    found = keyed.join(docs, [canon("documento") == F.col("doc_k"), canon("tipo_doc") == F.col("tipo_k")], "left")
    missing = F.array_sort(F.concat("_falta", F.array_compact(F.array(_missing("dim_producto", "producto")))))
    falta = F.when(F.col("doc_k").isNull(), F.array(F.lit("documento"))).otherwise(missing)
    return found.select(*line_df.columns, amount().alias("importe"),
                        *[DIM_SPECS[n].key for n in DIMENSION_ORDER], falta.alias("falta"))


def with_natural_keys(spark: SparkSession, fact: DataFrame, location: str) -> DataFrame:
    """Fact rows with the natural keys of the dimension rows that their surrogate keys point to."""
    # Customers and products grow with the source, and a few of them hold many lines. They come
    # first, while the rows that move hold no other natural key.
    large = ("dim_cliente", "dim_producto")
    hot = hot_keys(fact, *[DIM_SPECS[name].key for name in large])
    for name in (*large, *[name for name in DIMENSION_ORDER if name not in large]):
        spec = DIM_SPECS[name]
        dim = read_dimension(spark, location, name).select(spec.key, spec.natural_key)
        fact = (salted_lookup_join(fact, dim, spec.key, hot[spec.key]) if name in large
                else fact.join(small_side(dim), spec.key, "left"))
    return fact


# ------------------------------------------------------------------ star queries over the mart

def _fact_sums(spark: SparkSession, location: str, *keys: str) -> DataFrame:
    """Sales and lines of the fact per combination of surrogate keys."""
    return spark.read.parquet(dim_path(location, FACT)).groupBy(*keys).agg(
        F.sum("importe").alias("venta"), F.count(F.lit(1)).alias("lineas"))


def sales_by_category_and_year(spark: SparkSession, location: str) -> DataFrame:
    """Fact sales by year, customer category and customer city, through the surrogate keys.

    Unresolved keys (null) form their own group. The fact is summed per day and customer
    before any lookup, so a customer on many lines, and the lines without a resolved
    customer, reach the joins as a few rows.
    """
    cust = read_dimension(spark, location, "dim_cliente").select("key_cliente", "categoria", "ciudad")
    time_ = read_dimension(spark, location, "dim_tiempo").select("key_tiempo", "anual")
    per_customer = (_fact_sums(spark, location, "key_tiempo", "key_cliente")
                    .join(small_side(time_), "key_tiempo", "left").groupBy("anual", "key_cliente")
                    .agg(F.sum("venta").alias("venta"), F.sum("lineas").alias("lineas")))
    return (per_customer.join(cust, "key_cliente", "left")
            .groupBy("anual", "categoria", "ciudad")
            .agg(F.sum("venta").alias("venta"), F.sum("lineas").alias("lineas"),
                 F.countDistinct("key_cliente").alias("clientes")))


class TotalsDiffer(Exception):
    """Raised when the fact's totals are not those of the source tables."""


def sales_by_product_line_and_quarter(spark: SparkSession, source_dir: str, location: str) -> DataFrame:
    """Fact lines and sales by quarter, product line and supplier, checked against the source.

    Lines whose product or day has no key form groups of their own with null labels. Raises
    :class:`TotalsDiffer` if a quarter's lines or sales are not those of the source.
    """
    product = read_dimension(spark, location, "dim_producto").select("key_producto", "linea", "proveedor")
    time_ = read_dimension(spark, location, "dim_tiempo").select("key_tiempo", "trimestre")
    totals = lambda: (F.sum("lineas").alias("lineas"), F.sum("venta").alias("venta"))
    per_product = (_fact_sums(spark, location, "key_tiempo", "key_producto")
                   .join(small_side(time_), "key_tiempo", "left")
                   .groupBy("trimestre", "key_producto").agg(*totals()))
    report = stable(per_product.join(product, "key_producto", "left")
                    .groupBy("trimestre", "linea", "proveedor").agg(*totals()))
    # One row per quarter on either side.
    found = {r.trimestre: (r.lineas, r.venta) for r in report.groupBy("trimestre").agg(*totals()).collect()}
    src = SalesSource(spark, source_dir)
    source = (line_totals_per_document(lines(src))
              .join(headers(src).select(*DOC_KEY, quarter_label("fecha").alias("trimestre")), DOC_KEY)
              .groupBy("trimestre").agg(*totals()))
    expected = {r.trimestre: (r.lineas, r.venta) for r in source.collect()}
    wrong = [str(q) for q in {*found, *expected} if found.get(q) != expected.get(q)]
    if wrong:
        raise TotalsDiffer("lines or sales differ from the source in " + ", ".join(sorted(wrong)))
    return report


def dimension_key_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per dimension: fact rows, rows whose surrogate key resolved, and the resolved share."""
    fact = spark.read.parquet(dim_path(location, FACT))
    keys = [DIM_SPECS[n].key for n in DIMENSION_ORDER]
    totals = fact.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(k).alias(k) for k in keys])
    pairs = F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(DIM_SPECS[n].key).alias("resolved"))
                      for n in DIMENSION_ORDER])
    return (totals.select(F.col("_rows").alias("fact_rows"), F.explode(pairs).alias("p"))
            .select("p.dimension", "fact_rows", F.col("p.resolved").alias("resolved_rows"),
                    F.when(F.col("fact_rows") > 0,
                           F.col("p.resolved") / F.col("fact_rows")).alias("resolved_share")))
