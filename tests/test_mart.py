"""Load properties of the mart: insert-only, dense stable keys, rules checked before writing."""

import os
import re
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ventamart.operators.loading import merge_insert_missing, read_stored
from ventamart.operators.rules import RuleViolation, check_constraints, check_stored_table
from ventamart.plans import mart
from ventamart.plans.dimensions import DIM_ORGANIZACION, DIM_SPECS
from ventamart.sources import SalesSource

from .helpers import doc, line, make_source


def _dense(df, key):
    keys = sorted(r[0] for r in df.select(key).collect())
    return keys == list(range(1, len(keys) + 1))


def test_create_mart_declares_six_tables_and_refuses_to_overwrite(spark, scratch_dir):
    rows = mart.create_mart(spark, scratch_dir).collect()
    assert {r.table_name for r in rows} == set(mart.DIMENSION_ORDER)
    assert len(rows) == sum(len(s.columns) + 1 for s in DIM_SPECS.values())
    assert all(r.ordinal >= 1 for r in rows)
    with pytest.raises(FileExistsError):
        mart.create_mart(spark, scratch_dir)


def test_refresh_is_insert_only_and_rerun_is_a_no_op(spark, sf001, scratch_dir):
    first = {r.dimension: r for r in mart.refresh_mart(spark, sf001, scratch_dir).collect()}
    stored = {n: sorted(map(tuple, mart.read_dimension(spark, scratch_dir, n).collect()))
              for n in mart.DIMENSION_ORDER}
    second = {r.dimension: r for r in mart.refresh_mart(spark, sf001, scratch_dir).collect()}
    for name in mart.DIMENSION_ORDER:
        r = first[name]
        assert r.inserted_rows == r.candidate_rows - r.rejected_rows == r.total_rows
        assert second[name].inserted_rows == 0
        again = sorted(map(tuple, mart.read_dimension(spark, scratch_dir, name).collect()))
        assert again == stored[name]
        assert _dense(mart.read_dimension(spark, scratch_dir, name), DIM_SPECS[name].key)
        checked = check_stored_table(mart.read_dimension(spark, scratch_dir, name), DIM_SPECS[name])
        assert all(r.violations == 0 for r in checked.collect())
    quarantine = spark.read.parquet(os.path.join(scratch_dir, mart.QUARANTINE))
    per_dim = {r.dimension: r["count"] for r in quarantine.groupBy("dimension").count().collect()}
    assert per_dim == {n: r.rejected_rows for n, r in first.items() if r.rejected_rows}


def test_merge_continues_keys_and_inserts_repeated_new_keys(spark, scratch_dir):
    spec = DIM_ORGANIZACION
    path = os.path.join(scratch_dir, "dim_organizacion")
    spark.createDataFrame([(1, "old", "S", "A")], spec.schema(nullable=True)).write.parquet(path)
    cands = spark.createDataFrame(
        [("new", "S", "A"), ("y", "S", "C"), ("x", "S", "B"), ("x2", "S", "B")],
        "sectorista string, sucursal string, id_personal string")
    assert merge_insert_missing(spark, path, spec, cands) == 3
    rows = sorted(tuple(r) for r in read_stored(spark, path, spec).collect())
    assert rows[0] == (1, "old", "S", "A")
    assert sorted(r[0] for r in rows) == [1, 2, 3, 4]
    assert merge_insert_missing(spark, path, spec, cands) == 0


def test_broken_rule_writes_nothing(spark, scratch_dir):
    spec = DIM_ORGANIZACION
    path = os.path.join(scratch_dir, "dim_organizacion")
    spark.createDataFrame([], spec.schema(nullable=True)).write.parquet(path)
    cands = spark.createDataFrame([("x" * 51, "S", "A"), ("ok", None, "B")],
                                  "sectorista string, sucursal string, id_personal string")
    with pytest.raises(RuleViolation) as info:
        merge_insert_missing(spark, path, spec, cands)
    assert info.value.violations == {("sectorista", "max_length"): 1, ("sucursal", "not_null"): 1}
    assert read_stored(spark, path, spec).count() == 0


def test_length_and_range_rules(spark):
    spec = DIM_SPECS["dim_satisfaccion"]
    df = spark.createDataFrame([("x" * 15, 255, 255), ("x" * 16, 256, 256), (None, None, None)],
                               "nps string, valor int, id_valor int")
    got = {(r.column_name, r.rule): r.violations for r in check_constraints(df, spec).collect()}
    assert got[("nps", "max_length")] == 1 and got[("valor", "range")] == 1
    assert got[("nps", "not_null")] == 1 and got[("id_valor", "range")] == 1


def test_reset_restarts_keys(spark, sf001, scratch_dir):
    mart.refresh_mart(spark, sf001, scratch_dir)
    rows = {r.dimension: (r.stored_rows, r.next_key) for r in mart.reset_mart(spark, scratch_dir).collect()}
    assert rows == {n: (0, 1) for n in mart.DIMENSION_ORDER}
    mart.load_dimension(spark, SalesSource(spark, sf001), scratch_dir, "dim_tiempo")
    assert _dense(mart.read_dimension(spark, scratch_dir, "dim_tiempo"), "key_tiempo")


def test_resumed_load_keeps_existing_keys(spark, sf001, scratch_dir):
    from ventamart.operators.indexing import with_row_index
    mart.ensure_mart(spark, scratch_dir)
    cands = mart.dimension_candidates(SalesSource(spark, sf001), "dim_tiempo")
    part = cands.filter(F.dayofmonth("id_fecha") < 10)
    spec = DIM_SPECS["dim_tiempo"]
    with_row_index(part, "key_tiempo").select("key_tiempo", *spec.attribute_names) \
        .write.mode("append").parquet(os.path.join(scratch_dir, "dim_tiempo"))
    before = {r.id_fecha: r.key_tiempo for r in mart.read_dimension(spark, scratch_dir, "dim_tiempo").collect()}
    after = mart.resume_dim_load(spark, sf001, scratch_dir)
    got = {r.id_fecha: r.key_tiempo for r in after.collect()}
    assert len(got) == cands.count() == after.count()
    assert all(got[d] == k for d, k in before.items())
    assert min(k for d, k in got.items() if d not in before) > len(before)
    assert mart.resume_dim_load(spark, sf001, scratch_dir).count() == len(got)


def test_fact_keys_resolve_and_rerun_replaces(spark, sf001, scratch_dir):
    mart.refresh_mart(spark, sf001, scratch_dir)
    n = mart.load_sales_fact(spark, sf001, scratch_dir).count()
    fact = mart.load_sales_fact(spark, sf001, scratch_dir)
    assert fact.count() == n
    for name in mart.DIMENSION_ORDER:
        key = DIM_SPECS[name].key
        keys = mart.read_dimension(spark, scratch_dir, name).select(key)
        assert fact.filter(F.col(key).isNotNull()).join(keys, key, "left_anti").count() == 0


def test_drift_report_lists_changed_columns(spark):
    stored = spark.createDataFrame(
        [(1, "Ana", "T", "ALTA", "Z", "C", "CL1"), (2, "Bo", "T", "ALTA", "Z", "C", "CL2")],
        "key_cliente bigint, razon_social string, tipo_cliente string, categoria string, "
        "zona string, ciudad string, id_cliente string")
    current = spark.createDataFrame(
        [("Ana", "T", "MEDIA", "Z", "C", "cl1 "), ("X", "T", "ALTA", "Z", "C", "CL3")],
        "razon_social string, tipo_cliente string, categoria string, zona string, ciudad string, "
        "id_cliente string")
    rows = [tuple(r) for r in mart.dimension_drift(stored, current).collect()]
    assert rows == [("CL1", "categoria", "ALTA", "MEDIA")]


def test_repeated_surrogate_key_is_a_violation(spark):
    spec = DIM_ORGANIZACION
    df = spark.createDataFrame([(1, "a", "S", "A"), (1, "b", "S", "B"), (2, "c", "S", "C")],
                               spec.schema(nullable=True))
    got = {(r.column_name, r.rule): r.violations for r in check_stored_table(df, spec).collect()}
    assert got[("key_organizacion", "unique")] == 2


def _required(path):
    """Columns that the stored files of a table declare not null."""
    import pyarrow.parquet as pq
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    assert files
    return [{f.name for f in pq.read_schema(file) if not f.nullable} for file in files]


def test_columns_stay_declared_not_null_after_loads_and_a_reset(spark, sf0001, scratch_dir):
    mart.create_mart(spark, scratch_dir)
    mart.refresh_mart(spark, sf0001, scratch_dir)
    for _ in range(2):
        for name, spec in DIM_SPECS.items():
            for columns in _required(os.path.join(scratch_dir, name)):
                assert columns == {spec.key, *spec.attribute_names}
        mart.reset_mart(spark, scratch_dir)


def test_a_load_that_breaks_a_rule_raises(spark, sf0001, scratch_dir):
    with pytest.raises(RuleViolation):
        mart.load_dim_delivery_efficiency(spark, sf0001, scratch_dir)
    assert mart.read_dimension(spark, scratch_dir, "dim_eficiencia").count() == 0


def test_star_queries_have_the_facts_totals_and_right_labels(spark, sf0001, scratch_dir):
    mart.refresh_mart(spark, sf0001, scratch_dir)
    fact = mart.load_sales_fact(spark, sf0001, scratch_dir)
    whole = fact.agg(F.sum("importe"), F.count(F.lit(1))).first()
    # Look every fact row's keys up one by one, without Spark.
    dims = {n: {r[0]: r for r in mart.read_dimension(spark, scratch_dir, n).collect()}
            for n in ("dim_cliente", "dim_producto", "dim_tiempo")}
    label = lambda name, key, column: dims[name][key][column] if key is not None else None
    by_customer, by_product = {}, {}
    for r in fact.collect():
        year = label("dim_tiempo", r.key_tiempo, "anual")
        group = (year, label("dim_cliente", r.key_cliente, "categoria"),
                 label("dim_cliente", r.key_cliente, "ciudad"))
        by_customer.setdefault(group, []).append(r)
        group = (label("dim_tiempo", r.key_tiempo, "trimestre"),
                 label("dim_producto", r.key_producto, "linea"), label("dim_producto", r.key_producto, "proveedor"))
        by_product.setdefault(group, []).append(r)
    total = lambda rows: sum((r.importe for r in rows if r.importe is not None), 0) or None
    got = mart.sales_by_category_and_year(spark, scratch_dir).collect()
    assert {(r.anual, r.categoria, r.ciudad): (r.venta or None, r.lineas, r.clientes) for r in got} == {
        k: (total(v), len(v), len({r.key_cliente for r in v} - {None})) for k, v in by_customer.items()}
    got = mart.sales_by_product_line_and_quarter(spark, sf0001, scratch_dir).collect()
    assert {(r.trimestre, r.linea, r.proveedor): (r.venta or None, r.lineas) for r in got} == {
        k: (total(v), len(v)) for k, v in by_product.items()}
    assert (sum(r.venta or 0 for r in got), sum(r.lineas for r in got)) == tuple(whole)
    # A fact that lacks rows of the source is reported.
    fact = [tuple(r) for r in fact.collect()]
    spark.createDataFrame(fact[1:], "documento string, tipo_doc string, item int, key_tiempo bigint, "
                          "key_cliente bigint, key_producto bigint, key_organizacion bigint, "
                          "key_eficiencia bigint, key_satisfaccion bigint, cantidad int, "
                          "importe decimal(30,4)").write.mode("overwrite").parquet(
                              os.path.join(scratch_dir, mart.FACT))
    with pytest.raises(mart.TotalsDiffer):
        mart.sales_by_product_line_and_quarter(spark, sf0001, scratch_dir)


class _Before(SalesSource):
    """The source without the headers registered in 2009 or later."""

    def table(self, name):
        found = super().table(name)
        return found.filter(F.year("fecha_registro") < 2009) if name == "documento" else found


def test_incremental_load_adds_what_a_full_load_has(spark, sf0001, scratch_dir):
    lasting, fresh = os.path.join(scratch_dir, "lasting"), os.path.join(scratch_dir, "fresh")
    counts = lambda rows: {r.tabla: (r.filas_antes, r.filas_nuevas, r.filas_total) for r in rows.collect()}
    first = counts(mart.update_mart(spark, _Before(spark, sf0001), lasting))
    stored = spark.read.parquet(os.path.join(lasting, mart.FACT)).collect()
    second = counts(mart.incremental_mart_load(spark, sf0001, lasting))
    full = counts(mart.incremental_mart_load(spark, sf0001, fresh))
    assert second[mart.FACT][1] > 0 and set(second) == {*mart.DIMENSION_ORDER, mart.FACT}
    for name, (before, new, total) in second.items():
        assert before == first[name][2] and before + new == total == full[name][2]
    now = spark.read.parquet(os.path.join(lasting, mart.FACT)).collect()
    assert not Counter(map(tuple, stored)) - Counter(map(tuple, now))
    assert all(new == 0 for _, new, _ in counts(mart.incremental_mart_load(spark, sf0001, lasting)).values())


def test_fact_load_goes_on_after_a_stop_while_writing(spark, sf0001, scratch_dir):
    whole, stopped = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "stopped")
    mart.refresh_mart(spark, sf0001, whole)
    source = SalesSource(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mart.append_sales_fact(spark, source, whole)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # What a stopped run leaves: the dimensions and some of the fact's files.
    shutil.copytree(whole, stopped, ignore=lambda folder, names: (
        [n for n in names if n.endswith(".parquet")][::2] if folder.endswith(mart.FACT) else []))
    rows = lambda place: Counter(map(tuple, spark.read.parquet(os.path.join(place, mart.FACT)).collect()))
    assert 0 < sum(rows(stopped).values()) < sum(rows(whole).values())
    mart.append_sales_fact(spark, source, stopped)
    assert rows(stopped) == rows(whole)


def test_fact_keys_are_those_of_the_lines_customer_and_product(spark, sf0001, scratch_dir):
    mart.refresh_mart(spark, sf0001, scratch_dir)
    fact = mart.load_sales_fact(spark, sf0001, scratch_dir)
    src = SalesSource(spark, sf0001)
    code = lambda value: value and value.rstrip(" ").upper()
    customer = {(code(r.documento), code(r.tipo_doc)): code(r.cliente) for r in src.documento.collect()}
    products = {}
    for r in src.detadoc.collect():
        products.setdefault((code(r.documento), code(r.tipo_doc), r.item), set()).add(code(r.producto))
    names = {r.key_cliente: code(r.id_cliente)
             for r in mart.read_dimension(spark, scratch_dir, "dim_cliente").collect()}
    items = {r.key_producto: code(r.id_producto)
             for r in mart.read_dimension(spark, scratch_dir, "dim_producto").collect()}
    for r in fact.collect():
        doc = (code(r.documento), code(r.tipo_doc))
        assert r.key_cliente is None or names[r.key_cliente] == customer[doc]
        assert (r.key_cliente is not None) == (customer[doc] in set(names.values()))
        assert r.key_producto is None or items[r.key_producto] in products[(*doc, r.item)]


def test_command_line_keeps_a_mart(spark, sf0001, scratch_dir, monkeypatch):
    from ventamart import __main__ as runner
    monkeypatch.setattr(runner, "build_session", lambda *_: spark)
    place, out = os.path.join(scratch_dir, "mart"), os.path.join(scratch_dir, "out")
    for turn in range(2):
        assert runner.main(["refresh_mart", sf0001, "--location", place, "--output", out]) == 0
        inserted = sum(r.inserted_rows for r in spark.read.parquet(out).collect())
        assert (inserted > 0) == (turn == 0)
    assert runner.main(["load_sales_fact", sf0001, "--location", place, "--output", out]) == 0
    assert runner.main(["reset_mart", "--location", place, "--output", out]) == 0
    with pytest.raises(SystemExit):
        runner.main(["reset_mart"])
    with pytest.raises(RuleViolation):
        runner.main(["load_dim_satisfaction", sf0001, "--location", place])


def test_lines_move_once_for_their_product_and_once_for_their_header(spark, scratch_dir, capsys):
    """However many dimensions are too large to broadcast."""
    source = make_source(spark, documento=[doc("1", "FA", "2010-05-04", "C1")], detadoc=[line("1", "FA", "P1", 2, 3)])
    mart.refresh_mart(spark, source, scratch_dir)
    src, name = SalesSource(spark, source), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        for rows in (mart.sales_fact_df(spark, src, scratch_dir),
                     mart.matched_lines(spark, src, src.detadoc, scratch_dir)):
            capsys.readouterr()
            rows.explain("formatted")
            moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
            assert len([columns for columns in moved if "cantidad#" in columns]) == 2
    finally:
        spark.conf.set(name, before)
