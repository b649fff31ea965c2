"""Hand-computed answers on tiny sources, including odd rows (nulls, case, spaces, ties).

The customers, documents and amounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ventamart.operators.rules import RuleViolation
from ventamart.plans import analytics, mart, reports
from ventamart.plans.dimensions import (
    calendar_from_dates_df, customer_candidates, delivery_efficiency_candidates,
    satisfaction_candidates,
)
from ventamart.sources import SalesSource

from .helpers import doc, line, make_source, money, ts


def test_amount_band_is_strict_and_ignores_nulls(spark):
    root = make_source(spark, detadoc=[
        line("1", "FA", "PR01", 1, "20000"),
        line("2", "FA", "PR01", 1, "20000.0001"),
        line("3", "FA", "pr01 ", 1, "99999.9999"),
        line("4", "FA", "PR01", 1, "100000"),
        line("5", "FA", "PR01", 1, None),
        line("6", "FA", "PR02", 1, "50000"),
    ])
    got = sorted(r.documento for r in reports.lines_in_amount_band(spark, root).collect())
    assert got == ["2", "3"]


def test_detail_joins_on_number_only_unless_asked(spark):
    root = make_source(
        spark,
        documento=[doc("1", "FA", "2009-03-01 10:00:00", "CL1"),
                   doc("1", "BV", "2009-04-01 10:00:00", "CL1")],
        detadoc=[line("1", "FA", "P1", 2, "10"), line("1", "BV", "P1", 3, "10")],
        producto=[{"producto": "P1", "descripcion": "Uno", "marca": "M1"}],
        cliente=[{"cliente": "CL1", "nombre": "Ana"}])
    assert reports.sales_detail_for_year(spark, root).count() == 4
    assert reports.sales_detail_for_year_by_doc_type(spark, root).count() == 2


def test_credit_customers_repeat_per_document(spark):
    root = make_source(
        spark,
        cliente=[{"cliente": "C1", "saldo": money(10), "credito": True},
                 {"cliente": "C2", "saldo": money(0), "credito": True},
                 {"cliente": "C3", "saldo": money(10), "credito": True},
                 {"cliente": "C4", "saldo": money(10), "credito": None}],
        documento=[doc("1", "FA", cliente="C1"), doc("2", "FA", cliente="c1 "),
                   doc("3", "BV", cliente="C1"), doc("4", "FA", cliente="C2"),
                   doc("5", "FA", cliente="C4")])
    rows = reports.credit_customers_with_balance(spark, root).collect()
    assert [tuple(r) for r in rows] == [("C1", "C1", Decimal("10.0000"), None, True)] * 3


GRADES = [("C1", "a"), ("C2", "A"), ("C3", "b "), ("C4", "c"), ("C5", None)]


def _graded_source(spark):
    return make_source(
        spark,
        cliente=[{"cliente": c, "nombre": c, "calificacion": g, "zona": "Z1",
                  "tipo_cliente": "em"} for c, g in GRADES]
        + [{"cliente": "C6", "zona": "Z1", "tipo_cliente": "ZZ"}],
        zona=[{"zona": "Z1", "descripcion": "Zona Uno", "id_ciudad": "CI1 "}],
        ciudad=[{"id_ciudad": "CI1", "nombre": "Lima"}],
        multitabla=[{"tipo": "01", "valor": "EM", "descripcion": "Empresa"},
                    {"tipo": "05", "valor": "ZZ", "descripcion": "Otro"}])


def test_grade_labels_ignore_case_and_trailing_spaces(spark):
    root = _graded_source(spark)
    r5 = {r.id_cliente: r.calificacion for r in reports.customer_classification(spark, root).collect()}
    assert r5 == {"C1": "OPTIMO", "C2": "OPTIMO", "C3": "BUENA", "C4": "NORMAL", "C5": "NORMAL"}
    d5 = {r.id_cliente: (r.categoria, r.tipo_cliente, r.ciudad)
          for r in customer_candidates(SalesSource(spark, root)).collect()}
    assert {k: v[0] for k, v in d5.items()} == {
        "C1": "ALTA", "C2": "ALTA", "C3": "MEDIA", "C4": "NORMAL", "C5": "NORMAL"}
    assert d5["C1"][1:] == ("Empresa", "Lima")


def test_top_weekdays_tie_keeps_alphabetical_first(spark):
    # 2006-01-02 Monday, 2006-01-03 Tuesday, 2006-01-04 Wednesday, 2006-01-05 Thursday
    root = make_source(
        spark,
        documento=[doc(str(i), "FA", f"2006-01-0{d} 12:00:00") for i, d in enumerate([2, 3, 4, 5], 1)],
        detadoc=[line("1", "FA", "P1", 1, "40"), line("2", "FA", "P1", 1, "30"),
                 line("3", "FA", "P1", 1, "10"), line("4", "FA", "P1", 1, "10")],
        producto=[{"producto": "P1", "marca": "M1"}])
    rows = [tuple(r) for r in reports.top_weekdays_by_sales(spark, root).collect()]
    assert [r[0] for r in rows] == ["Monday", "Tuesday", "Thursday"]


def test_delay_bands_use_calendar_days(spark):
    delays = [-1, 0, 1, 2, 3, 5, 6]
    docs = [doc(str(i), "FA", fecha_programada=ts("2006-01-10 12:00:00"),
                fecha_entrega=ts("2006-01-10 12:00:00") + dt.timedelta(days=d))
            for i, d in enumerate(delays)]
    docs.append(doc("x", "FA", fecha_programada=ts("2006-02-01 23:59:00"),
                    fecha_entrega=ts("2006-02-02 00:01:00")))
    root = make_source(spark, documento=docs)
    got = {r.plazo: r.tipo_plazo for r in delivery_efficiency_candidates(SalesSource(spark, root)).collect()}
    assert got == {-1: "BUENO", 0: "BUENO", 1: "REGULAR", 2: "REGULAR", 3: "MALO", 5: "MALO",
                   6: "MUY MALO"}


def test_nps_classes(spark):
    root = make_source(spark, documento=[doc(str(s), "FA", satisfaccion=s) for s in (6, 7, 8, 9, 99)])
    got = {r.valor: r.nps for r in satisfaction_candidates(SalesSource(spark, root)).collect()}
    assert got == {6: "DETRACTORES", 7: "REGULARES", 8: "REGULARES", 9: "PROMOTORES",
                   99: "PROMOTORES"}


def test_calendar_labels_and_sparse_days(spark):
    root = make_source(
        spark,
        documento=[doc("1", "FA", "2006-06-30 08:00:00"), doc("2", "FA", "2006-06-30 20:00:00")],
        cronograma=[{"documento": "1", "tipo_doc": "FA", "cuota": 1, "fepago": ts("2006-06-30 10:00:00")},
                    {"documento": "1", "tipo_doc": "FA", "cuota": 2, "fepago": ts("2006-07-01 09:00:00")},
                    {"documento": "1", "tipo_doc": "FA", "cuota": 3, "fepago": None}])
    rows = sorted(tuple(r) for r in calendar_from_dates_df(SalesSource(spark, root)).collect())
    assert rows == [(2006, "2006-S1", "2006-T2", "June", "Friday", dt.date(2006, 6, 30)),
                    (2006, "2006-S2", "2006-T3", "July", "Saturday", dt.date(2006, 7, 1))]


def test_null_document_date_fails_the_time_load(spark, scratch_dir):
    root = make_source(spark, documento=[doc("1", "FA", None), doc("2", "FA", "2006-01-01 00:00:00")])
    mart.ensure_mart(spark, scratch_dir)
    with pytest.raises(RuleViolation):
        mart.load_dimension(spark, SalesSource(spark, root), scratch_dir, "dim_tiempo")
    assert mart.read_dimension(spark, scratch_dir, "dim_tiempo").count() == 0


def test_running_total_restarts_each_year(spark):
    root = make_source(
        spark,
        documento=[doc("1", "FA", "2006-12-31 10:00:00"), doc("2", "FA", "2007-01-01 10:00:00"),
                   doc("3", "FA", "2007-01-02 10:00:00")],
        detadoc=[line("1", "FA", "P", 1, "5"), line("2", "FA", "P", 1, "7"),
                 line("3", "FA", "P", 1, None), line("3", "FA", "P", 2, "1")])
    rows = sorted(tuple(r) for r in analytics.daily_sales_running_total(spark, root).collect())
    assert [(r[0].isoformat(), r[2]) for r in rows] == [
        ("2006-12-31", Decimal("5.0000")), ("2007-01-01", Decimal("7.0000")),
        ("2007-01-02", Decimal("9.0000"))]


def test_receivables_bands_and_repeated_rows(spark):
    inst = {"documento": "1", "tipo_doc": "FA", "cuota": 1, "fecha_vence": dt.date(2011, 11, 1),
            "fepago": None, "monto": money(100)}
    root = make_source(
        spark,
        documento=[doc("1", "FA", "2011-10-01 00:00:00", "cl9 ")],
        cronograma=[inst, dict(inst),
                    {**inst, "cuota": 2, "fecha_vence": dt.date(2012, 1, 15)},
                    {**inst, "cuota": 3, "fepago": ts("2011-12-01 00:00:00")}])
    got = {(r.cliente, r.tramo): (r.cuotas, r.monto)
           for r in analytics.receivables_aging(spark, root).collect()}
    assert got == {("CL9", "31-60"): (1, Decimal("100.0000")),
                   ("CL9", "POR VENCER"): (1, Decimal("100.0000"))}


def test_monthly_rollup_levels_add_up(spark, sf001):
    rows = analytics.monthly_sales_rollup(spark, sf001).collect()
    total = {r.nivel: 0 for r in rows}
    for r in rows:
        total[r.nivel] += r.lineas
    assert len(set(total.values())) == 1


def test_top_products_keep_ties_at_the_cut(spark):
    docs = [doc(str(i), "FA", "2008-05-01 00:00:00") for i in range(12)]
    prices = [100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 10, 5]
    lines_ = [line(str(i), "FA", f"P{i}", 1, str(p)) for i, p in enumerate(prices)]
    root = make_source(spark, documento=docs, detadoc=lines_)
    rows = analytics.top_products_by_revenue_per_year(spark, root).collect()
    assert sorted(r.producto for r in rows if r.rank == 10) == ["P10", "P9"]
    assert len(rows) == 11


def test_sample_of_tiny_stratum_takes_one_row(spark):
    from ventamart.plans.approximate import stratified_document_sample
    root = make_source(spark, documento=[doc("1", "FA", "2008-05-01 00:00:00"),
                                         doc("2", "FA", "2008-06-01 00:00:00"),
                                         doc("3", "NC", None)])
    rows = stratified_document_sample(spark, root).collect()
    assert sorted((r.tipo_doc, r.fecha is None) for r in rows) == [("FA", False), ("NC", True)]


def test_orphan_lines_ignore_case_and_spaces(spark):
    root = make_source(spark, documento=[doc("1", "FA")],
                       detadoc=[line("1 ", "fa", "P", 1, "1"), line("2", "FA", "P", 1, "1"),
                                line("2", "FA", "P", 1, "1")])
    from ventamart.plans.quality import orphan_document_lines
    assert orphan_document_lines(spark, root).count() == 2


def test_lines_dates_are_time_zone_free(spark, sf001):
    df = calendar_from_dates_df(SalesSource(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        lima = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert lima == sorted(tuple(r) for r in df.collect())


def test_calendar_labels_in_spanish(spark):
    from ventamart.plans.dimensions import calendar_labels
    days = spark.createDataFrame([(dt.date(2006, 6, 30),), (dt.date(2006, 1, 1),)], "id_fecha date")
    got = sorted((r.mes, r.dia_semana) for r in calendar_labels(days, "es").collect())
    assert got == [("enero", "domingo"), ("junio", "viernes")]


def test_views_answer_ad_hoc_sql(spark, sf001):
    from ventamart.plans.dimensions import register_calendar_view
    from ventamart.sources import register_views
    register_views(spark, sf001, prefix="t_")
    register_calendar_view(SalesSource(spark, sf001), "t_calendar")
    sql = """
        SELECT date_format(d.fecha, 'EEEE') AS dia_semana, sum(dd.cantidad * dd.prec_unit) AS venta
        FROM t_documento d JOIN t_detadoc dd
          ON upper(rtrim(d.documento)) = upper(rtrim(dd.documento))
         AND upper(rtrim(d.tipo_doc)) = upper(rtrim(dd.tipo_doc))
        JOIN t_producto p ON upper(rtrim(p.producto)) = upper(rtrim(dd.producto))
        WHERE d.fecha >= TIMESTAMP_NTZ'2006-01-01 00:00:00' AND d.fecha < TIMESTAMP_NTZ'2006-04-01 00:00:00'
          AND upper(rtrim(p.marca)) = 'M1'
        GROUP BY 1 ORDER BY 2 DESC LIMIT 3"""
    via_sql = [tuple(r) for r in spark.sql(sql).collect()]
    via_api = [tuple(r) for r in reports.top_weekdays_by_sales(spark, sf001).collect()]
    assert via_sql == via_api
    assert spark.table("t_calendar").count() == calendar_from_dates_df(SalesSource(spark, sf001)).count()


def test_command_line_runner_writes_a_job_result(spark, sf0001, scratch_dir, capsys):
    from ventamart.__main__ import job_registry, main
    assert len(job_registry()) >= 70
    out = f"{scratch_dir}/weekdays"
    assert main(["top_weekdays_by_sales", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
    assert main(["--list"]) == 0 and "refresh_mart" in capsys.readouterr().out
