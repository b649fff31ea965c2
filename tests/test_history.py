"""Versions of customers over several extracts. All customers and sales are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from ventamart.plans import history
from ventamart.sources import SalesSource
from ventamart.sources.schemas import SOURCE_SCHEMAS

DAYS = [dt.date(2010, 1, 1), dt.date(2010, 2, 1), dt.date(2010, 3, 1), dt.date(2010, 4, 1)]
HEADERS = [("1", "FA", "c1 ", "2010-01-01"), ("2", "FA", "C1", "2010-01-31"), ("3", "FA", "C1", "2010-02-01"),
           ("4", "FA", "C1", "2009-12-31"), ("5", "FA", None, "2010-02-01"), ("6", "FA", "C2", "2010-03-05")]


@pytest.fixture()
def source(spark, scratch_dir):
    rows = {
        "zona": [{"zona": "Z1", "descripcion": "Norte", "id_ciudad": "L"}],
        "ciudad": [{"id_ciudad": "l ", "nombre": "Lima"}],
        # A repeated code must not repeat the customers.
        "multitabla": [{"tipo": "01", "valor": "P", "descripcion": "Persona"}] * 2,
        "documento": [{"documento": n, "tipo_doc": t, "cliente": c, "fecha": dt.datetime.fromisoformat(day)}
                      for n, t, c, day in HEADERS],
        "detadoc": [{"documento": n, "tipo_doc": "fa", "cantidad": 2, "prec_unit": None if n == "2" else Decimal(10)}
                    for n in "112346"],
    }
    for name, schema in SOURCE_SCHEMAS.items():
        full = [tuple(row.get(field) for field in schema.fieldNames()) for row in rows.get(name, [])]
        spark.createDataFrame(full, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return SalesSource(spark, scratch_dir)


def extract(spark, *customers):
    """Customers as (code, name, grade)."""
    return spark.createDataFrame([(code, name, grade, "z1", "p ") for code, name, grade in customers],
                                 "cliente string, nombre string, calificacion string, zona string, tipo_cliente string")


def state(spark, location):
    return sorted((r.id_cliente, r.desde, r.hasta, r.razon_social, r.categoria, r.key_version)
                  for r in history.customer_versions(spark, location).collect())


def test_versions_open_close_and_stay(spark, source, scratch_dir):
    location = f"{scratch_dir}/mart"
    extracts = [extract(spark, ("C1", "Ana", "A"), ("C2", "Bo", None)),
                extract(spark, ("C1", "Ana", "b "), ("C2", "Bo", "C"), ("C3", "Cy", "A")),
                extract(spark, ("C1", "Ana", "B"), ("C3", "x" * 51, "A"), ("C4", None, "A")),
                extract(spark, ("C1", "Ana", "A"), ("C2", "Bo", "C"))]
    for day, rows in zip(DAYS, extracts):
        history.apply_customer_extract(spark, source, location, day, rows)
    first, second, third, fourth = DAYS
    found = state(spark, location)
    assert [row[:5] for row in found] == [
        ("C1", first, second, "Ana", "ALTA"), ("C1", second, fourth, "Ana", "MEDIA"), ("C1", fourth, None, "Ana", "ALTA"),
        ("C2", first, third, "Bo", "NORMAL"), ("C2", fourth, None, "Bo", "NORMAL"),
        ("C3", second, fourth, "Cy", "ALTA")]  # set aside in March, gone in April
    assert sorted(row[5] for row in found) == [1, 2, 3, 4, 5, 6]
    rejected = spark.read.parquet(f"{location}/{history.REJECTED}")
    assert sorted((r.id_cliente, r.reasons) for r in rejected.collect()) == [
        ("C3", ["max_length:razon_social"]), ("C4", ["not_null:razon_social"])]
    for day, rows in zip(DAYS, extracts):  # once more
        history.apply_customer_extract(spark, source, location, day, rows)
    assert state(spark, location) == found


def test_sales_count_under_the_labels_of_their_day(spark, source, scratch_dir):
    location = f"{scratch_dir}/mart"
    history.apply_customer_extract(spark, source, location, DAYS[0], extract(spark, ("C1", "Ana", "A"), ("C2", "Bo", "A")))
    history.apply_customer_extract(spark, source, location, DAYS[1], extract(spark, ("C1", "Ana", "B")))
    sales = history.sales_by_version(source, history.customer_versions(spark, location))
    assert sorted((r.id_cliente, r.desde, r.documentos, int(r.venta)) for r in sales.collect()) == [
        ("C1", DAYS[0], 2, 40), ("C1", DAYS[1], 1, 20), ("C2", DAYS[0], 0, 0)]
