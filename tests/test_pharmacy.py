"""Generator properties: ranges, shares, references, reproducibility and empty parents."""

import math

import pytest
from pyspark.sql import functions as F

from ventamart.plans import pharmacy as ph

SMALL = {**ph.DEFAULT_SIZES, "pacientes": 20_000, "recetas": 20_000, "detalle_recetas": 40_000,
         "ordenes_compra": 5_000, "detalle_ordenes_compra": 20_000, "recepciones": 2_000,
         "detalle_recepciones": 8_000, "lotes": 5_000, "stock": 50_000}


@pytest.fixture(scope="module")
def gen(spark, data_root):
    return ph.PharmacyGenerator(spark, f"{data_root}/sf0.01", sizes=dict(SMALL))


def _share_ok(df, col, probs):
    n = df.count()
    counts = {r[col]: r["count"] for r in df.groupBy(col).count().collect()}
    for value, p in probs.items():
        se = math.sqrt(p * (1 - p) / n)
        assert abs(counts.get(value, 0) / n - p) <= 3 * se + 1e-9, (col, value)
    assert set(counts) <= set(probs)


def test_organizations_and_staff(gen):
    org = gen.table("organizaciones")
    assert sorted(r[0] for r in org.select("organizacion_id").collect()) == list(range(1, 101))
    assert org.filter(~F.col("nombre").startswith("Hospital ")).count() == 0
    staff = gen.table("personal")
    _share_ok(staff, "cargo", {c: 1 / 6 for c in ph.CARGOS})
    _share_ok(staff, "estado", {"Activo": 0.8, "Inactivo": 0.2})
    assert staff.filter((F.col("cargo") != "Médico") & F.col("especialidad").isNotNull()).count() == 0
    doctors = staff.filter(F.col("cargo") == "Médico")
    _share_ok(doctors.fillna({"especialidad": "-"}), "especialidad",
              {**{e: 0.8 / 8 for e in ph.ESPECIALIDADES}, "-": 0.2})


def test_patients_gender_matched_names_and_ages(gen):
    pats = gen.table("pacientes")
    _share_ok(pats, "genero", {"Masculino": 0.45, "Femenino": 0.45, "Otro": 0.10})
    first = F.substring_index("nombre", " ", 1)
    assert pats.filter((F.col("genero") == "Masculino") & first.isin(ph.NOMBRES_FEMENINOS)).count() == 0
    assert pats.filter((F.col("genero") == "Femenino") & first.isin(ph.NOMBRES_MASCULINOS)).count() == 0
    age = F.floor(F.months_between(F.lit(ph.DEFAULT_AS_OF).cast("date"), "fecha_nacimiento") / 12)
    assert pats.filter((age < 0) | (age > 90)).count() == 0
    assert pats.filter(F.greatest(*[F.col(c).isNull() for c in pats.columns])).count() == 0


def test_money_rules(gen):
    meds = gen.table("medicamentos")
    bad = meds.filter((F.col("costo_unitario_ultima_compra") < 0.5)
                      | (F.col("costo_unitario_ultima_compra") > 100)
                      | (F.col("precio_unitario_venta") < F.col("costo_unitario_ultima_compra") * 1.2 - 0.005)
                      | (F.col("precio_unitario_venta") > F.col("costo_unitario_ultima_compra") * 2.5 + 0.005))
    assert bad.count() == 0
    lines = gen.table("detalle_ordenes_compra")
    gap = F.abs(F.col("subtotal") - F.col("cantidad_solicitada") * F.col("costo_unitario_compra"))
    assert lines.filter(gap > F.col("cantidad_solicitada") * 0.005 + 0.005).count() == 0


def test_receipts_lots_and_stock(gen):
    rec = gen.table("recepciones")
    eligible = gen.table("ordenes_compra").filter(F.col("estado").isin(ph.ESTADOS_RECIBIDOS)).count()
    assert rec.count() == min(SMALL["recepciones"], eligible)
    assert rec.select("orden_id").distinct().count() == rec.count()
    assert rec.filter(~F.col("guia_remision_proveedor").rlike(r"^GR-\d{4}-\d{6}$")).count() == 0
    rl = gen.table("detalle_recepciones")
    same_order = rl.join(rec.select("recepcion_id", "orden_id"), "recepcion_id") \
        .join(gen.table("detalle_ordenes_compra").select("detalle_orden_id", F.col("orden_id").alias("o2")),
              "detalle_orden_id")
    assert same_order.filter(F.col("orden_id") != F.col("o2")).count() == 0
    lots = gen.table("lotes")
    _share_ok(lots, "estado", {"Disponible": 0.5, "En Cuarentena": 1 / 6, "Vencido": 1 / 6,
                               "Agotado": 1 / 6})
    stock = gen.table("stock")
    assert stock.groupBy("lote_id", "organizacion_id").count().filter("count > 1").count() == 0
    p = lots.filter(F.col("estado") == "Disponible").count() * 100
    expected = p * (1 - (1 - 1 / p) ** SMALL["stock"])
    assert abs(stock.count() - expected) <= 0.01 * expected


def _uniform(df, col, values):
    _share_ok(df, col, {value: 1 / len(values) for value in values})


def test_purchase_orders(gen):
    orders = gen.table("ordenes_compra")
    _uniform(orders, "estado", ph.ESTADOS_ORDEN)
    issuer = gen.table("personal").select("personal_id", "cargo")
    assert {r.cargo for r in orders.join(issuer, "personal_id").select("cargo").distinct().collect()} <= {
        "Farmacéutico", "Administrativo"}
    as_of = F.lit(ph.DEFAULT_AS_OF).cast("date")
    days = F.datediff("fecha_entrega_esperada", "fecha_emision")
    found = orders.agg(F.count("*"), F.countDistinct("orden_id"), F.min("orden_id"), F.max("orden_id"), F.min(days), F.max(days),
                       F.min(F.col("fecha_emision") >= F.add_months(as_of, -24)), F.min(F.col("fecha_emision") <= as_of),
                       F.min(F.col("costo_total_estimado").between(1000, 50000))).first()
    n = SMALL["ordenes_compra"]
    assert tuple(found) == (n, n, 1, n, 1, 15, True, True, True)


def test_prescriptions_and_their_lines(gen):
    recipes, lines = gen.table("recetas"), gen.table("detalle_recetas")
    _uniform(recipes, "diagnostico", ph.DIAGNOSTICOS)
    _uniform(recipes, "estado", ph.ESTADOS_RECETA)
    _uniform(lines, "indicaciones", ph.INDICACIONES)
    _uniform(lines, "cantidad", range(1, 31))
    doctors = gen.table("personal").where("cargo = 'Médico'")
    assert recipes.join(doctors, "personal_id", "left_anti").count() == 0
    assert recipes.join(gen.table("pacientes"), "paciente_id", "left_anti").count() == 0
    assert lines.join(recipes, "receta_id", "left_anti").count() == 0
    assert lines.join(gen.table("medicamentos"), "medicamento_id", "left_anti").count() == 0
    as_of = F.lit(ph.DEFAULT_AS_OF).cast("date")
    assert recipes.where(~F.col("fecha_emision").between(F.add_months(as_of, -12), as_of)).count() == 0
    # Drawn with replacement: about a share of 1/e² of the prescriptions has none of two lines each.
    used = lines.select("receta_id").distinct().count() / recipes.count()
    assert abs(used - (1 - math.exp(-2))) < 0.01


def test_same_rows_whatever_the_partitioning(spark, data_root):
    sizes = {**SMALL, "personal": 500}
    a = ph.PharmacyGenerator(spark, f"{data_root}/sf0.01", sizes=sizes).table("personal")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = ph.PharmacyGenerator(spark, f"{data_root}/sf0.01", sizes=sizes).table("personal")
        rows_b = sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a.repartition(5).collect())) == rows_b


def test_no_pharmacist_means_no_receipts(spark, data_root):
    g = ph.PharmacyGenerator(spark, f"{data_root}/sf0.01", sizes=dict(SMALL))
    g.provide("personal", g.table("personal").filter(F.col("cargo") != "Farmacéutico"))
    assert g.table("recepciones").count() == 0


def test_tiny_stock_has_no_repeated_pairs(spark, data_root):
    g = ph.PharmacyGenerator(spark, f"{data_root}/sf0.01", sizes={**SMALL, "stock": 100})
    g.provide("lotes", spark.createDataFrame(
        [(1, 50, "Disponible"), (2, 60, "Disponible"), (3, 70, "Vencido")],
        "lote_id bigint, cantidad_inicial int, estado string"))
    g.provide("organizaciones", spark.createDataFrame([(1,), (2,)], "organizacion_id bigint"))
    rows = g.table("stock").collect()
    assert len(rows) <= 4 and len({(r.lote_id, r.organizacion_id) for r in rows}) == len(rows)
    assert all(r.lote_id in (1, 2) for r in rows)


def test_populate_writes_twelve_tables_without_orphans(spark, data_root, scratch_dir):
    sizes = {**SMALL, "pacientes": 2_000, "recetas": 2_000, "detalle_recetas": 4_000}
    counts = {r.table_name: r.row_count for r in ph.populate_pharmacy_database_to(
        spark, f"{data_root}/sf0.01", scratch_dir, sizes=sizes).collect()}
    assert counts["organizaciones"] == 100 and counts["detalle_recetas"] == 4_000
    orphans = ph.pharmacy_orphan_counts(spark, scratch_dir).collect()
    assert len(orphans) == 16 and all(r.orphan_rows == 0 for r in orphans)
    again = {r.table_name: r.row_count for r in ph.populate_pharmacy_database_to(
        spark, f"{data_root}/sf0.01", scratch_dir, sizes=sizes).collect()}
    assert again == counts
