"""Synthetic hospital-pharmacy database, generated as distributed Spark jobs.

Twelve related tables: organizations, staff, patients, medicines, purchase orders
and their lines, goods receipts and their lines, lots, stock, prescriptions and
their lines. Rows start from ``spark.range`` and every value is a seeded hash draw
of (seed, table, column, row id), so a run is reproducible whatever the
partitioning, and a lost task recomputes the same rows. Foreign keys are drawn by
indexing the (filtered) parent table and joining on the drawn index.

Invented names take their words from the sales source's own tables (supplier,
customer and staff names, brand descriptions), so the generated text grows with
the vocabulary of the data it is run against.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import Draws, maybe
from ..operators.integrity import orphan_counts
from ..operators.parents import ParentIndex, index_parents, sample_parent, take_parents
from ..session import new_work_location
from ..sources import SalesSource

# Category vocabularies of the pharmacy database (values stored in its tables).
SEDES = ["Lima", "Arequipa", "Cusco", "Trujillo", "Piura", "Chiclayo", "Huancayo", "Iquitos"]
AREAS = ["Farmacia", "Emergencia", "Consultorios", "Hospitalización", "UCI", "Laboratorio",
         "Rayos X"]
GENEROS = ["Masculino", "Femenino", "Otro"]
TIPOS_SEGURO = ["SIS", "EsSalud Regular", "EsSalud Agrario", "EsSalud Independiente",
                "Particular"]
CARGOS = ["Médico", "Enfermera", "Farmacéutico", "Técnico", "Auxiliar", "Administrativo"]
TURNOS = ["Mañana", "Tarde", "Noche", "Administrativo"]
ESPECIALIDADES = ["Cardiología", "Pediatría", "Ginecología", "Traumatología",
                  "Medicina General", "Neurología", "Oftalmología", "Dermatología"]
NOMBRES_GENERICOS = [
    "Paracetamol", "Ibuprofeno", "Amoxicilina", "Omeprazol", "Metformina", "Atorvastatina",
    "Losartán", "Aspirina", "Diclofenaco", "Cetirizina", "Loratadina", "Ranitidina",
    "Ciprofloxacino", "Azitromicina", "Prednisona", "Salbutamol", "Insulina", "Levotiroxina",
    "Amlodipino", "Metoprolol"]
TIPOS_MEDICAMENTO = ["Analgésico", "Antibiótico", "Antihipertensivo", "Antidiabético",
                     "Antiinflamatorio", "Antihistamínico", "Vitamina", "Antiácido"]
UNIDADES = ["Tableta", "Cápsula", "Ampolla", "Frasco", "Sobre", "Jarabe", "Crema", "Ungüento"]
PRIORIDADES = ["Alta", "Media", "Baja"]
ESTADOS_ORDEN = ["Generada", "Enviada", "Parcialmente Recibida", "Completamente Recibida",
                 "Cancelada"]
ESTADOS_RECIBIDOS = ["Parcialmente Recibida", "Completamente Recibida"]
ESTADOS_LOTE = ["Disponible", "En Cuarentena", "Vencido", "Agotado"]
PESOS_LOTE = [3, 1, 1, 1]
DIAGNOSTICOS = [
    "Hipertensión arterial", "Diabetes mellitus tipo 2", "Infección respiratoria aguda",
    "Gastritis aguda", "Cefalea tensional", "Lumbalgia", "Ansiedad generalizada",
    "Dermatitis atópica", "Conjuntivitis viral", "Faringitis aguda"]
ESTADOS_RECETA = ["Pendiente", "Parcialmente Surtida", "Completamente Surtida", "Vencida"]
INDICACIONES = [
    "Tomar 1 cada 8 horas por 7 días", "Tomar 1 cada 12 horas con alimentos",
    "Tomar 1 al día en ayunas", "Tomar 2 cada 6 horas por 5 días",
    "Aplicar en la zona afectada 3 veces al día", "Tomar 1 antes de dormir",
    "Tomar según necesidad, máximo 3 al día"]

# Common Spanish given names by gender, for gender-matched person names.
NOMBRES_MASCULINOS = ["José", "Luis", "Carlos", "Juan", "Jorge", "Miguel", "Pedro", "Manuel",
                      "Víctor", "Ricardo", "César", "Raúl", "Fernando", "Javier", "Alberto",
                      "Óscar", "Daniel", "Eduardo", "Mario", "Hugo"]
NOMBRES_FEMENINOS = ["María", "Rosa", "Carmen", "Ana", "Luz", "Juana", "Elena", "Sofía",
                     "Lucía", "Patricia", "Julia", "Isabel", "Gloria", "Teresa", "Silvia",
                     "Marta", "Claudia", "Milagros", "Diana", "Andrea"]
SUFIJOS_EMPRESA = ["S.A.", "S.A.C.", "E.I.R.L.", "S.R.L.", "y Asociados"]
# Remarks written on goods receipts.
OBSERVACIONES = [
    "Mercadería recibida conforme a la guía de remisión",
    "Embalaje exterior con daños leves, contenido en buen estado",
    "Faltan unidades respecto a lo indicado en la guía",
    "Entrega realizada fuera del horario de recepción",
    "Cadena de frío verificada a la llegada",
    "Lote con fecha de vencimiento próxima, se informa a jefatura",
    "El transportista dejó constancia de demora en ruta",
    "Documentación del proveedor incompleta, pendiente de regularizar"]

_CAPITALIZED = r"^[A-ZÁÉÍÓÚÑ][a-záéíóúñü]{2,}$"

DEFAULT_SIZES = {
    "organizaciones": 100, "personal": 5_000, "pacientes": 1_000_000, "medicamentos": 10_000,
    "ordenes_compra": 50_000, "detalle_ordenes_compra": 200_000, "recepciones": 45_000,
    "detalle_recepciones": 180_000, "lotes": 100_000, "stock": 500_000,
    "recetas": 1_000_000, "detalle_recetas": 3_000_000,
}
DEFAULT_AS_OF = "2024-12-31"

TABLE_ORDER = ("organizaciones", "personal", "pacientes", "medicamentos", "ordenes_compra",
               "detalle_ordenes_compra", "recepciones", "detalle_recepciones", "lotes", "stock",
               "recetas", "detalle_recetas")

# (child table, column, parent table, parent id) for every generated reference.
RELATIONSHIPS = [
    ("ordenes_compra", "personal_id", "personal", "personal_id"),
    ("recepciones", "personal_id", "personal", "personal_id"),
    ("recetas", "personal_id", "personal", "personal_id"),
    ("detalle_ordenes_compra", "orden_id", "ordenes_compra", "orden_id"),
    ("recepciones", "orden_id", "ordenes_compra", "orden_id"),
    ("detalle_ordenes_compra", "medicamento_id", "medicamentos", "medicamento_id"),
    ("detalle_recepciones", "medicamento_id", "medicamentos", "medicamento_id"),
    ("lotes", "medicamento_id", "medicamentos", "medicamento_id"),
    ("detalle_recetas", "medicamento_id", "medicamentos", "medicamento_id"),
    ("detalle_recepciones", "recepcion_id", "recepciones", "recepcion_id"),
    ("detalle_recepciones", "detalle_orden_id", "detalle_ordenes_compra", "detalle_orden_id"),
    ("lotes", "detalle_recepcion_id", "detalle_recepciones", "detalle_recepcion_id"),
    ("stock", "lote_id", "lotes", "lote_id"),
    ("stock", "organizacion_id", "organizaciones", "organizacion_id"),
    ("recetas", "paciente_id", "pacientes", "paciente_id"),
    ("detalle_recetas", "receta_id", "recetas", "receta_id"),
]


def _range(spark: SparkSession, n: int, id_col: str) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", id_col)


def _date(value: str):
    return F.lit(value).cast("date")


def _ts(value: str):
    return F.lit(f"{value} 00:00:00").cast("timestamp_ntz")


# ------------------------------------------------------------------ word pools

def word_pool(words: DataFrame) -> ParentIndex:
    """Distinct words numbered 1..m (``_pidx``)."""
    distinct = words.select(F.col("word")).filter(F.col("word").isNotNull()).distinct()
    return index_parents(distinct, "word")


def supplier_words(src: SalesSource) -> DataFrame:
    """Invented words of supplier names (the words after the first)."""
    parts = F.split(F.trim(F.col("razon_social")), r"\s+")
    return (src.proveedor.select(F.posexplode(parts).alias("pos", "word"))
            .filter((F.col("pos") >= 1) & F.col("word").rlike(_CAPITALIZED)))


def person_words(df: DataFrame, col: str) -> DataFrame:
    """Words of person-like names: names of two or three capitalized words."""
    parts = F.split(F.trim(F.col(col)), r"\s+")
    people = df.select(parts.alias("parts")).filter(
        F.size("parts").between(2, 3) & F.forall("parts", lambda w: w.rlike(_CAPITALIZED)))
    return people.select(F.explode("parts").alias("word"))


def brand_words(src: SalesSource) -> DataFrame:
    return (src.marca.select(F.initcap(F.trim(F.col("descripcion"))).alias("word"))
            .filter(F.col("word").rlike(_CAPITALIZED)))


def _pick_word(df: DataFrame, pool: ParentIndex, draws: Draws, column: str,
               out: str) -> DataFrame:
    if pool.count == 0:
        return df.withColumn(out, F.lit("Nuevo"))
    renamed = ParentIndex(pool.rows.withColumnRenamed("word", out), pool.count, out, False)
    return sample_parent(df, draws.index(column, pool.count), renamed, [out])


def _person_name(df: DataFrame, pool, draws: Draws, gender_col: str, out: str) -> DataFrame:
    """Given name matching the gender ('Otro' takes either list) and two surnames."""
    df = _pick_word(df, pool, draws, f"{out}_ap1", "_ap1")
    df = _pick_word(df, pool, draws, f"{out}_ap2", "_ap2")
    g = F.col(gender_col)
    male = draws.choice(f"{out}_m", NOMBRES_MASCULINOS)
    female = draws.choice(f"{out}_f", NOMBRES_FEMENINOS)
    either = F.when(draws.chance(f"{out}_g", 1, 2), male).otherwise(female)
    given = F.when(g == "Masculino", male).when(g == "Femenino", female).otherwise(either)
    return df.withColumn(out, F.concat_ws(" ", given, F.col("_ap1"), F.col("_ap2"))) \
             .drop("_ap1", "_ap2")


# ------------------------------------------------------------------ generator

@dataclass
class PharmacyGenerator:
    """Builds the twelve tables; parents are passed in or built on demand."""

    spark: SparkSession
    source_dir: str
    seed: int = 42
    as_of: str = DEFAULT_AS_OF
    sizes: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_SIZES))
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def src(self) -> SalesSource:
        return SalesSource(self.spark, self.source_dir)

    def draws(self, table: str, id_col: str) -> Draws:
        return Draws(self.seed, table, id_col)

    def table(self, name: str) -> DataFrame:
        """A generated table (built once per generator from its own parents)."""
        if name not in self._cache:
            self._cache[name] = getattr(self, f"gen_{name}")()
        return self._cache[name]

    def provide(self, name: str, df: DataFrame) -> None:
        """Use stored rows as a parent instead of generating them."""
        self._cache[name] = df

    # -------------------------------------------------------------- G1..G4
    def gen_organizaciones(self) -> DataFrame:
        d = self.draws("organizaciones", "organizacion_id")
        base = _range(self.spark, self.sizes["organizaciones"], "organizacion_id")
        pool = word_pool(supplier_words(self.src))
        named = _pick_word(_pick_word(base, pool, d, "w1", "_w1"), pool, d, "w2", "_w2")
        return named.select(
            "organizacion_id",
            F.concat_ws(" ", F.lit("Hospital"), "_w1", "_w2",
                        d.choice("sufijo", SUFIJOS_EMPRESA)).alias("nombre"),
            d.choice("sede", SEDES).alias("sede"),
            d.choice("area", AREAS).alias("area"))

    def gen_pacientes(self) -> DataFrame:
        d = self.draws("pacientes", "paciente_id")
        base = _range(self.spark, self.sizes["pacientes"], "paciente_id").withColumn(
            "genero", d.weighted("genero", GENEROS, [45, 45, 10]))
        named = _person_name(base, word_pool(person_words(self.src.cliente, "nombre")), d,
                             "genero", "nombre")
        as_of = _date(self.as_of)
        oldest = F.date_add(F.add_months(as_of, -12 * 91), 1)
        return named.select(
            "paciente_id", "nombre",
            d.date_between("nacimiento", oldest, as_of).alias("fecha_nacimiento"),
            "genero", d.choice("seguro", TIPOS_SEGURO).alias("tipo_seguro"))

    def gen_personal(self) -> DataFrame:
        d = self.draws("personal", "personal_id")
        base = (_range(self.spark, self.sizes["personal"], "personal_id")
                .withColumn("genero", d.choice("genero", GENEROS))
                .withColumn("cargo", d.choice("cargo", CARGOS)))
        named = _person_name(base, word_pool(person_words(self.src.personal, "nombre")), d,
                             "genero", "nombre_completo")
        specialty = maybe(d.choice("especialidad", ESPECIALIDADES),
                          (F.col("cargo") == "Médico") & ~d.chance("sin_especialidad", 1, 5))
        return named.select(
            "personal_id", "nombre_completo", "cargo", d.choice("turno", TURNOS).alias("turno"),
            "genero", specialty.alias("especialidad"),
            F.when(d.chance("estado", 4, 5), "Activo").otherwise("Inactivo").alias("estado"))

    def gen_medicamentos(self) -> DataFrame:
        d = self.draws("medicamentos", "medicamento_id")
        base = _range(self.spark, self.sizes["medicamentos"], "medicamento_id")
        named = _pick_word(base, word_pool(brand_words(self.src)), d, "comercial", "_word")
        cost = d.money("costo", 50, 10_000)
        price = F.round(cost * d.factor("margen", 1_200, 2_500), 2).cast("decimal(12,2)")
        return named.select(
            "medicamento_id",
            F.concat(d.choice("generico", NOMBRES_GENERICOS), F.lit(" "),
                     d.digits("mg", 100, 1000), F.lit("mg")).alias("nombre_generico"),
            F.concat_ws(" ", "_word", d.digits("numero", 100, 500)).alias("nombre_comercial"),
            d.choice("tipo", TIPOS_MEDICAMENTO).alias("tipo"),
            d.choice("unidad", UNIDADES).alias("unidad_manejo"),
            d.choice("prioridad", PRIORIDADES).alias("prioridad"),
            cost.alias("costo_unitario_ultima_compra"),
            price.alias("precio_unitario_venta"))

    # -------------------------------------------------------------- G5..G10
    def _staff_with(self, cargos: list[str]) -> ParentIndex:
        staff = self.table("personal").filter(F.col("cargo").isin(cargos)).select("personal_id")
        return index_parents(staff, "personal_id")

    def gen_ordenes_compra(self) -> DataFrame:
        d = self.draws("ordenes_compra", "orden_id")
        issuers = self._staff_with(["Farmacéutico", "Administrativo"])
        if issuers.count == 0:
            return self.spark.createDataFrame([], ORDENES_SCHEMA)
        base = _range(self.spark, self.sizes["ordenes_compra"], "orden_id")
        with_staff = sample_parent(base, d.index("personal", issuers.count), issuers,
                                   ["personal_id"])
        as_of = _date(self.as_of)
        issued = d.date_between("emision", F.add_months(as_of, -24), as_of)
        return with_staff.select(
            "orden_id", "personal_id", issued.alias("fecha_emision"),
            F.date_add(issued, d.integer("plazo", 1, 15).cast("int")).alias("fecha_entrega_esperada"),
            d.money("costo_total", 100_000, 5_000_000).alias("costo_total_estimado"),
            d.choice("estado", ESTADOS_ORDEN).alias("estado"))

    def gen_detalle_ordenes_compra(self) -> DataFrame:
        d = self.draws("detalle_ordenes_compra", "detalle_orden_id")
        orders = index_parents(self.table("ordenes_compra").select("orden_id"), "orden_id")
        meds = index_parents(
            self.table("medicamentos").select("medicamento_id", "costo_unitario_ultima_compra"),
            "medicamento_id")
        if orders.count == 0 or meds.count == 0:
            return self.spark.createDataFrame([], DETALLE_ORDENES_SCHEMA)
        base = _range(self.spark, self.sizes["detalle_ordenes_compra"], "detalle_orden_id")
        rows = sample_parent(base, d.index("orden", orders.count), orders, ["orden_id"])
        rows = sample_parent(rows, d.index("medicamento", meds.count), meds,
                             ["medicamento_id", "costo_unitario_ultima_compra"])
        qty = d.integer("cantidad", 10, 500).cast("int")
        unit = F.col("costo_unitario_ultima_compra") * d.factor("factor", 900, 1100)
        return rows.select(
            "detalle_orden_id", "orden_id", "medicamento_id", qty.alias("cantidad_solicitada"),
            F.round(unit, 2).cast("decimal(12,2)").alias("costo_unitario_compra"),
            F.round(qty * unit, 2).cast("decimal(12,2)").alias("subtotal"))

    def gen_recepciones(self) -> DataFrame:
        d = self.draws("recepciones", "recepcion_id")
        eligible = self.table("ordenes_compra").filter(F.col("estado").isin(ESTADOS_RECIBIDOS))
        pharmacists = self._staff_with(["Farmacéutico"])
        if pharmacists.count == 0:
            return self.spark.createDataFrame([], RECEPCIONES_SCHEMA)
        taken = take_parents(eligible.select("orden_id"), "orden_id",
                             self.sizes["recepciones"], "recepcion_id")
        rows = sample_parent(taken, d.index("personal", pharmacists.count), pharmacists,
                             ["personal_id"])
        guia = F.concat(F.lit("GR-"), d.digits("guia_serie", 1000, 9999), F.lit("-"),
                        d.digits("guia_numero", 100000, 999999))
        note = maybe(F.substring(d.choice("observacion", OBSERVACIONES), 1, 200),
                     d.chance("con_observacion", 3, 10))
        return rows.select(
            "recepcion_id", "orden_id", "personal_id",
            d.timestamp_back("fecha", _ts(self.as_of), 365 * 86_400).alias("fecha_recepcion"),
            guia.alias("guia_remision_proveedor"), note.alias("observaciones"))

    def gen_detalle_recepciones(self) -> DataFrame:
        d = self.draws("detalle_recepciones", "detalle_recepcion_id")
        receipts = self.table("recepciones").select("recepcion_id", "orden_id")
        lines = self.table("detalle_ordenes_compra").select(
            "detalle_orden_id", "orden_id", "medicamento_id", "cantidad_solicitada")
        pairs = receipts.join(lines, "orden_id").select(
            "recepcion_id", "detalle_orden_id", "medicamento_id", "cantidad_solicitada")
        pairs = pairs.withColumn("_pair", F.concat_ws(":", "recepcion_id", "detalle_orden_id"))
        indexed = index_parents(pairs, "_pair")
        n_pairs = indexed.count
        if n_pairs == 0:
            return self.spark.createDataFrame([], DETALLE_RECEPCIONES_SCHEMA)
        base = _range(self.spark, min(self.sizes["detalle_recepciones"], n_pairs),
                      "detalle_recepcion_id")
        rows = sample_parent(base, d.index("par", n_pairs), indexed,
                             ["recepcion_id", "detalle_orden_id", "medicamento_id",
                              "cantidad_solicitada"])
        q = F.col("cantidad_solicitada")
        as_of = _date(self.as_of)
        return rows.select(
            "detalle_recepcion_id", "recepcion_id", "detalle_orden_id", "medicamento_id",
            d.integer("recibida", F.floor(q * 0.8).cast("bigint"), q).cast("int")
            .alias("cantidad_recibida"),
            F.concat(F.lit("LOTE-"), d.digits("lote", 100000, 999999)).alias("codigo_lote"),
            d.date_between("vence", as_of, F.add_months(as_of, 24)).alias("fecha_vencimiento"))

    def gen_lotes(self) -> DataFrame:
        d = self.draws("lotes", "lote_id")
        taken = take_parents(self.table("detalle_recepciones"), "detalle_recepcion_id",
                             self.sizes["lotes"], "lote_id")
        return taken.select(
            "lote_id", "medicamento_id", "detalle_recepcion_id", "codigo_lote",
            "fecha_vencimiento",
            d.timestamp_back("ingreso", _ts(self.as_of), 365 * 86_400).alias("fecha_ingreso"),
            F.col("cantidad_recibida").alias("cantidad_inicial"),
            d.weighted("estado", ESTADOS_LOTE, PESOS_LOTE).alias("estado"))

    def gen_stock(self) -> DataFrame:
        d = self.draws("stock", "draw_id")
        lots = index_parents(
            self.table("lotes").filter(F.col("estado") == "Disponible")
            .select("lote_id", "cantidad_inicial"), "lote_id")
        orgs = index_parents(self.table("organizaciones").select("organizacion_id"),
                             "organizacion_id")
        if lots.count == 0 or orgs.count == 0:
            return self.spark.createDataFrame([], STOCK_SCHEMA)
        draws = _range(self.spark, self.sizes["stock"], "draw_id")
        picked = sample_parent(draws, d.index("lote", lots.count), lots,
                               ["lote_id", "cantidad_inicial"])
        picked = sample_parent(picked, d.index("organizacion", orgs.count), orgs,
                               ["organizacion_id"])
        # A pair already drawn is skipped: keep each pair's first draw.
        first = (picked.groupBy("lote_id", "organizacion_id")
                 .agg(F.min("draw_id").alias("draw_id"),
                      F.first("cantidad_inicial").alias("cantidad_inicial")))
        return first.select(
            "lote_id", "organizacion_id",
            d.integer("cantidad", 0, F.col("cantidad_inicial")).cast("int").alias("cantidad_actual"))

    # -------------------------------------------------------------- G11, G12
    def gen_recetas(self) -> DataFrame:
        d = self.draws("recetas", "receta_id")
        patients = index_parents(self.table("pacientes").select("paciente_id"), "paciente_id")
        doctors = self._staff_with(["Médico"])
        if patients.count == 0 or doctors.count == 0:
            return self.spark.createDataFrame([], RECETAS_SCHEMA)
        base = _range(self.spark, self.sizes["recetas"], "receta_id")
        rows = sample_parent(base, d.index("paciente", patients.count), patients, ["paciente_id"])
        rows = sample_parent(rows, d.index("personal", doctors.count), doctors, ["personal_id"])
        as_of = _date(self.as_of)
        return rows.select(
            "receta_id", "paciente_id", "personal_id",
            d.date_between("emision", F.add_months(as_of, -12), as_of).alias("fecha_emision"),
            d.choice("diagnostico", DIAGNOSTICOS).alias("diagnostico"),
            d.choice("estado", ESTADOS_RECETA).alias("estado"))

    def gen_detalle_recetas(self) -> DataFrame:
        d = self.draws("detalle_recetas", "detalle_receta_id")
        recipes = index_parents(self.table("recetas").select("receta_id"), "receta_id")
        meds = index_parents(self.table("medicamentos").select("medicamento_id"),
                             "medicamento_id")
        if recipes.count == 0 or meds.count == 0:
            return self.spark.createDataFrame([], DETALLE_RECETAS_SCHEMA)
        base = _range(self.spark, self.sizes["detalle_recetas"], "detalle_receta_id")
        rows = sample_parent(base, d.index("receta", recipes.count), recipes, ["receta_id"])
        rows = sample_parent(rows, d.index("medicamento", meds.count), meds, ["medicamento_id"])
        return rows.select(
            "detalle_receta_id", "receta_id", "medicamento_id",
            d.integer("cantidad", 1, 30).cast("int").alias("cantidad"),
            d.choice("indicaciones", INDICACIONES).alias("indicaciones"))


ORGANIZACIONES_SCHEMA = "organizacion_id bigint, nombre string, sede string, area string"
PACIENTES_SCHEMA = ("paciente_id bigint, nombre string, fecha_nacimiento date, genero string, "
                    "tipo_seguro string")
PERSONAL_SCHEMA = ("personal_id bigint, nombre_completo string, cargo string, turno string, "
                   "genero string, especialidad string, estado string")
MEDICAMENTOS_SCHEMA = ("medicamento_id bigint, nombre_generico string, nombre_comercial string, "
                       "tipo string, unidad_manejo string, prioridad string, "
                       "costo_unitario_ultima_compra decimal(12,2), "
                       "precio_unitario_venta decimal(12,2)")
ORDENES_SCHEMA = ("orden_id bigint, personal_id bigint, fecha_emision date, "
                  "fecha_entrega_esperada date, costo_total_estimado decimal(12,2), estado string")
DETALLE_ORDENES_SCHEMA = ("detalle_orden_id bigint, orden_id bigint, medicamento_id bigint, "
                          "cantidad_solicitada int, costo_unitario_compra decimal(12,2), "
                          "subtotal decimal(12,2)")
RECEPCIONES_SCHEMA = ("recepcion_id bigint, orden_id bigint, personal_id bigint, "
                      "fecha_recepcion timestamp_ntz, guia_remision_proveedor string, "
                      "observaciones string")
DETALLE_RECEPCIONES_SCHEMA = ("detalle_recepcion_id bigint, recepcion_id bigint, "
                              "detalle_orden_id bigint, medicamento_id bigint, "
                              "cantidad_recibida int, codigo_lote string, fecha_vencimiento date")
LOTES_SCHEMA = ("lote_id bigint, medicamento_id bigint, detalle_recepcion_id bigint, "
                "codigo_lote string, fecha_vencimiento date, fecha_ingreso timestamp_ntz, "
                "cantidad_inicial int, estado string")
STOCK_SCHEMA = "lote_id bigint, organizacion_id bigint, cantidad_actual int"
RECETAS_SCHEMA = ("receta_id bigint, paciente_id bigint, personal_id bigint, fecha_emision date, "
                  "diagnostico string, estado string")
DETALLE_RECETAS_SCHEMA = ("detalle_receta_id bigint, receta_id bigint, medicamento_id bigint, "
                          "cantidad int, indicaciones string")

TABLE_SCHEMAS = {
    "organizaciones": ORGANIZACIONES_SCHEMA, "personal": PERSONAL_SCHEMA,
    "pacientes": PACIENTES_SCHEMA, "medicamentos": MEDICAMENTOS_SCHEMA,
    "ordenes_compra": ORDENES_SCHEMA, "detalle_ordenes_compra": DETALLE_ORDENES_SCHEMA,
    "recepciones": RECEPCIONES_SCHEMA, "detalle_recepciones": DETALLE_RECEPCIONES_SCHEMA,
    "lotes": LOTES_SCHEMA, "stock": STOCK_SCHEMA, "recetas": RECETAS_SCHEMA,
    "detalle_recetas": DETALLE_RECETAS_SCHEMA,
}


# ------------------------------------------------------------------ jobs

def _generate(table: str):
    def job(spark: SparkSession, source_dir: str, seed: int = 42, as_of: str = DEFAULT_AS_OF,
            **sizes: int) -> DataFrame:
        gen = PharmacyGenerator(spark, source_dir, seed, as_of, {**DEFAULT_SIZES, **sizes})
        return gen.table(table)
    job.__name__ = f"gen_{table}"
    return job


gen_organizations = _generate("organizaciones")
gen_organizations.__doc__ = "Hospital organizations: name, city and area."
gen_staff = _generate("personal")
gen_staff.__doc__ = "Hospital staff with role, shift, gender, physician specialty and state."
gen_patients = _generate("pacientes")
gen_patients.__doc__ = "Patients with gender-matched names, birth dates and insurance type."
gen_medicines = _generate("medicamentos")
gen_medicines.__doc__ = "Medicine catalogue with names, type, unit, priority, cost and price."
gen_purchase_orders = _generate("ordenes_compra")
gen_purchase_orders.__doc__ = "Purchase orders issued by pharmacists or administrative staff."
gen_purchase_order_lines = _generate("detalle_ordenes_compra")
gen_purchase_order_lines.__doc__ = "Purchase order lines with quantity, unit cost and subtotal."
gen_receipts = _generate("recepciones")
gen_receipts.__doc__ = "Goods receipts: one per partly or fully received order, up to a cap."
gen_receipt_lines = _generate("detalle_recepciones")
gen_receipt_lines.__doc__ = "Receipt lines sampled from receipt and order-line pairs."
gen_lots = _generate("lotes")
gen_lots.__doc__ = "Inventory lots, one per receipt line up to a cap."
gen_stock = _generate("stock")
gen_stock.__doc__ = "Stock per available lot and organization, without repeated pairs."
gen_prescriptions = _generate("recetas")
gen_prescriptions.__doc__ = "Prescriptions: patient, physician, date, diagnosis and state."
gen_prescription_lines = _generate("detalle_recetas")
gen_prescription_lines.__doc__ = "Prescription lines: medicine, quantity and dosage instructions."


def table_location(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}"


def reset_pharmacy_tables(spark: SparkSession, location: str) -> None:
    """Empty the twelve tables, children first, so generated ids restart at 1."""
    for table in reversed(TABLE_ORDER):
        spark.createDataFrame([], TABLE_SCHEMAS[table]).write.mode("overwrite").parquet(
            table_location(location, table))


def populate_pharmacy_database_to(spark: SparkSession, source_dir: str, location: str,
                                  seed: int = 42, as_of: str = DEFAULT_AS_OF,
                                  sizes: dict[str, int] | None = None) -> DataFrame:
    """Empty the twelve tables, generate them in dependency order and append each.

    Each table is generated from the rows just written for its parents (read back,
    which also cuts the lineage). Fails if any reference is orphaned. Returns the
    row count per table.
    """
    gen = PharmacyGenerator(spark, source_dir, seed, as_of, {**DEFAULT_SIZES, **(sizes or {})})
    reset_pharmacy_tables(spark, location)
    counts = []
    for table in TABLE_ORDER:
        df = gen.table(table)
        path = table_location(location, table)
        df.write.mode("append").parquet(path)
        stored = spark.read.parquet(path)
        gen.provide(table, stored)
        counts.append((table, stored.count()))
    orphans = pharmacy_orphan_counts(spark, location).filter(F.col("orphan_rows") > 0).collect()
    if orphans:
        raise RuntimeError(f"orphaned references after generation: {orphans}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def populate_pharmacy_database(spark: SparkSession, source_dir: str, location: str | None = None,
                               seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whole generator run at the default sizes (fresh location by default)."""
    return populate_pharmacy_database_to(spark, source_dir,
                                         location or new_work_location(spark, "pharmacy"),
                                         seed, as_of)


def pharmacy_orphan_counts(spark: SparkSession, location: str) -> DataFrame:
    """Orphaned references per relationship among the stored pharmacy tables."""
    out = None
    for child, col, parent, pid in RELATIONSHIPS:
        counts = orphan_counts(
            spark.read.parquet(table_location(location, child)),
            spark.read.parquet(table_location(location, parent)),
            [col], [pid], f"{child}.{col}->{parent}.{pid}", canonical=False)
        out = counts if out is None else out.unionByName(counts)
    return out.drop("orphan_keys")


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOB_NAMES = (
    "gen_organizations",
    "gen_staff",
    "gen_patients",
    "gen_medicines",
    "gen_purchase_orders",
    "gen_purchase_order_lines",
    "gen_receipts",
    "gen_receipt_lines",
    "gen_lots",
    "gen_stock",
    "gen_prescriptions",
    "gen_prescription_lines",
    "populate_pharmacy_database",
)
