"""The six dimensions of the sales mart: declared specs and candidate rows.

Each ``*_candidates`` function derives the rows a load would insert, before
skipping natural keys already stored. Codes match ignoring case and trailing
spaces; labels and texts are kept as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, ShortType, StringType

from ..functions import (
    canon, delay_class, delivery_delay, grade_label, month_name, nps_class, quarter_label,
    semester_label, weekday_name,
)
from ..operators.rules import ColumnSpec, TableSpec
from ..sources import SalesSource
from .sales import code_table

S = StringType()

DIM_CLIENTE = TableSpec("dim_cliente", "key_cliente", (
    ColumnSpec("razon_social", S, 50), ColumnSpec("tipo_cliente", S, 50),
    ColumnSpec("categoria", S, 50), ColumnSpec("zona", S, 50), ColumnSpec("ciudad", S, 50),
    ColumnSpec("id_cliente", S),
), natural_key="id_cliente")

DIM_EFICIENCIA = TableSpec("dim_eficiencia", "key_eficiencia", (
    ColumnSpec("tipo_plazo", S, 50), ColumnSpec("plazo", IntegerType()),
    ColumnSpec("id_plazo", IntegerType()),
), natural_key="id_plazo")

DIM_ORGANIZACION = TableSpec("dim_organizacion", "key_organizacion", (
    ColumnSpec("sectorista", S, 50), ColumnSpec("sucursal", S, 50), ColumnSpec("id_personal", S),
), natural_key="id_personal")

DIM_PRODUCTO = TableSpec("dim_producto", "key_producto", (
    ColumnSpec("marca", S, 50), ColumnSpec("linea", S, 50), ColumnSpec("proveedor", S, 50),
    ColumnSpec("producto", S, 50), ColumnSpec("id_producto", S),
), natural_key="id_producto")

DIM_SATISFACCION = TableSpec("dim_satisfaccion", "key_satisfaccion", (
    ColumnSpec("nps", S, 15), ColumnSpec("valor", ShortType(), value_range=(0, 255)),
    ColumnSpec("id_valor", ShortType(), value_range=(0, 255)),
), natural_key="id_valor")

DIM_TIEMPO = TableSpec("dim_tiempo", "key_tiempo", (
    ColumnSpec("anual", IntegerType()), ColumnSpec("semestre", S, 15),
    ColumnSpec("trimestre", S, 15), ColumnSpec("mes", S, 15), ColumnSpec("dia_semana", S, 15),
    ColumnSpec("id_fecha", DateType()),
), natural_key="id_fecha")

DIM_SPECS: dict[str, TableSpec] = {s.name: s for s in (
    DIM_CLIENTE, DIM_EFICIENCIA, DIM_ORGANIZACION, DIM_PRODUCTO, DIM_SATISFACCION, DIM_TIEMPO)}


def customer_candidates(src: SalesSource, cliente: DataFrame | None = None) -> DataFrame:
    """Customers with zone, city and a type in code table '01'; any broken link drops one."""
    cust = (cliente if cliente is not None else src.cliente).select(
        "cliente", "nombre", "calificacion",
        canon("zona").alias("zona_k"), canon("tipo_cliente").alias("valor_k"))
    zones = src.zona.select(canon("zona").alias("zona_k"), canon("id_ciudad").alias("ciudad_k"),
                            F.col("descripcion").alias("zona"))
    cities = src.ciudad.select(canon("id_ciudad").alias("ciudad_k"), F.col("nombre").alias("ciudad"))
    types = code_table(src, "01").select("valor_k", F.col("descripcion").alias("tipo_cliente"))
    return (cust.join(zones, "zona_k").join(cities, "ciudad_k").join(types, "valor_k")
            .select(F.col("nombre").alias("razon_social"), "tipo_cliente",
                    grade_label("calificacion", "ALTA", "MEDIA").alias("categoria"),
                    "zona", "ciudad", F.col("cliente").alias("id_cliente")))


def delivery_efficiency_candidates(src: SalesSource, documento: DataFrame | None = None) -> DataFrame:
    """Distinct delivery delays (days from promised to actual date) with their class."""
    docs = documento if documento is not None else src.documento
    plazos = docs.select(delivery_delay().alias("plazo")).distinct()
    return plazos.select(delay_class("plazo").alias("tipo_plazo"), "plazo",
                         F.col("plazo").alias("id_plazo"))


def organization_candidates(src: SalesSource) -> DataFrame:
    """Each salesperson whose store exists in code table '04', with the store's name."""
    staff = src.personal.select("personal", "nombre", canon("id_tienda").alias("valor_k"))
    stores = code_table(src, "04").select("valor_k", F.col("descripcion").alias("sucursal"))
    return (staff.join(stores, "valor_k")
            .select(F.col("nombre").alias("sectorista"), "sucursal",
                    F.col("personal").alias("id_personal")))


def product_candidates(src: SalesSource) -> DataFrame:
    """Products flattened with brand, line and supplier descriptions (inner lookups)."""
    prod = src.producto.select("producto", F.col("descripcion").alias("p_desc"),
                               canon("marca").alias("marca_k"))
    brand = src.marca.select(canon("marca").alias("marca_k"), F.col("descripcion").alias("marca"),
                             canon("linea").alias("linea_k"), canon("proveedor").alias("prov_k"))
    line = src.linea.select(canon("linea").alias("linea_k"), F.col("descripcion").alias("linea"))
    supplier = src.proveedor.select(canon("proveedor").alias("prov_k"),
                                    F.col("razon_social").alias("proveedor"))
    return (prod.join(brand, "marca_k").join(line, "linea_k").join(supplier, "prov_k")
            .select("marca", "linea", "proveedor", F.col("p_desc").alias("producto"),
                    F.col("producto").alias("id_producto")))


def satisfaction_candidates(src: SalesSource, documento: DataFrame | None = None) -> DataFrame:
    """Distinct survey scores (null included) with their Net Promoter class."""
    docs = documento if documento is not None else src.documento
    scores = docs.select(F.col("satisfaccion").alias("valor")).distinct()
    return scores.select(nps_class("valor").alias("nps"), "valor",
                         F.col("valor").alias("id_valor"))


def calendar_dates(src: SalesSource, documento: DataFrame | None = None,
                   cronograma: DataFrame | None = None) -> DataFrame:
    """Distinct calendar dates of document dates and of non-null payment times.

    Dates are made distinct before any label is formatted.
    """
    docs = documento if documento is not None else src.documento
    plan = cronograma if cronograma is not None else src.cronograma
    doc_days = docs.select(F.to_date("fecha").alias("id_fecha"))
    pay_days = plan.filter(F.col("fepago").isNotNull()).select(F.to_date("fepago").alias("id_fecha"))
    return doc_days.unionByName(pay_days).distinct()


def calendar_labels(days: DataFrame, lang: str = "en") -> DataFrame:
    d = F.col("id_fecha")
    return days.select(F.year(d).alias("anual"), semester_label(d).alias("semestre"),
                       quarter_label(d).alias("trimestre"), month_name(d, lang).alias("mes"),
                       weekday_name(d, lang).alias("dia_semana"), "id_fecha")


def calendar_from_dates_df(src: SalesSource, lang: str = "en") -> DataFrame:
    """Sparse calendar: one row per day with a document or a payment, with period labels."""
    return calendar_labels(calendar_dates(src), lang)


def register_calendar_view(src: SalesSource, name: str = "v_datos_dim_tiempo",
                           lang: str = "en") -> DataFrame:
    """Register the sparse calendar as a temporary view (the time load's source)."""
    calendar = calendar_from_dates_df(src, lang)
    calendar.createOrReplaceTempView(name)
    return calendar


def time_candidates(src: SalesSource, lang: str = "en") -> DataFrame:
    return calendar_from_dates_df(src, lang)


CANDIDATES = {
    "dim_cliente": customer_candidates,
    "dim_eficiencia": delivery_efficiency_candidates,
    "dim_organizacion": organization_candidates,
    "dim_producto": product_candidates,
    "dim_satisfaccion": satisfaction_candidates,
    "dim_tiempo": time_candidates,
}
