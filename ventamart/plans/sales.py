"""Shared views of the sales source with canonical join keys.

Codes are matched the way the source database matched them: ignoring case and
trailing spaces. Each view adds the canonical key columns once (``*_k``) so joins
are plain equi-joins that Spark can hash-partition, and so the stored spelling
stays available for output.

Scale notes: ``detadoc`` (lines) and ``documento`` (headers) both grow with the
data; their join is a shuffle join on the document key. Reports that aggregate
header attributes first aggregate lines per document key (a map-side partial
aggregation), so the join shuffles one row per document instead of one per line.
Read from a bucketed catalog (``catalog:<database>``, see
``sources.staging``), the key columns are the stored bucket columns and neither
the aggregation nor the join shuffles at all.
Lookup tables (zone, city, brand, line, supplier, staff, code table) are small
fixed tables; Spark broadcasts them from their file-size statistics and adaptive
execution confirms that choice from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import amount, canon
from ..operators.spread import parts_for
from ..sources import SalesSource

DOC_KEY = ["doc_k", "tipo_k"]


def headers(src: SalesSource) -> DataFrame:
    """``documento`` with canonical document, type, customer and staff keys."""
    return src.keyed("documento").select(
        "*",
        canon("cliente").alias("cli_k"),
        canon("personal").alias("per_k"),
    )


def lines(src: SalesSource) -> DataFrame:
    """``detadoc`` with canonical document, type and product keys and the line amount."""
    return src.keyed("detadoc").select(
        "*",
        canon("producto").alias("prod_k"),
        amount().alias("importe"),
    )


def document_parts(src: SalesSource, *names: str) -> int:
    """Partitions in which the tables ``names`` meet on the document key; 0 if they are stored bucketed on it."""
    return 0 if src.database else parts_for(*[src.table(name).count() for name in names])


def line_totals_per_document(line_df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Pre-aggregate lines per canonical document key (plus optional extra keys).

    ``venta`` skips null amounts and is null when no line has one; ``lineas`` counts
    every line, repeats included.
    """
    keys = DOC_KEY + (extra_keys or [])
    return line_df.groupBy(*keys).agg(
        F.sum("importe").alias("venta"),
        F.count(F.lit(1)).alias("lineas"),
    )


def product_sales(src: SalesSource, header_cols: dict[str, Column] | None = None,
                  where: Column | None = None) -> DataFrame:
    """Lines with a header, summed per (header attributes, canonical product).

    ``header_cols`` are named expressions over the header (year, month, ...); ``where``
    chooses headers. Lines meet their header once and are then summed per group and
    product, so a product on a large share of the lines reaches any product lookup as
    a few rows, not as a hot key.
    """
    header_cols = header_cols or {}
    docs = headers(src) if where is None else headers(src).filter(where)
    docs = docs.select(*DOC_KEY, *[c.alias(n) for n, c in header_cols.items()])
    return (lines(src).select(*DOC_KEY, "prod_k", "importe").join(docs, DOC_KEY)
            .groupBy(*header_cols.keys(), "prod_k")
            .agg(F.sum("importe").alias("venta"), F.count(F.lit(1)).alias("lineas")))


def products(src: SalesSource) -> DataFrame:
    """``producto`` with canonical product and brand keys."""
    return src.producto.select(
        "*", canon("producto").alias("prod_k"), canon("marca").alias("marca_k"))


def brands(src: SalesSource) -> DataFrame:
    return src.marca.select(
        "*", canon("marca").alias("marca_k"), canon("linea").alias("linea_k"),
        canon("proveedor").alias("prov_k"))


def code_table(src: SalesSource, tipo: str) -> DataFrame:
    """Rows of the generic code table of one ``tipo`` with the canonical ``valor``."""
    return (src.multitabla
            .filter(canon("tipo") == F.lit(tipo).cast("string"))
            .select("*", canon("valor").alias("valor_k")))


def product_hierarchy(src: SalesSource) -> DataFrame:
    """Product → brand → product line and supplier, looked up with left joins.

    One row per product row; a broken link leaves the looked-up columns null.
    """
    p = products(src).select("prod_k", "marca_k", F.col("marca").alias("p_marca"))
    b = brands(src).select("marca_k", "linea_k", "prov_k")
    lin = src.linea.select(canon("linea").alias("linea_k"),
                           F.col("descripcion").alias("linea_desc"))
    prov = src.proveedor.select(canon("proveedor").alias("prov_k"),
                                F.col("razon_social").alias("prov_razon_social"))
    return (p.join(b, "marca_k", "left")
             .join(lin, "linea_k", "left")
             .join(prov, "prov_k", "left"))


def customer_geography(src: SalesSource) -> DataFrame:
    """Customer → zone → city with left joins: one row per customer row."""
    c = src.cliente.select(F.col("cliente").alias("c_cliente"),
                           canon("cliente").alias("cli_k"),
                           canon("zona").alias("zona_k"))
    z = src.zona.select(canon("zona").alias("zona_k"), canon("id_ciudad").alias("ciudad_k"))
    ci = src.ciudad.select(canon("id_ciudad").alias("ciudad_k"),
                           F.col("nombre").alias("ciudad_nombre"))
    return c.join(z, "zona_k", "left").join(ci, "ciudad_k", "left")
