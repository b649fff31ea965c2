"""Declared schemas of the raw invoicing extract (twelve tables)."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, ShortType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(19, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
TS = TimestampNTZType()

SOURCE_SCHEMAS: dict[str, StructType] = {
    "ciudad": _schema(("id_ciudad", S), ("nombre", S)),
    "zona": _schema(("zona", S), ("descripcion", S), ("id_ciudad", S)),
    "multitabla": _schema(("tipo", S), ("valor", S), ("descripcion", S)),
    "linea": _schema(("linea", S), ("descripcion", S)),
    "proveedor": _schema(("proveedor", S), ("razon_social", S)),
    "marca": _schema(("marca", S), ("descripcion", S), ("linea", S), ("proveedor", S)),
    "personal": _schema(("personal", S), ("nombre", S), ("id_tienda", S)),
    "cliente": _schema(
        ("cliente", S), ("nombre", S), ("ruc", S), ("saldo", MONEY), ("calificacion", S),
        ("credito", BooleanType()), ("zona", S), ("tipo_cliente", S), ("fecha_alta", TS),
    ),
    "producto": _schema(("producto", S), ("descripcion", S), ("marca", S)),
    "documento": _schema(
        ("documento", S), ("tipo_doc", S), ("cliente", S), ("personal", S), ("fecha", TS),
        ("fecha_programada", TS), ("fecha_entrega", TS), ("satisfaccion", ShortType()),
        ("condicion_pago", S), ("fecha_registro", TS), ("observacion", S),
    ),
    "detadoc": _schema(
        ("documento", S), ("tipo_doc", S), ("item", IntegerType()), ("producto", S),
        ("cantidad", IntegerType()), ("prec_unit", MONEY),
    ),
    "cronograma": _schema(
        ("documento", S), ("tipo_doc", S), ("cuota", ShortType()), ("fecha_vence", DateType()),
        ("fepago", TS), ("monto", MONEY),
    ),
    "compra": _schema(
        ("compra", S), ("producto", S), ("fecha_recepcion", TS), ("cantidad", IntegerType()),
        ("costo_unit", MONEY),
    ),
}

# Columns each table promises are never null; a row breaking this is rejected at ingest.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "ciudad": ("id_ciudad",),
    "zona": ("zona",),
    "multitabla": ("tipo", "valor"),
    "linea": ("linea",),
    "proveedor": ("proveedor",),
    "marca": ("marca",),
    "personal": ("personal",),
    "cliente": ("cliente",),
    "producto": ("producto",),
    "documento": ("documento", "tipo_doc"),
    "detadoc": ("documento", "tipo_doc"),
    "cronograma": ("documento", "tipo_doc", "cuota"),
}

# The tables of the invoicing extract; purchases (compra) come from another system.
SOURCE_TABLES: tuple[str, ...] = (
    "documento", "detadoc", "cronograma", "cliente", "producto", "marca", "linea",
    "proveedor", "zona", "ciudad", "personal", "multitabla",
)
