"""Build small source folders from hand-written rows.

All names, codes and amounts in these rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from ventamart.sources import SOURCE_SCHEMAS, SOURCE_TABLES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str | int | None) -> Decimal | None:
    return None if text is None else Decimal(str(text))


def make_source(spark, **tables) -> str:
    """Write each given table (list of dicts, missing columns null) and empty others."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCE_TABLES:
        schema = SOURCE_SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def doc(documento, tipo_doc, fecha=None, cliente=None, **extra) -> dict:
    return {"documento": documento, "tipo_doc": tipo_doc, "cliente": cliente,
            "fecha": ts(fecha) if isinstance(fecha, str) else fecha, **extra}


def line(documento, tipo_doc, producto, cantidad, prec_unit, item=1) -> dict:
    return {"documento": documento, "tipo_doc": tipo_doc, "item": item, "producto": producto,
            "cantidad": cantidad, "prec_unit": money(prec_unit)}
