"""Column expressions shared by the reports and loads.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and push down where Spark can push them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- codes

def canon(c: ColumnOrName) -> Column:
    """Canonical spelling of a code: upper case, trailing spaces removed.

    The source database compared codes ignoring case and trailing spaces (leading
    spaces and accents count), so every join and lookup on a code uses this form.
    """
    return F.upper(F.rtrim(_col(c)))


# ---------------------------------------------------------------- amounts

def amount(quantity: ColumnOrName = "cantidad", price: ColumnOrName = "prec_unit") -> Column:
    """Line amount ``cantidad * prec_unit``: exact decimal(30,4), null if either is null."""
    return _col(quantity) * _col(price)


# ---------------------------------------------------------------- dates

def ts_literal(text: str) -> Column:
    """A time-zone-free timestamp literal (constant-folded, so filters push down)."""
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: str | _dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def in_period(ts: ColumnOrName, start: str, end: str) -> Column:
    """``start <= ts < end`` as a half-open range, which reaches the Parquet scan.

    ``year(ts) = y`` cannot be pushed down; a range on the raw column can.
    """
    return (_col(ts) >= ts_literal(start)) & (_col(ts) < ts_literal(end))


def year_range(year: int) -> tuple[str, str]:
    return f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00"


def quarter_range(year: int, quarter: int) -> tuple[str, str]:
    first_month = 3 * (quarter - 1) + 1
    start = f"{year:04d}-{first_month:02d}-01 00:00:00"
    end = (f"{year + 1:04d}-01-01 00:00:00" if quarter == 4
           else f"{year:04d}-{first_month + 3:02d}-01 00:00:00")
    return start, end


# English names, as the default session language of the source database prints them.
WEEKDAYS_EN = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS_EN = ("January", "February", "March", "April", "May", "June", "July", "August",
             "September", "October", "November", "December")
# Spanish names, for a mart whose reports are read in Spanish.
WEEKDAYS_ES = ("lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo")
MONTHS_ES = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
             "septiembre", "octubre", "noviembre", "diciembre")


def weekday_name(d: ColumnOrName, lang: str = "en") -> Column:
    """Full weekday name of a date or timestamp (``Friday``)."""
    d = _col(d)
    if lang == "en":
        return F.date_format(d, "EEEE")
    if lang == "es":
        # weekday(): Monday = 0
        return F.element_at(F.array(*[F.lit(x) for x in WEEKDAYS_ES]),
                            (F.weekday(d) + 1).cast("int"))
    raise ValueError(f"unsupported language {lang!r}")


def month_name(d: ColumnOrName, lang: str = "en") -> Column:
    """Full month name of a date or timestamp (``June``)."""
    d = _col(d)
    if lang == "en":
        return F.date_format(d, "MMMM")
    if lang == "es":
        return F.element_at(F.array(*[F.lit(x) for x in MONTHS_ES]), F.month(d))
    raise ValueError(f"unsupported language {lang!r}")


def semester_label(d: ColumnOrName) -> Column:
    """``2006-S1`` for quarters 1-2, ``2006-S2`` otherwise."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-S"),
                    F.when(F.quarter(d) < 3, F.lit("1")).otherwise(F.lit("2")))


def quarter_label(d: ColumnOrName) -> Column:
    """``2006-T3``."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-T"), F.quarter(d).cast("string"))


def month_label(d: ColumnOrName) -> Column:
    """``2006-07``."""
    return F.date_format(_col(d), "yyyy-MM")


def day_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (midnights crossed)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def delivery_delay(df_prefix: str = "") -> Column:
    """``plazo``: days from promised to actual delivery date; negative when early."""
    return day_diff(f"{df_prefix}fecha_programada", f"{df_prefix}fecha_entrega")


# ---------------------------------------------------------------- bands and labels

def delay_class(plazo: ColumnOrName) -> Column:
    """Delivery-efficiency class; a null delay falls to the last band, as in the source."""
    p = _col(plazo)
    return (F.when(p <= 0, "BUENO").when(p <= 2, "REGULAR").when(p <= 5, "MALO")
            .otherwise("MUY MALO"))


def nps_class(score: ColumnOrName) -> Column:
    """Net Promoter class of a survey score; null and out-of-scale scores fall to the last band."""
    s = _col(score)
    return F.when(s < 7, "DETRACTORES").when(s < 9, "REGULARES").otherwise("PROMOTORES")


def grade_label(grade: ColumnOrName, label_a: str, label_b: str, other: str = "NORMAL") -> Column:
    """Label a customer grade, compared ignoring case and trailing spaces."""
    g = canon(grade)
    return F.when(g == "A", label_a).when(g == "B", label_b).otherwise(other)


def is_answer(score: ColumnOrName) -> Column:
    """A survey answer is a score within 0..10; null and sentinels such as 99 are not."""
    s = _col(score)
    return s.between(0, 10)


def nps_value(promoters: ColumnOrName, detractors: ColumnOrName, answers: ColumnOrName) -> Column:
    """``100 * (promoters - detractors) / answers`` as a double; null with no answers."""
    a = _col(answers)
    return F.when(a > 0, F.lit(100.0) * (_col(promoters) - _col(detractors)).cast("double")
                  / a.cast("double"))
