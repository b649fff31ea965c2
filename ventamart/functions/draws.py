"""Seeded pseudo-random draws as column expressions.

A draw is a function of ``(seed, table, column, row id)`` through ``xxhash64``,
so the same parameters give the same rows whatever the partitioning or the
number of executors, and a lost task recomputes exactly the same values. Only
integer and decimal arithmetic is used, so results do not depend on floating
point rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 1 << 62


def draw(seed: int, table: str, column: str, row_id: Column | str) -> Column:
    """A non-negative 62-bit hash of the draw's coordinates."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{table}:{column}"), rid), F.lit(_SPAN))


class Draws:
    """Draws for one generated table: ``Draws(seed, 'pacientes', 'id')``."""

    def __init__(self, seed: int, table: str, row_id: str = "id"):
        self.seed = seed
        self.table = table
        self.row_id = row_id

    def h(self, column: str) -> Column:
        return draw(self.seed, self.table, column, self.row_id)

    def integer(self, column: str, lo: int | Column, hi: int | Column) -> Column:
        """Uniform integer in ``lo..hi`` inclusive; bounds may be columns."""
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        width = (hi_c - lo_c + 1).cast("bigint")
        return (lo_c + F.pmod(self.h(column), width)).cast("bigint")

    def index(self, column: str, n: int | Column) -> Column:
        """Uniform 1-based index into ``n`` items (an ``int``, as ``element_at`` requires)."""
        n_c = n if isinstance(n, Column) else F.lit(n)
        return (F.pmod(self.h(column), n_c.cast("bigint")) + 1).cast("int")

    def choice(self, column: str, values: list[str] | tuple[str, ...]) -> Column:
        """Uniform choice among literal values."""
        return F.element_at(F.array(*[F.lit(v) for v in values]), self.index(column, len(values)))

    def weighted(self, column: str, values: list[str] | tuple[str, ...],
                 weights: list[int] | tuple[int, ...]) -> Column:
        """Choice with integer weights, as a chain over cumulative weights."""
        total = sum(weights)
        u = F.pmod(self.h(column), F.lit(total))
        expr = None
        cumulative = 0
        for value, weight in zip(values, weights):
            cumulative += weight
            cond = u < cumulative
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
        return expr

    def chance(self, column: str, numerator: int, denominator: int) -> Column:
        """True with probability ``numerator / denominator``."""
        return F.pmod(self.h(column), F.lit(denominator)) < numerator

    def money(self, column: str, lo_cents: int, hi_cents: int) -> Column:
        """Uniform amount with cents in ``lo_cents..hi_cents``, as decimal(12,2)."""
        return (self.integer(column, lo_cents, hi_cents).cast("decimal(12,0)")
                / F.lit(100)).cast("decimal(12,2)")

    def factor(self, column: str, lo_milli: int, hi_milli: int) -> Column:
        """Uniform factor with three decimals in ``[lo, hi]`` (given in thousandths)."""
        return (self.integer(column, lo_milli, hi_milli).cast("decimal(12,0)")
                / F.lit(1000)).cast("decimal(12,3)")

    def date_between(self, column: str, lo: Column, hi: Column) -> Column:
        """Uniform date in ``[lo, hi]``."""
        return F.date_add(lo, self.integer(column, 0, F.datediff(hi, lo)).cast("int"))

    def timestamp_back(self, column: str, end: Column, seconds: int | Column) -> Column:
        """Uniform timestamp in ``[end - seconds, end]`` (time-zone free)."""
        offset = self.integer(column, 0, seconds)
        return end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                        offset.cast("decimal(18,6)"))

    def digits(self, column: str, lo: int, hi: int) -> Column:
        return self.integer(column, lo, hi).cast("string")


def maybe(value: Column, condition: Column) -> Column:
    """``value`` where ``condition`` holds, else null."""
    return F.when(condition, value)
