"""Customers entered more than once under slightly different names.

Two entries are alike if they have the same zone and their names differ by at most two letters.
Comparing all names of a zone would grow with its square. Instead a name is cut into four parts.
Two edits leave at least two parts as they are, moved by two places at most, so alike names share
two parts at nearby places. Names meet on the first two, and only such pairs are compared letter by
letter.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import canon
from ..operators.components import connected_components
from ..operators.indexing import stable
from ..operators.skew import hot_keys, salted_lookup_join
from ..sources import SalesSource

JOB_NAMES = ("customers_entered_twice",)

EDITS = 2
PARTS = EDITS + 2


def _plain_letters() -> tuple[str, str]:
    """Lower-case letters with an accent, and the same letters without it."""
    pairs = [(letter, unicodedata.normalize("NFD", letter)[0]) for letter in map(chr, range(0xC0, 0x2000))
             if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1]
    return "".join(letter for letter, _ in pairs), "".join(plain for _, plain in pairs)


def comparable_name(name: str) -> Column:
    """Lower case, no accents, one space for everything between letters and digits, none at the ends."""
    bare = F.translate(F.regexp_replace(F.lower(name), r"\p{M}+", ""), *_plain_letters())
    return F.trim(F.regexp_replace(bare, r"[^\p{L}\p{Nd}]+", " "))


def _placements() -> Column:
    """Every way in which a name can hold the first two unchanged parts of one that is ``shorter`` letters shorter.

    The parts ``i`` and ``j`` lie ``x`` and ``y`` places further right. Every part before ``i`` and
    between the two has an edit, and the edits before, between and after them account for the
    moves. A letter added between two parts counts as an edit of the second one.
    """
    moves = range(-EDITS, EDITS + 1)
    edits = lambda parts, move: max(parts, abs(move)) if parts else 0 if move == 0 else EDITS + 1
    found = [(shorter, i, j, x, y) for shorter in range(EDITS + 1) for i, j in combinations(range(PARTS), 2)
             for x in moves for y in moves
             if edits(i, x) + edits(j - i - 1, y - x) + abs(shorter - y) <= EDITS]
    names = ("shorter", "i", "j", "x", "y")
    return F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)]) for row in found])


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids whose ``clave`` differs by at most two edits within one ``zona_k``.

    ``names`` holds one row per zone and name: id, zona_k, clave.
    """
    length = F.length("clave") - F.col("shorter")
    start = lambda part: F.floor(part * length / PARTS).cast("int")
    piece = lambda part, move: F.substring("clave", start(part) + move + 1, start(part + 1) - start(part))
    i, j, x, y = map(F.col, "ijxy")
    inside = ((length >= 0) & (start(i) + x >= 0) & (start(j) + y >= 0)
              & (start(i + 1) + x <= F.length("clave")) & (start(j + 1) + y <= F.length("clave")))
    held = (names.select("id", "zona_k", "clave", F.inline(_placements())).where(inside)
            .select("id", "clave", "shorter", (x.eqNullSafe(0) & y.eqNullSafe(0)).alias("in_place"),
                    F.xxhash64("zona_k", length, i, j, piece(i, x), piece(j, y)).alias("parts"), "zona_k"))
    own = held.where("shorter = 0 and in_place").select(
        "parts", F.col("id").alias("a"), F.col("clave").alias("_a"), F.col("zona_k").alias("_zone"))
    # Of two names of equal length each finds the other; one of the two findings is enough.
    once = (F.length("clave") > F.length("_a")) | (F.col("a") < F.col("id"))
    near = F.levenshtein("_a", "clave", EDITS) >= 0
    # Names take far more room here than in their table, whose size would have them broadcast.
    return (own.join(held.hint("merge"), "parts").where((F.col("_zone") == F.col("zona_k")) & once & near)
            .select("a", F.col("id").alias("b")).distinct())


def repeated_customers(cliente: DataFrame) -> DataFrame:
    """Entries alike directly or through others, with their group's first code, size and balance.

    Equal names of a zone are one name from the start, however many entries share it. Entries
    without name or zone are like nothing.
    """
    entries = (cliente.where("nombre is not null and zona is not null")
               .select("cliente", "nombre", "saldo", canon("zona").alias("zona_k"), comparable_name("nombre").alias("clave"))
               .withColumn("_name", F.concat_ws("|", "clave", "zona_k")))
    names = stable(entries.groupBy("_name", "zona_k", "clave").agg(
        F.min("cliente").alias("id"), F.count(F.lit(1)).alias("n"), F.sum("saldo").alias("saldo")))
    # Every name goes by its first code, so the smallest node of a group is the group's first code.
    roots = connected_components(alike_names(names)).select(F.col("node").alias("id"), "root")
    members = names.join(roots, "id", "left").select("_name", "n", "saldo", F.coalesce("root", "id").alias("principal"))
    groups = (members.groupBy("principal").agg(F.sum("n").alias("entradas"), F.sum("saldo").alias("saldo_grupo"))
              .where("entradas > 1"))
    found = members.select("_name", "principal").join(groups, "principal")
    return (salted_lookup_join(entries.select("cliente", "nombre", "_name"), found, "_name",
                               hot_keys(entries, "_name")["_name"], "inner")
            .select("cliente", "nombre", "principal", "entradas", F.col("saldo_grupo").cast("decimal(38,4)").alias("saldo_grupo")))


def customers_entered_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that seem to be entered more than once, with the balance of all their entries."""
    return repeated_customers(SalesSource(spark, source_dir).cliente)
