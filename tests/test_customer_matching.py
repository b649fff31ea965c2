"""Customers entered twice, against comparing every pair. All names are made up."""

import random
from decimal import Decimal

import pytest

from ventamart.plans import customer_matching
from ventamart.plans.customer_matching import comparable_name, repeated_customers

COLUMNS = "cliente string, nombre string, zona string, saldo decimal(19,4)"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def groups(entries):
    """{code: codes of its group} for entries (code, comparable name, zone)."""
    group = {code: {code} for code, *_ in entries}
    for code, name, zone in entries:
        for other, other_name, other_zone in entries:
            if zone == other_zone and distance(name, other_name) <= 2 and group[code] is not group[other]:
                group[code] |= group[other]
                for member in group[other]:
                    group[member] = group[code]
    return group


@pytest.mark.parametrize("letters,lengths,n", [("ab", range(0, 9), 60), ("abcdef", range(5, 12), 250)])
def test_equals_comparing_every_pair(spark, letters, lengths, n):
    draw = random.Random(7)
    names = ["".join(draw.choices(letters, k=draw.choice(lengths))) for _ in range(n)]
    for name in names[: n // 3]:  # copies with up to three edits
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(name) + 1)
            name = name[:at] + draw.choice(["", draw.choice(letters)]) + name[at + draw.randrange(2):]
        names.append(name)
    entries = [(f"C{i:03d}", name, draw.choice("XYZ")) for i, name in enumerate(names)]
    found = repeated_customers(spark.createDataFrame([(*entry, Decimal(1)) for entry in entries], COLUMNS)).collect()
    assert {(r.cliente, r.principal, r.entradas, int(r.saldo_grupo)) for r in found} == {
        (code, min(group), len(group), len(group)) for code, group in groups(entries).items() if len(group) > 1}


def test_spelling_zone_and_missing_values(spark):
    rows = [("B2", "José  Núñez-Pérez", "z1 ", None), ("B1", "JOSE NUNEZ PEREZ.", "Z1", None),
            ("C1", "jose nunez perez", "z2", Decimal(5)), ("C2", None, "Z1", Decimal(5)), ("C3", None, "Z1", Decimal(5)),
            ("C4", "jose nunez perez", None, Decimal(5)), ("C5", "jose nunez perez", None, Decimal(5))]
    found = repeated_customers(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, found)) == [("B1", "JOSE NUNEZ PEREZ.", "B1", 2, None), ("B2", "José  Núñez-Pérez", "B1", 2, None)]
    assert repeated_customers(spark.createDataFrame([], COLUMNS)).count() == 0


def test_comparable_names(spark):
    names = ["  ÁÉ́Ñ--ü  3ª.", "...", "İzmir"]
    found = spark.createDataFrame([(n,) for n in names], "n string").select(comparable_name("n")).collect()
    assert [r[0] for r in found] == ["aen u 3ª", "", "izmir"]


def test_names_meet_in_few_rows_and_are_not_broadcast(spark):
    assert len(spark.range(1).select(customer_matching._placements()).first()[0]) == 29
    names = spark.createDataFrame([("A", "Z", "jose nunez"), ("B", "Z", "jose nunes")], "id string, zona_k string, clave string")
    pairs = customer_matching.alike_names(names)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.collect() == [("A", "B")]
