"""Held-out quality of the forecast and the detractor model; segment and basket checks."""

import itertools
from collections import Counter
from pyspark.sql import functions as F

from ventamart.plans import basket

from .helpers import doc, line, make_source


def test_frequent_sets_match_brute_force(spark):
    baskets = [["A", "B", "C"], ["A", "B"], ["A", "c "], ["B", "C"], ["A", "B", "C", "D"], ["D"]]
    docs = [doc(str(i), "FA") for i in range(len(baskets))] + [doc("e", "FA")]
    lines = [line(str(i), "FA", p, 1, "1", item=j) for i, b in enumerate(baskets)
             for j, p in enumerate(b)] + [line("e", "FA", None, 1, "1")]
    root = make_source(spark, documento=docs, detadoc=lines)
    got = {tuple(r["items"]): r.documentos
           for r in basket.frequent_product_sets(spark, root, min_support=0.3).collect()}
    counts = Counter()
    for b in baskets:
        items = sorted({p.strip().upper() for p in b})
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    n = len(baskets) + 1
    assert got == {c: v for c, v in counts.items() if v >= 0.3 * n}
