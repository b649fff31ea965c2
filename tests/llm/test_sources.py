"""Divergence between sources against its definition, term by term. All texts are made up."""

import random
import re
from collections import Counter

from ventamart.llm import source_divergence


def plain_divergence(rows, min_documents=3, top=200):
    texts = {}
    for _, text, lang, source in rows:
        found = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in
                        re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        texts.setdefault(lang or "", {}).setdefault(source or "", []).append(found)
    result = []
    for lang, sources in texts.items():
        spread = Counter(term for group in sources.values() for found in group for term in found)
        kept = [term for term, n in spread.items() if n >= min_documents]

        def shares(groups):
            counts = sum(groups, Counter())
            total = sum(counts[term] for term in kept)
            return counts, {t: 1 + 10 ** 9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        _, whole = shares([found for group in sources.values() for found in group])
        own = {source: shares(group) for source, group in sources.items()}
        value = lambda p, q: (p - q) ** 2 // q
        for source, (counts, p) in own.items():
            pairs = [(-sum(value(p[t], q[t]) for t in kept), other.encode())
                     for other, (_, q) in own.items() if other != source]
            terms = [(-value(p[t], whole[t]), t.encode()) for t in kept if counts[t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, source, part, item.decode(), -negative, rank)
                           for rank, (negative, item) in enumerate(items, 1)]
    return sorted(result)


def divergence(df, **settings):
    found = source_divergence.divergence(df, **settings)
    return sorted(tuple(row) for row in found.select("lang", "source", "part", "item", "value", "rank").collect())


def test_divergence_equals_its_definition(documents, monkeypatch):
    random.seed(12)
    monkeypatch.setattr(source_divergence, "HELD", 100)
    words = [a + b for a in ("Ba", "né", "日", "fo", "ZÉ") for b in ("r", "st", "-nd", "l0", "mi", "ß")]
    uses = {source: [random.random() ** 3 for _ in words] for source in "abcd"}
    rows = [(i, " ".join(random.choices(words, uses[s], k=40)), random.choice(["en", "fr"]), s)
            for i in range(90) for s in random.choice("abcd")]
    copy = rows[0][1]
    rows += [(100 + i, copy, "en", "abcd"[i % 4]) for i in range(30)] + [(7, copy, None, "a"), (8, copy, "en", None)]
    rows += [(200, None, "de", "a"), (201, "", "de", "b"), (202, "1 2", "fr", "only numbers"), (203, "once", "it", "a")]
    _, docs = documents(rows)
    assert divergence(docs) == plain_divergence(rows)
    assert divergence(docs, min_documents=1, top_terms=5) == plain_divergence(rows, 1, 5)


def test_no_documents(documents):
    _, docs = documents([])
    assert divergence(docs) == []
