"""Spelling variants against comparing all words, letter by letter. All texts are made up."""

import random
import re
import zlib
from collections import Counter

from ventamart.llm import spelling


def plain_words(rows):
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            checksum = zlib.crc32(f"{doc_id}:{run}".encode())
            if checksum % 97 == 0:
                run = run[:checksum % len(run)] + run[checksum % len(run) + 1:]
            found[run] += 1
    return {word: n for word, n in found.items() if len(word) >= 5 and n >= 3}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, letter in enumerate(a) if letter != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_variants(rows):
    words = plain_words(rows)
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 2 * words[word]:
            forms[word] = best
    found = []
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.append((word, n, len(near[word]), form, words.get(form), root))
    return sorted(found, key=str)


def variants(spark, folder):
    return sorted((tuple(row) for row in spelling.document_spelling_variants(spark, folder)
                   .select("word", "n", "n_near", "form", "form_n", "root").collect()), key=str)


def test_variants_equal_comparing_all_words(spark, documents):
    random.seed(11)
    letters = "abÀéÿ"
    words = ["".join(random.choices(letters, k=random.choice([4, 5, 6, 7, 8, 17]))) for _ in range(150)]
    words += [word[:i] + random.choice(["", "b", "éa"]) + word[i + 1:] for word in words for i in (0, 3, -2)]
    words += ["a" * n for n in (5, 6, 7, 64, 65, 300, 301)] + ["Großen", "GROßEN", "x×y÷z"]
    weights = [1 / (1 + place % 40) for place in range(len(words))]
    rows = [(i, ". ".join(random.choices(words, weights, k=60)), "en", "a") for i in range(120)]
    rows += [(i, " ".join(words[-10:]), "en", "a") for i in (200, 200, 201, 202)]
    rows += [(300, None, None, None), (301, "", "en", "a"), (302, "1234 5678", "en", "a")]
    folder, _ = documents(rows)
    expected = plain_variants([row[:2] for row in rows])
    assert sum(row[3] is not None for row in expected) > 50
    assert variants(spark, folder) == expected


def test_long_runs_and_no_words(spark, documents):
    # Words of thousands of letters that differ in one.
    long = "".join(random.Random(3).choices("abcdefgh", k=5000))
    rows = [(i, f"{long} {long[:2500]}x{long[2501:]} {long[:-1]}", "en", "a") for i in range(3)]
    folder, _ = documents(rows)
    assert variants(spark, folder) == plain_variants([row[:2] for row in rows])
    folder, _ = documents([(1, None, "en", "a")])
    assert variants(spark, folder) == []


def test_words_are_not_broadcast(spark, tmp_path):
    folder = str(tmp_path / "words")
    spark.createDataFrame([("casas",), ("casos",)], "word string").write.parquet(folder)
    pairs = spelling.neighbours(spark.read.parquet(folder))
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.where("a <> b").count() == 1
