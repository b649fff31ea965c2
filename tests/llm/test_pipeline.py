"""The whole pipeline on made-up documents: each stage's decisions, odd rows and empty tables."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from ventamart.llm.bytepair import tokenizer_file

from .conftest import EXTRA


def _corpus():
    """Made-up prose, junk, copies, a secret, and rows with nulls, by id."""
    random.seed(8)
    words = [a + b for a in ("ba", "ce", "di", "fo", "gu", "la") for b in ("r", "st", "nd", "lo", "mi", "ta")]
    prose = lambda: " ".join(random.choices(words, k=120)) + "."
    junk = lambda: " ".join(random.choice(words) + random.choice(["!!", "$$", "##"]) for _ in range(120))
    rows = [(i, junk() if i % 4 == 0 else prose(), "en", "ab"[i % 2]) for i in range(240)]
    rows += [(500, rows[1][1], None, None), (1, rows[1][1], "en", "b"), (None, prose(), "en", "a")]
    # A made-up password.
    rows += [(600, prose() + " password = hunter22x " + prose(), "en", "a")]
    return rows + [(700, None, None, None), (701, "", "en", "a")]


def test_stages_in_a_row(spark, documents):
    rows = _corpus()
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(240)], "doc_id long, quality int")
    folder, docs = documents(rows, labels=labels)
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "token_ids"]
    result = found.collect()
    kept = {r.doc_id for r in result}
    assert not kept & {i for i in range(240) if i % 4 == 0} and 500 not in kept
    # Source a weighs 5 and b 2: all good documents of a are taken, and b is cut.
    assert {i for i in range(240) if i % 4 == 2} <= kept
    words = {s: sum(len(r.text.split()) for r in result if r.source == s) for s in "ab"}
    assert abs(words["a"] / sum(words.values()) - 5 / 7) < 0.02
    assert all(tuple(r)[5:-1] == EXTRA for r in result)
    assert all("hunter22x" not in r.text for r in result)
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert all(r.token_ids == library.encode(r.text, add_special_tokens=False).ids for r in result)


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    folder, docs = documents([], labels=labels)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns[:len(docs.columns)] == docs.columns and result.count() == 0
