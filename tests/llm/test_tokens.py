"""Token ids and counts against the tokenizers library, and decoding as a round trip."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from ventamart.llm import bytepair, encoding, token_counts
from ventamart.llm.bytepair import Vocabulary, tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    random.seed(4)
    some = ["", None, " ", "  \n x", "a<|endoftext|>  b", "it's we'll they'rent 'd ''s", "a" * 3000,
            "你好 \U0001f600 ß́ \x85　x", "12 345\t6"]
    return some + ["".join(random.choices("aeinrsthl' \n.1é=-", k=random.randint(1, 60)))
                   for _ in range(3000)]


def test_ids_counts_and_round_trip(spark, texts):
    library = Tokenizer.from_file(PATH)
    expected = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    frame = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)],
                                  "i int, text string, decoded string").repartition(4)
    frame = encoding.with_token_ids(frame, PATH)
    frame = token_counts.with_token_count(encoding.with_decoded_text(frame, PATH), PATH)
    rows = frame.orderBy("i").collect()
    assert [r.token_ids for r in rows] == expected
    assert [r.n_tokens for r in rows] == [len(ids) for ids in expected]
    assert [r.decoded for r in rows] == [t or "" for t in texts]


def test_checksums_in_one_step(spark, texts):
    library = Tokenizer.from_file(PATH)
    ids = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = encoding.with_checksums(frame, PATH).orderBy("i").select("coding.*").collect()
    assert [tuple(row) for row in found] == [
        (len(x), digest(",".join(map(str, x))), digest(library.decode(x, skip_special_tokens=False))) for x in ids]


def test_worker_memory_starts_afresh(monkeypatch, texts):
    monkeypatch.setattr(encoding, "WORD_BYTES", 9000)
    monkeypatch.setattr(bytepair, "PAIR_BYTES", 9000)
    monkeypatch.setattr(token_counts, "MEMORY", 50)
    vocabulary = Vocabulary.read(PATH)
    ids = encoding.Coder(vocabulary).encode(texts).to_pylist()
    assert token_counts.count_tokens(texts, token_counts._WordCounts(vocabulary)) == list(map(len, ids))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "text string")
    assert encoding.with_token_ids(token_counts.with_token_count(frame, PATH), PATH).count() == 0
