"""BPE encoding by longest matches with backtracking, and decoding through an offset table.

An Aho-Corasick automaton finds the longest token at every place of a word. The encoder
takes it if it is compatible with the token before (the merges would leave both), else
the next shorter one, and steps back when none is left. A place that failed once is never
tried again, so the work is linear in the word, and the tokens are exactly those that
applying the merges in order gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import accumulate
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .bytepair import ENTRY_BYTES, WORD_BYTES, Vocabulary, in_groups, shared_vocabulary, tokenizer_file
from .corpus import read_table


#: Tokens that are turned into bytes at once.
DECODE_STEP = 100_000


class Encoder(dict):
    """Token ids of words as packed 32-bit numbers; remembers the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.matcher = ahocorasick.Automaton()
        for token in vocabulary.ids:
            self.matcher.add_word(token.decode("latin-1"), token)
        self.matcher.make_automaton()
        self.shorter: dict[bytes, bytes | None] = {}
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.held = 0
        for text, number in self.vocabulary.special.items():
            self[text] = np.int32(number).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = map(self.vocabulary.ids.__getitem__, self.tokens(word.encode("utf-8", "replace")))
        packed = np.fromiter(ids, np.int32).tobytes()
        self.held += getsizeof(word) + getsizeof(packed) + ENTRY_BYTES
        if self.held > WORD_BYTES:
            self._restart()
        self[word] = packed
        return packed

    def _shorter(self, token: bytes) -> bytes | None:
        """The longest token that is a proper beginning of ``token``."""
        if token not in self.shorter:
            self.shorter[token] = next((token[:end] for end in range(len(token) - 1, 0, -1)
                                        if token[:end] in self.vocabulary.ids), None)
        return self.shorter[token]

    def tokens(self, word: bytes) -> list[bytes]:
        text, compatible = word.decode("latin-1"), self.vocabulary.compatible
        taken, place, failed = [], 0, set()
        # Every byte is a token, so the next longest match always begins at the place given.
        matches = self.matcher.iter_long(text)
        while place < len(word):
            token = next(matches)[1]
            while token is None or place + len(token) in failed or (
                    taken and not compatible(taken[-1], token)):
                if token is None:
                    failed.add(place)
                    token = taken.pop()
                    place -= len(token)
                token = self._shorter(token)
                matches = None
            taken.append(token)
            place += len(token)
            if matches is None and place < len(word):
                matches = self.matcher.iter_long(text, place)
        return taken


class OffsetTable:
    """Byte strings in one array, with the offset at which each begins."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.offsets = np.array([0, *accumulate(map(len, strings))])

    def join(self, numbers: np.ndarray) -> bytes:
        """The strings with these numbers in a row, gathered in steps of bounded size."""
        parts = []
        for at in range(0, len(numbers), DECODE_STEP):
            step = numbers[at:at + DECODE_STEP]
            begins = self.offsets[step]
            lengths = self.offsets[step + 1] - begins
            stops = np.cumsum(lengths)
            places = np.arange(stops[-1]) + np.repeat(begins - (stops - lengths), lengths)
            parts.append(self.data[places].tobytes())
        return b"".join(parts)


class Coder:
    """Encoder and decoder of one vocabulary, made when first used."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.vocabulary)

    @cached_property
    def tokens(self) -> OffsetTable:
        """The bytes of every token, by id."""
        tokens = {number: token for token, number in self.vocabulary.ids.items()}
        tokens |= {number: text.encode() for text, number in self.vocabulary.special.items()}
        return OffsetTable([tokens.get(number, b"") for number in range(max(tokens) + 1)])

    @cached_property
    def decimals(self) -> OffsetTable:
        """Every id in decimal digits, with a comma."""
        return OffsetTable([b"%d," % number for number in range(len(self.tokens.offsets) - 1)])

    def encode(self, texts: list[str | None]) -> pa.Array:
        words, counts = self.vocabulary.words(texts)
        packed = [self.encoder[word] for word in words]
        sizes = np.concatenate(([0], np.cumsum([len(ids) for ids in packed], dtype=np.int64))) // 4
        ends = sizes[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    def decode(self, ids: np.ndarray) -> str:
        return self.tokens.join(ids).decode("utf-8", "replace")


def _lists(lists: pa.ListArray) -> Iterator[np.ndarray]:
    ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    return (ids[a:b] for a, b in zip(offsets, offsets[1:]))


@lru_cache(maxsize=1)
def _coder(vocabulary: Vocabulary) -> Coder:
    """The worker's encoder and decoder; they serve the next batches and tasks too."""
    return Coder(vocabulary)


def with_token_ids(df: DataFrame, tokenizer_path: str, text: str = "text",
                   name: str = "token_ids") -> DataFrame:
    """``df`` with each whole text's token ids; an empty list for null and empty texts.

    The ids are those of the ``tokenizers`` library without added special tokens; a
    special token's string inside a text becomes that token.
    """
    ship_package(df.sparkSession)
    shared = shared_vocabulary(df.sparkSession, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(shared.value)
        values = (text.as_py() for text in texts)
        return pa.concat_arrays([coder.encode(group) for group in in_groups(values)])

    return df.withColumn(name, encode(F.col(text)))


def with_decoded_text(df: DataFrame, tokenizer_path: str, ids: str = "token_ids",
                      name: str = "decoded") -> DataFrame:
    """``df`` with the text of each list of token ids, special tokens included."""
    ship_package(df.sparkSession)
    shared = shared_vocabulary(df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array(map(_coder(shared.value).decode, _lists(lists)), pa.string())

    return df.withColumn(name, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def with_checksums(df: DataFrame, tokenizer_path: str, text: str = "text",
                   name: str = "coding") -> DataFrame:
    """``df`` with ``name``: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each whole text.

    The checksums are those of the ids, comma-joined, and of the text they decode to. A text is
    encoded, decoded and summed up in one step, so only one worker holds the vocabulary and
    neither ids nor texts leave it. Null counts as empty.
    """
    ship_package(df.sparkSession)
    shared = shared_vocabulary(df.sparkSession, tokenizer_path)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def check(texts: pa.Array) -> pa.Array:
        coder, found = _coder(shared.value), []
        for group in in_groups(value.as_py() for value in texts):
            found += [(len(ids), sha256(coder.decimals.join(ids)[:-1]).hexdigest(),
                       sha256(coder.decode(ids).encode()).hexdigest()) for ids in _lists(coder.encode(group))]
        counts, ids, decoded = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.withColumn(name, check(F.col(text)))


def document_encoding(spark: SparkSession, source_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of the token ids and of the decoded text of every document."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return with_checksums(documents, path).select("doc_id", "coding.*")


def encode_documents(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: every document with its token ids, ready for training."""
    return with_token_ids(documents, tokenizer_file("byte_bpe_50k.json"))
