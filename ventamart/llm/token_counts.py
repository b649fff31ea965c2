"""Token counts of texts by a compiled finite-state transducer.

A byte-level BPE tokenizer is turned into a deterministic transducer over bytes. Each
transition carries the change in the number of tokens that the word read so far has, so
a word's count is the sum along its path; no token is ever built. States and transitions
are compiled when a text first needs them. Words come from the finite-state splitter,
whose chunk state maps are composed by a prefix scan (see ``pretokens``).
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .bytepair import MEMORY, Vocabulary, in_groups, shared_vocabulary, tokenizer_file
from .corpus import read_table

#: Texts with more tokens than this do not fit one training context.
TOKEN_LIMIT = 1024


class CountingTransducer:
    """Counts a word's tokens byte by byte.

    The tokens of a word end with the one token that reaches back to a shorter beginning
    of the word whose own last token is compatible with it. A state therefore holds the
    end of the word that can still become part of a token, and for each place in it the
    last token of the word up to there and how many tokens fewer it has.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.beginnings = {token[:end] for token in vocabulary.ids for end in range(len(token) + 1)}
        self._forget()

    def _forget(self) -> None:
        start = (b"", ((b"", 0),))
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and change in tokens when ``byte`` follows in ``state``."""
        tail, history = self.states[state]
        grown = tail + bytes((byte,))
        for back in range(len(tail), -1, -1):
            token, before = grown[len(tail) - back:], history[back]
            if before and token in self.vocabulary.ids and (
                    not before[0] or self.vocabulary.compatible(before[0], token)):
                break
        change = before[1] + 1
        # A place matters only while what follows it can begin a token.
        beginnings, length = self.beginnings, len(grown)
        longest = next(back for back in range(length, -1, -1) if grown[length - back:] in beginnings)
        places = [(token, 0)]
        for back in range(1, longest + 1):
            place = history[back - 1]
            places.append((place[0], place[1] - change)
                          if place and grown[length - back:] in beginnings else None)
        following = (grown[length - longest:], tuple(places))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        return number, change

    def count(self, word: bytes) -> int:
        if len(self.moves) > MEMORY:
            self._forget()
        state = total = 0
        for byte in word:
            move = self.moves.get((state, byte))
            if move is None:
                move = self.moves[state, byte] = self._compile(state, byte)
            state, change = move
            total += change
        return total


class _WordCounts(dict):
    """Token counts of the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(dict.fromkeys(vocabulary.special, 1))
        self.vocabulary, self.transducer = vocabulary, CountingTransducer(vocabulary)

    def __missing__(self, word: str) -> int:
        if len(self) > MEMORY:
            self.clear()
            self.update(dict.fromkeys(self.vocabulary.special, 1))
        count = self[word] = self.transducer.count(word.encode("utf-8", "replace"))
        return count


def count_tokens(texts: list[str | None], counts: _WordCounts) -> list[int]:
    words, lengths = counts.vocabulary.words(texts)
    totals = [0, *accumulate(map(counts.__getitem__, words))]
    ends = [0, *accumulate(lengths)]
    return [totals[b] - totals[a] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _counts_of(vocabulary: Vocabulary) -> _WordCounts:
    """The worker's compiled transducer; it serves the next batches and tasks too."""
    return _WordCounts(vocabulary)


def with_token_count(df: DataFrame, tokenizer_path: str, text: str = "text",
                     name: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each whole text; 0 for null and empty texts.

    Counts are those of the ``tokenizers`` library without added special tokens; a
    special token's string inside a text counts as that one token.
    """
    ship_package(df.sparkSession)
    shared = shared_vocabulary(df.sparkSession, tokenizer_path)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = _counts_of(shared.value)
        values = (value.as_py() for value in texts)
        return pa.array(chain.from_iterable(
            count_tokens(group, counts) for group in in_groups(values)), pa.int64())

    return df.withColumn(name, count(F.col(text)))


def document_token_counts(spark: SparkSession, source_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    counted = with_token_count(documents, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
