"""A byte-level BPE vocabulary: tokens, merge order, and which tokens can stand side by side.

Files are the ``.json`` files of the ``tokenizers`` library. They are read on Spark's
driver and broadcast (a vocabulary has a fixed size), so executors need no copy.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

from pyspark.sql import SparkSession

from .pretokens import split_words

#: Words and states that a worker remembers; beyond this it starts afresh.
MEMORY = 300_000
#: Bytes of the words with their tokens, and of the token pairs, that an encoder remembers.
WORD_BYTES = 60_000_000
PAIR_BYTES = 60_000_000
#: What an entry of a dictionary takes, on average, besides its key and value.
ENTRY_BYTES = 90
#: Texts are taken apart in groups of about this many characters, which bounds a worker's memory.
GROUP_CHARACTERS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files, with its byte.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + at): byte for at, byte in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, numbered as in the file."""

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]],
                 special: dict[str, int]):
        self.ids, self.merges, self.special = ids, merges, special

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        table = byte_characters()
        raw = lambda token: bytes(table[char] for char in token)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        merges = [pair.split(" ") if isinstance(pair, str) else pair
                  for pair in content["model"]["merges"]]
        ids = {raw(token): number for token, number in content["model"]["vocab"].items()
               if token not in special}
        return cls(ids, [(raw(a), raw(b)) for a, b in merges], special)

    def __reduce__(self):
        return Vocabulary, (self.ids, self.merges, self.special)

    @cached_property
    def _rank(self) -> dict[tuple[bytes, bytes], int]:
        return {pair: rank for rank, pair in reversed([*enumerate(self.merges)])}

    @cached_property
    def _made(self) -> dict[bytes, tuple[int, bytes, bytes]]:
        """When each token is merged, and of which two."""
        return {a + b: (rank, a, b) for rank, (a, b) in reversed([*enumerate(self.merges)])}

    @cached_property
    def _pairs(self) -> dict[tuple[bytes, bytes], bool]:
        return {}

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are when they meet."""
        known = self._pairs.get((left, right))
        if known is None:
            # A pair takes a tuple, and often two tokens of its own.
            if len(self._pairs) * (ENTRY_BYTES + 130) > PAIR_BYTES:
                self._pairs.clear()
            known = self._pairs[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        # Go back in time: undo the latest merge at the border and see whether the two
        # pieces that then met would have merged with each other first. Of equal merges
        # the one further left comes first.
        never = len(self.merges)
        left_until = right_until = never
        while True:
            rank = self._rank.get((left, right), never)
            if rank < left_until and rank <= right_until and rank < never:
                return False
            left_made, right_made = self._made.get(left), self._made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[0] > right_made[0]:
                left_until, _, left = left_made
            else:
                right_until, right, _ = right_made

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def words(self, texts: list[str | None]) -> tuple[list[str], list[int]]:
        """All texts' words in order and each text's number of words; null counts as empty.

        A special token's string is a word of its own, which no split makes of text.
        """
        plain = [text or "" for text in texts]
        odd = {at for at, text in enumerate(plain) if any(name in text for name in self.special)}
        if not odd:
            words, counts = split_words(plain)
            return words, counts.tolist()
        words, counts = [], []
        for at, text in enumerate(plain):
            found = []
            pieces = self._special_pattern.split(text) if at in odd else [text]
            for number, piece in enumerate(pieces):
                found += [piece] if number % 2 else split_words([piece])[0]
            words += found
            counts.append(len(found))
        return words, counts


def in_groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in consecutive lists of bounded size (a longer text is a list of its own)."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    yield group


def shared_vocabulary(spark: SparkSession, path: str):
    """The vocabulary of a file as a broadcast variable."""
    return spark.sparkContext.broadcast(Vocabulary.read(path))
