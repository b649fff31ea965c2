"""Splitting texts into the words that byte-level BPE works on, with a finite-state scan.

The split rule is a deterministic automaton over character classes. Texts are laid end
to end and cut into equal chunks; each chunk first gets its state map (where it leads
from every possible state), the maps are composed by a parallel prefix scan, and only
then is every chunk run from its now known state. All steps work on whole arrays.

The rule: contractions (``'s 't 're 've 'm 'll 'd``), runs of letters, of digits and of
other signs, each with one leading space; white space before a word gives its last
character away.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

_CHUNK = 128

_STATES = ("start", "letters", "digits", "signs", "quote", "space", "spaces", "blank", "blanks",
           "quote r", "quote l", "closed")
_CLASSES = ("letter", "stmd", "rv", "l", "e", "digit", "sign", "quote", "space", "blank", "end")
_LETTERS = _CLASSES[:5]
_HERE, _BACK = 1, 2


def _step(state: str, kind: str) -> tuple[str, int]:
    """Next state, and whether a word begins at this character or at the one before."""
    if state == "quote r" and kind == "e" or state == "quote l" and kind == "l":
        return "closed", 0
    if state in ("quote r", "quote l"):
        # Not a contraction: the letter after the quote has begun a word of its own.
        following, begins = _step("letters", kind)
        return following, begins | _BACK
    if kind == "end":
        return "start", 0
    if kind in ("space", "blank"):
        if state in ("space", "spaces", "blank", "blanks"):
            return kind + "s", 0
        return kind, _HERE
    if state == "quote" and kind in _LETTERS:
        if kind == "stmd":
            return "closed", 0
        if kind in ("rv", "l"):
            return "quote r" if kind == "rv" else "quote l", 0
    run = "letters" if kind in _LETTERS else "digits" if kind == "digit" else "signs"
    fresh = "quote" if kind == "quote" else run
    begins = {"space": 0, "spaces": _BACK, "blank": _HERE, "blanks": _BACK | _HERE}.get(state)
    if begins is not None:
        return (fresh if begins & _HERE else run), begins
    if run == state or run == "signs" and state == "quote":
        return run, 0
    return fresh, _HERE


def _known(char: str) -> bool:
    """Whether the tokenizer library's version of Unicode has this letter, digit or blank."""
    if unicodedata.category(char) != "Cn":
        return True
    return len(ByteLevel(add_prefix_space=False).pre_tokenize_str(f"!{char}!")) > 1


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Next states and begun words by state and class, and every character's class.

    A state is kept as the place where its row begins in the flat tables.
    """
    following = np.zeros((len(_STATES), len(_CLASSES)), np.uint8)
    begins = np.zeros_like(following)
    for row, state in enumerate(_STATES):
        for column, kind in enumerate(_CLASSES):
            name, begins[row, column] = _step(state, kind)
            following[row, column] = _STATES.index(name)
    number = _CLASSES.index
    following *= len(_CLASSES)
    classes = np.full(sys.maxunicode + 1, number("sign"), np.uint8)
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    for pattern, kind in ((r"\p{L}", "letter"), (r"\p{N}", "digit"), (r"\s", "blank")):
        chars = filter(_known, regex.findall(pattern, everything))
        classes[np.fromiter(map(ord, chars), np.int64)] = number(kind)
    for chars, kind in ((" ", "space"), ("'", "quote"), ("stmd", "stmd"), ("rv", "rv"), ("l", "l"),
                        ("e", "e")):
        classes[[ord(char) for char in chars]] = number(kind)
    return following.ravel(), begins.ravel(), classes


def _word_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which words begin, for characters given by class."""
    following, begins, _ = _tables()
    width, count = np.uint8(len(_CLASSES)), -(-len(classes) // _CHUNK)
    padded = np.full(count * _CHUNK, _CLASSES.index("end"), np.uint8)
    padded[:len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(count, _CHUNK).T)
    # State map of each chunk: the state it leads to from every state.
    rows = (np.arange(len(_STATES)) * width).astype(np.uint8)
    maps = np.repeat(rows[:, None], count, 1)
    for column in columns:
        maps = following.take(maps + column)
    # Compose the maps of all chunks up to each one, doubling the reach each time.
    reach = 1
    while reach < count:
        maps[:, reach:] = np.take_along_axis(
            maps[:, reach:], (maps[:, :-reach] // width).astype(np.intp), 0)
        reach *= 2
    state = np.concatenate((rows[:1], maps[0, :-1]))
    flags = np.empty((_CHUNK, count), np.uint8)
    for row, column in enumerate(columns):
        at = state + column
        flags[row], state = begins.take(at), following.take(at)
    flags = flags.T.ravel()
    here = flags & _HERE != 0
    here[:-1] |= flags[1:] & _BACK != 0
    return np.flatnonzero(here[:len(classes)])


def split_words(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All words of all texts in order, and the number of words of each text."""
    if not texts:
        return [], np.zeros(0, np.int64)
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = _tables()[2].take(codes)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    classes[ends] = _CLASSES.index("end")
    starts = _word_starts(classes)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    stops = np.append(starts[1:], len(joined) - 1)
    # The last word of a text stops before the mark that ends the text.
    filled = counts > 0
    stops[np.cumsum(counts)[filled] - 1] = ends[filled]
    return [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())], counts
