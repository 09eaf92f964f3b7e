"""Noisy-channel restoration of disguised words.

A disguised word ("1d10t", "i d i o t", "looooser") becomes a lattice of possible readings:
look-alike symbols as letters, separators as breaks or as nothing, repeated letters as
fewer.  Viterbi decoding picks the reading that is likeliest under a character trigram
model of the corpus and the cost of each disguise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a symbol commonly stands for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
SEPARATORS = " .-_*~/"

# Symbols of the trigram model: a-z, any other letter, and everything else as a break.
_OTHER, _BREAK, _SYMBOLS = 26, 27, 28
_CODES = np.array(
    [ord(c) - 97 if "a" <= (c := chr(b).lower()) <= "z" and b < 128 else _OTHER if b >= 128 else _BREAK for b in range(256)],
    dtype=np.int32,
)
_BLOCK = 1 << 22  # bytes of text at a time

# Costs of the channel, as negative logarithms.
_SUBSTITUTE, _DROP_SEPARATOR, _KEEP_BREAK, _DROP_REPEAT = 1.0, 0.5, 3.0, 0.5

_SPACED = re.compile(r"(?<!\S)(?:\w[ ._*~/-]{1,2}){3,}\w(?!\w)")
_REPEATED = re.compile(r"([^\W\d_])\1\1")


def _trigrams(text: bytes) -> np.ndarray:
    counts = np.zeros(_SYMBOLS**3, dtype=np.int64)
    for start in range(0, len(text), _BLOCK):
        codes = _CODES[np.frombuffer(text, np.uint8, min(_BLOCK + 2, len(text) - start), start)]
        counts += np.bincount((codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:], minlength=len(counts))
    return counts


def trigram_costs(texts: DataFrame) -> np.ndarray:
    """Negative log-probabilities ``[a, b, c]`` of c after a and b, counted over every text.

    ``texts`` has one column ``text`` of UTF-8 bytes.  The table has a fixed size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += _trigrams(b" " + (text.as_py() or b"") + b" ")
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["code", "n"])

    rows = texts.mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.full(_SYMBOLS**3, 0.1)
    for code, n in rows:
        counts[code] += n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Decodes disguised words; texts are lower-case."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()

    def restore(self, disguised: str) -> str:
        """The likeliest reading; words are separated by single spaces."""
        # State: the last two symbols and the last letter read; value: its cost and reading, as the
        # last letter and a link to those before, so that the work stays linear in the length.
        paths: dict[tuple[int, int, str], tuple[float, tuple | None]] = {(_BREAK, _BREAK, ""): (0.0, None)}
        for char in disguised:
            step: dict[tuple[int, int, str], tuple[float, tuple | None]] = {}
            for (a, b, last), (cost, read) in paths.items():
                for letter, price in self._readings(char, last):
                    if not letter:
                        state, total, link = (a, b, last), cost + price, read
                    else:
                        symbol = _BREAK if letter == " " else ord(letter) - 97 if "a" <= letter <= "z" else _OTHER
                        state = (b, symbol, letter)
                        total, link = cost + price + self.costs[a][b][symbol], (letter, read)
                    if state not in step or total < step[state][0]:
                        step[state] = (total, link)
            paths = step
        ends = ((cost + self.costs[a][b][_BREAK], read) for (a, b, _), (cost, read) in paths.items())
        link, letters = min(ends, key=lambda end: end[0])[1], []
        while link:
            letter, link = link
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    @staticmethod
    def _readings(char: str, last: str) -> Iterator[tuple[str, float]]:
        if char.isalpha():
            yield char, 0.0
            if char == last:
                yield "", _DROP_REPEAT
            return
        for letter in LOOK_ALIKES.get(char, ""):
            yield letter, _SUBSTITUTE
            if letter == last:
                yield "", _SUBSTITUTE + _DROP_REPEAT
        if char in SEPARATORS:
            yield "", _DROP_SEPARATOR
        yield " ", _KEEP_BREAK * (2 if char in LOOK_ALIKES else 1)

    def word(self, word: str) -> str:
        """The reading of one white-space-free word, itself if nothing in it looks disguised."""
        inner = word.strip(".,;:?\"'()[]{}")
        if not any(c.isalpha() for c in inner):
            return word
        if not inner.isalpha() and any(c in LOOK_ALIKES or c in SEPARATORS for c in inner) or _REPEATED.search(inner):
            return self.restore(inner)
        return word

    def spaced(self, text: str) -> list[str]:
        """Readings of single letters set apart, such as "i d i o t"."""
        return [self.restore(found[0]) for found in _SPACED.finditer(text)]

