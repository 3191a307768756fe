"""Rearranging texts so that a model learns to fill in what is missing in their middle.

Both cuts fall between units: lines, sentences, words or characters.  A unit ends after
a character of certain classes, so the units in any prefix are counted by ranks in a
wavelet matrix over the classes, and bisection on these counts finds a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OTHER, NEWLINE, SPACE, STOP = range(4)
#: The character classes after which a unit ends.
UNITS = {"line": (NEWLINE,), "sentence": (NEWLINE, STOP), "word": (NEWLINE, SPACE),
         "character": (OTHER, NEWLINE, SPACE, STOP)}
#: Characters worked on at once; a longer text is worked on alone.
CHARACTERS_PER_STEP = 1_000_000

_CLASSES = np.zeros(0x110000, np.uint8)
_CLASSES[[c for c in range(0x3001) if chr(c).isspace()]] = SPACE
_CLASSES[list(map(ord, ".!?。！？"))] = STOP
_CLASSES[ord("\n")] = NEWLINE


class Ranks:
    """Counts of ones in any prefix of a list of bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[:len(packed)] = packed
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])
        self.zeros = len(bits) - int(self._before[-1])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        inside = self._words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self._before[word] + np.bitwise_count(inside)


class WaveletMatrix:
    """How often each of a few classes occurs in any prefix of a long list of classes."""

    def __init__(self, classes: np.ndarray, bits: int = 2):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            self._levels.append((bit, Ranks(ones)))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """Occurrences of ``value`` before each of the places ``ends``."""
        begins = np.zeros(1, np.int64)
        for bit, level in self._levels:
            if value >> bit & 1:
                begins, ends = level.zeros + level.ones(begins), level.zeros + level.ones(ends)
            else:
                begins, ends = begins - level.ones(begins), ends - level.ones(ends)
        return ends - begins


class Units:
    """The units of several texts, one after the other in one wavelet matrix."""

    def __init__(self, texts: list[str], unit: str):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self._matrix = WaveletMatrix(_CLASSES[codes])
        self._closing = UNITS[unit]
        self._stops = np.cumsum([len(t) for t in texts])
        self._starts = self._stops - [len(t) for t in texts]
        self._before = self._closed(self._starts)
        closed = self._closed(self._stops)
        last_is_open = (self._stops > self._starts) & (self._closed(np.maximum(self._stops - 1, 0)) == closed)
        self.counts = closed - self._before + last_is_open

    def _closed(self, ends: np.ndarray) -> np.ndarray:
        return sum(self._matrix.rank(value, ends) for value in self._closing)

    def place_after(self, units: np.ndarray) -> np.ndarray:
        """In each text, the place where its first ``units`` end."""
        low, high = self._starts.copy(), self._stops.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._closed(middle) - self._before >= units
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low - self._starts


def _steps(texts: pd.Series) -> Iterator[slice]:
    """Slices of neighbouring texts that are not too long together."""
    step = np.cumsum([len(t) for t in texts]) // CHARACTERS_PER_STEP
    borders = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
    return (slice(i, j) for i, j in zip(borders, borders[1:], strict=False) if i < j)


def fill_in_middle(docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """``doc_id, units, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    Each text is cut at two places between its ``units``, which a hash of ``seed`` and the
    id draws.  The form ``psm`` puts prefix, suffix and middle after their marks, ``spm``
    suffix, prefix and middle.  ``percent`` of the texts are rearranged, and of these
    ``suffix_first_percent`` as ``spm``.

    The others are ``plain`` and stay as they are, without lengths: so do empty texts, as
    which null counts, and those that contain a mark.  A missing id is hashed as empty
    text; repeated rows each give the same row.
    """
    def rearrange(text: str, first: int, second: int, draws: list[int]) -> tuple[str, int | None, int | None, str]:
        if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= percent:
            return "plain", None, None, text
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if draws[3] % 100 < suffix_first_percent:
            return "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    @F.pandas_udf("units long, form string, prefix_chars long, middle_chars long, output string")
    def made(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, digests in batches:
            for part in _steps(texts):
                some = texts[part].tolist()
                draws = [[int(d[i:i + 8], 16) for i in range(0, 32, 8)] for d in digests[part]]
                units = Units(some, unit)
                drawn = np.array(draws)[:, :2] % (units.counts + 1)[:, None]
                cuts = [units.place_after(drawn.min(axis=1)), units.place_after(drawn.max(axis=1))]
                rows = pd.DataFrame(map(rearrange, some, cuts[0].tolist(), cuts[1].tolist(), draws),
                                    columns=["form", "prefix_chars", "middle_chars", "output"])
                rows.insert(0, "units", units.counts)
                yield rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", made(F.coalesce("text", F.lit("")), draw).alias("made")).select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, put together again from its marked parts."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    order = F.when(form == "psm", F.array(first, middle, second)).when(
        form == "spm", F.array(second, middle, first)).otherwise(F.array(output))
    return F.array_join(order, "")
