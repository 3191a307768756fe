"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SYMBOLS = 64
MOST_TRAINING_ROWS = 20_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol of each code point: 0 for all but letters, a to z apart, others by remainder."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    table[letters] = 27 + letters % (SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> list[np.ndarray]:
    """Random +1/-1 vectors of the symbols, permuted once more for each place in a trigram."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return [np.roll(letters, place, axis=1) for place in range(3)]


def trigrams(text: str) -> np.ndarray:
    """Numbers of the letter trigrams around each letter; runs of other characters bound words."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = symbol_table()[codes].astype(np.int64)
    middle = np.flatnonzero(symbols[1:-1]) + 1
    return (symbols[middle - 1] * SYMBOLS + symbols[middle]) * SYMBOLS + symbols[middle + 1]


def profiles(texts: list[str]) -> np.ndarray:
    """Unit vectors that bundle the trigram vectors of each text; zero without a letter."""
    counted = [np.unique(trigrams(text), return_counts=True) for text in texts]
    there = np.unique(np.concatenate([np.zeros(0, np.int64), *(grams for grams, _ in counted)]))
    first, second, third = letter_vectors()
    bound = (first[there // SYMBOLS**2] * second[there // SYMBOLS % SYMBOLS] * third[there % SYMBOLS])
    bundles = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, (grams, counts) in enumerate(counted):
        if len(grams):
            bundle = np.sqrt(counts).astype(np.float32) @ bound[np.searchsorted(there, grams)].astype(np.float32)
            bundles[row] = bundle / max(1e-9, float(np.linalg.norm(bundle)))
    return bundles


def learn_languages(docs: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Unit prototype of each non-null ``lang`` in ``docs(doc_id, text, lang)``.

    Learns from about ``most_rows`` documents at most, chosen by a hash of the id.  Each
    partition bundles its own documents, so only one vector for each language travels.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = min(1.0, most_rows / max(1, labelled.select("lang").count()))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                sums[lang] = sums.get(lang, 0) + profiles(list(texts)).sum(axis=0, dtype=float)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": list(sums.values())})

    def total(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": part["lang"][:1], "bundle": [np.sum(list(part["bundle"]), axis=0)]})

    kind = "lang string, bundle array<double>"
    sums = chosen.mapInPandas(bundle, kind).groupBy("lang").applyInPandas(total, kind).collect()
    vectors = {row["lang"]: np.array(row["bundle"]) for row in sums}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(vectors.items()) if v.any()}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>``: the language whose prototype is closest by cosine, and that cosine.

    Texts without a letter, null ones too, get ``und`` and 0; so does every text if no
    language was learned.
    """
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    table = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], dtype=np.float32)

    @F.pandas_udf("lang string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        texts = list(texts.fillna(""))
        best, score = [], []
        for start in range(0, len(texts), 1000):
            found = profiles(texts[start:start + 1000])
            cosines = found @ table.T
            cosines[:, -1] = -1 if len(names) > 1 else 0
            cosines[~found.any(axis=1), -1] = 2
            at = cosines.argmax(axis=1)
            best.append(names[at])
            score.append(np.where(at == len(names) - 1, 0, np.clip(cosines[np.arange(len(at)), at], 0, 1)))
        return pd.DataFrame({"lang": np.concatenate(best or [names[:0]]),
                             "score": np.concatenate(score or [np.zeros(0)]).astype(float)})

    return closest(text)
