"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import in_small_steps, stored

WIDTHS = (4, 5, 6, 7)
SLOTS = 1 << 20
MOST_TRAINING_ROWS = 6_000
#: Standard errors by which an n-gram's share in the two classes must differ to be used.
LEAST_DIFFERENCE = 4.0
THRESHOLD = 0.7


def ngram_slots(text: str) -> np.ndarray:
    """Hashed slots of all character n-grams of the lower-cased text, with repeats."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    slots = []
    mixed = np.zeros(len(codes), np.uint32)
    for width in range(1, max(WIDTHS) + 1):
        if len(codes) < width:
            break
        mixed = (mixed[:len(codes) - width + 1] ^ codes[width - 1:]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if width in WIDTHS:
            slots.append((mixed * np.uint32(0x85EBCA77)) >> np.uint32(12))
    return np.concatenate([np.zeros(0, np.uint32), *slots])


@dataclass
class Classifier:
    """Logistic model: one weight for each n-gram slot that a text contains, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability of toxic text, from 0 to 1; null counts as the empty text."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in in_small_steps(batches):
                sums = np.zeros(len(texts))
                for i, value in enumerate(texts):
                    slots = ngram_slots(value or "")
                    sums[i] = weights[np.unique(slots[weights[slots] != 0])].sum()
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -500, 500))))

        return scores(text)


def class_counts(rows: DataFrame) -> DataFrame:
    """``slot, toxic, clean``: in how many texts of each class an n-gram occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, SLOTS), np.int64)
        for batch in in_small_steps(batches):
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[int(toxic), np.unique(ngram_slots(text))] += 1
        slot = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"slot": slot, "toxic": seen[1, slot], "clean": seen[0, slot]})

    return rows.mapInPandas(count, "slot long, toxic long, clean long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_weights(row: np.ndarray, feature: np.ndarray, value: np.ndarray, toxic: np.ndarray,
                features: int, penalty: float = 1e-3, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features by accelerated gradient steps.

    Both classes weigh the same in all, however rare toxic texts are.
    """
    shares = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    weights, ahead, t = np.zeros(features + 1), np.zeros(features + 1), 1.0
    norms = np.bincount(row, value**2, len(toxic)) + 1
    step = 4 / (max(shares[toxic == 1] @ norms[toxic == 1], shares[toxic == 0] @ norms[toxic == 0])
                * 2 + 4 * penalty)
    for _ in range(rounds):
        margin = np.bincount(row, value * ahead[feature], len(toxic)) + ahead[-1]
        miss = shares * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic)
        slope = np.append(np.bincount(feature, value * miss[row], features), miss.sum())
        slope[:-1] += penalty * ahead[:-1]
        after = ahead - step * slope
        t_after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = after + (t - 1) / t_after * (after - weights)
        weights, t = after, t_after
    return weights[:-1], float(weights[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame,
                   most_rows: int = MOST_TRAINING_ROWS) -> Classifier:
    """Fit to ``docs(doc_id, text)`` with the marks of ``labels(doc_id, toxic)``.

    Learns from about ``most_rows`` labelled documents at most, chosen by a hash of the
    id, so what is broadcast and what reaches the driver is bounded.  Null marks are
    left out.  Where only one class is marked, every text counts as that class; without
    marks none is toxic.
    """
    marks = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, most_rows / max(1, marks.count()))
    chosen = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                  .join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int")),
                  "labelled_texts")
    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Classifier(np.zeros(SLOTS), 20.0 if toxic else -20.0)

    in_toxic, in_clean = (F.col("toxic") + 1) / (toxic + 2), (F.col("clean") + 1) / (clean + 2)
    pooled = (F.col("toxic") + F.col("clean") + 1) / (toxic + clean + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean))
    telling = class_counts(rows).select("slot", F.ln(in_toxic / in_clean).alias("ratio"),
                                        (F.abs(in_toxic - in_clean) / error).alias("difference"))
    used = telling.filter(F.col("difference") >= LEAST_DIFFERENCE).toPandas()  # of SLOTS rows at most
    ratios = np.zeros(SLOTS)
    ratios[used["slot"]] = used["ratio"]
    place = np.full(SLOTS, -1)
    place[used["slot"]] = np.arange(len(used))

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_small_steps(batches):
            slots = (np.unique(s[ratios[s] != 0]) for s in map(ngram_slots, batch.pop("text")))
            yield batch.assign(slots=[s.astype("<u4").tobytes() for s in slots])

    table = rows.mapInPandas(present, "toxic int, slots binary").toPandas()
    found = [np.frombuffer(s, "<u4") for s in table["slots"]]
    row = np.repeat(np.arange(len(found)), [len(s) for s in found])
    slots = np.concatenate(found)
    weights, bias = fit_weights(row, place[slots], ratios[slots], table["toxic"].to_numpy(), len(used))
    final = np.zeros(SLOTS)
    final[used["slot"]] = weights * used["ratio"]
    return Classifier(final, bias)
