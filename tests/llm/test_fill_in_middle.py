"""Rearranged texts, compared with cuts made by regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import fill_in_middle

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"\S*\s|\S+", "sentence": r"[^\n.!?。！？]*[\n.!?。！？]|[^\n.!?。！？]+",
            "character": r"(?s:.)"}


def expected(doc_id, text, unit):
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, first), (first, second), (second, None)))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", PATTERNS)
def test_cuts_equal_those_of_a_regular_expression(spark, monkeypatch, unit):
    monkeypatch.setattr(fill_in_middle, "CHARACTERS_PER_STEP", 500)
    rng = random.Random(3)
    texts = ["", None, "\n", "\n\n", "a", "no end", "é🙂\r\n日。\n", "with <S> inside\n", "x" * 3000 + "\n" + "y\n" * 2000,
             *("".join(rng.choices("ab .!\n\tü🙂", k=rng.randrange(200))) for _ in range(150))]
    rows = [*enumerate(texts), (5, "no end"), (None, "a b\nc d\n")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, units int, form string")
    found = fill_in_middle.fill_in_middle(docs, unit).withColumn(
        "back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    want = [(i, *expected(i, t, unit), t or "") for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_an_empty_table_and_texts_left_as_they_are(spark):
    docs = spark.createDataFrame([(i, "a\nb\n") for i in range(40)], "doc_id long, text string")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    forms = [r["form"] for r in fill_in_middle.fill_in_middle(docs, percent=50).collect()]
    assert 5 < forms.count("plain") < 35


def test_ranks_in_a_wavelet_matrix():
    classes = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix = fill_in_middle.WaveletMatrix(classes)
    for value in range(4):
        assert (matrix.rank(value, np.arange(1001)) == [np.sum(classes[:i] == value) for i in range(1001)]).all()
