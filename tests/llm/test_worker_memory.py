"""What a Python worker has freed goes back to the system, and no row is lost on the way."""

from __future__ import annotations

import os

import pandas as pd

from platewise.llm.storage import in_small_steps


def resident_mb() -> float:
    with open("/proc/self/statm") as numbers:
        return int(numbers.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_free_memory_is_returned_after_each_batch():
    kept = []

    def batches():
        for _ in range(3):
            texts = pd.Series(["x" * 2000 for _ in range(50_000)])
            kept.append("y" * 2000)  # lies behind the texts, so their space does not fall back by itself
            yield texts

    before, rows = resident_mb(), 0
    for part in in_small_steps(batches()):
        rows += len(part)
    assert rows == 150_000
    assert resident_mb() - before < 50
