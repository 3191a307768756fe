"""Suggested replacements equal a search through all pairs of foods; all meals are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from platewise.operators.foods import covering_ranges, food_swaps
from platewise.sources.schemas import MEALS, SUBJECTS
from tests.helpers import frame

NOON = dt.datetime(2026, 6, 30, 12, tzinfo=dt.timezone.utc)


def test_ranges_cover_exactly_their_numbers(spark):
    pairs = [(low, high) for low in range(0, 12) for high in range(low - 1, 40, 3)] + [(900_000, 1_100_000)]
    rows = spark.createDataFrame(pairs, "low long, high long").select(
        "low", "high", covering_ranges(F.col("low"), F.col("high")).alias("ranges")).collect()
    for low, high, ranges in rows:
        numbers = [n for r in ranges for n in range(r.place << r.level, (r.place + 1) << r.level)]
        assert sorted(numbers) == list(range(low, high + 1))


def test_swaps_equal_a_search_through_all_pairs(spark):
    choose = random.Random(4)
    foods = {f"food {i:02}": choose.randrange(100, 200) for i in range(30)}
    meals = []
    for i in range(400):
        food = choose.choice(list(foods))
        meals.append({"meal_id": i, "subject_id": choose.choice([1, 2]), "description": f" {food.upper()}",
                      "meal_time": NOON - dt.timedelta(choose.randrange(60)), "logged_at": NOON,
                      "calories": foods[food], "iron_mg": choose.choice([None, 1, 2, 3, 5, 8]),
                      "sodium_mg": choose.randrange(900)})
    alerts = [(1, "ferro_mg"), (2, "sodio_mg"), (2, "ferro_mg"), (2, "Ferro_mg")]
    got = food_swaps(spark.createDataFrame(alerts, "subject_id long, nutrient string"),
                     frame(spark, MEALS, meals + meals[:9]), frame(spark, SUBJECTS, [{"subject_id": 1}]), "2026-06-30")

    want = []
    for subject, nutrient in alerts[:3]:
        column, sign = ("iron_mg", 1) if nutrient == "ferro_mg" else ("sodium_mg", -1)
        known = {f: [m[column] for m in meals if f.upper() in m["description"] and m[column] is not None] for f in foods}
        typical = {f: Decimal(str(median(v))) for f, v in known.items() if v}
        common = [f for f in typical if sum(f.upper() in m["description"] for m in meals) >= 5]
        found = []
        for food in typical:
            times = sum(m["subject_id"] == subject and food.upper() in m["description"]
                        and m["meal_time"] > NOON - dt.timedelta(28) for m in meals)
            near = [f for f in common if 9 * foods[food] <= 10 * foods[f] <= 11 * foods[food]]
            if times and near:
                best = min(near, key=lambda f: (-sign * typical[f], f))
                gain = sign * (typical[best] - typical[food])
                if gain > 0:
                    found.append((-gain * times, food, times, best, gain))
        want += [(subject, nutrient, rank, *row[1:]) for rank, row in enumerate(sorted(found)[:3], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
