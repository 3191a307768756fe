"""Calorie imputation: least squares of calories on macronutrients.

The normal equations are nine sums of products, aggregated in one distributed
pass; only that 3x3 system reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.meals import distinct_meals

FEATURES = ["protein_g", "carbs_g", "fat_g"]


def fit_calories(meals: DataFrame, max_kcal: float = 5000.0) -> tuple[float, float, float]:
    """Least-squares ``calories ~ a*protein + b*carbs + c*fat`` without intercept."""
    once = distinct_meals(meals.select("meal_id", "calories", *FEATURES))
    train = once.filter(F.col("calories").isNotNull() & (F.col("calories") > 0)
                        & (F.col("calories") <= max_kcal)
                        & F.col("protein_g").isNotNull() & F.col("carbs_g").isNotNull()
                        & F.col("fat_g").isNotNull())
    x = [F.col(c).cast("double") for c in FEATURES]
    y = F.col("calories").cast("double")
    sums = train.agg(*[F.sum(x[i] * x[j]).alias(f"xx{i}{j}") for i in range(3) for j in range(3)],
                     *[F.sum(x[i] * y).alias(f"xy{i}") for i in range(3)]).first()
    xtx = np.array([[sums[f"xx{i}{j}"] or 0.0 for j in range(3)] for i in range(3)])
    xty = np.array([sums[f"xy{i}"] or 0.0 for i in range(3)])
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return float(coef[0]), float(coef[1]), float(coef[2])


def calorie_imputation(meals: DataFrame) -> DataFrame:
    """Predicted calories for each meal missing calories but with all three macros."""
    a, b, c = fit_calories(meals)
    once = distinct_meals(meals.select("meal_id", "calories", *FEATURES))
    todo = once.filter(F.col("calories").isNull() & F.col("protein_g").isNotNull()
                       & F.col("carbs_g").isNotNull() & F.col("fat_g").isNotNull())
    pred = (F.lit(a) * F.col("protein_g").cast("double") + F.lit(b) * F.col("carbs_g").cast("double")
            + F.lit(c) * F.col("fat_g").cast("double"))
    return todo.select("meal_id", pred.alias("predicted_kcal"), F.lit(a).alias("a"),
                       F.lit(b).alias("b"), F.lit(c).alias("c"))
