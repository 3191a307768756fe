"""What single foods contribute: gaps filled from equal foods, and main sources of a nutrient."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.constants import ALERT_NUTRIENTS
from platewise.functions.numeric import divided_half_up
from platewise.functions.time import as_date
from platewise.operators.approx import description_key
from platewise.operators.meals import distinct_meals, distinct_meals_on_days, meals_on_days
from platewise.sources.schemas import NUTRIENT_COLUMNS, NUTRIENT_TYPES

#: What a portion's weight may refer to: raw, cooked or frozen food.
PORTION_BASES = ["peso_cru", "peso_cozido", "peso_congelado"]


def typical_values(meals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per ``food``: the median of each column as ``typical_<column>``, and the number of ``meals``."""
    return meals.filter("food IS NOT NULL").groupBy("food").agg(
        # Three decimals hold the mean of two stored values exactly; the second cast rounds half up.
        *[F.median(c).cast("decimal(12,3)").cast(NUTRIENT_TYPES[c]).alias(f"typical_{c}") for c in columns],
        F.count(F.lit(1)).alias("meals"))


def complete_nutrients(meals: DataFrame) -> DataFrame:
    """Every meal once, its missing nutrients taken from the median of the same food.

    A food is a normalized description, whoever ate it.  Stored values never change; a
    nutrient no meal of the food states, or a meal without a description, stays NULL.
    Medians are merged from counts per distinct value, so a common food is combined in
    every task before it is shuffled.
    """
    once = distinct_meals(meals.select("meal_id", "subject_id", "description", *NUTRIENT_COLUMNS))
    once = once.withColumn("food", description_key(F.col("description")))
    typical = typical_values(once, NUTRIENT_COLUMNS)
    joined = once.join(typical, "food", "left")
    filled = F.array_compact(F.array(*[
        F.when(F.col(c).isNull() & F.col(f"typical_{c}").isNotNull(), F.lit(c))
        for c in NUTRIENT_COLUMNS]))
    return joined.select(
        "meal_id", "subject_id",
        *[F.coalesce(c, f"typical_{c}").alias(c) for c in NUTRIENT_COLUMNS], filled.alias("filled"))


def nutrient_sources(meals: DataFrame, subjects: DataFrame, as_of, days: int = 28,
                     top: int = 5) -> DataFrame:
    """Per subject and alert nutrient: the ``top`` foods that supplied most of it lately.

    ``share`` relates to all foods of the subject with some of the nutrient.  Its total is
    an aggregate of its own, so the ranking needs only the first foods of each task.
    """
    end = as_date(as_of)
    columns = [column for _, column, _ in ALERT_NUTRIENTS]
    eaten = distinct_meals_on_days(meals_on_days(
        meals, subjects, end - dt.timedelta(days=days - 1), end, columns=["description", *columns]))
    foods = eaten.groupBy("subject_id", description_key(F.col("description")).alias("food")).agg(
        F.count(F.lit(1)).alias("meals"), *[F.sum(c).cast("decimal(18,2)").alias(c) for c in columns])
    amounts = foods.select("subject_id", "food", "meals", F.inline(F.array(*[
        F.struct(F.lit(key).alias("nutrient"), F.col(column).alias("amount"))
        for key, column, _ in ALERT_NUTRIENTS]))).filter("amount > 0")
    totals = amounts.groupBy("subject_id", "nutrient").agg(F.sum("amount").alias("total"))
    order = Window.partitionBy("subject_id", "nutrient").orderBy(F.desc("amount"), "food")
    first = amounts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return first.join(totals, ["subject_id", "nutrient"]).select(
        "subject_id", "nutrient", "rank", "food", "meals", "amount",
        (F.col("amount").cast("double") / F.col("total").cast("double")).alias("share"))


def portion_audit(meals: DataFrame) -> DataFrame:
    """Whether each weighed meal has the calories that its food has on the stated basis.

    Calories per 100 g are compared with the median of the same food for each basis.  The
    nearest one wins; among equally near ones the stated basis does.  Work is done in whole
    thousandths, so that ties are exact.
    """
    calories, weight = ((F.col(c) * 100).cast("long") for c in ("calories", "portion_weight_g"))
    weighed = distinct_meals(meals.filter("calories IS NOT NULL AND portion_weight_g > 0").select(
        "meal_id", description_key(F.col("description")).alias("food"), "portion_basis",
        (divided_half_up(calories * 10000, weight) * 10).alias("density")))
    typical = weighed.filter(F.col("portion_basis").isin(PORTION_BASES)).groupBy("food").agg(*[
        F.median(F.when(F.col("portion_basis") == basis, F.col("density"))).cast("long").alias(basis)
        for basis in PORTION_BASES])
    choices = F.array_compact(F.array(*[
        F.when(F.col(basis).isNotNull(), F.struct(
            F.abs(F.col("density") - F.col(basis)).alias("distance"),
            (~F.coalesce(F.col("portion_basis") == basis, F.lit(False))).alias("not_stated"),
            F.lit(i).alias("place"), F.lit(basis).alias("basis"), F.col(basis).alias("typical")))
        for i, basis in enumerate(PORTION_BASES)]))
    stated = F.coalesce(F.col("portion_basis").isin(PORTION_BASES), F.lit(False))
    return weighed.join(typical, "food").withColumn("nearest", F.array_min(choices)).select(
        "meal_id", "food", "portion_basis", (F.col("density") / 1000).cast("decimal(12,2)").alias("density"),
        F.col("nearest.basis").alias("nearest_basis"),
        (F.col("nearest.typical") / 1000).cast("decimal(13,3)").alias("typical_density"),
        F.when(~stated, "missing").when(F.col("portion_basis") == F.col("nearest.basis"), "ok")
        .otherwise("doubtful").alias("status"))


#: Levels of calorie ranges: the highest spans all values that a meal can have, in hundredths.
CALORIE_LEVELS = 24


def covering_ranges(low: Column, high: Column) -> Column:
    """The fewest aligned ranges that make up ``low`` to ``high``, as ``(level, place)``.

    A range of level n holds 2^n whole numbers and begins at a multiple of that.
    """
    def step(state: Column, level: Column) -> Column:
        first, end = state["first"], state["end"]
        some = first < end
        at_first, at_end = some & (first % 2 == 1), some & (end % 2 == 1)
        found = F.array_compact(F.array(
            F.when(at_first, F.struct(level.alias("level"), first.alias("place"))),
            F.when(at_end & (first + at_first.cast("long") < end),
                   F.struct(level.alias("level"), (end - 1).alias("place")))))
        return F.struct(F.floor((first + at_first.cast("long")) / 2).alias("first"), F.floor(end / 2).alias("end"),
                        F.concat(state["ranges"], found).alias("ranges"))

    start = F.struct(low.cast("long").alias("first"), (high + 1).cast("long").alias("end"),
                     F.expr("CAST(array() AS array<struct<level: int, place: bigint>>)").alias("ranges"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(CALORIE_LEVELS)), start, step, lambda state: state["ranges"])


def food_swaps(alerts: DataFrame, meals: DataFrame, subjects: DataFrame, as_of, days: int = 28,
               top: int = 3, least_meals: int = 5) -> DataFrame:
    """For each open alert: which usual foods to replace by which food of similar calories.

    A replacement has 0.9 to 1.1 times the calories and the best typical value of the
    nutrient.  The best food of every aligned calorie range is worked out once; a food then
    looks into the few ranges that make up its own, so foods are never paired with each other.
    """
    end = as_date(as_of)
    columns = {key: column for key, column, _ in ALERT_NUTRIENTS}
    once = distinct_meals(meals.select("meal_id", "description", "calories", *columns.values())).withColumn(
        "food", description_key(F.col("description")))
    typical = typical_values(once, ["calories", *columns.values()]).filter("typical_calories IS NOT NULL").select(
        "food", "meals", (F.col("typical_calories") * 100).cast("long").alias("calories"), F.inline(F.array(*[
            F.struct(F.lit(key).alias("nutrient"), F.col(f"typical_{column}").cast("decimal(9,2)").alias("value"))
            for key, column in columns.items()]))).filter("value IS NOT NULL")
    better = F.when(F.col("nutrient") == "sodio_mg", -F.col("value")).otherwise(F.col("value"))
    typical = typical.withColumn("value", better)
    best = typical.filter(F.col("meals") >= least_meals).select(
        "nutrient", (-F.col("value")).alias("worth"), "food", "calories",
        F.explode(F.sequence(F.lit(0), F.lit(CALORIE_LEVELS))).alias("level")).groupBy(
        "nutrient", "level", F.expr("shiftright(calories, level)").alias("place")).agg(
        F.min(F.struct("worth", "food")).alias("best"))

    eaten = distinct_meals_on_days(meals_on_days(
        meals, subjects, end - dt.timedelta(days=days - 1), end, columns=["description"]))
    own = eaten.groupBy("subject_id", description_key(F.col("description")).alias("food")).agg(
        F.count(F.lit(1)).alias("times"))
    wanted = own.join(alerts.select("subject_id", "nutrient"), "subject_id")
    low, high = F.ceil(F.col("calories") * 9 / 10), F.floor(F.col("calories") * 11 / 10)
    swaps = (wanted.select("food", "nutrient").distinct().join(typical.drop("meals"), ["food", "nutrient"])
             .select("food", "nutrient", "value", F.inline(covering_ranges(low, high)))
             .join(best, ["nutrient", "level", "place"])
             .groupBy("food", "nutrient", "value").agg(F.min("best").alias("best"))
             .select("food", "nutrient", F.col("best.food").alias("replacement"),
                     (-F.col("best.worth") - F.col("value")).cast("decimal(9,2)").alias("gain"))
             .filter("gain > 0"))
    order = Window.partitionBy("subject_id", "nutrient").orderBy(F.desc(F.col("gain") * F.col("times")), "food")
    return wanted.join(swaps, ["food", "nutrient"]).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= top).select(
        "subject_id", "nutrient", "rank", "food", F.col("times").alias("meals"), "replacement", "gain")
