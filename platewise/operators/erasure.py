"""Erasure of people from all tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.adhoc import bulk_delete


def without_subjects(tables: Mapping[str, DataFrame], subject_ids: Sequence[int]) -> dict[str, DataFrame]:
    """The tables without the rows of the given people.

    Besides the rows that name them, the sets of their sessions go, and all calls about
    their meals, whoever sent them.  Sets whose session is unknown stay.
    """
    theirs = F.col("subject_id").isin(*subject_ids)
    kept = {name: bulk_delete(df, theirs) if "subject_id" in df.columns else df
            for name, df in tables.items()}
    for name, owner, key in (("workout_sets", "workouts", "workout_id"), ("meal_changes", "meals", "meal_id")):
        erased = tables[owner].filter(theirs).select(key).distinct()
        kept[name] = kept[name].join(erased, key, "left_anti").select(*tables[name].columns)
    return kept
