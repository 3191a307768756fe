"""As-of join: what was last known of each key at given dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(probes: DataFrame, facts: DataFrame, keys: Sequence[str], on: str,
                  period: str = "quarter") -> DataFrame:
    """``probes`` with a struct column ``latest``: the fact of the same keys on or before ``on``.

    ``facts`` has the keys, the date ``on`` and values, with one row for each key and date.
    The struct holds the fact's ``on`` and values; it is null where nothing was known yet.

    History is cut into periods (a unit of ``trunc``), so a key with very many rows is
    spread over tasks.  Each period looks into its own facts first, then takes over the
    last fact of the periods before it, of which there is one row for each key and period.
    """
    keys = list(keys)
    values = [c for c in facts.columns if c not in keys]
    others = [c for c in probes.columns if c not in (*keys, on)]
    rows = (facts.select(*keys, on, F.struct(*values).alias("fact")).unionByName(
        probes.select(*keys, on, F.struct(F.lit(True).alias("is_probe"), *others).alias("probe")),
        allowMissingColumns=True).withColumn("period", F.trunc(on, period)))
    cell = [*keys, "period"]
    so_far = (Window.partitionBy(*cell).orderBy(on, F.col("probe").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*cell).agg(
        F.max_by("fact", F.when(F.col("fact").isNotNull(), F.col(on))).alias("fact")).select(
        *cell, F.last("fact", ignorenulls=True).over(earlier).alias("carried")).filter("carried IS NOT NULL")
    return (rows.withColumn("near", F.last("fact", ignorenulls=True).over(so_far)).filter("probe IS NOT NULL")
            .join(carried, cell, "left")
            .select(*keys, on, *[F.col(f"probe.{c}") for c in others], F.coalesce("near", "carried").alias("latest")))
