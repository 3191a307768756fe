"""Skew-safe ordered numbering and running totals.

A window partitioned only by subject puts a subject's whole history in one
task; one very active subject (a shared kiosk account, say) then becomes one
giant task.  These helpers split each key into ordered buckets (a day, a
week, a block of sequence numbers), compute the running value inside each
bucket with a window over ``(key, bucket)``, and add per-bucket offsets from a
small table of bucket totals.  The result equals a single ordered window over
the key, but no task ever holds more than one bucket of one key.

``bucket`` must not contradict the order: sorting by the bucket (ascending,
or descending with ``bucket_descending``) then by ``order`` must be the
required order.  Keys and bucket must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column],
                  value: Column, out: str, include_current: bool = True,
                  bucket_descending: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows before (and at) each row."""
    keys = list(keys)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    upto = 0 if include_current else -1
    df = (df.withColumn("_rt_v", value)
          .withColumn("_rt_in", F.coalesce(
              F.sum("_rt_v").over(in_bucket.rowsBetween(Window.unboundedPreceding, upto)),
              F.lit(0)))
          .withColumn("_rt_b", F.sum("_rt_v").over(Window.partitionBy(*keys, bucket))))
    bucket_order = F.col(bucket).desc() if bucket_descending else F.col(bucket).asc()
    offsets = (df.select(*keys, bucket, "_rt_b").dropDuplicates([*keys, bucket])
               .withColumn("_rt_off", F.coalesce(F.sum("_rt_b").over(
                   Window.partitionBy(*keys).orderBy(bucket_order)
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_rt_b"))
    return (df.join(offsets, [*keys, bucket])
            .withColumn(out, F.col("_rt_in") + F.col("_rt_off"))
            .drop("_rt_v", "_rt_in", "_rt_b", "_rt_off"))


def row_number_within(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column],
                      out: str = "rank", bucket_descending: bool = False) -> DataFrame:
    """Add ``out`` (long): 1-based position of each row within its key, in bucket-then-order order."""
    keys = list(keys)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    df = (df.withColumn("_rn_in", F.row_number().over(in_bucket))
          .withColumn("_rn_b", F.count(F.lit(1)).over(Window.partitionBy(*keys, bucket))))
    bucket_order = F.col(bucket).desc() if bucket_descending else F.col(bucket).asc()
    offsets = (df.select(*keys, bucket, "_rn_b").dropDuplicates([*keys, bucket])
               .withColumn("_rn_off", F.coalesce(F.sum("_rn_b").over(
                   Window.partitionBy(*keys).orderBy(bucket_order)
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_rn_b"))
    return (df.join(offsets, [*keys, bucket])
            .withColumn(out, F.col("_rn_in") + F.col("_rn_off"))
            .drop("_rn_in", "_rn_b", "_rn_off"))
