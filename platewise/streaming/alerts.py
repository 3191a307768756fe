"""Alert episodes kept current as raise and resolve calls stream in.

Calls may arrive days late or twice.  Spark's state store keeps the distinct calls of every
``(subject_id, nutrient)`` in blocks of sequence numbers, so a busy key is many small
states.  A micro-batch reads and changes the state of its own blocks only, summarizes
these blocks anew and writes the summaries; it never reads what earlier batches wrote.
A call that comes late changes its own block, wherever the key has got to since.

Reports put the summaries together into episodes (:func:`current_episodes`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from platewise.operators.alerts import KEYS, episodes_from_blocks, summarize_blocks
from platewise.streaming.store import keep_snapshot, latest_per_key, read_state, write_epoch

#: Sequence numbers in one block of a key's calls.
BLOCK = 512
BLOCK_KEYS = [*KEYS, "block"]
SUMMARIES = T.StructType([
    T.StructField("subject_id", T.LongType()), T.StructField("nutrient", T.StringType()),
    T.StructField("block", T.LongType()), T.StructField("k", T.LongType()),
    T.StructField("raises", T.LongType()), T.StructField("first_flagged_at", T.DateType()),
    T.StructField("last_suggestion", T.StringType()), T.StructField("last_reviewed_at", T.DateType()),
    T.StructField("resolved_at", T.DateType()), T.StructField("resolves", T.LongType())])


def start(event_stream: DataFrame, store_dir: str, checkpoint_dir: str,
          available_now: bool = True) -> StreamingQuery:
    """Follow a stream of alert calls; a restart with the same folders goes on where it stopped."""
    call = F.struct("seq", "event_id", "action", "event_date", "suggestion")
    calls = event_stream.groupBy(*KEYS, F.floor(F.col("seq") / BLOCK).alias("block")).agg(
        F.collect_set(call).alias("calls"))

    def write(changed: DataFrame, epoch_id: int) -> None:
        write_epoch(summarize_blocks(changed.select(*BLOCK_KEYS, F.inline("calls"))), store_dir, epoch_id)
        keep_snapshot(changed.sparkSession, store_dir, SUMMARIES, BLOCK_KEYS, epoch_id)

    writer = (calls.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_episodes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Episodes of every key, from the latest summary of each block of its calls."""
    return episodes_from_blocks(latest_per_key(read_state(spark, store_dir, SUMMARIES), BLOCK_KEYS))
