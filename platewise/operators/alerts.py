"""Nutrient-alert episodes.

Alert calls are ``raise`` and ``resolve`` events per ``(subject_id, nutrient)``
(nutrient keys compared exactly).  Applied in order, a raise opens an episode
at week 1 or adds a week to the open one; a resolve closes the open episode
and does nothing when none is open.

Replay is a closed form, not a loop: an event's episode key ``k`` is the number
of resolves before it.  Raises sharing ``k`` form one episode, and the resolve
that has exactly ``k`` resolves before it is the one that closes it.  ``k`` is a
running count computed per block of sequence numbers (see
``platewise.functions.windows``), so one very active key never lands in a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.constants import (
    ALERT_NUTRIENTS, DEFAULT_ALERT_THRESHOLD, ESCALATION_LEVELS)
from platewise.functions.time import as_date
from platewise.functions.windows import row_number_within, running_total

KEYS = ["subject_id", "nutrient"]
SEQ_BLOCK = 4096

EPISODE_COLUMNS = ["subject_id", "nutrient", "episode", "first_flagged_at", "weeks_below",
                   "escalation_threshold", "escalation_level", "last_suggestion",
                   "last_reviewed_at", "resolved_at", "is_active"]


DEFAULT_THRESHOLDS = {key: weeks for key, _, weeks in ALERT_NUTRIENTS}


def escalation_threshold(nutrient: Column, thresholds: dict | None = None,
                         default: int = DEFAULT_ALERT_THRESHOLD) -> Column:
    """Weeks after which an alert key becomes a red flag (``default`` for unknown keys)."""
    mapping = F.create_map(*[x for key, weeks in (thresholds or DEFAULT_THRESHOLDS).items()
                             for x in (F.lit(key), F.lit(weeks))])
    return F.coalesce(F.try_element_at(mapping, nutrient), F.lit(default))


def escalation_level(weeks: Column, threshold: Column) -> Column:
    """First match: threshold+2 weeks refer, threshold red flag, 2 reinforce, else suggest."""
    return (F.when(weeks >= threshold + 2, F.lit("encaminhar"))
            .when(weeks >= threshold, F.lit("red_flag"))
            .when(weeks >= 2, F.lit("reforco"))
            .otherwise(F.lit("sugestao")))


def severity(level: Column) -> Column:
    """0 for the most severe level."""
    expr = F.lit(len(ESCALATION_LEVELS))
    for rank, name in reversed(list(enumerate(ESCALATION_LEVELS))):
        expr = F.when(level == name, F.lit(rank)).otherwise(expr)
    return expr


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (repeated rows are copies)."""
    return events.dropDuplicates(["event_id"])


def _with_episode_key(ev: DataFrame, order: list[Column], block: Column) -> DataFrame:
    ev = ev.withColumn("_block", block)
    is_resolve = (F.col("action") == "resolve").cast("long")
    return running_total(ev, KEYS, "_block", order, is_resolve, "k", include_current=False)


def episode_groups(ev: DataFrame, order: list[Column], order_struct: Column,
                   block: Column) -> DataFrame:
    """Per ``(subject_id, nutrient, k)``: the raise group and its closing resolve.

    Exactly one resolve has ``k`` resolves before it, so a single aggregate
    per key and ``k`` yields both the group and the resolve that closes it.
    Rows exist for every k with a raise or a resolve (``raises`` 0 when only
    a resolve).
    """
    return _grouped_calls(_with_episode_key(ev, order, block), KEYS, order_struct)


def _grouped_calls(keyed: DataFrame, keys: list[str], order_struct: Column) -> DataFrame:
    is_raise = F.col("action") == "raise"
    raise_ord = F.when(is_raise, order_struct)
    out = keyed.groupBy(*keys, "k").agg(
        F.count_if(is_raise).alias("raises"),
        F.min_by("event_date", raise_ord).alias("first_flagged_at"),
        F.max_by(F.struct("suggestion", "event_date"), raise_ord).alias("_last"),
        F.max(F.when(F.col("action") == "resolve", F.col("event_date"))).alias("resolved_at"),
        F.count_if(F.col("action") == "resolve").alias("resolves"))
    return out.select(*keys, "k", "raises", "first_flagged_at",
                      F.col("_last.suggestion").alias("last_suggestion"),
                      F.col("_last.event_date").alias("last_reviewed_at"), "resolved_at", "resolves")


def finish_episodes(df: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Add threshold, level and activity; select the episode columns."""
    threshold = escalation_threshold(F.col("nutrient"), thresholds)
    return (df.withColumn("escalation_threshold", threshold.cast("int"))
            .withColumn("weeks_below", F.col("weeks_below").cast("int"))
            .withColumn("escalation_level",
                        escalation_level(F.col("weeks_below"), F.col("escalation_threshold")))
            .withColumn("is_active", F.col("resolved_at").isNull())
            .withColumn("episode", F.col("episode").cast("int"))
            .select(*EPISODE_COLUMNS))


def replay_events(ev: DataFrame, order: list[Column], order_struct: Column,
                  block: Column, thresholds: dict | None = None) -> DataFrame:
    """Episodes from already de-duplicated events under the given order."""
    return _numbered_episodes(episode_groups(ev, order, order_struct, block), thresholds)


def _numbered_episodes(groups: DataFrame, thresholds: dict | None = None) -> DataFrame:
    numbered = groups.filter(F.col("raises") > 0).withColumn(
        "episode", F.row_number().over(Window.partitionBy(*KEYS).orderBy("k")))
    return finish_episodes(numbered.withColumnRenamed("raises", "weeks_below"), thresholds)


def _seq_order():
    return ([F.col("seq"), F.col("event_id")], F.struct("seq", "event_id"),
            F.floor(F.col("seq") / SEQ_BLOCK))


def replay_alerts(events: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Every episode from the whole log, events in ``seq`` then ``event_id`` order.

    ``thresholds`` maps alert keys to red-flag weeks (default: the standard table).
    """
    order, order_struct, block = _seq_order()
    return replay_events(distinct_events(events), order, order_struct, block, thresholds)


def summarize_blocks(events: DataFrame) -> DataFrame:
    """What each ``(subject_id, nutrient, block)`` of calls does, on its own.

    ``events`` holds all calls of each block it touches.  ``k`` counts the block's resolves
    before a group of raises.  :func:`episodes_from_blocks` puts blocks together, so a
    late call changes the summary of its own block only.
    """
    keys = [*KEYS, "block"]
    before = Window.partitionBy(*keys).orderBy("seq", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    resolves = F.count_if(F.col("action") == "resolve").over(before)
    return _grouped_calls(distinct_events(events).withColumn("k", resolves), keys, F.struct("seq", "event_id"))


def episodes_from_blocks(blocks: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Every episode, from the summaries of all blocks of calls.

    The last group of a block stays open and goes on in the next block.
    """
    earlier = Window.partitionBy(*KEYS).orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    resolves = F.coalesce(F.sum("resolves").over(earlier), F.lit(0))
    raised = F.when(F.col("raises") > 0, F.col("block"))
    groups = blocks.withColumn("k", F.col("k") + resolves).groupBy(*KEYS, "k").agg(
        F.sum("raises").alias("raises"),
        F.min_by("first_flagged_at", raised).alias("first_flagged_at"),
        F.max_by(F.struct("last_suggestion", "last_reviewed_at"), raised).alias("last"),
        F.max("resolved_at").alias("resolved_at"))
    return _numbered_episodes(groups.select("*", "last.*").drop("last"), thresholds)


def alert_trace(events: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """For each raise: weeks, threshold and level of its episode right after it."""
    order, order_struct, block = _seq_order()
    keyed = _with_episode_key(distinct_events(events), order, block)
    raises = keyed.filter(F.col("action") == "raise")
    ranked = row_number_within(raises, [*KEYS, "k"], "_block", order, out="weeks_below")
    threshold = escalation_threshold(F.col("nutrient"), thresholds).cast("int")
    return ranked.select(
        "event_id", "subject_id", "nutrient", F.col("weeks_below").cast("int").alias("weeks_below"),
        threshold.alias("escalation_threshold"),
        escalation_level(F.col("weeks_below"), threshold).alias("escalation_level"))


def apply_alert_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of alert calls into stored episodes, as if applied one by one after them.

    Only the open episode of a key can change; every other stored episode is
    kept as is.  The batch's episode groups are joined once to a per-key
    summary of the snapshot (its open episode and episode count), so the cost
    grows with the batch plus one aggregate over the snapshot.
    """
    order, order_struct, block = _seq_order()
    groups = episode_groups(distinct_events(batch), order, order_struct, block)
    per_key = snapshot.groupBy(*KEYS).agg(
        F.max("episode").alias("stored_episodes"),
        F.max_by(F.struct("episode", "first_flagged_at", "weeks_below", "last_suggestion",
                          "last_reviewed_at"), F.when(F.col("is_active"), F.col("episode")))
        .alias("o"))
    g = groups.join(per_key, KEYS, "left")
    continues = (F.col("k") == 0) & F.col("o").isNotNull()
    g = g.withColumn("continues", continues).filter(F.col("continues") | (F.col("raises") > 0))
    fresh_rank = F.row_number().over(Window.partitionBy(*KEYS, "continues").orderBy("k"))
    raised = F.col("raises") > 0
    merged = g.select(
        *KEYS,
        F.when(F.col("continues"), F.col("o.episode"))
        .otherwise(F.coalesce(F.col("stored_episodes"), F.lit(0)) + fresh_rank).alias("episode"),
        F.when(F.col("continues"), F.col("o.first_flagged_at")).otherwise(F.col("first_flagged_at"))
        .alias("first_flagged_at"),
        (F.when(F.col("continues"), F.col("o.weeks_below")).otherwise(F.lit(0)) + F.col("raises"))
        .alias("weeks_below"),
        F.when(F.col("continues") & ~raised, F.col("o.last_suggestion"))
        .otherwise(F.col("last_suggestion")).alias("last_suggestion"),
        F.when(F.col("continues") & ~raised, F.col("o.last_reviewed_at"))
        .otherwise(F.col("last_reviewed_at")).alias("last_reviewed_at"),
        "resolved_at", "continues")
    changed = merged.filter(F.col("continues")).select(*KEYS, "episode")
    kept = snapshot.join(changed, [*KEYS, "episode"], "left_anti").select(*EPISODE_COLUMNS)
    return kept.unionByName(finish_episodes(merged.drop("continues")))


def episodes_as_of(events: DataFrame, as_of) -> DataFrame:
    return replay_alerts(events.filter(F.col("event_date") <= F.lit(as_date(as_of))))


def active_alerts(episodes: DataFrame) -> DataFrame:
    """Open episodes, ranked per subject: most severe, then longest running, then nutrient."""
    open_eps = episodes.filter(F.col("is_active"))
    w = Window.partitionBy("subject_id").orderBy(
        severity(F.col("escalation_level")), F.col("weeks_below").desc(), F.col("nutrient"))
    return open_eps.select(
        "subject_id", F.row_number().over(w).alias("rank"), "nutrient", "weeks_below",
        "escalation_level", "escalation_threshold", "last_suggestion", "first_flagged_at",
        "last_reviewed_at")


def resolved_alerts(episodes: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Episodes closed in the last ``days`` days, newest first per subject."""
    since = as_date(as_of) - dt.timedelta(days=days)
    closed = episodes.filter((~F.col("is_active")) & (F.col("resolved_at") >= F.lit(since)))
    ranked = row_number_within(closed, ["subject_id"], "resolved_at",
                               [F.col("nutrient"), F.col("episode").desc()],
                               bucket_descending=True)
    return ranked.select("subject_id", F.col("rank").cast("int").alias("rank"), "nutrient", "episode", "weeks_below",
                         "escalation_level", "resolved_at")


def breach_events(breaches: DataFrame) -> DataFrame:
    """One alert call per weekly breach row, dated on the week's Sunday."""
    return breaches.select(
        "subject_id", "nutrient",
        F.when(F.col("breach"), F.lit("raise")).otherwise(F.lit("resolve")).alias("action"),
        F.date_add("week_start", 6).alias("event_date"),
        F.lit(None).cast("string").alias("suggestion"), "week_start")


def alert_cycle(breaches: DataFrame) -> DataFrame:
    """Episodes produced by applying the weekly breach rule in week order."""
    ev = breach_events(breaches)
    block = F.floor(F.unix_date("week_start") / 7 / 512)
    return replay_events(ev, [F.col("week_start")], F.struct("week_start"), block)


def alert_report(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """One JSON report per subject with an event on or before ``as_of``: open episodes and
    those closed in the last ``days`` days, each list in rank order, nulls written out."""
    day = as_date(as_of)
    episodes = episodes_as_of(events, day)
    active = active_alerts(episodes).groupBy("subject_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", "nutrient", "weeks_below", "escalation_level", "escalation_threshold",
                 "last_suggestion", "first_flagged_at", "last_reviewed_at"))).alias("a"))
    resolved = resolved_alerts(episodes, day, days).groupBy("subject_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank", "nutrient", "episode", "weeks_below", "escalation_level", "resolved_at")))
        .alias("r"))
    subjects = events.filter(F.col("event_date") <= F.lit(day)).select("subject_id").distinct()
    out = subjects.join(active, "subject_id", "left").join(resolved, "subject_id", "left")
    drop_rank_a = F.transform(F.coalesce("a", F.array()), lambda x: x.dropFields("rank"))
    drop_rank_r = F.transform(F.coalesce("r", F.array()), lambda x: x.dropFields("rank"))
    report = F.struct(drop_rank_a.alias("alertas_ativos"),
                      drop_rank_r.alias("alertas_resolvidos_recentes"))
    return out.select("subject_id", F.to_json(report, {"ignoreNullFields": "false"}).alias("report"))


def alert_recurrence(episodes: DataFrame, within_days: int = 28) -> DataFrame:
    """Per subject and alert key: how often a closed episode reopens, and how soon.

    ``reopened`` counts closed episodes followed by a new episode whose first
    flag falls within ``within_days`` days of the resolution; the mean is over
    every closed episode that was followed by another.  The window runs over
    one key's episodes, never over raw calls.
    """
    w = Window.partitionBy(*KEYS).orderBy("episode")
    gap = F.datediff(F.lead("first_flagged_at").over(w), F.col("resolved_at"))
    eps = episodes.withColumn("gap_days", gap)
    return eps.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("episodes"),
        F.count_if(~F.col("is_active")).cast("int").alias("closed"),
        F.count_if(F.col("gap_days") <= within_days).cast("int").alias("reopened"),
        F.avg(F.col("gap_days").cast("double")).alias("mean_days_to_reopen"),
        F.max(F.col("is_active")).alias("open_now"))
