"""Runnable write-side jobs: ingest, corrections, seeds, summary maintenance, purge,
validation and inventory.  Each writes its results as new snapshots under the
storage root (see ``platewise.session``) and returns the written rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platewise.operators import adhoc, catalog, erasure, feed, ingest, mutations, quality
from platewise.operators.meals import distinct_meals
from platewise.plans.common import append_new, stored_rows, write_snapshot
from platewise.sources.files import DAMAGED, read_csv_files, read_json_files
from platewise.sources.schemas import TABLE_SCHEMAS
from platewise.sources.tables import Tables, load_table
from platewise.session import new_output_path


def ingest_meals(spark: SparkSession, tables_dir: str, appended_path: str | None = None) -> DataFrame:
    """Append accepted meal calls to the appended-meals table and quarantine rejected ones.

    The stored meals are the given table plus everything appended earlier, so a
    second run with the same ``appended_path`` adds nothing.
    """
    t = Tables(spark, tables_dir)
    appended_path = appended_path or new_output_path(spark, "meals_appended")
    earlier = stored_rows(spark, appended_path, TABLE_SCHEMAS["meals"])
    stored = t.meals.select("meal_id").unionByName(earlier.select("meal_id"))
    classified = write_snapshot(
        spark, ingest.classify_meal_adds(t.meal_changes, t.subjects, stored), "meal_adds")
    added = ingest.accepted_adds(classified)
    write_snapshot(spark, ingest.rejected_adds(classified), "meal_add_quarantine")
    added.write.mode("append").parquet(appended_path)
    return added


def load_meal_files(spark: SparkSession, csv_path: str, json_path: str,
                    stored_path: str | None = None) -> DataFrame:
    """Append the meals of comma-separated and JSON files to the table at ``stored_path``.

    Returns the added meals.  Those stored earlier are not added again, so a load can be
    repeated.  Damaged entries go to quarantine with their text as found.
    """
    schema = TABLE_SCHEMAS["meals"]
    read = write_snapshot(spark, read_csv_files(spark, csv_path, schema).unionByName(
        read_json_files(spark, json_path, schema)), "meal_files_read")
    damaged = F.col(DAMAGED).isNotNull()
    write_snapshot(spark, read.filter(damaged).select(DAMAGED), "meal_file_quarantine")
    return append_new(spark, distinct_meals(read.filter(~damaged).drop(DAMAGED)), "meal_id",
                      stored_path or new_output_path(spark, "meals_loaded"), "meals_from_files")


def patch_meals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the patched meals as a new snapshot, with each patch's outcome beside it."""
    t = Tables(spark, tables_dir)
    outcomes = write_snapshot(spark, ingest.classify_patches(t.meal_changes, t.meals, t.subjects),
                              "meal_patch_outcomes")
    return write_snapshot(spark, ingest.with_patches(
        distinct_meals(t.meals), ingest.folded_patches(outcomes)), "meals_patched")


def apply_meal_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply additions and corrections in one order and refresh the day summaries they touch.

    Writes the final meals, the summaries and the rejected calls.  Returns how many meals,
    calories and grams of protein each touched day had before and has now.
    """
    t = Tables(spark, tables_dir)
    adds = write_snapshot(spark, ingest.classify_meal_adds(t.meal_changes, t.subjects, t.meals), "feed_adds")
    added = write_snapshot(spark, feed.first_adds(adds), "feed_meals_added")
    patches = write_snapshot(spark, feed.patches_in_order(t.meal_changes, t.meals, added, t.subjects), "feed_patches")
    write_snapshot(spark, feed.rejected_calls(adds, patches), "feed_quarantine")
    folded = write_snapshot(spark, ingest.folded_patches(patches), "feed_corrections")
    final = write_snapshot(spark, feed.final_meals(t.meals, added, folded), "meals")
    days = write_snapshot(spark, feed.touched_days(t.meals, final, added, folded, t.subjects), "feed_days")
    after = write_snapshot(spark, feed.totals_on(days, final, t.subjects), "feed_totals")
    write_snapshot(spark, mutations.refresh_summaries(t.daily_summaries, days, after, t.day_notes),
                   "daily_summaries")
    return feed.before_and_after(days, feed.totals_on(days, t.meals, t.subjects), after)


def patch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.patch_outcomes(t.meals, t.meal_changes, t.subjects)


def ingest_body_metrics(spark: SparkSession, tables_dir: str, stored_path: str | None = None) -> DataFrame:
    """Append a batch of measurements (waist filled in) to the table at ``stored_path``.

    Returns the added rows; measurements stored there earlier are not added again.
    """
    batch = ingest.ingest_body_metrics(Tables(spark, tables_dir).body_metrics)
    return append_new(spark, batch, "measurement_id",
                      stored_path or new_output_path(spark, "body_metrics"), "measurements_added")


def resolve_exercises(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.resolve_exercises(t.workout_logs, t.exercises)


def flatten_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.flatten_sets(t.workout_logs, t.exercises)


def merge_exercises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge catalog entries that name the same exercise, so that its records stay together.

    Writes the merged catalog, the sets with their new ids, and which entry went into which.
    Returns each set's stored and new id with the name of its entry.
    """
    t = Tables(spark, tables_dir)
    merged = write_snapshot(spark, catalog.merged_entries(t.exercises), "exercise_entries")
    write_snapshot(spark, merged.filter("exercise_id != merged_into"), "exercises_merged")
    entries = write_snapshot(spark, catalog.merged_catalog(t.exercises, merged), "exercises")
    sets = write_snapshot(spark, catalog.relinked_sets(t.workout_sets, merged, entries), "sets_relinked")
    write_snapshot(spark, sets.select(*t.workout_sets.columns), "workout_sets")
    return sets.select("set_id", "stored_exercise_id", "exercise_id", "catalog_name")


def ingest_workouts(spark: SparkSession, tables_dir: str, stored_dir: str | None = None) -> DataFrame:
    """Append session headers, their flattened sets and the new catalog names.

    They go to ``workouts``, ``workout_sets`` and ``exercises`` under ``stored_dir``.
    Names added by earlier batches keep their ids.  Headers are written last, and each
    table skips what it holds, so a run that broke off can simply be repeated.
    """
    t = Tables(spark, tables_dir)
    stored_dir = stored_dir or new_output_path(spark, "training_log")
    known = t.exercises.select("exercise_id", "name", "muscle_group", "equipment")
    known = known.unionByName(stored_rows(spark, f"{stored_dir}/exercises", known.schema))
    resolved = write_snapshot(spark, ingest.resolve_exercises(t.workout_logs, known),
                              "exercise_resolution")
    new_entries = resolved.filter(F.col("is_new")).select(
        "exercise_id", "name", "muscle_group", "equipment")
    append_new(spark, new_entries, "exercise_id", f"{stored_dir}/exercises", "exercise_additions")
    append_new(spark, ingest.flatten_sets(t.workout_logs, known, resolved), "workout_id",
               f"{stored_dir}/workout_sets", "workout_sets_added")
    return append_new(spark, ingest.ingest_workouts(t.workout_logs, t.subjects), "workout_id",
                      f"{stored_dir}/workouts", "workouts_added")


def seed_default_plans(spark: SparkSession, tables_dir: str, appended_path: str | None = None) -> DataFrame:
    """Append the default plan, under new plan ids, for subjects without an active plan.

    Plans at ``appended_path`` count as stored, so a second run adds nothing.
    """
    t = Tables(spark, tables_dir)
    appended_path = appended_path or new_output_path(spark, "training_plans")
    plans = t.training_plans.unionByName(
        stored_rows(spark, appended_path, TABLE_SCHEMAS["training_plans"]))
    seeds = ingest.seed_default_plans(t.subjects, plans)
    top = plans.agg(F.max("plan_id")).first()[0] or 0
    rows = seeds.select((F.lit(top) + F.col("subject_id")).alias("plan_id"), "subject_id",
                        F.lit(None).cast("timestamp").alias("created_at"), "days_per_week_min",
                        "days_per_week_max", "split_type", "cardio_days", "is_active",
                        F.lit(None).cast("string").alias("notes"))
    added = append_new(spark, rows, "plan_id", appended_path, "training_plans_seeded")
    return added.select(*seeds.columns)


def seed_exercise_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.seed_exercise_catalog(Tables(spark, tables_dir).exercises)


def upsert_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    merged = mutations.upsert_daily_summary(t.daily_summaries, t.meals, t.day_notes, t.subjects)
    return write_snapshot(spark, merged, "daily_summaries")


def rebuild_daily_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rebuilt = mutations.rebuild_daily_summaries(t.daily_summaries, t.meals, t.day_notes, t.subjects)
    return write_snapshot(spark, rebuilt, "daily_summaries")


def summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mutations.summary_drift(t.daily_summaries, t.meals, t.subjects)


def purge_workouts(spark: SparkSession, tables_dir: str, cutoff="2026-01-01") -> DataFrame:
    """Delete sessions before ``cutoff`` with their sets; write what remains and the counts."""
    t = Tables(spark, tables_dir)
    kept, sets = mutations.purge_workouts(t.workouts, t.workout_sets, cutoff)
    kept = write_snapshot(spark, kept, "workouts")
    sets = write_snapshot(spark, sets, "workout_sets")
    deleted = spark.createDataFrame(
        [(t.workouts.count() - kept.count(), t.workout_sets.count() - sets.count())],
        "deleted_sessions long, deleted_sets long")
    write_snapshot(spark, deleted, "purge_report")
    return sets


def validate_tables(spark: SparkSession, tables_dir: str, checked_dir: str | None = None) -> DataFrame:
    """List every row that breaks a rule, with the reason.

    Each table is written to its own folder under ``checked_dir``: rows that pass in
    ``state=clean``, the others with their reasons in ``state=faulty``.  Rows with
    repeated ids, as found, stay beside them in ``state=repeated``.  ``validation_report``
    says how many rows each table has and how many passed at once, counted while writing.
    """
    tables = {name: load_table(spark, tables_dir, name) for name in quality.ROW_ID}
    checked_dir = checked_dir or new_output_path(spark, "checked")
    faults, counts = [], []
    for name in tables:
        path, seen = f"{checked_dir}/{name}", Observation()
        rows = quality.checked_rows(name, tables)
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("state") == "clean").alias("clean"),
                     F.count_if(F.col("state") == "repeated").alias("repeated")) \
            .write.partitionBy("state").parquet(path)
        counts.append((name, seen.get["rows"], seen.get["clean"]))
        checked = spark.read.schema(rows.schema).parquet(path)
        faults.append(quality.listed_faults(name, checked))
        if seen.get["repeated"]:
            quality.settled_copies(name, checked.filter("state = 'repeated'")).write.mode("append") \
                .partitionBy("state").parquet(path)
    write_snapshot(spark, spark.createDataFrame(counts, "table_name string, stored_rows long, clean_rows long"),
                   "validation_report")
    return write_snapshot(spark, reduce(DataFrame.unionByName, faults), "faults")


def table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of all twelve tables, each read with (and checked against) its declared schema."""
    tables = {name: load_table(spark, tables_dir, name, check=True) for name in TABLE_SCHEMAS}
    return quality.table_inventory(tables)


def erase_subjects(spark: SparkSession, tables_dir: str, subject_ids: Sequence[int] = (4242,)) -> DataFrame:
    """Write every table anew without the given people; count deleted and kept rows of each."""
    tables = {name: load_table(spark, tables_dir, name) for name in TABLE_SCHEMAS}
    counts = []
    for name, kept in erasure.without_subjects(tables, subject_ids).items():
        written = write_snapshot(spark, kept, f"erased/{name}")
        for df, sign in ((tables[name], 1), (written, 0)):
            counts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), (F.col("n") * sign).alias("stored"),
                (F.col("n") * (1 - sign)).alias("kept_rows")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("stored").alias("stored"), F.sum("kept_rows").alias("kept_rows")).select(
        "table_name", (F.col("stored") - F.col("kept_rows")).alias("deleted_rows"), "kept_rows")


def upgrade_tables(spark: SparkSession, files: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Unite older files, which lack newer columns, with current ones, and write each table.

    ``files`` maps a table's name to its older and its current rows.  Returns how full
    each column of the upgraded tables is; upgrading one again changes nothing.
    """
    reports = []
    for name, (older, current) in files.items():
        schema = TABLE_SCHEMAS[name]
        upgraded = write_snapshot(
            spark, adhoc.evolve_schema(older, schema).unionByName(adhoc.evolve_schema(current, schema)),
            f"upgraded/{name}")
        reports.append(adhoc.column_fill(name, upgraded, set(schema.fieldNames()) - set(older.columns)))
    return reduce(DataFrame.unionByName, reports)
