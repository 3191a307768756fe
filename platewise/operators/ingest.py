"""Turning raw calls into stored rows: meal entries and patches, body measurements,
nested workout logs, catalog and plan seeds.

Everything is a column expression or a join; a rejected input row is kept
with its reasons for a quarantine table instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.constants import DEFAULT_PLAN
from platewise.functions.numeric import decimal_half_up, fits
from platewise.functions.parsing import parse_time_text
from platewise.functions.time import local_date
from platewise.operators.meals import distinct_meals, with_zone
from platewise.sources.schemas import BODY_METRICS, MEALS, NUTRIENT_COLUMNS, NUTRIENT_TYPES

NUMBER_TYPES = dict(NUTRIENT_TYPES, portion_weight_g="decimal(7,2)")
NUMBER_COLUMNS = NUTRIENT_COLUMNS + ["portion_weight_g"]
EDITABLE = (["meal_type", "description", "is_on_plan", "notes"] + NUTRIENT_COLUMNS
            + ["cooking_state", "portion_weight_g", "portion_basis"])
TEXT_LIMITS = {"meal_type": 50, "cooking_state": 20, "portion_basis": 20}


def _rounded(col: str):
    return decimal_half_up(F.col(col), NUMBER_TYPES[col])


def _numbers_fit():
    cond = F.lit(True)
    for c in NUMBER_COLUMNS:
        cond = cond & fits(F.col(c), _rounded(c))
    return cond


def parsed_changes(changes: DataFrame, zone_col: str = "zone") -> DataFrame:
    """Add ``parsed_time``, ``time_readable``, ``time_sent`` and ``numbers_fit``."""
    instant, readable, sent = parse_time_text(F.col("time_text"), F.col("received_at"),
                                              F.col(zone_col))
    return (changes.withColumn("parsed_time", instant).withColumn("time_readable", readable)
            .withColumn("time_sent", sent).withColumn("numbers_fit", _numbers_fit()))


def _meal_row(meal_time) -> list:
    cols = []
    for name in MEALS.fieldNames():
        if name == "logged_at":
            cols.append(F.col("received_at").alias("logged_at"))
        elif name == "meal_time":
            cols.append(meal_time.alias("meal_time"))
        elif name == "deviation_notes":
            cols.append(F.lit(None).cast("string").alias("deviation_notes"))
        elif name in NUMBER_TYPES:
            cols.append(_rounded(name).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def stored_among(ids: DataFrame, meals: DataFrame) -> DataFrame:
    """The ``meal_id`` values of ``ids`` that are already stored.

    The ids of a batch are few, so they are usually broadcast and the stored table is
    scanned without a shuffle; Spark decides that from their measured size.
    """
    wanted = ids.select("meal_id").distinct()
    return meals.select("meal_id").join(wanted, "meal_id", "left_semi").distinct()


def classify_meal_adds(changes: DataFrame, subjects: DataFrame, meals: DataFrame) -> DataFrame:
    """Each distinct ``add`` call not already stored, as a meal row plus its reject reasons."""
    adds = changes.filter(F.col("op") == "add").dropDuplicates(["change_id"])
    adds = adds.join(stored_among(adds.select("meal_id"), meals), "meal_id", "left_anti")
    adds = parsed_changes(with_zone(adds, subjects))
    reasons = F.array_compact(F.array(
        F.when(~F.col("time_readable"), F.lit("unreadable_time")),
        F.when(F.col("description").isNull(), F.lit("missing_description")),
        F.when(~F.col("numbers_fit"), F.lit("number_too_large")),
        *[F.when(F.length(c) > n, F.lit(f"{c}_too_long")) for c, n in TEXT_LIMITS.items()]))
    return adds.select("change_id", "seq", *_meal_row(F.col("parsed_time")), "time_text",
                       reasons.alias("reasons"))


def accepted_adds(classified: DataFrame) -> DataFrame:
    """The new meals among classified ``add`` calls."""
    return classified.filter(F.size("reasons") == 0).select(*MEALS.fieldNames())


def rejected_adds(classified: DataFrame) -> DataFrame:
    """The ``add`` calls that give no meal, with all reasons."""
    return classified.filter(F.size("reasons") > 0).select(
        "change_id", "meal_id", "subject_id", "time_text", "description",
        F.col("reasons")[0].alias("reason"), "reasons")


def ingest_meals(changes: DataFrame, subjects: DataFrame, meals: DataFrame) -> DataFrame:
    """Accepted new meals from the call feed (reruns add nothing once they are stored)."""
    return accepted_adds(classify_meal_adds(changes, subjects, meals))


def classify_patches(changes: DataFrame, meals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Distinct patch calls with their parsed fields and ``outcome``.

    Times are read in the zone of the targeted meal's subject.
    """
    patches = changes.filter(F.col("op") == "patch").dropDuplicates(["change_id"])
    targeted = patches.select("meal_id").distinct()
    owners = distinct_meals(meals.select("meal_id", "subject_id").join(targeted, "meal_id", "left_semi")) \
        .withColumnRenamed("subject_id", "meal_subject")
    found = patches.join(owners, "meal_id", "left")
    found = with_zone(found, subjects, subject_col="meal_subject")
    fields = sum((F.col(c).isNotNull().cast("int") for c in EDITABLE), F.lit(0))
    outcome = (F.when(F.col("fields") == 0, F.lit("empty"))
               .when(F.col("meal_subject").isNull(), F.lit("not_found"))
               .when(~(F.col("time_readable") & F.col("numbers_fit")), F.lit("rejected"))
               .otherwise(F.lit("updated")))
    return parsed_changes(found).withColumn(
        "fields", (fields + F.col("time_sent").cast("int")).cast("int")).withColumn("outcome", outcome)


def patch_outcomes(meals: DataFrame, changes: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per distinct patch: how many fields it sends and whether it updated, found no meal,
    was empty or was rejected."""
    return classify_patches(changes, meals, subjects).select(
        "change_id", "meal_id", "subject_id", "fields", "outcome")


def patch_meals(meals: DataFrame, changes: DataFrame, subjects: DataFrame) -> DataFrame:
    """Stored meals with their valid patches applied in ``seq``, ``change_id`` order."""
    return with_patches(distinct_meals(meals), folded_patches(classify_patches(changes, meals, subjects)))


def folded_patches(patches: DataFrame) -> DataFrame:
    """What the valid ones of classified patches leave of each meal, one row per meal.

    Per field, the value of the last patch that sends it wins; a null never clears a value.
    """
    p = patches.filter(F.col("outcome") == "updated")
    order = F.struct("seq", "change_id")
    value = {c: (_rounded(c) if c in NUMBER_TYPES else F.col(c)) for c in EDITABLE}
    return p.groupBy("meal_id").agg(
        *[F.max_by(value[c], F.when(F.col(c).isNotNull(), order)).alias(f"new_{c}") for c in EDITABLE],
        F.max_by(F.col("parsed_time"), F.when(F.col("time_sent"), order)).alias("new_meal_time"),
        F.count_if(F.col("time_sent")).alias("times_sent"))


def with_patches(meals: DataFrame, folded: DataFrame) -> DataFrame:
    """``meals``, each id once, with the values of :func:`folded_patches`."""
    out = meals.join(folded, "meal_id", "left")
    cols = []
    for name in MEALS.fieldNames():
        if name in EDITABLE:
            cols.append(F.coalesce(F.col(f"new_{name}"), F.col(name)).alias(name))
        elif name == "meal_time":
            cols.append(F.when(F.coalesce(F.col("times_sent"), F.lit(0)) > 0,
                               F.col("new_meal_time")).otherwise(F.col("meal_time")).alias(name))
        else:
            cols.append(F.col(name))
    return out.select(*cols)


def ingest_body_metrics(body_metrics: DataFrame) -> DataFrame:
    """Measurements as entered, one per id, with waist filled from the waist circumference."""
    once = body_metrics.dropDuplicates(["measurement_id"])
    return once.withColumn("waist_cm", F.coalesce(F.col("waist_cm"), F.col("circ_waist_cm"))) \
        .select(*BODY_METRICS.fieldNames())


# ---- nested workout logs -------------------------------------------------------------------

def entry_name(entry) -> F.Column:
    """``nome`` when non-empty, else ``name`` when non-empty, else ''."""
    return F.coalesce(F.nullif(entry["nome"], F.lit("")), F.nullif(entry["name"], F.lit("")),
                      F.lit(""))


def new_exercise_id(key: F.Column) -> F.Column:
    """Stable id for a new catalog name: a 62-bit hash above every ordinary id."""
    return F.lit(1 << 62) + F.pmod(F.xxhash64(key), F.lit(1 << 62))


def exercise_entries(workout_logs: DataFrame) -> DataFrame:
    """One row per exercise entry of sessions not marked skipped."""
    logs = workout_logs.filter(~F.coalesce(F.col("skipped"), F.lit(False)))
    ex = logs.select("log_id", "received_at", F.posexplode("exercises").alias("pos", "e"))
    return ex.select("log_id", "received_at", (F.col("pos") + 1).alias("exercise_pos"), "e",
                     entry_name(F.col("e")).alias("entry_name")).withColumn(
        "name_key", F.lower(F.col("entry_name")))


def catalog_keys(exercises: DataFrame) -> DataFrame:
    """Per lower-cased catalog name: the entry with the lowest id (inactive ones included)."""
    return exercises.groupBy(F.lower(F.col("name")).alias("name_key")).agg(F.min_by(
        F.struct("exercise_id", "name", "muscle_group", "equipment"), "exercise_id").alias("c"))


def first_entries(workout_logs: DataFrame) -> DataFrame:
    """Per name key, the first entry by arrival, log id and list position."""
    entries = exercise_entries(workout_logs)
    first = entries.groupBy("name_key").agg(F.min_by(
        F.struct(F.col("entry_name").alias("name"), F.col("e.grupo_muscular").alias("muscle_group"),
                 F.col("e.equipamento").alias("equipment"),
                 F.col("received_at").alias("first_received_at"),
                 F.col("log_id").alias("first_log_id"), F.col("exercise_pos").alias("first_pos")),
        F.struct("received_at", "log_id", "exercise_pos")).alias("f"))
    return first.select("name_key", "f.*")


def resolve_names(first: DataFrame, exercises: DataFrame) -> DataFrame:
    """Catalog id for each first-seen name key; new keys get a stable new id."""
    known = catalog_keys(exercises)
    out = first.join(known, "name_key", "left")
    is_new = F.col("c").isNull()
    return out.select(
        "name_key",
        F.when(is_new, new_exercise_id(F.col("name_key"))).otherwise(F.col("c.exercise_id"))
        .alias("exercise_id"),
        is_new.alias("is_new"),
        F.when(is_new, F.col("name")).otherwise(F.col("c.name")).alias("name"),
        F.when(is_new, F.col("muscle_group")).otherwise(F.col("c.muscle_group")).alias("muscle_group"),
        F.when(is_new, F.col("equipment")).otherwise(F.col("c.equipment")).alias("equipment"),
        "first_received_at", "first_log_id", "first_pos")


RESOLVED_COLUMNS = ["name_key", "exercise_id", "is_new", "name", "muscle_group", "equipment"]


def resolve_exercises(workout_logs: DataFrame, exercises: DataFrame) -> DataFrame:
    """Map every entry name (lower-cased) to a catalog id, creating one entry per unseen name.

    Known keys take the lowest catalog id with that key (inactive entries
    included); unseen keys get a stable new id and the first entry's details.
    """
    return resolve_names(first_entries(workout_logs), exercises).select(*RESOLVED_COLUMNS)


def flatten_sets(workout_logs: DataFrame, exercises: DataFrame,
                 resolved: DataFrame | None = None) -> DataFrame:
    """One row per series element of non-skipped sessions, numbered within its entry."""
    entries = exercise_entries(workout_logs)
    sets = entries.select("log_id", "exercise_pos", "entry_name", "name_key", "e",
                          F.posexplode("e.series").alias("spos", "s"))
    mapping = resolved if resolved is not None else resolve_exercises(workout_logs, exercises)
    ids = mapping.select("name_key", "exercise_id")
    alt = F.col("e.alternativa_de")
    return sets.join(ids, "name_key", "left").select(
        F.col("log_id").alias("workout_id"), F.col("exercise_pos").cast("int"),
        (F.col("spos") + 1).cast("int").alias("set_number"),
        F.col("entry_name").alias("exercise_name"), "exercise_id",
        F.col("s.reps").alias("reps"), decimal_half_up(F.col("s.carga_kg"), "decimal(6,2)").alias("weight_kg"),
        decimal_half_up(F.col("s.rpe"), "decimal(3,1)").alias("rpe"), F.col("s.notas").alias("notes"),
        (alt.isNotNull() & (alt != "")).alias("is_alternative"), alt.alias("alternative_for"))


def ingest_workouts(workout_logs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Session headers: date (given, else local day of arrival), counts of entries and sets."""
    logs = with_zone(workout_logs, subjects)
    skipped = F.coalesce(F.col("skipped"), F.lit(False))
    exercises = F.coalesce(F.col("exercises"), F.array())
    n_sets = F.coalesce(F.size(F.flatten(F.array_compact(F.col("exercises.series")))), F.lit(0))
    return logs.select(
        F.col("log_id").alias("workout_id"), "subject_id",
        F.coalesce(F.col("workout_date"), local_date(F.col("received_at"), F.col("zone")))
        .alias("workout_date"),
        "workout_type", "location", "notes", skipped.alias("skipped"), "skip_reason",
        "energy_level", "sleep_quality", "split_day",
        F.when(skipped, F.lit(0)).otherwise(F.coalesce(F.size(exercises), F.lit(0)))
        .cast("int").alias("exercise_count"),
        F.when(skipped, F.lit(0)).otherwise(n_sets).cast("int").alias("set_count"))


def seed_default_plans(subjects: DataFrame, training_plans: DataFrame) -> DataFrame:
    """The default plan for every subject without an active plan."""
    active = training_plans.filter(F.coalesce(F.col("is_active"), F.lit(False))).select("subject_id")
    missing = subjects.select("subject_id").join(active, "subject_id", "left_anti").distinct()
    return missing.select(
        "subject_id", F.lit(DEFAULT_PLAN["days_per_week_min"]).cast("int").alias("days_per_week_min"),
        F.lit(DEFAULT_PLAN["days_per_week_max"]).cast("int").alias("days_per_week_max"),
        F.lit(DEFAULT_PLAN["split_type"]).alias("split_type"),
        F.lit(DEFAULT_PLAN["cardio_days"]).cast("int").alias("cardio_days"),
        F.lit(DEFAULT_PLAN["is_active"]).alias("is_active"))


def seed_exercise_catalog(exercises: DataFrame) -> DataFrame:
    """One catalog entry per lower-cased name: the one with the lowest id, unchanged."""
    cols = exercises.columns
    best = exercises.groupBy(F.lower(F.col("name")).alias("_key")).agg(
        F.min_by(F.struct(*cols), "exercise_id").alias("r"))
    return best.select("r.*").select(*cols)
