"""Declared schemas of the stored tables.

One explicit ``StructType`` per table: jobs never infer types.  Times are
instants (``timestamp``), days are ``date`` and quantities are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

_SIMPLE = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def parse_type(text: str) -> T.DataType:
    text = text.strip()
    if text.startswith("decimal("):
        precision, scale = text[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[text]


def struct(spec: str) -> T.StructType:
    """Build a flat struct from ``"name type, name type, ..."`` (decimals allowed)."""
    fields = []
    depth, token = 0, ""
    parts = []
    for ch in spec:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(token)
            token = ""
        else:
            token += ch
    parts.append(token)
    for part in parts:
        name, type_text = part.strip().split(" ", 1)
        fields.append(T.StructField(name, parse_type(type_text), True))
    return T.StructType(fields)


# Nutrient columns of a meal, in the order the tables store them.
NUTRIENT_COLUMNS = [
    "calories", "protein_g", "carbs_g", "fat_g", "fiber_g", "calcium_mg", "iron_mg",
    "magnesium_mg", "potassium_mg", "sodium_mg", "vitamin_c_mg", "vitamin_d_mcg",
    "vitamin_b12_mcg", "zinc_mg",
]

NUTRIENT_TYPES = {
    "calories": "decimal(7,2)", "protein_g": "decimal(6,2)", "carbs_g": "decimal(6,2)",
    "fat_g": "decimal(6,2)", "fiber_g": "decimal(6,2)", "calcium_mg": "decimal(8,2)",
    "iron_mg": "decimal(7,2)", "magnesium_mg": "decimal(7,2)", "potassium_mg": "decimal(8,2)",
    "sodium_mg": "decimal(8,2)", "vitamin_c_mg": "decimal(7,2)", "vitamin_d_mcg": "decimal(7,2)",
    "vitamin_b12_mcg": "decimal(7,2)", "zinc_mg": "decimal(7,2)",
}

_NUTRIENTS_DDL = ", ".join(f"{c} {NUTRIENT_TYPES[c]}" for c in NUTRIENT_COLUMNS)
_NUTRIENTS_DOUBLE_DDL = ", ".join(f"{c} double" for c in NUTRIENT_COLUMNS)

SUBJECTS = struct("subject_id long, handle string, time_zone string, signed_up_at timestamp")

EXERCISES = struct(
    "exercise_id long, name string, muscle_group string, secondary_muscles string, "
    "equipment string, movement_pattern string, difficulty string, notes string, is_active boolean")

MEALS = struct(
    "meal_id long, subject_id long, logged_at timestamp, meal_time timestamp, meal_type string, "
    "description string, is_on_plan boolean, deviation_notes string, " + _NUTRIENTS_DDL +
    ", notes string, cooking_state string, portion_weight_g decimal(7,2), portion_basis string")

MEAL_CHANGES = struct(
    "change_id long, subject_id long, seq long, op string, meal_id long, received_at timestamp, "
    "time_text string, meal_type string, description string, is_on_plan boolean, notes string, "
    + _NUTRIENTS_DOUBLE_DDL +
    ", cooking_state string, portion_weight_g double, portion_basis string")

DAY_NOTES = struct(
    "note_id long, subject_id long, day date, trained boolean, workout_notes string, "
    "water_estimate_ml int, noted_at timestamp")

DAILY_SUMMARIES = struct(
    "summary_id long, subject_id long, summary_date date, created_at timestamp, "
    "total_calories decimal(7,2), total_protein_g decimal(6,2), total_carbs_g decimal(6,2), "
    "total_fat_g decimal(6,2), total_fiber_g decimal(6,2), target_calories decimal(7,2), "
    "target_protein_g decimal(6,2), target_carbs_g decimal(6,2), target_fat_g decimal(6,2), "
    "calcium_mg decimal(8,2), iron_mg decimal(7,2), magnesium_mg decimal(7,2), "
    "potassium_mg decimal(8,2), vitamin_c_mg decimal(7,2), vitamin_d_mcg decimal(7,2), "
    "vitamin_b12_mcg decimal(7,2), zinc_mg decimal(7,2), meals_on_plan int, meals_total int, "
    "adherence_pct decimal(5,2), trained boolean, workout_notes string, report_text string, "
    "feedback_text string, water_estimate_ml int")

BODY_COMPOSITION_COLUMNS = [
    "height_cm", "bmi", "body_fat_pct", "fat_mass_kg", "fat_free_mass_kg", "residual_mass_kg",
    "arm_muscle_circ_cm", "skinfold_triceps_mm", "skinfold_biceps_mm", "skinfold_abdominal_mm",
    "skinfold_subscapular_mm", "skinfold_midaxillary_mm", "skinfold_thigh_mm",
    "skinfold_chest_mm", "skinfold_suprailiac_mm", "circ_waist_cm", "circ_hip_cm",
    "circ_abdomen_cm", "circ_arm_relaxed_cm", "circ_thigh_medial_cm",
]

BODY_METRICS = struct(
    "measurement_id long, subject_id long, measured_at timestamp, measurement_date date, "
    "weight_kg decimal(5,2), waist_cm decimal(5,2), "
    + ", ".join(f"{c} decimal(5,2)" for c in BODY_COMPOSITION_COLUMNS) +
    ", waist_hip_ratio decimal(5,3), sum_skinfolds_mm decimal(6,2), body_density decimal(7,4), "
    "bmi_class string, metabolic_risk string, body_fat_class string, amc_class string, notes string")

WORKOUTS = struct(
    "workout_id long, subject_id long, workout_date date, started_at timestamp, ended_at timestamp, "
    "workout_type string, location string, split_day string, notes string, skipped boolean, "
    "skip_reason string, energy_level int, sleep_quality int")

WORKOUT_SETS = struct(
    "set_id long, workout_id long, exercise_id long, exercise_name string, set_number int, "
    "reps int, weight_kg decimal(6,2), rpe decimal(3,1), notes string, is_alternative boolean, "
    "alternative_for string")

SERIES_ELEMENT = struct("reps int, carga_kg double, rpe double, notas string")
EXERCISE_ENTRY = T.StructType(
    struct("nome string, name string, grupo_muscular string, equipamento string, "
           "alternativa_de string").fields
    + [T.StructField("series", T.ArrayType(SERIES_ELEMENT, True), True)])

WORKOUT_LOGS = T.StructType(
    struct("log_id long, subject_id long, received_at timestamp, workout_date date, "
           "workout_type string, location string, notes string, skipped boolean, "
           "skip_reason string, energy_level int, sleep_quality int, split_day string").fields
    + [T.StructField("exercises", T.ArrayType(EXERCISE_ENTRY, True), True)])

TRAINING_PLANS = struct(
    "plan_id long, subject_id long, created_at timestamp, days_per_week_min int, "
    "days_per_week_max int, split_type string, cardio_days int, is_active boolean, notes string")

ALERT_EVENTS = struct(
    "event_id long, subject_id long, seq long, event_date date, nutrient string, action string, "
    "suggestion string, avg_daily_intake double, target double, received_at timestamp")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "subjects": SUBJECTS,
    "exercises": EXERCISES,
    "meals": MEALS,
    "meal_changes": MEAL_CHANGES,
    "day_notes": DAY_NOTES,
    "daily_summaries": DAILY_SUMMARIES,
    "body_metrics": BODY_METRICS,
    "workouts": WORKOUTS,
    "workout_sets": WORKOUT_SETS,
    "workout_logs": WORKOUT_LOGS,
    "training_plans": TRAINING_PLANS,
    "alert_events": ALERT_EVENTS,
}
