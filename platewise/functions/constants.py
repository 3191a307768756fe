"""Domain constants: intake targets, alert rules, plan defaults.

Every value here is an overridable default of the operators that use it.
"""

from __future__ import annotations

# Time zone of a subject whose zone is not set or who is not in ``subjects``.
DEFAULT_ZONE = "Europe/Lisbon"

# Daily intake targets of the current plan, per meal nutrient column.
DAILY_TARGETS = {
    "calories": 1721.0,
    "protein_g": 170.9,
    "carbs_g": 146.4,
    "fat_g": 53.4,
    "fiber_g": 32.6,
    "calcium_mg": 1000.0,
    "iron_mg": 8.0,
    "magnesium_mg": 420.0,
    "potassium_mg": 3400.0,
    "sodium_mg": 885.7,
    "vitamin_c_mg": 90.0,
    "vitamin_d_mcg": 15.0,
    "vitamin_b12_mcg": 2.4,
    "zinc_mg": 11.0,
}

# Alert keys as the alert calls name them, with the meal column each one watches
# and the number of weeks after which it becomes a red flag.
ALERT_NUTRIENTS = [
    ("calcio_mg", "calcium_mg", 3),
    ("ferro_mg", "iron_mg", 3),
    ("magnesio_mg", "magnesium_mg", 3),
    ("potassio_mg", "potassium_mg", 2),
    ("sodio_mg", "sodium_mg", 3),
    ("vitamina_c_mg", "vitamin_c_mg", 2),
    ("vitamina_d_mcg", "vitamin_d_mcg", 5),
    ("vitamina_b12_mcg", "vitamin_b12_mcg", 6),
    ("zinco_mg", "zinc_mg", 2),
]

# Threshold of any alert key not listed above.
DEFAULT_ALERT_THRESHOLD = 3

# Alert keys that breach when intake is above target (all others: below).
ABOVE_TARGET_ALERTS = ("sodio_mg",)

# Escalation levels, most severe first.
ESCALATION_LEVELS = ("encaminhar", "red_flag", "reforco", "sugestao")

# Targets stored on a newly created day summary (the older plan's values).
SUMMARY_TARGET_DEFAULTS = {
    "target_calories": 2253.0,
    "target_protein_g": 183.3,
    "target_carbs_g": 231.9,
    "target_fat_g": 70.7,
}

# A day under this many kcal is flagged as possibly under-reported.
LOW_CALORIE_FLOOR = 1352

# A day with fewer meals than this is flagged; so is an eating window shorter than this many hours.
FEW_MEALS = 3
SHORT_WINDOW_HOURS = 6

# Protein per meal: a meal counts toward distribution above this many grams,
# and as a large serving at or above the second value.
PROTEIN_MEAL_MIN_G = 5
PROTEIN_LARGE_MEAL_G = 30

# Split groups a plan's split type requires in a week.
REQUIRED_SPLIT_GROUPS = {
    "PPL": ["push", "pull", "legs"],
    "upper_lower": ["upper", "lower"],
    "fullbody": ["fullbody"],
}

# The plan a subject without an active plan receives.
DEFAULT_PLAN = {
    "days_per_week_min": 3,
    "days_per_week_max": 4,
    "split_type": "PPL",
    "cardio_days": 1,
    "is_active": True,
}
