"""Loading meals from text files.  All entries are made up; some are damaged on purpose."""

from __future__ import annotations

import json

from platewise.plans.maintenance import load_meal_files
from platewise.sources.files import DAMAGED, read_csv_files
from platewise.sources.schemas import MEALS

TEXTS = {2: ' soup, "hot" ', 4: "two\nlines \\ 🍲", 6: "", 8: None, 10: "tab\tand \\N"}


def csv_field(value) -> str:
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def write_files(tmp_path) -> tuple[str, str]:
    names = MEALS.fieldNames()
    lines = [",".join(names)]
    for meal_id, text in {**TEXTS, 12: "damaged"}.items():
        known = {"meal_id": str(meal_id), "subject_id": "1", "logged_at": "2026-06-01T08:00:00.000001Z",
                 "description": csv_field(text), "calories": "n/a" if text == "damaged" else "10.25"}
        lines.append(",".join(known.get(name, "") for name in names))
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    good = [json.dumps({"meal_id": i, "description": f"line\n{i}", "calories": 0.1}) for i in (1, 3)]
    (tmp_path / "a.json").write_text("\n".join([good[0], good[1][:25], good[1], good[1]]) + "\n")
    return str(tmp_path / "a.csv"), str(tmp_path / "a.json")


def test_good_entries_arrive_whole_and_once(spark, tmp_path):
    files, stored = write_files(tmp_path), str(tmp_path / "meals")
    added = load_meal_files(spark, *files, stored)
    assert added.schema == MEALS
    assert {r.meal_id: r.description for r in added.collect()} == {**TEXTS, 1: "line\n1", 3: "line\n3"}
    assert {str(r.calories) for r in added.filter("meal_id % 2 = 0").collect()} == {"10.25"}
    assert {r.us for r in added.filter("meal_id = 2").selectExpr("unix_micros(logged_at) % 10 AS us").collect()} == {1}
    assert load_meal_files(spark, *files, stored).count() == 0
    assert spark.read.parquet(stored).count() == 7


def test_damaged_entries_keep_their_text(spark, tmp_path):
    rows = read_csv_files(spark, write_files(tmp_path)[0], MEALS).collect()
    damaged = [r[DAMAGED] for r in rows if r[DAMAGED] is not None]
    assert len(rows) == 6 and len(damaged) == 1
    assert damaged[0].startswith("12,1,") and "n/a" in damaged[0]
