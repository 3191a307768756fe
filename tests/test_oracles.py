"""Each job with a DuckDB statement beside its operators must return exactly what the
statement returns, on the sf0.01 tables and on the small tables with odd rows."""

from __future__ import annotations

from pathlib import Path

import pytest

import platewise
from platewise.plans import alerts, body, insights, maintenance, nutrition, training
from tests.helpers import as_multiset, duck_rows

SQL_FILES = sorted(Path(platewise.__file__).parent.rglob("*.sql"))
MODULES = [nutrition, body, training, alerts, maintenance, insights]


def job_for(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_equals_statement(spark, data_root, sql_file, scale):
    tables_dir = f"{data_root}/{scale}"
    df = job_for(sql_file.stem)(spark, tables_dir)
    expected, columns = duck_rows(tables_dir, sql_file.read_text())
    assert columns == df.columns
    assert as_multiset(df.collect(), df.columns) == as_multiset(expected)
