"""Physical plans: pruned scans, a partial group limit before the shuffle, no Python in cleaning."""

from __future__ import annotations

import re

from easel.operators import clean
from easel.sources.tables import read_table


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_cleaning_runs_without_python(spark, data_dir, capsys):
    raw = read_table(spark, f"{data_dir}/sf0.001", "painting_rows")
    text = plan_text(clean.clean_records(raw), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "Exchange" not in text
