"""The Spark event fact against the row-by-row model, on the sample and odd rows."""

from __future__ import annotations

import math

import pytest

import model
from clickfold.plans import fact
from clickfold.schemas import FACT_COLUMNS


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _rows(dicts, cols):
    return sorted(
        (tuple(_norm(d[c]) for c in cols) for d in dicts), key=lambda t: tuple(map(repr, t))
    )


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_event_fact_matches_model(spark, sample_dir, odd_dir, which):
    root = sample_dir if which == "sample" else odd_dir
    expected = model.fact(model.load_rows(f"{root}/web_events.parquet"))
    got = [r.asDict() for r in fact.event_fact(spark, root).collect()]
    assert len(got) == len(expected)
    assert _rows(got, FACT_COLUMNS) == _rows(expected, FACT_COLUMNS)
