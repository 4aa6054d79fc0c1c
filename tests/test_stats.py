"""Exact percentiles against numpy on generated groups (one hot, one null key)."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.operators.stats import exact_percentiles


@pytest.mark.parametrize("buckets,small", [(1, 200_000), (4, 10), (64, 10), (64, 200_000)])
def test_percentiles_match_numpy(spark, buckets, small, monkeypatch):
    # A small threshold forces the hot group through the sketch-cut ranges.
    monkeypatch.setattr("martkit.operators.stats.SMALL_GROUP_VALUES", small)
    rng = np.random.default_rng(3)
    rows = []
    # Made-up values: a hot group with many distinct values, small groups, repeats, nulls.
    rows += [("hot", float(v)) for v in rng.normal(100, 30, 5000).round(2)]
    rows += [("small", float(v)) for v in rng.integers(0, 5, 7)]
    rows += [("one", 42.0), ("none", None), (None, 1.0), (None, 3.0), (None, 3.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    levels = {"p10": 0.1, "q1": 0.25, "med": 0.5, "q3": 0.75, "p90": 0.9}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", levels, count_col="n", buckets=buckets).collect()}
    assert set(got) == {"hot", "small", "one", None}
    for g in got:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].n == len(vals)
        for name, p in levels.items():
            assert got[g][name] == pytest.approx(np.percentile(vals, p * 100, method="linear"), rel=1e-12, abs=1e-9)
