"""Distinct postings estimated from the stored skills mart, against exact counts."""

from __future__ import annotations

import pandas as pd
import pytest

from martkit.jobs import marts
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_stay_near_exact_counts(spark, folder):
    fact, bridge, skills = (pd.read_parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("job_postings_fact", "skills_job_dim", "skills_dim"))
    fact = fact.dropna(subset=["job_posted_date", "job_title_short"])[["job_id", "job_posted_date"]]
    rows = bridge.merge(fact, on="job_id").merge(skills, on="skill_id").assign(type=lambda r: r.type.fillna("\0"))
    posted = rows.job_posted_date.dt
    periods = [posted.year.astype(str) + "-Q" + posted.quarter.astype(str), posted.year.astype(str), "all"]
    exact = pd.concat([rows.assign(period=p) for p in periods]).groupby(["type", "period"]).job_id.agg(["nunique", "size"])
    found = marts.distinct_postings_from_mart(spark, data_dir(folder)).toPandas()
    found = found.assign(skill_type=found.skill_type.fillna("\0")).set_index(["skill_type", "period"])
    assert found.index.is_unique and set(found.index) == set(exact.index)
    found = found.loc[exact.index]
    assert (found.pair_rows == exact["size"]).all()
    error = (found.approx_postings - exact["nunique"]).abs() / exact["nunique"]
    assert error.max() < 0.05
