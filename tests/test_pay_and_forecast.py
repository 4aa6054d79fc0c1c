"""Pay premiums against a dense solution, and the demand forecast against repeating the last month."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martkit.jobs import learned
from martkit.jobs.common import star
from martkit.plans.forecast import forecast_demand
from martkit.plans.pay import skill_pay_premium
from tests.conftest import data_dir


def table(folder, name):
    return pd.read_parquet(f"{data_dir(folder)}/{name}.parquet")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_premiums_equal_a_dense_solution(spark, folder):
    fact, bridge = table(folder, "job_postings_fact"), table(folder, "skills_job_dim").drop_duplicates()
    fact = fact[fact.salary_year_avg > 0].set_index("job_id")
    bridge = bridge[bridge.job_id.isin(fact.index)]
    skills = pd.get_dummies(bridge.set_index("job_id").skill_id).groupby(level=0).max().reindex(fact.index, fill_value=False)
    titles = pd.get_dummies(fact.job_title_short.fillna("\0")).to_numpy(float)
    x = np.hstack([skills.to_numpy(float), titles])
    penalty = np.diag([1.0] * skills.shape[1] + [0.0] * titles.shape[1])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.log(fact.salary_year_avg.to_numpy()))
    found = learned.skill_pay_premium(spark, data_dir(folder)).toPandas().set_index("skill_id")
    assert set(found.index) == set(skills.columns)
    assert np.allclose(found.pay_ratio.loc[skills.columns], np.exp(effects[: skills.shape[1]]), rtol=1e-9)
    assert (found.salaried_postings.loc[skills.columns].to_numpy() == skills.sum().to_numpy()).all()


def test_scaling_all_salaries_changes_no_premium(spark):
    w = star(spark, data_dir("sf0.001"))
    ratios = lambda fact: skill_pay_premium(w.skills, fact, w.bridge).toPandas().set_index("skill_id").pay_ratio.sort_index()
    assert np.allclose(ratios(w.fact), ratios(w.fact.withColumn("salary_year_avg", F.col("salary_year_avg") * 1000)), rtol=1e-9)
    assert skill_pay_premium(w.skills, w.fact.limit(0), w.bridge).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_is_no_worse_than_the_last_month(spark, folder):
    posted = table(folder, "job_postings_fact").set_index("job_id").job_posted_date.dropna().dt.to_period("M")
    bridge = table(folder, "skills_job_dim")
    counts = bridge.assign(month=bridge.job_id.map(posted)).dropna().groupby(["skill_id", "month"]).size().unstack(fill_value=0)
    counts = counts.reindex(table(folder, "skills_dim").skill_id, fill_value=0)
    months = [posted.max() - i for i in (2, 1, 0)]
    found = learned.skill_demand_forecast(spark, data_dir(folder)).toPandas()
    assert found.predicted_postings.notna().all() and (found.predicted_postings >= 0).all()
    found = found.assign(month=pd.to_datetime(found.month_start_date).dt.to_period("M")).pivot(index="skill_id", columns="month", values="predicted_postings")
    actual = counts[months]
    assert list(found.columns) == months and set(found.index) == set(actual.index)
    naive = counts[[months[0] - 1] * 3].to_numpy()
    assert np.abs(found.loc[actual.index].to_numpy() - actual.to_numpy()).mean() <= np.abs(naive - actual.to_numpy()).mean()


def test_holdout_months_do_not_alter_the_forecast(spark):
    w = star(spark, data_dir("sf0.001"))
    last = w.fact.agg(F.max("job_posted_date")).first()[0]
    held = F.col("job_posted_date") >= F.add_months(F.trunc(F.lit(last).cast("date"), "month"), -2)
    one = w.fact.where(held).orderBy(F.desc("job_posted_date")).limit(1)
    thinned = w.fact.where(~held | F.col("job_posted_date").isNull()).unionByName(one)
    rows = lambda fact: sorted(map(tuple, forecast_demand(w.skills, fact, w.bridge).collect()))
    assert rows(w.fact) == rows(thinned)
    assert forecast_demand(w.skills, w.fact.limit(0), w.bridge).count() == 0
