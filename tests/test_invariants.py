"""Whole-table invariants of the marts on the regular test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.jobs import marts, refresh
from martkit.jobs.common import changed_postings, star
from martkit.plans.opportunity import opportunity_staging
from tests.conftest import data_dir


def test_demand_counts_add_up(spark):
    path = data_dir("sf0.01")
    w = star(spark, path)
    demand = marts.skill_demand_monthly(spark, path)
    totals = demand.agg(
        F.sum("total_postings_count").alias("t"),
        F.max(F.col("onsite_postings_count") + F.col("remote_postings_count") - F.col("total_postings_count")).alias("over"),
    ).first()
    assert totals.t == w.bridge.join(w.fact.select("job_id"), "job_id").count()
    assert totals.over <= 0


def test_refresh_keys_and_tiers_equal_a_rebuild(spark):
    path = data_dir("sf0.01")
    refreshed = refresh.opportunity_refresh(spark, path).select("job_id", "opportunity_tier")
    rebuilt = opportunity_staging(changed_postings(spark, path)).select("job_id", "opportunity_tier")
    assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0
    drift = refresh.refresh_drift(spark, path)
    assert drift.where(F.col("refreshed_tier") != F.col("rebuilt_tier")).count() == 0
    assert drift.count() > 0  # the tier-only rule leaves some rows stale
