"""Refresh and build runs: nothing half-written, reports that add up, tables in SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.jobs import build, refresh
from martkit.jobs.common import raw
from martkit.operators.quality import ValidationError
from martkit.plans import refresh as plan
from martkit.plans.audit import RUN_LOG_SCHEMA
from martkit.sources.store import TableStore
from tests.conftest import data_dir


def test_failed_refresh_leaves_all_tables(spark, monkeypatch):
    def refuse(snapshot):
        raise ValidationError("refused by the test")

    monkeypatch.setattr(plan, "validate_snapshot", refuse)
    path = data_dir("sf0.001")
    with pytest.raises(RuntimeError, match="refused by the test"):
        refresh.incremental_refresh_run(spark, path)
    store, given = TableStore(spark), raw(spark, path)
    assert store.read(S.FACT_POSTINGS).select("job_id").exceptAll(given.postings.select("job_id")).isEmpty()
    assert store.row_count(S.FACT_POSTINGS) == store.row_count(S.SNAPSHOT) == given.postings.count()
    assert store.row_count(S.BRIDGE) == given.bridge.count()
    last = store.read_appended(S.RUN_LOG, RUN_LOG_SCHEMA).orderBy(F.desc("started_at")).first()
    assert (last.step_name, last.status) == ("incremental_refresh", "FAILED")


def test_tier_movement_adds_up(spark):
    moved = refresh.refresh_tier_movement(spark, data_dir("sf0.001")).collect()
    store = TableStore(spark)
    total = lambda keep: sum(r.postings for r in moved if keep(r))
    report = {r.measure: r.row_count for r in store.read(S.REFRESH_REPORT).collect()}
    assert total(lambda r: r.tier_before) == raw(spark, data_dir("sf0.001")).postings.count()
    assert total(lambda r: r.tier_after) == report["snapshot rows"] == report["staging rows"]
    assert total(lambda r: r.tier_before != r.tier_after) == store.row_count(plan.CHANGES)
    for tier in {r.tier_after for r in moved} - {None}:
        assert total(lambda r: r.tier_after == tier) == report[f"tier {tier}"]
    assert all(r.untouched_postings == 0 for r in moved if r.tier_before is None or r.tier_after is None)


def test_repeated_postings_are_reported(spark, tmp_path):
    given = raw(spark, data_dir("sf0.001"))
    changed = given.changes.select("job_id").distinct()
    twice = given.postings.join(changed, "job_id", "left_anti").orderBy("job_id").limit(1).select(given.postings.columns)
    job_id = twice.first().job_id
    tables = {
        "company_dim": given.company,
        "skills_dim": given.skills,
        "skills_job_dim": given.bridge,
        "posting_changes": given.changes,
        "job_postings_fact": given.postings.unionByName(twice),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.snapshot, r.job_id) for r in refresh.snapshot_duplicate_keys(spark, str(tmp_path)).collect()}
    assert found == {("initial", job_id), ("refreshed", job_id)}


def test_published_build_reaches_the_end(spark):
    path = data_dir("sf0.01")
    first = build.published_warehouse_build(spark, path).collect()
    found = {r.table_name: r for r in first}
    given = raw(spark, path)
    inputs = {S.DIM_COMPANY: given.company, S.DIM_SKILLS: given.skills, S.FACT_POSTINGS: given.postings, S.BRIDGE: given.bridge}
    for name, df in inputs.items():
        assert found[name].row_count + found[name].set_aside_count == df.count()
    assert found[S.FACT_POSTINGS].set_aside_count > 0
    assert found[S.FLAT_MART].row_count == found[S.SNAPSHOT].row_count == found[S.FACT_POSTINGS].row_count
    dates = spark.sql("SELECT count_if(job_posted_date IS NULL) AS missing FROM flat_mart.job_postings").first()
    assert dates.missing == 0
    assert spark.sql("SELECT count(*) AS n FROM pipeline_run_log WHERE step_name = 'skills_mart'").first().n > 0
    assert set(build.published_warehouse_build(spark, path).collect()) == set(first)


def test_refused_build_leaves_the_earlier_warehouse(spark):
    path = data_dir("sf0.001")
    build.published_warehouse_build(spark, path)
    tables = (S.DIM_COMPANY, S.FACT_POSTINGS, S.BRIDGE, S.FLAT_MART, S.MART_DEMAND, S.SNAPSHOT)
    before = {name: TableStore(spark).current_versions(name) for name in tables}
    with pytest.raises(RuntimeError, match="key violations"):
        build.published_warehouse_build(spark, data_dir("odd"))  # its bridge repeats rows
    assert {name: TableStore(spark).current_versions(name) for name in tables} == before
