"""The incremental run logs one SUCCESS row per written table with its row count."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.jobs import refresh
from martkit.jobs.common import changed_bridge, changed_postings, raw
from martkit.operators.changefeed import quarantine
from martkit.plans.audit import RUN_LOG_SCHEMA
from martkit.plans.refresh import CHANGES
from martkit.sources.store import TableStore
from tests.conftest import data_dir


def test_incremental_run_log(spark):
    path = data_dir("sf0.01")
    actions = {r.merge_action: r.row_count for r in refresh.incremental_refresh_run(spark, path).collect()}
    log = TableStore(spark).read_appended(S.RUN_LOG, RUN_LOG_SCHEMA)
    last = (
        log.where(F.col("step_name") == "incremental_refresh")
        .orderBy(F.desc("started_at"))
        .select("run_id")
        .first()["run_id"]
    )
    rows = {r.table_name: r for r in log.where(F.col("run_id") == last).collect()}
    postings = changed_postings(spark, path).count()
    assert all(r.status == "SUCCESS" and r.error_message is None for r in rows.values())
    assert rows[S.QUARANTINE].rows_affected == quarantine(raw(spark, path).changes).count()
    assert rows[S.FACT_POSTINGS].rows_affected == postings
    assert rows[S.BRIDGE].rows_affected == changed_bridge(spark, path).count()
    assert rows[S.STAGING].rows_affected == postings and rows[S.SNAPSHOT].rows_affected == postings
    assert rows[CHANGES].rows_affected == sum(actions.values())
    assert all(r.duration_sec >= 0 and r.finished_at >= r.started_at for r in rows.values())
