"""Whole-build job: the six steps in order, logged to the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs.common import INITIAL_AS_OF, raw
from martkit.plans.audit import RunResult, run_log_frame
from martkit.plans.build import build_steps, publish_build, run_build
from martkit.sources.store import TableStore


def log_view(spark: SparkSession, result: RunResult) -> DataFrame:
    """(step_name, table_name, status, rows_affected, has_error) of a run."""
    return run_log_frame(spark, result.rows).select(
        "step_name", "table_name", "status", "rows_affected", F.col("error_message").isNotNull().alias("has_error")
    )


def run_full_build(spark: SparkSession, data_dir: str, from_step: str | None = None) -> RunResult:
    r = raw(spark, data_dir)
    store = TableStore(spark)
    steps = build_steps(store, r.company, r.skills, r.postings, r.bridge, INITIAL_AS_OF)
    return run_build(store, steps, from_step)


def full_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six steps from the raw tables; return the run's log rows.

    The run stops at the first failed step (for example the skills mart when
    posting dates are missing); its log then ends with FAILED rows.
    """
    return log_view(spark, run_full_build(spark, data_dir))


def published_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables from imperfect data and make them readable by name in SQL."""
    r = raw(spark, data_dir)
    return publish_build(TableStore(spark), r.company, r.skills, r.postings, r.bridge, INITIAL_AS_OF)
