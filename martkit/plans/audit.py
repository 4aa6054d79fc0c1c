"""Run log: one row per step and output table, appended to ``pipeline_run_log``.

``rows_affected`` is the table's size after the step (from the commit, so no
extra scan), not the number of rows changed. A step with no tables logs one
row with a null table. A failed step logs FAILED for each of its tables with
the error; later steps neither run nor log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martkit import schemas as S
from martkit.sources.store import TableStore

RUN_LOG_SCHEMA = (
    "run_id string, step_name string, sql_file string, table_name string, status string, "
    "rows_affected bigint, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "duration_sec double, error_message string"
)
SUCCESS, FAILED = "SUCCESS", "FAILED"


@dataclass(frozen=True)
class Step:
    """A named build step; ``run`` returns the row count of each table it wrote."""

    name: str
    tables: tuple[str, ...]
    run: Callable[[], dict[str, int]]


@dataclass
class RunResult:
    run_id: str
    ok: bool
    rows: list[tuple]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_steps(store: TableStore, steps: Sequence[Step], run_id: str | None = None) -> RunResult:
    """Run steps in order, logging each; stop at the first failure."""
    run_id = run_id or str(uuid.uuid4())
    rows: list[tuple] = []
    ok = True
    for step in steps:
        started = _now()
        try:
            counts = step.run()
            finished = _now()
            secs = (finished - started).total_seconds()
            if not step.tables:
                rows.append((run_id, step.name, None, None, SUCCESS, None, started, finished, secs, None))
            for table in step.tables:
                n = counts.get(table)
                rows.append((run_id, step.name, None, table, SUCCESS, n, started, finished, secs, None))
        except Exception as err:
            finished = _now()
            secs = (finished - started).total_seconds()
            message = f"{type(err).__name__}: {err}"
            for table in step.tables or (None,):
                rows.append((run_id, step.name, None, table, FAILED, None, started, finished, secs, message))
            ok = False
        append_run_log(store, rows[-(len(step.tables) or 1):])
        if not ok:
            break
    return RunResult(run_id, ok, rows)


def append_run_log(store: TableStore, rows: list[tuple]) -> None:
    if rows:
        store.append(S.RUN_LOG, store.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1))


def run_log_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)
