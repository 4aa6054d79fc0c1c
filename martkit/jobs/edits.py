"""Table edit jobs: numbered appends, flag updates and cascaded deletes.

Each edit is set-based: it takes a whole batch of keys or rows from the
change feed and applies it with joins, never row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.jobs.common import raw, star
from martkit.operators.edits import append_next_key as number_after_max
from martkit.operators.edits import delete_keys, update_where
from martkit.sources.store import TableStore


def append_next_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the feed's inserted postings after the largest job_id and append them.

    The batch is the feed's insert rows, one per change_id, without their
    ids, numbered by (changed_at, change_id). The numbered postings are
    appended to the stored fact without rewriting it. Returns (change_id,
    job_id).
    """
    r = raw(spark, data_dir)
    batch = (
        r.changes.where(F.col("op") == "insert")
        .dropDuplicates(["change_id"])
        .drop("job_id")
    )
    numbered = number_after_max(r.postings, batch, "job_id", ["changed_at", "change_id"])
    store = TableStore(spark)
    store.replace({S.FACT_POSTINGS: star(spark, data_dir).fact})
    new_postings = numbered.withColumnRenamed("job_title", "job_title_long").select(*S.FACT_COLUMNS)
    store.append_rows({S.FACT_POSTINGS: new_postings})
    # The numbering reads a checkpoint, so recomputing it gives the same ids.
    return numbered.select("change_id", "job_id")


def set_flags_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the postings named by batch 1's updates remote and insured."""
    r = raw(spark, data_dir)
    chosen = r.changes.where((F.col("op") == "update") & (F.col("batch_id") == 1)).select("job_id")
    return update_where(
        r.postings,
        chosen,
        "job_id",
        {"job_work_from_home": F.lit(True), "job_health_insurance": F.lit(True)},
    )


def delete_postings_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the feed's deleted postings: bridge rows first, then postings.

    Each deletion is its own commit, children first, so a reader never sees
    bridge rows of a removed posting. Returns the remaining bridge rows.
    """
    r = raw(spark, data_dir)
    store = TableStore(spark)
    w = star(spark, data_dir)
    store.replace({S.FACT_POSTINGS: w.fact, S.BRIDGE: w.bridge})
    keys = r.changes.where(F.col("op") == "delete").select("job_id").where(F.col("job_id").isNotNull()).distinct()
    store.replace({S.BRIDGE: delete_keys(store.read(S.BRIDGE), keys, "job_id")})
    store.replace({S.FACT_POSTINGS: delete_keys(store.read(S.FACT_POSTINGS), keys, "job_id")})
    return store.read(S.BRIDGE)
