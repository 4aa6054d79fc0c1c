"""Posting change feed: validation, decisive changes and their application.

A change is valid when ``op`` is exactly insert, update or delete and it
names a job. Redelivered rows are exact copies sharing a ``change_id``. A
job's decisive change is its valid change with the greatest
``(changed_at, change_id)``, whatever batch delivered it, so late rows take
their place by time and copies cannot change the outcome.

All per-job reductions are ``max`` over structs ordered by
``(changed_at, change_id)``: they combine map-side, so a posting changed a
thousand times ships one row per task, and no group is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.operators.relational import spread

# A feed up to this size leaves the postings where they are.
SHORT_FEED = 200_000

BAD_OP, NULL_JOB_ID = "bad_op", "null_job_id"


def valid_op(op: str | Column = "op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    return F.coalesce(c.isin(*S.VALID_CHANGE_OPS), F.lit(False))


def is_valid_change() -> Column:
    return valid_op() & F.col("job_id").isNotNull()


def invalid_reason() -> Column:
    """'bad_op' for a wrong op, else 'null_job_id', else null (valid)."""
    return F.when(~valid_op(), F.lit(BAD_OP)).when(F.col("job_id").isNull(), F.lit(NULL_JOB_ID))


def quarantine(changes: DataFrame) -> DataFrame:
    """Change rows that cannot be applied, once per change_id, with a reason."""
    bad = changes.where(~is_valid_change()).select(
        "change_id", "batch_id", "op", "job_id", "changed_at", invalid_reason().alias("reason")
    )
    return bad.dropDuplicates(["change_id"])


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.where(is_valid_change())


def decisive_changes(changes: DataFrame) -> DataFrame:
    """(job_id, op, the 15 posting attributes) of each job's decisive change."""
    valid = valid_changes(changes)
    image = F.struct(
        F.col("changed_at"), F.col("change_id"), F.col("op"), *[F.col(c) for c in S.POSTING_ATTRIBUTES]
    )
    latest = valid.groupBy("job_id").agg(F.max(image).alias("_d"))
    return latest.select("job_id", "_d.op", *[F.col(f"_d.{c}").alias(c) for c in S.POSTING_ATTRIBUTES])


def decisive_by_batch(changes: DataFrame, merged: int, columns: Sequence[str] = S.POSTING_ATTRIBUTES) -> DataFrame:
    """Each job's decisive change after every delivery batch that changed it.

    Returns (job_id, since, until, op, ``columns``): the change decides from
    batch ``since`` until before batch ``until`` (null: to the end). Batches up to
    ``merged`` count as one.
    """
    image = F.struct("changed_at", "change_id", "op", *columns)
    valid = spread(valid_changes(changes).select("job_id", "batch_id", image.alias("_d")), "job_id")
    latest = valid.groupBy("job_id", F.greatest("batch_id", F.lit(merged)).alias("since")).agg(F.max("_d").alias("_d"))
    in_order = Window.partitionBy("job_id").orderBy("since")
    decided = latest.select("job_id", "since", F.lead("since").over(in_order).alias("until"), F.max("_d").over(in_order).alias("_d"))
    return decided.select("job_id", "since", "until", "_d.op", *[F.col(f"_d.{c}").alias(c) for c in columns])


def beside_changes(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Postings ready to be joined with ``changes`` by job_id: for a long feed, spread over enough tasks."""
    return postings if changes.count() <= SHORT_FEED else spread(postings, "job_id")


def apply_to_postings(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Postings after the feed, in the raw postings columns.

    Jobs without a valid change keep their row; a decisive insert or update
    sets the row to the change's image; a decisive delete removes the job.
    Implemented as an anti join plus a union instead of a full outer join,
    so the changed-job side (usually far smaller than the postings) can be
    broadcast by adaptive execution and the postings are not widened.
    """
    decisive = decisive_changes(changes)
    touched = decisive.select("job_id")
    untouched = beside_changes(postings.select(*S.RAW_POSTING_COLUMNS), changes).join(touched, "job_id", "left_anti")
    upserts = decisive.where(F.col("op") != "delete").select(*S.RAW_POSTING_COLUMNS)
    return untouched.unionByName(upserts)


def skill_decisions(changes: DataFrame) -> DataFrame:
    """Per changed job: its decisive op and where its skills come from.

    ``skill_source`` is 'list' (the latest carried list is later than every
    delete; ``skill_ids`` holds it), 'none' (a delete is the latest word on
    skills) or 'keep' (keep the bridge rows).
    """
    valid = valid_changes(changes)
    order = [F.col("changed_at"), F.col("change_id")]
    carried = F.when(
        (F.col("op") != "delete") & F.col("skill_ids").isNotNull(), F.struct(*order, F.col("skill_ids"))
    )
    deleted = F.when(F.col("op") == "delete", F.struct(*order))
    last = F.struct(*order, F.col("op"))
    per_job = valid.groupBy("job_id").agg(
        F.max(carried).alias("_list"), F.max(deleted).alias("_del"), F.max(last).alias("_last")
    )
    list_wins = F.col("_list").isNotNull() & (
        F.col("_del").isNull()
        | (F.struct(F.col("_list.changed_at"), F.col("_list.change_id")) > F.col("_del"))
    )
    source = F.when(list_wins, F.lit("list")).when(F.col("_del").isNotNull(), F.lit("none")).otherwise(F.lit("keep"))
    return per_job.select(
        "job_id",
        F.col("_last.op").alias("op"),
        source.alias("skill_source"),
        F.when(list_wins, F.col("_list.skill_ids")).alias("skill_ids"),
    )


def apply_to_bridge(postings: DataFrame, bridge: DataFrame, changes: DataFrame) -> DataFrame:
    """The posting-to-skill bridge after the feed.

    Unchanged jobs keep their rows if the job is a posting; changed jobs
    that survive take the distinct ids of their latest carried list, nothing
    after a later delete, or their old rows. Jobs removed by the feed lose
    all rows. The bridge is read in one pass: a left join with the per-job
    decisions (one row per changed job, broadcast by adaptive execution
    when small) and a left join with the posting ids tag every row, and one
    filter keeps the surviving rows.
    """
    decisions = skill_decisions(changes)
    tagged = (
        beside_changes(bridge.select("job_id", "skill_id"), changes)
        .join(decisions.select("job_id", F.col("op").alias("_op"), F.col("skill_source").alias("_src")), "job_id", "left")
        .join(postings.select("job_id").distinct().withColumn("_posting", F.lit(True)), "job_id", "left")
    )
    unchanged_kept = F.col("_op").isNull() & F.col("_posting").isNotNull()
    changed_kept = (F.col("_op") != "delete") & (F.col("_src") == "keep")
    kept = tagged.where(unchanged_kept | changed_kept).select("job_id", "skill_id")
    listed = decisions.where((F.col("op") != "delete") & (F.col("skill_source") == "list")).select(
        "job_id", F.explode(F.array_distinct("skill_ids")).alias("skill_id")
    )
    return kept.unionByName(listed)
