"""Differences between two full deliveries of postings, as a change feed.

A source that only sends complete files leaves it to the receiver to find what
changed. Both deliveries are joined once on job_id; their skills are compared
in one grouping of both bridges, of which only the jobs that differ go on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.operators.edits import append_next_key

_NO_SKILLS = "array<bigint>"


def changed_skill_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """(job_id, new_skills) of the jobs whose sets of skills differ; ascending, empty when none are left."""
    sides = old.select("job_id", "skill_id", F.lit(False).alias("is_new")).unionByName(new.select("job_id", "skill_id", F.lit(True).alias("is_new")))
    held = lambda side: F.array_sort(F.collect_set(F.when(F.col("is_new") == side, F.col("skill_id"))))
    sets = sides.groupBy("job_id").agg(held(False).alias("old_skills"), held(True).alias("new_skills"))
    return sets.where("old_skills != new_skills").select("job_id", "new_skills")


def posting_differences(old: DataFrame, new: DataFrame, old_bridge: DataFrame, new_bridge: DataFrame) -> DataFrame:
    """(job_id, op, changed_columns, posting columns, skill_ids) of each posting that differs.

    changed_columns names an update's columns with other values, in byte order,
    with 'skill_ids' for another set of skills; null for inserts and deletes.
    Null equals null, and text is compared exactly. The posting columns are the
    new delivery's, null for deletes; skill_ids are set for inserts and for
    updates that change them.
    """
    columns = S.POSTING_ATTRIBUTES
    side = lambda df, name: df.select("job_id", F.struct(*columns).alias(name))
    both = side(old, "was").join(side(new, "now"), "job_id", "full").join(changed_skill_sets(old_bridge, new_bridge), "job_id", "left")
    op = F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")

    def changed(column: str) -> Column:
        if column == "skill_ids":
            return F.when(F.col("new_skills").isNotNull(), column)
        return F.when(~F.col(f"was.{column}").eqNullSafe(F.col(f"now.{column}")), column)

    names = F.array_compact(F.array(*map(changed, sorted([*columns, "skill_ids"]))))
    skills = F.when(F.col("op") == "insert", F.coalesce("new_skills", F.array().cast(_NO_SKILLS))).when(F.col("op") == "update", F.col("new_skills"))
    found = both.withColumn("op", op).withColumn("changed_columns", F.when(F.col("op") == "update", names))
    return found.where("op != 'update' OR size(changed_columns) > 0").select("job_id", "op", "changed_columns", *[f"now.{c}" for c in columns], skills.alias("skill_ids"))


def as_change_feed(differences: DataFrame, earlier: DataFrame, delivered_at: dt.datetime) -> DataFrame:
    """The differences as rows of a change feed, its next batch after the ``earlier`` changes.

    change_id continues after the largest one, in the order of job_id.
    """
    batch = earlier.agg(F.coalesce(F.max("batch_id"), F.lit(0)) + 1).scalar()
    stamped = differences.drop("changed_columns").withColumns({"batch_id": batch.cast("bigint"), "changed_at": F.lit(delivered_at).cast("timestamp_ntz")})
    return append_next_key(earlier, stamped, "change_id", ["job_id"]).select("change_id", "batch_id", "op", "job_id", "changed_at", *S.POSTING_ATTRIBUTES, "skill_ids")
