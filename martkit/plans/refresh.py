"""Incremental refresh: apply the change feed, rescore, merge, log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.operators.changefeed import apply_to_bridge, apply_to_postings, decisive_changes, quarantine, valid_changes
from martkit.operators.merge import merge_changes, merged_snapshot
from martkit.operators.quality import duplicate_keys
from martkit.operators.relational import bounded_broadcast
from martkit.plans.medians import counted_medians, recounted
from martkit.plans.opportunity import opportunity_staging, refresh_snapshot, scored_postings, validate_snapshot
from martkit.session import cut_lineage
from martkit.sources.store import Staged, TableStore

CHANGES = "opportunity_mart.snapshot_changes"


def to_raw_names(fact: DataFrame) -> DataFrame:
    return fact.withColumnRenamed("job_title_long", "job_title")


def to_fact_names(postings: DataFrame) -> DataFrame:
    return postings.withColumnRenamed("job_title", "job_title_long").select(*S.FACT_COLUMNS)


def refresh_report(snapshot: DataFrame, snapshot_rows: int, staging_rows: int, repeated: int) -> DataFrame:
    """(measure, row_count): rows of snapshot and staging, job_ids that occur more than once, and postings per tier."""
    totals = [("snapshot rows", snapshot_rows), ("staging rows", staging_rows), ("repeated job_ids", repeated)]
    tiers = snapshot.groupBy(F.concat(F.lit("tier "), "opportunity_tier").alias("measure")).agg(F.count(F.lit(1)).alias("row_count"))
    return snapshot.sparkSession.createDataFrame(totals, "measure string, row_count bigint").unionByName(tiers)


def refresh_opportunity_mart(
    store: TableStore, fact: DataFrame, as_of: dt.date, earlier: Staged | None = None, refuse_repeated: bool = True
) -> dict[str, int]:
    """Rescore the current postings ``fact`` and merge them into the stored snapshot.

    Staging scores are written once and reused by the merge and the count
    check. The merge result is checkpointed, then the new snapshot and the
    change set are staged, the snapshot's key is checked, and staging,
    snapshot, change set and report are committed together, with the tables
    that ``earlier`` holds. Without ``refuse_repeated``, job_ids that occur more
    than once are counted in the report instead of stopping the refresh.
    Returns row counts.
    """
    scores = store.stage({S.STAGING: opportunity_staging(fact)})
    classified = cut_lineage(refresh_snapshot(store.read(S.SNAPSHOT), scores.read(S.STAGING), as_of).classified)
    merged = store.stage({S.SNAPSHOT: merged_snapshot(classified), CHANGES: merge_changes(classified)})
    snapshot = merged.read(S.SNAPSHOT)
    if refuse_repeated:
        validate_snapshot(snapshot)
    repeated = 0 if refuse_repeated else duplicate_keys(snapshot, ["job_id"]).count()
    rows = refresh_report(snapshot, merged.row_counts()[S.SNAPSHOT], scores.row_counts()[S.STAGING], repeated)
    report = store.stage({S.REFRESH_REPORT: rows})
    versions = (earlier.versions if earlier else {}) | scores.versions | merged.versions | report.versions
    return Staged(store, versions).commit()


def stage_feed(store: TableStore, changes: DataFrame) -> Staged:
    """Apply a change feed to the stored fact and bridge, without committing.

    Invalid rows go to the quarantine table. The new tables are computed from
    the current versions, which stay current until the commit.
    """
    fact = to_raw_names(store.read(S.FACT_POSTINGS))
    bridge = store.read(S.BRIDGE)
    return store.stage(
        {
            S.QUARANTINE: quarantine(changes),
            S.FACT_POSTINGS: to_fact_names(apply_to_postings(fact, changes)),
            S.BRIDGE: apply_to_bridge(fact, bridge, changes),
        }
    )


def tier_movement(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Postings per tier before and after a refresh, and how many the feed left alone.

    A null tier stands for a posting that one of the snapshots lacks. A job_id
    that occurs more than once counts once per pair of tiers.
    """
    old = before.select("job_id", F.col("opportunity_tier").alias("tier_before"))
    new = after.select("job_id", F.col("opportunity_tier").alias("tier_after"))
    touched = valid_changes(changes).select("job_id").distinct().withColumn("_touched", F.lit(True))
    moved = old.join(new, "job_id", "full").join(touched, "job_id", "left").distinct()
    return moved.groupBy("tier_before", "tier_after").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("_touched").isNull()).alias("untouched_postings")
    )


def refresh_selected(store: TableStore, postings: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Merge a change feed into the stored snapshot, rescoring only what it may alter.

    ``postings`` (raw names) is the state that the stored snapshot and salary
    counts describe. Scored anew are the changed postings and those whose
    salary the title's median passed; all others keep their snapshot rows
    unread by the merge. Snapshot and counts are replaced together. Returns per
    title the medians before and after, its postings, and how many of them
    changed or only moved with the median.
    """
    decisive = cut_lineage(decisive_changes(changes))
    old = postings.join(decisive.select("job_id"), "job_id", "left_semi")
    new = decisive.where("op != 'delete'")
    before = store.read(S.SALARY_COUNTS)
    counted = store.stage({S.SALARY_COUNTS: recounted(before, old, new)})

    was = counted_medians(before).select(F.col("job_title_short").alias("title"), F.col("median_salary").alias("median_before"))
    now = counted_medians(counted.read(S.SALARY_COUNTS)).select(F.col("job_title_short").alias("new_title"), F.col("median_salary").alias("median_after"), "postings")
    medians = was.join(now, was["title"].eqNullSafe(now["new_title"]) & F.col("postings").isNotNull(), "full")
    title = F.when(F.col("postings").isNull(), F.col("title")).otherwise(F.col("new_title"))
    medians = cut_lineage(medians.select(title.alias("title"), "median_before", "median_after", F.coalesce("postings", F.lit(0)).cast("long").alias("postings")))

    small = bounded_broadcast(medians.drop("postings"))
    still = postings.join(decisive.select("job_id"), "job_id", "left_anti").where("salary_year_avg IS NOT NULL")
    passed = (F.col("salary_year_avg") > F.col("median_before")) != (F.col("salary_year_avg") > F.col("median_after"))
    moved = still.join(small, still["job_title_short"].eqNullSafe(F.col("title"))).where(passed).withColumn("changed", F.lit(False))
    altered = new.join(small, new["job_title_short"].eqNullSafe(F.col("title"))).drop("op").withColumn("changed", F.lit(True))
    scores = cut_lineage(scored_postings(moved.unionByName(altered), F.col("median_after"), "changed"))

    snapshot = store.read(S.SNAPSHOT)
    touched = scores.select("job_id").union(decisive.select("job_id")).distinct()
    merged = refresh_snapshot(snapshot.join(touched, "job_id", "left_semi"), scores.drop("changed"), as_of).snapshot
    kept = snapshot.join(touched, "job_id", "left_anti")
    staged = store.stage({S.SNAPSHOT: kept.unionByName(merged)})
    validate_snapshot(staged.read(S.SNAPSHOT))
    Staged(store, counted.versions | staged.versions).commit()

    tally = scores.groupBy("job_title_short").agg(
        F.count_if("changed").alias("changed_postings"), F.count_if(~F.col("changed")).alias("moved_postings")
    )
    report = medians.join(tally, medians["title"].eqNullSafe(tally["job_title_short"]), "left").drop("job_title_short")
    return report.fillna(0, ["changed_postings", "moved_postings"]).select(
        F.col("title").alias("job_title_short"), "median_before", "median_after", "postings", "changed_postings", "moved_postings"
    )


def action_counts(changes: DataFrame) -> DataFrame:
    """(merge_action, row_count) for each action that occurred."""
    return changes.groupBy("merge_action").agg(F.count(F.lit(1)).alias("row_count"))
