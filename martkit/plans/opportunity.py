"""Opportunity mart: title medians, scores and tiers, snapshot and refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.functions.columns import flag_or_false, indicator, tier_of
from martkit.operators.merge import merge_changes, merge_classify, merged_snapshot, tier_changed
from martkit.operators.quality import ValidationError
from martkit.operators.relational import bounded_broadcast, spread
from martkit.operators.stats import exact_median

# Per-group results (medians per title) above this many rows are joined by shuffle.
MAX_BROADCAST_GROUPS = 1_000_000
from martkit.sources.store import TableStore


def title_median_salary(fact: DataFrame) -> DataFrame:
    """Exact median yearly salary per short title, with posting counts.

    Null titles form one group. Counts come from one grouping pass; the
    median from the exact order-statistics operator.
    """
    counts = fact.groupBy("job_title_short").agg(
        F.count(F.lit(1)).alias("posting_count"),
        F.count("salary_year_avg").alias("salaried_count"),
    )
    medians = exact_median(fact, ["job_title_short"], "salary_year_avg", out="median_salary")
    joined = counts.join(
        medians.withColumnRenamed("job_title_short", "_m_title"),
        counts["job_title_short"].eqNullSafe(F.col("_m_title")),
        "left",
    )
    return joined.select("job_title_short", "median_salary", "posting_count", "salaried_count")


def opportunity_staging(fact: DataFrame) -> DataFrame:
    """Score every posting 0 to 4 and assign its tier.

    One point each for remote work, no degree, health insurance (unknown
    reads as false) and a yearly salary strictly above the title's median.
    The per-title medians (one row per title) are materialized once and
    broadcast after a size check, so the fact is scanned for the medians
    and joined back without ever being shuffled by its skewed title.
    """
    medians = exact_median(fact, ["job_title_short"], "salary_year_avg", out="_median").withColumnRenamed(
        "job_title_short", "_m_title"
    )
    medians = bounded_broadcast(medians, MAX_BROADCAST_GROUPS, materialize=True)
    scored = fact.join(medians, fact["job_title_short"].eqNullSafe(F.col("_m_title")), "left")
    return scored_postings(scored, F.col("_median"))


def scored_postings(fact: DataFrame, median: Column, *extra: str) -> DataFrame:
    """Staging columns of postings whose title median is known, after the ``extra`` columns."""
    above = F.coalesce(
        F.col("salary_year_avg").isNotNull() & (F.col("salary_year_avg") > median), F.lit(False)
    )
    scored = fact.select(
        *extra,
        F.col("job_id").cast("bigint").alias("job_id"),
        F.col("company_id").cast("bigint").alias("company_id"),
        "job_title_short",
        "job_location",
        "job_schedule_type",
        "salary_year_avg",
        "salary_hour_avg",
        flag_or_false("job_work_from_home").alias("is_remote"),
        flag_or_false("job_no_degree_mention").alias("no_degree_required"),
        flag_or_false("job_health_insurance").alias("has_health_insurance"),
        above.alias("pays_above_title_median"),
    )
    score = (
        indicator(F.col("is_remote"))
        + indicator(F.col("no_degree_required"))
        + indicator(F.col("has_health_insurance"))
        + indicator(F.col("pays_above_title_median"))
    )
    return scored.withColumn("opportunity_score", score.cast("int")).withColumn(
        "opportunity_tier", tier_of("opportunity_score")
    )


def resolve_as_of(as_of: dt.date | None = None) -> dt.date:
    """The build date: the given one, or today's, resolved once per run so a
    run crossing midnight cannot stamp two dates."""
    return as_of if as_of is not None else dt.date.today()


def opportunity_snapshot(staging: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The staging scores stamped with the build date (today by default)."""
    return staging.select(*S.STAGING_COLUMNS, F.lit(resolve_as_of(as_of)).cast("date").alias("snapshot_date"))


def validate_snapshot(snapshot: DataFrame) -> None:
    """job_id unique and non-null and snapshot_date non-null, or raise.

    One grouping by job_id answers all three checks in a single job.
    """
    bad = (
        spread(snapshot.select("job_id", "snapshot_date"), "job_id")
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("snapshot_date").isNull()).alias("no_date"))
        .where((F.col("row_count") > 1) | F.col("job_id").isNull() | (F.col("no_date") > 0))
        .limit(5)
        .collect()
    )
    if bad:
        raise ValidationError(f"snapshot key or date violations: {[r.asDict() for r in bad]}")


def write_snapshot(store: TableStore, snapshot: DataFrame) -> int:
    """Stage the snapshot, validate the staged copy, then commit it."""
    staged = store.stage({S.SNAPSHOT: snapshot})
    validate_snapshot(staged.read(S.SNAPSHOT))
    return staged.commit()[S.SNAPSHOT]


@dataclass
class Refresh:
    """Result of merging rescored postings into a snapshot."""

    classified: DataFrame

    @property
    def snapshot(self) -> DataFrame:
        return merged_snapshot(self.classified)

    @property
    def changes(self) -> DataFrame:
        return merge_changes(self.classified)


def refresh_snapshot(target: DataFrame, staging: DataFrame, as_of: dt.date | None = None) -> Refresh:
    """MERGE the rescored postings into the snapshot.

    A matched row takes the 12 new values and ``as_of`` only when its tier
    changed; otherwise it keeps its old values and date. New postings are
    inserted with ``as_of``; postings missing from the source are deleted.
    """
    classified = merge_classify(
        target,
        staging,
        key="job_id",
        values=S.OPPORTUNITY_VALUE_COLUMNS,
        stamp="snapshot_date",
        as_of=F.lit(resolve_as_of(as_of)).cast("date"),
        guard=tier_changed(),
    )
    return Refresh(classified)


def tier_distribution(snapshot: DataFrame) -> DataFrame:
    """Postings per tier, largest first."""
    return (
        snapshot.groupBy("opportunity_tier")
        .agg(F.count(F.lit(1)).alias("posting_count"))
        .orderBy(F.desc("posting_count"))
    )


def count_reconciliation(snapshot: DataFrame, staging: DataFrame) -> DataFrame:
    """One row: snapshot and staging row counts side by side.

    Both counts are computed in one aggregation over a tagged union, so no
    join of two scalar results is needed.
    """
    tagged = snapshot.select(F.lit(1).alias("_side")).unionByName(staging.select(F.lit(2).alias("_side")))
    return tagged.agg(
        F.count_if(F.col("_side") == 1).cast("bigint").alias("mart_row_count"),
        F.count_if(F.col("_side") == 2).cast("bigint").alias("staging_row_count"),
    )
