"""Analyst queries over the warehouse and marts.

Inputs use warehouse names (``fact`` has ``job_title_long``); the change-feed
profile reads the raw feed. Every query is one lazy plan; groupings run
partial aggregation before their shuffle, and dimension lookups are
broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.columns import TIER_HIGH, month_start, normalize_name, year_quarter
from martkit.operators.changefeed import is_valid_change
from martkit.operators.relational import bounded_broadcast, partitions_for, spread, top_n_per_group
from martkit.operators.stats import exact_median, exact_percentiles

MAX_BROADCAST_DIM = 1_000_000

# Posting attributes that define a repost: everything but the id and the date.
REPOST_CONTENT = (
    "company_id",
    "job_title_short",
    "job_title_long",
    "job_location",
    "job_via",
    "job_schedule_type",
    "job_work_from_home",
    "search_location",
    "job_no_degree_mention",
    "job_health_insurance",
    "job_country",
    "salary_rate",
    "salary_year_avg",
    "salary_hour_avg",
)


def posting_skill_pairs(bridge: DataFrame) -> DataFrame:
    """Distinct (job_id, skill_id) pairs of the bridge.

    Partitioned by job_id first: that partitioning satisfies the
    de-duplication and is reused by the following join on job_id, so
    removing repeated rows costs no extra shuffle.
    """
    return spread(bridge.select("job_id", "skill_id"), "job_id").dropDuplicates(["job_id", "skill_id"])


def company_leaderboard(fact: DataFrame, company: DataFrame, n: int = 20) -> DataFrame:
    """Top companies by postings, with distinct titles and remote postings."""
    per_company = (
        fact.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_distinct("job_title_short").alias("distinct_titles"),
            F.count_if(F.col("job_work_from_home") == F.lit(True)).alias("remote"),
        )
    )
    ranked = top_n_per_group(
        per_company.withColumn("_all", F.lit(1)), ["_all"], [F.desc("postings"), F.asc("company_id")], n
    ).drop("_all")
    names = company.select("company_id", "company_name").dropDuplicates(["company_id"])
    return ranked.join(names, "company_id", "left").select(
        F.col("rank").cast("int"), "company_id", "company_name", "postings",
        F.col("distinct_titles").cast("bigint"), F.col("remote").cast("bigint"),
    )


def content_digest() -> Column:
    """SHA-256 of a posting's content but the company: equal for equal content only, null being a value."""
    # Adding 0.0 makes -0.0 and 0.0 the same text, as they are equal.
    pay = ("salary_year_avg", "salary_hour_avg")
    values = [(F.col(c) + F.lit(0.0)).alias(c) if c in pay else F.col(c) for c in REPOST_CONTENT if c != "company_id"]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def repost_groups(fact: DataFrame) -> DataFrame:
    """Postings whose content repeats under another id, with their group.

    Only ids and digests of the content are shuffled, never the postings.
    """
    return repeated_contents(fact.select("job_id", "company_id", content_digest().alias("content")))


def repeated_contents(postings: DataFrame) -> DataFrame:
    """``repost_groups`` of (job_id, company_id, content), equal in the last two (null equals null)."""
    keyed = spread(postings.select("job_id", F.struct("company_id", "content").alias("_key")), "_key")
    groups = keyed.groupBy("_key").agg(F.min("job_id").alias("group_first_job_id"), F.count(F.lit(1)).alias("group_size"))
    return keyed.join(groups.where("group_size >= 2"), "_key").select(
        "job_id", "group_first_job_id", "group_size", (F.col("job_id") == F.col("group_first_job_id")).alias("is_first")
    )


def opportunity_top_postings(staging: DataFrame, n: int = 10) -> DataFrame:
    """Ten best postings per title by score, then yearly pay, then id."""
    ranked = top_n_per_group(
        staging.where(F.col("job_title_short").isNotNull()),
        ["job_title_short"],
        [F.desc("opportunity_score"), F.desc_nulls_last("salary_year_avg"), F.asc("job_id")],
        n,
    )
    return ranked.select(
        "job_title_short", F.col("rank").cast("int"), "job_id", "opportunity_score", "salary_year_avg", "opportunity_tier"
    )


def opportunity_by_company(staging: DataFrame, min_postings: int = 20) -> DataFrame:
    """Mean score and high-tier share per company with enough postings."""
    return (
        staging.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.avg("opportunity_score").alias("avg_score"),
            F.avg(F.when(F.col("opportunity_tier") == TIER_HIGH, 1.0).otherwise(0.0)).alias("high_share"),
        )
        .where(F.col("postings") >= min_postings)
    )


def opportunity_tier_by_skill(staging: DataFrame, bridge: DataFrame) -> DataFrame:
    """Postings per skill and tier."""
    tiers = staging.select("job_id", "opportunity_tier")
    return (
        posting_skill_pairs(bridge)
        .join(tiers, "job_id", "inner")
        .groupBy("skill_id", "opportunity_tier")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def salary_outliers(fact: DataFrame) -> DataFrame:
    """Yearly salaries outside [q1 - 1.5 IQR, q3 + 1.5 IQR] of their title."""
    quartiles = exact_percentiles(fact, ["job_title_short"], "salary_year_avg", {"q1": 0.25, "q3": 0.75})
    quartiles = bounded_broadcast(
        quartiles.withColumnRenamed("job_title_short", "_t"), MAX_BROADCAST_DIM, materialize=True
    )
    salaried = fact.where(F.col("salary_year_avg").isNotNull()).select("job_id", "job_title_short", "salary_year_avg")
    j = salaried.join(quartiles, salaried["job_title_short"].eqNullSafe(F.col("_t")), "inner")
    iqr = F.col("q3") - F.col("q1")
    out = (F.col("salary_year_avg") < F.col("q1") - 1.5 * iqr) | (F.col("salary_year_avg") > F.col("q3") + 1.5 * iqr)
    return j.where(out).select("job_id", "job_title_short", "salary_year_avg", "q1", "q3")


def posting_volume_daily(fact: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily postings over the whole span, with a trailing mean over ``window_days``.

    The trailing sum is formed by sending each day's count to the days it
    contributes to and summing per day, so no window sorts every day in one
    task. The calendar is generated from the span of the postings.
    """
    daily = (
        fact.where(F.col("job_posted_date").isNotNull())
        .groupBy(F.to_date("job_posted_date").alias("posted_day"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    span = daily.agg(F.min("posted_day").alias("lo"), F.max("posted_day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("posted_day"))
    spread = daily.select(
        F.explode(F.sequence(F.col("posted_day"), F.date_add("posted_day", window_days - 1))).alias("posted_day"),
        "postings",
    )
    trailing = spread.groupBy("posted_day").agg(F.sum("postings").alias("_sum"))
    return (
        calendar.join(daily, "posted_day", "left")
        .join(trailing, "posted_day", "left")
        .select(
            "posted_day",
            F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
            (F.coalesce("_sum", F.lit(0)) / F.lit(float(window_days))).alias("avg_7d"),
        )
    )


def salary_rate_mix(fact: DataFrame) -> DataFrame:
    """Postings per title and pay rate, with those stating yearly or hourly pay."""
    return fact.groupBy("job_title_short", "salary_rate").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_year_avg").alias("with_year_salary"),
        F.count("salary_hour_avg").alias("with_hour_salary"),
    )


def _bridge_months(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Bridge rows with their posting's month (postings with a date only)."""
    months = fact.where(F.col("job_posted_date").isNotNull()).select(
        "job_id", month_start("job_posted_date").alias("month_start_date")
    )
    return spread(bridge.select("job_id", "skill_id"), "job_id").join(months, "job_id", "inner")


def monthly_skill_counts(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """(skill_id, month_start_date, postings): bridge rows per skill and month."""
    return _bridge_months(fact, bridge).groupBy("skill_id", "month_start_date").agg(
        F.count(F.lit(1)).alias("postings")
    )


def top_skills_per_month(fact: DataFrame, bridge: DataFrame, skills: DataFrame, n: int = 10) -> DataFrame:
    """The ten most demanded skills of each month, with names."""
    ranked = top_n_per_group(
        monthly_skill_counts(fact, bridge), ["month_start_date"], [F.desc("postings"), F.asc("skill_id")], n
    )
    names = bounded_broadcast(skills.select("skill_id", "skill_name").dropDuplicates(["skill_id"]), MAX_BROADCAST_DIM)
    return ranked.join(names, "skill_id", "left").select(
        "month_start_date", F.col("rank").cast("int"), "skill_id", "skill_name", "postings"
    )


def skill_demand_trend(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Postings per skill and month beside the previous calendar month's."""
    cur = monthly_skill_counts(fact, bridge)
    prev = cur.select(
        "skill_id",
        F.add_months("month_start_date", 1).alias("month_start_date"),
        F.col("postings").alias("prev_month_postings"),
    )
    return cur.join(prev, ["skill_id", "month_start_date"], "left").select(
        "skill_id",
        "month_start_date",
        "postings",
        F.coalesce("prev_month_postings", F.lit(0)).cast("bigint").alias("prev_month_postings"),
        (F.col("postings") - F.coalesce("prev_month_postings", F.lit(0))).cast("bigint").alias("change"),
    )


def skill_demand_quarterly(demand: DataFrame) -> DataFrame:
    """Monthly demand rolled up to quarters per skill and title."""
    d = demand.where(F.col("month_start_date").isNotNull())
    yq = year_quarter(F.year("month_start_date"), F.quarter("month_start_date"))
    return d.groupBy("skill_id", yq.alias("year_quarter"), "job_title_short").agg(
        F.sum("total_postings_count").cast("bigint").alias("total_postings_count"),
        F.sum("remote_postings_count").cast("bigint").alias("remote_postings_count"),
    )


def skill_type_demand_monthly(fact: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Distinct postings and posting-skill rows per skill type and month.

    The rows lie together by posting, so each posting is counted once where it
    is, and only counts are shuffled.
    """
    types = bounded_broadcast(skills.select("skill_id", "skill_type").dropDuplicates(["skill_id"]), MAX_BROADCAST_DIM)
    rows = _bridge_months(fact, bridge).join(types, "skill_id", "left")
    per_posting = rows.groupBy("job_id", "skill_type", "month_start_date").agg(F.count(F.lit(1)).alias("_n"))
    return per_posting.groupBy("skill_type", "month_start_date").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("_n").alias("pair_rows")
    )


def skill_share_by_title(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Share of each title's postings that list each skill."""
    titles = fact.select("job_id", "job_title_short")
    per_pair = (
        posting_skill_pairs(bridge)
        .join(titles, "job_id", "inner")
        .groupBy("job_title_short", "skill_id")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    totals = fact.groupBy("job_title_short").agg(F.count(F.lit(1)).alias("title_postings"))
    totals = bounded_broadcast(totals.withColumnRenamed("job_title_short", "_t"), MAX_BROADCAST_DIM, materialize=True)
    return per_pair.join(totals, per_pair["job_title_short"].eqNullSafe(F.col("_t")), "inner").select(
        "job_title_short", "skill_id", "postings", "title_postings",
        (F.col("postings") / F.col("title_postings")).alias("share"),
    )


def _salaried_skill_rows(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Skill rows of postings with a yearly salary, equal salaries of a skill together, in tasks of bounded size."""
    salaried = fact.where(F.col("salary_year_avg").isNotNull()).select("job_id", "job_title_short", "salary_year_avg")
    rows = posting_skill_pairs(bridge).join(salaried, "job_id", "inner")
    return rows.repartition(partitions_for(bridge), "skill_id", "salary_year_avg")


def salary_median_by_skill(fact: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Exact median yearly salary of the postings listing each skill."""
    med = exact_median(_salaried_skill_rows(fact, bridge), ["skill_id"], "salary_year_avg", "median_salary", "salaried_postings")
    names = bounded_broadcast(skills.select("skill_id", "skill_name").dropDuplicates(["skill_id"]), MAX_BROADCAST_DIM)
    return med.join(names, "skill_id", "left").select(
        "skill_id", "skill_name", F.col("salaried_postings").cast("bigint"), "median_salary"
    )


def salary_median_by_title_country(fact: DataFrame) -> DataFrame:
    """Exact median yearly salary per title and country."""
    med = exact_median(fact, ["job_title_short", "job_country"], "salary_year_avg", "median_salary", "salaried_postings")
    return med.select("job_title_short", "job_country", F.col("salaried_postings").cast("bigint"), "median_salary")


def top_paying_skills_per_title(fact: DataFrame, bridge: DataFrame, min_postings: int = 20, n: int = 10) -> DataFrame:
    """Ten best-paid skills per title by exact median salary."""
    rows = _salaried_skill_rows(fact, bridge).where(F.col("job_title_short").isNotNull())
    med = exact_median(rows, ["job_title_short", "skill_id"], "salary_year_avg", "median_salary", "salaried_postings")
    ranked = top_n_per_group(
        med.where(F.col("salaried_postings") >= min_postings),
        ["job_title_short"],
        [F.desc("median_salary"), F.desc("salaried_postings"), F.asc("skill_id")],
        n,
    )
    return ranked.select(
        "job_title_short", F.col("rank").cast("int"), "skill_id", F.col("salaried_postings").cast("bigint"), "median_salary"
    )


def remote_share_by_title_month(fact: DataFrame) -> DataFrame:
    """Remote share per title and month, with unknown flags set apart."""
    agg = (
        fact.where(F.col("job_posted_date").isNotNull())
        .groupBy("job_title_short", month_start("job_posted_date").alias("month_start_date"))
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_if(F.col("job_work_from_home") == F.lit(True)).alias("remote"),
            F.count_if(F.col("job_work_from_home").isNull()).alias("unknown"),
        )
    )
    known = F.col("postings") - F.col("unknown")
    return agg.select(
        "job_title_short", "month_start_date", "postings",
        F.col("remote").cast("bigint"), F.col("unknown").cast("bigint"),
        F.when(known > 0, F.col("remote") / known).alias("remote_share"),
    )


def skills_per_posting_histogram(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Number of postings per skill count, including postings with none."""
    per_job = bridge.groupBy("job_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = fact.select("job_id").join(per_job, "job_id", "left").select(
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("skill_count")
    )
    return counts.groupBy("skill_count").agg(F.count(F.lit(1)).alias("postings"))


def name_groups(df: DataFrame, id_col: str, name_col: str, collapse_inner: bool, canonical_col: str) -> DataFrame:
    """Ids whose normalized names are shared by two or more ids."""
    keyed = df.where(F.col(name_col).isNotNull()).select(
        id_col, normalize_name(name_col, collapse_inner).alias("normalized_name")
    )
    groups = (
        keyed.groupBy("normalized_name")
        .agg(F.min(id_col).alias(canonical_col), F.count_distinct(id_col).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    # Shared names are few; broadcasting them keeps a very common name from
    # sending all its rows to one join task.
    groups = bounded_broadcast(groups, MAX_BROADCAST_DIM, materialize=True)
    return keyed.join(groups, "normalized_name", "inner").select(
        id_col, "normalized_name", canonical_col, F.col("group_size").cast("bigint")
    )


def skill_name_variants(skills: DataFrame) -> DataFrame:
    """Skills whose names differ only in case or surrounding spaces."""
    return name_groups(skills, "skill_id", "skill_name", False, "canonical_skill_id")


def company_name_duplicates(company: DataFrame) -> DataFrame:
    """Companies under several ids whose names match apart from case and white space."""
    return name_groups(company, "company_id", "company_name", True, "canonical_company_id")


def change_feed_batch_summary(changes: DataFrame) -> DataFrame:
    """Per delivered batch: rows, redeliveries, late, invalid rows and operations.

    Copies are collapsed per (batch, change_id) with partial aggregation. A
    change is late when it is older than the newest change of any earlier
    batch; that running maximum has one row per batch, so it is broadcast.
    """
    per_change = changes.groupBy("batch_id", "change_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("op").alias("op"),
        F.max("changed_at").alias("changed_at"),
        F.max(is_valid_change().cast("int")).alias("_valid"),
    )
    batch_max = changes.groupBy("batch_id").agg(F.max("changed_at").alias("_bmax"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = batch_max.select("batch_id", F.max("_bmax").over(earlier).alias("_prior_max"))
    j = per_change.join(F.broadcast(prior), "batch_id", "left")
    valid = F.col("_valid") == 1
    return j.groupBy("batch_id").agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_changes"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered_rows"),
        F.count_if(F.col("changed_at") < F.col("_prior_max")).alias("late_changes"),
        F.count_if(~valid).alias("invalid_changes"),
        F.count_if(valid & (F.col("op") == "insert")).alias("inserts"),
        F.count_if(valid & (F.col("op") == "update")).alias("updates"),
        F.count_if(valid & (F.col("op") == "delete")).alias("deletes"),
    )


def skill_demand_by_company_size(fact: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Postings and companies per skill and size of the employer.

    A company's size is its number of postings; postings without a company
    are in band 'unknown'. Counting per company first keeps a much-asked
    skill from gathering in one task.
    """
    n = F.col("_size")
    band = F.when(n < 10, "1-9").when(n < 100, "10-99").when(n < 1000, "100-999").otherwise("1000+")
    sizes = fact.where("company_id IS NOT NULL").groupBy("company_id").agg(F.count(F.lit(1)).alias("_size"))
    sizes = bounded_broadcast(sizes.select("company_id", band.alias("size_band")), MAX_BROADCAST_DIM, materialize=True)
    jobs = fact.select("job_id", "company_id").join(sizes, "company_id", "left").fillna("unknown", ["size_band"])
    asked = spread(bridge.select("job_id", "skill_id"), "job_id").join(jobs, "job_id").select("skill_id", "size_band", "company_id")
    asked = asked.repartition(partitions_for(bridge), "skill_id", "company_id")
    per_company = asked.groupBy("skill_id", "size_band", "company_id").agg(F.count(F.lit(1)).alias("_n"))
    per_band = per_company.groupBy("skill_id", "size_band").agg(F.sum("_n").alias("postings"), F.count("company_id").alias("companies"))
    share = F.col("postings") / F.sum("postings").over(Window.partitionBy("skill_id"))
    return per_band.withColumn("share", share).join(skills.select("skill_id", "skill_name"), "skill_id", "left").select(
        "skill_id", "size_band", "skill_name", "postings", "companies", "share"
    )
