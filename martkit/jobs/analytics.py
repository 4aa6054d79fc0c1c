"""Analyst query jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs.common import raw, star
from martkit.operators.graph import cooccurrence_pairs
from martkit.operators.relational import row_at_offset
from martkit.plans import analytics as A
from martkit.plans.flat import build_flat_mart, skill_search
from martkit.plans.opportunity import opportunity_staging
from martkit.plans.skills import skill_demand_monthly

# Skill names searched for by the flat-mart search query.
SEARCH_SKILLS = ("sql", "python")


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty companies with most postings, with distinct titles and remote postings."""
    w = star(spark, data_dir)
    return A.company_leaderboard(w.fact, w.company)


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings repeating an earlier posting's content under a new id, with their group."""
    return A.repost_groups(star(spark, data_dir).fact)


def skill_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill pairs listed together on at least five postings."""
    return cooccurrence_pairs(raw(spark, data_dir).bridge, min_postings=5)


def opportunity_top_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-scored postings per short title (score, then yearly pay, then id)."""
    return A.opportunity_top_postings(opportunity_staging(star(spark, data_dir).fact))


def opportunity_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean opportunity score and high-tier share per company with 20 or more postings."""
    return A.opportunity_by_company(opportunity_staging(star(spark, data_dir).fact))


def opportunity_tier_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per skill and opportunity tier."""
    w = star(spark, data_dir)
    return A.opportunity_tier_by_skill(opportunity_staging(w.fact), w.bridge)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly salaries outside 1.5 interquartile ranges of their title's quartiles."""
    return A.salary_outliers(star(spark, data_dir).fact)


def posting_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per calendar day, gaps filled with 0, with a trailing 7-day mean."""
    return A.posting_volume_daily(star(spark, data_dir).fact)


def salary_rate_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per title and pay rate, with how many state yearly or hourly pay."""
    return A.salary_rate_mix(star(spark, data_dir).fact)


def flat_mart_skill_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-mart postings listing both 'sql' and 'python' (case and surrounding spaces ignored)."""
    w = star(spark, data_dir)
    return skill_search(build_flat_mart(w.fact, w.company, w.bridge, w.skills), SEARCH_SKILLS)


def top_skills_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most demanded skills of every month: which skills are in demand over time."""
    w = star(spark, data_dir)
    return A.top_skills_per_month(w.fact, w.bridge, w.skills)


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per skill and month beside the previous calendar month's, with the change."""
    w = star(spark, data_dir)
    return A.skill_demand_trend(w.fact, w.bridge)


def skill_demand_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand rolled up to quarters per skill and title (the counts are additive)."""
    w = star(spark, data_dir)
    return A.skill_demand_quarterly(skill_demand_monthly(w.fact, w.bridge))


def skill_type_demand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings and posting-skill rows per skill type and month."""
    w = star(spark, data_dir)
    return A.skill_type_demand_monthly(w.fact, w.bridge, w.skills)


def skill_share_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each title's postings that list each skill."""
    w = star(spark, data_dir)
    return A.skill_share_by_title(w.fact, w.bridge)


def salary_median_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median yearly salary of the postings listing each skill."""
    w = star(spark, data_dir)
    return A.salary_median_by_skill(w.fact, w.bridge, w.skills)


def salary_median_by_title_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median yearly salary per title and country."""
    return A.salary_median_by_title_country(star(spark, data_dir).fact)


def top_paying_skills_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-paid skills per title by exact median salary (20+ salaried postings)."""
    w = star(spark, data_dir)
    return A.top_paying_skills_per_title(w.fact, w.bridge)


def remote_share_by_title_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote share per title and month, unknown flags counted apart."""
    return A.remote_share_by_title_month(star(spark, data_dir).fact)


def skills_per_posting_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many postings list 0, 1, 2, ... skills."""
    w = star(spark, data_dir)
    return A.skills_per_posting_histogram(w.fact, w.bridge)


def skill_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills whose names differ only in case or surrounding white space."""
    return A.skill_name_variants(star(spark, data_dir).skills)


def company_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies under several ids whose names match apart from case and white space."""
    return A.company_name_duplicates(star(spark, data_dir).company)


def change_feed_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered change batch: rows, redeliveries, late, invalid rows and operations."""
    return A.change_feed_batch_summary(raw(spark, data_dir).changes)


def latest_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest posting id (null for an empty table)."""
    return raw(spark, data_dir).postings.agg(F.max("job_id").alias("max_job_id"))


def lowest_onsite_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest job_id not marked remote (false or unknown), with its title."""
    p = raw(spark, data_dir).postings
    onsite = p.where(F.coalesce(F.col("job_work_from_home"), F.lit(False)) == F.lit(False))
    return row_at_offset(onsite.select("job_id", "job_title_short"), [F.asc("job_id")], 0)


def second_newest_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting with the second-highest id."""
    p = raw(spark, data_dir).postings.select("job_id", "job_posted_date")
    return row_at_offset(p, [F.desc("job_id")], 1)



def skill_demand_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per skill split by the employer's number of postings."""
    w = star(spark, data_dir)
    return A.skill_demand_by_company_size(w.fact, w.bridge, w.skills)
