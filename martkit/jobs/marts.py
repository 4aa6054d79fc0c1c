"""Mart jobs: flat mart, skills mart and opportunity mart."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martkit import schemas as S
from martkit.jobs.common import INITIAL_AS_OF, star
from martkit.operators.quality import key_summary
from martkit.plans import opportunity as opp
from martkit.plans import skills as sk
from martkit.plans.flat import build_flat_mart
from martkit.sources.store import TableStore


def flat_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace ``flat_mart.job_postings``; return the written rows."""
    w = star(spark, data_dir)
    store = TableStore(spark)
    store.replace({S.FLAT_MART: build_flat_mart(w.fact, w.company, w.bridge, w.skills)})
    return store.read(S.FLAT_MART)


def skills_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every skill into ``skills_mart.dim_skills``; return the written rows."""
    store = TableStore(spark)
    store.replace({S.MART_DIM_SKILLS: sk.skills_dimension(star(spark, data_dir).skills)})
    return store.read(S.MART_DIM_SKILLS)


def _stage_and_commit_if_keys_hold(spark: SparkSession, name: str, df: DataFrame, keys) -> DataFrame:
    """Stage ``df``; commit it only when its key is unique and non-null.

    Returns the staged rows either way, so a refused table can be inspected.
    """
    staged = TableStore(spark).stage({name: df})
    written = staged.read(name)
    if key_summary(written, keys).first()["violations"] == 0:
        staged.commit()
    return written


def month_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month dimension; written to ``skills_mart.dim_date_month`` when its key holds."""
    df = sk.month_dimension(star(spark, data_dir).fact)
    return _stage_and_commit_if_keys_hold(spark, S.MART_DIM_MONTH, df, ["month_start_date"])


def skill_demand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand counts; written only when the mart's keys all hold."""
    w = star(spark, data_dir)
    _, staged = sk.write_skills_mart(TableStore(spark), sk.build_skills_mart(w.fact, w.bridge, w.skills), fail=False)
    return staged.demand


def distinct_postings_from_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different postings ask for each skill type per quarter, year and overall.

    Builds the skills mart with its sketches, without the rows that its keys
    forbid, and derives the numbers from the stored mart alone.
    """
    w, store = star(spark, data_dir), TableStore(spark)
    fact = w.fact.where("job_posted_date IS NOT NULL AND job_title_short IS NOT NULL")
    bridge = w.bridge.join(w.skills.select("skill_id").distinct(), "skill_id", "left_semi")
    mart = sk.build_skills_mart(fact, bridge, w.skills)
    sk.write_skills_mart(store, replace(mart, sketches=sk.posting_sketches(fact, bridge)))
    return sk.distinct_postings(store.read(S.MART_SKETCHES), store.read(S.MART_DIM_SKILLS))


def skills_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three skills-mart tables together; report rows and violations.

    When any key fails nothing is written and the earlier mart stays in
    place; the report still lists the violations.
    """
    w = star(spark, data_dir)
    rows, _ = sk.write_skills_mart(TableStore(spark), sk.build_skills_mart(w.fact, w.bridge, w.skills), fail=False)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, key_violations bigint")


def title_median_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median yearly salary and counts per short title."""
    return opp.title_median_salary(star(spark, data_dir).fact)


def opportunity_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and tier of every posting."""
    return opp.opportunity_staging(star(spark, data_dir).fact)


def opportunity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the initial snapshot; return the written rows."""
    store = TableStore(spark)
    snap = opp.opportunity_snapshot(opp.opportunity_staging(star(spark, data_dir).fact), INITIAL_AS_OF)
    opp.write_snapshot(store, snap)
    return store.read(S.SNAPSHOT)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per tier of the initial snapshot, largest first."""
    snap = opp.opportunity_snapshot(opp.opportunity_staging(star(spark, data_dir).fact), INITIAL_AS_OF)
    return opp.tier_distribution(snap)
