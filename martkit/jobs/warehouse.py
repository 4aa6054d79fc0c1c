"""Warehouse jobs: load, key checks, counts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.jobs.common import raw, star
from martkit.plans.conformed import conform
from martkit.plans.warehouse import (
    foreign_key_report,
    load_star_schema,
    primary_key_report,
    warehouse_row_counts as row_counts,
)
from martkit.sources.store import TableStore


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables into the star schema and return the written fact.

    Keys are checked on the staged copies; any violation fails the job with
    nothing replaced.
    """
    store = TableStore(spark)
    load_star_schema(store, star(spark, data_dir))
    return store.read(S.FACT_POSTINGS).select(*S.FACT_COLUMNS)


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each warehouse table under its fixed label."""
    return row_counts(star(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every primary-key violation of the four raw tables."""
    r = raw(spark, data_dir)
    tables = {"company_dim": r.company, "skills_dim": r.skills, "job_postings_fact": r.postings, "skills_job_dim": r.bridge}
    return primary_key_report({name: (tables[name], keys) for name, keys in S.RAW_PRIMARY_KEYS.items()})


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every child value without a parent across the three references."""
    r = raw(spark, data_dir)
    tables = {"company_dim": r.company, "skills_dim": r.skills, "job_postings_fact": r.postings, "skills_job_dim": r.bridge}
    return foreign_key_report(
        [
            (f"{child}.{ckey}", tables[child], ckey, tables[parent], pkey)
            for child, ckey, parent, pkey in S.RAW_FOREIGN_KEYS
        ]
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five postings, for a spot check (a limit is the feature here)."""
    return star(spark, data_dir).fact.select(*S.FACT_COLUMNS).limit(5)


def skills_mart_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings with skills whose month or title is null, with their bridge rows.

    Only postings with a null date or title are joined to the bridge, which
    is counted per posting first.
    """
    r = raw(spark, data_dir)
    suspects = r.postings.where(F.col("job_posted_date").isNull() | F.col("job_title_short").isNull()).select(
        "job_id", "job_posted_date", "job_title_short"
    )
    per_job = r.bridge.groupBy("job_id").agg(F.count(F.lit(1)).alias("skill_rows"))
    j = per_job.join(suspects, "job_id", "inner")
    months = j.where(F.col("job_posted_date").isNull()).select("job_id", F.lit("null_month").alias("problem"), "skill_rows")
    titles = j.where(F.col("job_title_short").isNull()).select("job_id", F.lit("null_title").alias("problem"), "skill_rows")
    return months.unionByName(titles)


def conformed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge look-alike companies, skills and reposts; return each surviving posting.

    Writes the four merged tables and every replaced id, next to the loaded warehouse.
    """
    store = TableStore(spark)
    found = conform(star(spark, data_dir))
    named = {f"{S.CONFORMED}.{name}": table for name, table in found.tables.as_tables().items()}
    merged = f"{S.CONFORMED}.merged_postings"
    store.replace({**named, f"{S.CONFORMED}.replaced_ids": found.replaced, merged: found.merged})
    return store.read(merged)
