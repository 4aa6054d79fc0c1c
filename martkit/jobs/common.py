"""Shared inputs and parameters of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.changefeed import apply_to_bridge, apply_to_postings
from martkit.plans.warehouse import StarSchema, to_star_schema
from martkit.sources.tables import RawTables

# Build date of the initial opportunity snapshot and of the refresh after the feed.
INITIAL_AS_OF = dt.date(2025, 5, 1)
REFRESH_AS_OF = dt.date(2025, 7, 1)
# When the full delivery arrived that is compared with the one before.
DELIVERED_AT = dt.datetime(2025, 7, 1)


def raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def star(spark: SparkSession, data_dir: str) -> StarSchema:
    """The raw tables under warehouse names and types (not written)."""
    r = raw(spark, data_dir)
    return to_star_schema(r.company, r.skills, r.postings, r.bridge)


def to_fact(postings: DataFrame) -> DataFrame:
    """Raw-named postings under warehouse names (job_title -> job_title_long)."""
    return postings.withColumnRenamed("job_title", "job_title_long")


def changed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings after the whole change feed, raw names."""
    r = raw(spark, data_dir)
    return apply_to_postings(r.postings, r.changes)


def changed_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge after the whole change feed."""
    r = raw(spark, data_dir)
    return apply_to_bridge(r.postings, r.bridge, r.changes)
