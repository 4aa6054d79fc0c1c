"""Median pay per title, kept current from changes alone.

Salaries repeat heavily, so a table of how many postings of a title pay each
salary is far smaller than the postings. Changed postings are subtracted with
their old values and added with their new ones; the exact median then follows
from the counts, without reading the unchanged postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.stats import exact_median

_KEYS = ["job_title_short", "salary_year_avg"]


def salary_counts(postings: DataFrame, *further: str) -> DataFrame:
    """(job_title_short, salary_year_avg, postings), null titles and salaries included; also by ``further`` columns."""
    return postings.groupBy(*_KEYS, *further).agg(F.count(F.lit(1)).alias("postings"))


def recounted(counts: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``counts`` after postings were removed and added; a changed posting is in both."""
    less = salary_counts(removed).withColumn("postings", -F.col("postings"))
    parts = counts.unionByName(less).unionByName(salary_counts(added))
    return parts.groupBy(*_KEYS).agg(F.sum("postings").alias("postings")).where("postings > 0")


def counted_medians(counts: DataFrame) -> DataFrame:
    """(job_title_short, median_salary, postings) of every title in ``counts``."""
    medians = exact_median(counts, ["job_title_short"], "salary_year_avg", "median_salary", weight="postings")
    totals = counts.groupBy(F.col("job_title_short").alias("_title")).agg(F.sum("postings").alias("postings"))
    joined = totals.join(medians, totals["_title"].eqNullSafe(medians["job_title_short"]), "left")
    return joined.select(F.col("_title").alias("job_title_short"), "median_salary", "postings")
