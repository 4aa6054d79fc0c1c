"""Skill co-use graph queries and sketches over postings and skills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.graph import connected_components, cooccurrence_pairs, pagerank


def skill_graph_components(bridge: DataFrame, min_postings: int = 20) -> DataFrame:
    """Every bridge skill with the smallest skill id reachable through
    edges of at least ``min_postings`` common postings, and the component size."""
    nodes = bridge.select(F.col("skill_id").alias("node")).distinct()
    edges = cooccurrence_pairs(bridge, min_postings).select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("skill_id"), F.col("component").alias("component_id"), "component_size"
    )


def skill_pagerank(bridge: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """Weighted PageRank of every bridge skill over the co-use graph."""
    nodes = bridge.select(F.col("skill_id").alias("node")).distinct()
    edges = cooccurrence_pairs(bridge, 1).select(
        F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("postings").cast("double").alias("weight")
    )
    return pagerank(nodes, edges, damping, tol).select(F.col("node").alias("skill_id"), "rank")


def approx_salary_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Salary deciles and quartiles per title from a quantile sketch.

    ``percentile_approx`` returns actual salaries with rank error at most
    1/accuracy; the sketch merges map-side, so a hot title costs no memory.
    """
    levels = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = F.percentile_approx("salary_year_avg", levels, accuracy)
    agg = (
        fact.where(F.col("salary_year_avg").isNotNull())
        .groupBy("job_title_short")
        .agg(F.count(F.lit(1)).alias("salaried_postings"), q.alias("_q"))
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("job_title_short", "salaried_postings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_companies_per_skill(fact: DataFrame, bridge: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per skill (relative SD ``rsd``)."""
    companies = fact.where(F.col("company_id").isNotNull()).select("job_id", "company_id")
    return (
        bridge.select("job_id", "skill_id")
        .join(companies, "job_id")
        .groupBy("skill_id")
        .agg(F.approx_count_distinct("company_id", rsd).cast("bigint").alias("approx_companies"))
    )


def top_skills_by_country(fact: DataFrame, bridge: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Skills with at least ``min_share`` of their country's skill rows.

    Counts per (country, skill) are exact: partial aggregation reduces the
    bridge to at most countries x skills rows before the shuffle, which is
    as cheap as a sketch and has no error.
    """
    countries = fact.select("job_id", "job_country")
    counts = (
        bridge.select("job_id", "skill_id").join(countries, "job_id")
        .groupBy("job_country", "skill_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    totals = counts.groupBy("job_country").agg(F.sum("approx_rows").alias("_total")).withColumnRenamed("job_country", "_c")
    return (
        counts.join(totals, counts["job_country"].eqNullSafe(F.col("_c")))
        .where(F.col("approx_rows") >= F.lit(min_share) * F.col("_total"))
        .select("job_country", "skill_id", "approx_rows")
    )
