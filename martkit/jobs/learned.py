"""Graph, sketch, similarity and model jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs.common import raw, star
from martkit.operators.similarity import near_duplicate_texts
from martkit.plans import forecast, models, pay
from martkit.plans import skillgraph as G


def skill_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of skills co-used on at least 20 postings."""
    return G.skill_graph_components(raw(spark, data_dir).bridge)


def skill_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of skills in the weighted co-use graph."""
    return G.skill_pagerank(raw(spark, data_dir).bridge)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary deciles and quartiles per title from a mergeable quantile sketch."""
    return G.approx_salary_quantiles(raw(spark, data_dir).postings)


def approx_distinct_companies_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct companies asking for each skill."""
    r = raw(spark, data_dir)
    return G.approx_distinct_companies_per_skill(r.postings, r.bridge)


def approx_top_skills_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills making up at least 5% of each country's skill rows."""
    r = raw(spark, data_dir)
    return G.top_skills_by_country(r.postings, r.bridge)


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of free-text titles whose word sets have Jaccard similarity >= 0.8."""
    pairs = near_duplicate_texts(raw(spark, data_dir).postings, "job_title", 0.8)
    return pairs.withColumnRenamed("text_a", "title_a").withColumnRenamed("text_b", "title_b")


def salary_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted yearly salary of each holdout posting (job_id divisible by 5)."""
    w = star(spark, data_dir)
    return models.salary_prediction(w.fact, w.bridge)


def title_short_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short title predicted from the free-text title for each holdout posting."""
    return models.title_short_classifier(star(spark, data_dir).fact)


def skill_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten suggested further skills per holdout posting."""
    return models.skill_recommendation(raw(spark, data_dir).bridge)


def skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill families from k-means over co-use profiles."""
    r = raw(spark, data_dir)
    return models.skill_clusters(r.bridge, r.skills)


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less each skill pays, given the title and the posting's other skills."""
    w = star(spark, data_dir)
    return pay.skill_pay_premium(w.skills, w.fact, w.bridge)


def skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per skill in the last three months, forecast from the months before them."""
    w = star(spark, data_dir)
    return forecast.forecast_demand(w.skills, w.fact, w.bridge)
