"""What each skill adds to pay once title and the posting's other skills are accounted for.

Log pay is modelled as the effect of the title plus the effects of the skills,
with a penalty on skill effects only (ridge regression). The postings are read
once, to count how often two features (skills or titles) occur together; the
equations then have one unknown per feature, however many postings there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.solve import conjugate_gradients
from martkit.plans.skillgraph import cooccurrence_pairs
from martkit.session import cut_lineage

PENALTY = 1.0


def skill_pay_premium(skills: DataFrame, postings: DataFrame, bridge: DataFrame) -> DataFrame:
    """(skill_id, skill_name, salaried_postings, pay_ratio) of each skill on a posting with a yearly salary.

    pay_ratio 1.05 means 5% more pay. Postings without skills count for their
    title's effect; null titles share one. A skill listed twice counts once.
    """
    paid = postings.where("salary_year_avg > 0").select("job_id", "job_title_short", F.log("salary_year_avg").alias("pay"))
    listed = bridge.select("job_id", "skill_id").distinct().join(paid.select("job_id", "pay"), "job_id")
    is_title = lambda flag: F.lit(flag).alias("is_title")
    features = listed.select("job_id", "pay", is_title(False), "skill_id", F.lit(None).cast("string").alias("title")).unionByName(
        paid.select("job_id", "pay", is_title(True), F.lit(None).cast("long").alias("skill_id"), F.col("job_title_short").alias("title"))
    )
    keyed = cut_lineage(features.withColumn("feature", F.struct("is_title", "skill_id", "title")).select("job_id", "pay", "feature"))

    # One row per skill or title, held on the driver like the solution itself.
    known = keyed.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("pay").alias("pay")).orderBy("feature").collect()
    schema = "skill_id long, skill_name string, salaried_postings long, pay_ratio double"
    if not known:
        return skills.sparkSession.createDataFrame([], schema)
    count, pay = np.array([r["n"] for r in known], float), np.array([r["pay"] for r in known])
    titles = np.array([r["feature"]["is_title"] for r in known])
    # Titles absorb any constant; without the mean, rounding errors are smaller.
    mean = pay[titles].sum() / count[titles].sum()

    spark = skills.sparkSession
    numbers = spark.createDataFrame([(r["feature"], i) for i, r in enumerate(known)], keyed.select("feature", F.lit(0).cast("long").alias("number")).schema)
    numbered = keyed.join(numbers, keyed["feature"].eqNullSafe(numbers["feature"])).select("job_id", F.col("number").alias("skill_id"))
    pairs = cooccurrence_pairs(numbered)
    together = cut_lineage(pairs.select(F.col("skill_a").alias("i"), F.col("skill_b").alias("j"), F.col("postings").cast("double").alias("value")))
    effects = conjugate_gradients(together, count + PENALTY * ~titles, pay - mean * count)

    found = [(r["feature"]["skill_id"], r["n"], float(np.exp(e))) for r, e in zip(known, effects, strict=True) if not r["feature"]["is_title"]]
    premiums = spark.createDataFrame(found, "skill_id long, salaried_postings long, pay_ratio double")
    return premiums.join(skills.select("skill_id", "skill_name"), "skill_id", "left").select("skill_id", "skill_name", "salaried_postings", "pay_ratio")
