"""Learned queries: salary regression, title classification, skill
recommendation and skill families. All training runs on Spark ML over the
whole labelled set; the holdout is postings whose job_id is divisible by 5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    IDF,
    RegexTokenizer,
    StringIndexer,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import numpy as np
import pandas as pd

from martkit.operators.edits import dense_row_numbers
from martkit.operators.graph import cooccurrence_pairs
from martkit.operators.stats import exact_median
from martkit.session import cut_lineage

HOLDOUT_MODULUS = 5
# Largest skill count for which dense co-use profiles are built.
MAX_PROFILE_SKILLS = 4096


def is_holdout(job_id: str = "job_id") -> F.Column:
    return F.col(job_id) % HOLDOUT_MODULUS == 0


def salary_prediction(fact: DataFrame, bridge: DataFrame | None = None) -> DataFrame:
    """Predicted yearly salary of every labelled holdout posting.

    The exact median of the title's training postings, which minimizes the
    absolute error within the title; null titles, and those without any, take
    the median of all postings. Adding the schedule type raised the error on unseen postings in
    most tables tried, so finer groups are left out.
    """
    labelled = fact.where(F.col("salary_year_avg").isNotNull())
    train = labelled.where(~is_holdout())
    holdout = labelled.where(is_holdout()).select("job_id", "job_title_short")
    overall = exact_median(train.withColumn("_all", F.lit(1)), ["_all"], "salary_year_avg", "m").first()
    medians = exact_median(train, ["job_title_short"], "salary_year_avg", "m").withColumnRenamed("job_title_short", "_title")
    found = holdout.join(medians, F.col("job_title_short") == F.col("_title"), "left")
    return found.select("job_id", F.coalesce("m", F.lit(overall["m"] if overall else None)).alias("predicted_salary"))


def title_short_classifier(fact: DataFrame) -> DataFrame:
    """Predicted short title of every labelled holdout posting from its free text.

    Words of the title, TF-IDF weighted, into a multinomial logistic regression.
    """
    labelled = fact.where(F.col("job_title_long").isNotNull() & F.col("job_title_short").isNotNull()).select(
        "job_id", F.col("job_title_long").alias("text"), "job_title_short"
    )
    stages = [
        StringIndexer(inputCol="job_title_short", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        CountVectorizer(inputCol="words", outputCol="tf", minDF=1.0, vocabSize=1 << 24),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(labelled.where(~is_holdout()))
    labels = model.stages[0].labels
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(float(i)), F.lit(lab))])
    # Without the label stage, which would leave out titles that training never saw.
    scored = PipelineModel(model.stages[1:]).transform(labelled.where(is_holdout()))
    return scored.select("job_id", mapping[F.col("prediction")].alias("predicted_title"))


# Weight of the co-use evidence against the popularity prior, where it helps,
# and the lift assumed for a pair never seen together.
CO_USE_WEIGHT = 0.02
UNSEEN_LIFT = 1e-9


@dataclass
class CoUse:
    """Training skills in ascending order, with log popularity and log lift of each pair."""

    skill_ids: np.ndarray
    log_pop: np.ndarray
    log_lift: np.ndarray

    def best(self, lists: pd.Series, weight: float, n: int) -> Iterator[np.ndarray]:
        """The ``n`` best skills not in each list, by score, popularity and id.

        ``X`` (postings x K, 0/1) times the K x K log-lift matrix gives the
        summed co-use evidence of a batch of postings at once.
        """
        x = np.zeros((len(lists), len(self.skill_ids)))
        x[np.repeat(np.arange(len(lists)), lists.map(len)), np.searchsorted(self.skill_ids, np.concatenate(lists.to_numpy()))] = 1.0
        score = self.log_pop + (weight * (x @ self.log_lift) if weight else np.zeros((len(lists), 1)))
        score[x > 0] = -np.inf
        for row in score:
            order = np.lexsort((self.skill_ids, -self.log_pop, -row))[:n]
            yield self.skill_ids[order[np.isfinite(row[order])]]


def _hide_largest(pairs: DataFrame, remainder: int) -> tuple[DataFrame, DataFrame]:
    """Training rows, and (job_id, skills, hidden) of the postings that hide their largest skill.

    These are the postings with two or more skills whose id leaves ``remainder``.
    """
    sets = pairs.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_id")).alias("skills"))
    hides = (F.col("job_id") % HOLDOUT_MODULUS == remainder) & (F.size("skills") >= 2)
    shown = F.slice("skills", 1, F.size("skills") - 1)
    parted = cut_lineage(sets.select("job_id", F.when(hides, shown).otherwise(F.col("skills")).alias("skills"), F.when(hides, F.array_max("skills")).alias("hidden")))
    return parted.select("job_id", F.explode("skills").alias("skill_id")), parted.where("hidden IS NOT NULL")


def _co_use(train: DataFrame) -> CoUse:
    """Popularity and lift ``C(s, c) N / (pop(s) pop(c))`` of the training skills."""
    popularity = train.groupBy("skill_id").agg(F.count(F.lit(1)).alias("pop"))
    k = popularity.limit(MAX_PROFILE_SKILLS + 1).count()
    if k > MAX_PROFILE_SKILLS:
        raise ValueError(f"{k} skills exceed the dense scoring bound {MAX_PROFILE_SKILLS}")
    total = train.select("job_id").distinct().count()
    # Bounded by the check above: K popularity rows and at most K^2 pair counts.
    pop = sorted((r["skill_id"], r["pop"]) for r in popularity.collect())
    skill_ids = np.array([s for s, _ in pop], dtype=np.int64)
    pop_v = np.array([c for _, c in pop], dtype=np.float64)
    log_lift = np.full((k, k), np.log(UNSEEN_LIFT))
    for r in cooccurrence_pairs(train, 1).collect():
        a, b = np.searchsorted(skill_ids, [r["skill_a"], r["skill_b"]])
        log_lift[a, b] = log_lift[b, a] = np.log(r["postings"] * total / (pop_v[a] * pop_v[b]))
    return CoUse(skill_ids, np.log(pop_v), log_lift)


def co_use_weight(train: DataFrame, n: int) -> float:
    """``CO_USE_WEIGHT`` if it finds clearly more hidden skills of training postings, else 0.

    Another fifth of the postings hides its largest skill. The skills found only
    with co-use must exceed those found only without it by two standard errors.
    """
    rest, asked = _hide_largest(train, 1)
    model = _co_use(rest)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                hit = [np.array([h in best for h, best in zip(pdf["hidden"], model.best(pdf["skills"], w, n))]) for w in (CO_USE_WEIGHT, 0.0)]
                yield pd.DataFrame({"gained": [int((hit[0] & ~hit[1]).sum())], "lost": [int((hit[1] & ~hit[0]).sum())]})

    gained, lost = asked.select("skills", "hidden").mapInPandas(compare, "gained long, lost long").agg(F.sum("gained"), F.sum("lost")).first()
    return CO_USE_WEIGHT if gained and gained - lost > 2 * np.sqrt(gained + lost) else 0.0


def skill_recommendation(bridge: DataFrame, n: int = 10) -> DataFrame:
    """Ten suggested skills per holdout posting.

    Holdout postings (id divisible by 5, two or more skills) hide their
    largest skill id; every other bridge row trains. A candidate c scores
    ``log pop(c) + w * sum over the posting's skills s of log lift(s, c)``; the
    weight w is 0, which leaves popularity alone, unless co-use helps on
    training postings. Popularity and lift form a K x K matrix (K training
    skills, checked against a bound) that every task gets, and each task emits
    only the top ``n``, so no row per (posting, candidate) is ever shuffled.
    """
    train, asked = _hide_largest(bridge.select("job_id", "skill_id").where("skill_id IS NOT NULL"), 0)
    weight, model = co_use_weight(train, n), _co_use(train)

    def suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                best = list(model.best(pdf["skills"], weight, n))
                sizes = [len(b) for b in best]
                ranks = np.concatenate([np.arange(1, size + 1) for size in sizes])
                yield pd.DataFrame({"job_id": np.repeat(pdf["job_id"], sizes), "rank": ranks, "skill_id": np.concatenate(best)})

    return asked.select("job_id", "skills").mapInPandas(suggest, "job_id long, rank int, skill_id long")


def skill_clusters(bridge: DataFrame, skills: DataFrame, k: int = 12) -> DataFrame:
    """Skill families: k-means over each skill's normalized co-use profile.

    A skill's profile is its row of the co-occurrence matrix divided by its
    posting count (the share of its postings that also list each other
    skill), built as a dense vector of the bounded skill count.
    """
    pairs = bridge.select("job_id", "skill_id").distinct()
    ids = pairs.select("skill_id").distinct()
    size = ids.count()
    if size > MAX_PROFILE_SKILLS:
        raise ValueError(f"{size} skills exceed the dense profile bound {MAX_PROFILE_SKILLS}")
    index = dense_row_numbers(ids, ["skill_id"], "_n").select("skill_id", (F.col("_n") - 1).alias("ix"))
    co = cooccurrence_pairs(pairs, 1)
    both = co.select(F.col("skill_a").alias("skill_id"), F.col("skill_b").alias("other"), "postings").unionByName(
        co.select(F.col("skill_b").alias("skill_id"), F.col("skill_a").alias("other"), "postings")
    )
    freq = pairs.groupBy("skill_id").agg(F.count(F.lit(1)).alias("n"))
    prof = (
        both.join(index.withColumnRenamed("skill_id", "other").withColumnRenamed("ix", "oix"), "other")
        .join(freq, "skill_id")
        .groupBy("skill_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("oix", F.col("postings") / F.col("n")))).alias("m"))
    )
    vec = index.join(prof, "skill_id", "left").select(
        "skill_id",
        array_to_vector(
            F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
        ).alias("features"),
    )
    model = KMeans(k=min(k, max(size, 1)), seed=11, featuresCol="features", predictionCol="cluster").fit(vec)
    names = skills.select("skill_id", F.col("skills").alias("skill_name"), F.col("type").alias("skill_type"))
    return model.transform(vec).join(names, "skill_id", "left").select(
        "skill_id", "skill_name", "skill_type", F.col("cluster").cast("int").alias("cluster")
    )
