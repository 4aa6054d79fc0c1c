"""Joins and groupings get more tasks, not larger ones, as tables grow."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martkit.operators import relational
from martkit.operators.quality import primary_key_violations
from martkit.operators.stats import exact_median
from martkit.plans import analytics
from martkit.sources.colocated import BUCKETS, stage_bucketed
from martkit.sources.store import TableStore


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture
def small_partitions(monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_PARTITION", 50)


def bridge(spark):
    return spark.range(1000).select(F.col("id").alias("job_id"), (F.col("id") % 7).alias("skill_id"))


def test_posting_skill_pairs_get_more_tasks_with_more_rows(spark, small_partitions):
    assert analytics.posting_skill_pairs(bridge(spark)).rdd.getNumPartitions() == 20


def test_key_checks_get_more_tasks_with_more_rows(spark, small_partitions):
    twice = bridge(spark).unionByName(bridge(spark).where("job_id < 3"))
    found = primary_key_violations(twice, ["job_id"])
    assert found.rdd.getNumPartitions() == 21
    assert sorted(tuple(r) for r in found.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_buckets_follow_the_largest_table(spark, small_partitions):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "wh"))
    staged = stage_bucketed(store, {"dw.small": bridge(spark).limit(5), "dw.large": bridge(spark)}, "job_id")
    assert {staged.read(name).schema["job_id"].metadata[BUCKETS] for name in ("dw.small", "dw.large")} == {20}


def test_skill_types_count_each_posting_once(spark, small_partitions):
    pairs = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1)], "job_id long, skill_id long")
    postings = spark.sql("SELECT id job_id, timestamp_ntz'2024-05-06 07:08:09' job_posted_date FROM range(1, 3)")
    skills = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "skill_id long, skill_type string")
    found = analytics.skill_type_demand_monthly(postings, pairs, skills)
    assert sorted((r.skill_type, r.postings, r.pair_rows) for r in found.collect()) == [("a", 2, 3), ("b", 1, 1)]
    assert "count(distinct" not in plan(found)


def test_medians_get_more_tasks_with_more_groups(spark, small_partitions):
    pay = spark.range(1000).selectExpr("id DIV 2 AS skill_id", "cast(id AS double) AS salary")
    found = exact_median(pay, ["skill_id"], "salary")
    assert found.rdd.getNumPartitions() == 20
    assert {r.skill_id: r.median for r in found.collect()} == {i: 2 * i + 0.5 for i in range(500)}
