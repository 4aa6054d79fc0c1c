"""Generic operators on generated rows (made up for the tests)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martkit.jobs import learned
from martkit.operators.edits import append_next_key, dense_row_numbers, update_where
from tests.conftest import data_dir


def test_dense_row_numbers_across_many_partitions(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), i) for i in range(3000)]  # many ties on the first key
    df = spark.createDataFrame(rows, "a int, b int").repartition(37)
    got = {(r.a, r.b): r.n for r in dense_row_numbers(df, ["a", "b"], "n").collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(rows))}
    assert got == want


def test_append_next_key_on_empty_and_filled_tables(spark):
    batch = spark.createDataFrame([(3, "x"), (1, "y"), (2, "z")], "t int, name string")
    empty = spark.createDataFrame([], "job_id bigint")
    filled = spark.createDataFrame([(7,), (41,)], "job_id bigint")
    assert {r.name: r.job_id for r in append_next_key(empty, batch, "job_id", ["t"]).collect()} == {"y": 1, "z": 2, "x": 3}
    assert {r.name: r.job_id for r in append_next_key(filled, batch, "job_id", ["t"]).collect()} == {"y": 42, "z": 43, "x": 44}


def test_update_where_touches_only_named_keys(spark):
    table = spark.createDataFrame([(1, None), (2, False), (3, True)], "job_id bigint, flag boolean")
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,)], "job_id bigint")
    got = {r.job_id: r.flag for r in update_where(table, keys, "job_id", {"flag": F.lit(True)}).collect()}
    assert got == {1: True, 2: True, 3: True}


def test_skill_clusters_cover_every_skill_once(spark):
    path = data_dir("sf0.001")
    got = learned.skill_clusters(spark, path).collect()
    skills = {r.skill_id for r in spark.read.parquet(f"{path}/skills_job_dim.parquet").select("skill_id").distinct().collect()}
    assert sorted(r.skill_id for r in got) == sorted(skills)
    assert 1 < len({r.cluster for r in got}) <= 12
