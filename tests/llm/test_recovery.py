"""Retried batches, reopened indexes, and classifiers and the pipeline on odd tables."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from martkit.llm import quality
from martkit.llm.exact import DigestIndex
from tests.conftest import data_dir
from tests.llm.test_duplicates import made_up


def test_a_retried_batch_gets_the_same_answer(spark, tmp_path):
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    docs = made_up(spark, [f"text {i % 30}" for i in range(40)])
    rows = lambda batch: sorted(map(tuple, DigestIndex(spark, path, buckets=4).add(docs, batch).collect()))
    first = rows("monday")
    assert sum(r[3] for r in first) == 30
    assert rows("monday") == first
    assert not any(r[3] for r in rows("tuesday"))
    assert DigestIndex(spark, path, buckets=4).read().count() == 30
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, path, buckets=8)


def test_main_directions_span_the_largest_variation():
    rng = np.random.default_rng(1)
    rows = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 400)) * 10 + rng.standard_normal((300, 400))).astype(np.float32)
    found = quality.main_directions(rows, 5)
    best = np.linalg.svd(rows, full_matrices=False)[2][:5].T
    assert np.allclose(np.linalg.svd(found.T @ best)[1], 1, atol=1e-3)


def test_quality_of_odd_texts(spark):
    sample = spark.createDataFrame([("good words here", 1), ("bad bad bad bad", 0), ("bad bad bad", 0)], "text string, label int")
    docs = made_up(spark, [None, "", "a", "good words here", "bad bad bad bad", "x" * 100_000, "good words here"]).withColumn("quality", F.lit("clash"))
    found = {r.doc_id: r.quality for r in quality.score_quality(docs, quality.fit(sample), 1).collect()}
    assert found[0] == found[1] == found[2] == pytest.approx(1 / 3)
    assert found[3] == found[6] == 1 and found[4] == 0 and 0 <= found[5] <= 1
    assert quality.score_quality(docs, quality.fit(sample.limit(0))).where("quality != 0.5").count() == 0
    assert quality.score_quality(docs.limit(0), quality.fit(sample)).count() == 0
