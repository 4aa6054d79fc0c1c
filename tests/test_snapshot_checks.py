"""The tier report's order, and the snapshot's refusal of missing dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.jobs import marts
from martkit.operators.quality import ValidationError
from martkit.plans.opportunity import tier_distribution, validate_snapshot
from tests.conftest import data_dir


def test_tiers_come_largest_first(spark):
    # Made-up tiers whose alphabetical order differs from that of their sizes.
    tiers = spark.createDataFrame([(t,) for t in ["Low"] * 2 + ["High"] * 3 + ["Medium"] * 7], "opportunity_tier string").repartition(4)
    assert [tuple(r) for r in tier_distribution(tiers).collect()] == [("Medium", 7), ("High", 3), ("Low", 2)]
    counts = [r.posting_count for r in marts.tier_distribution(spark, data_dir("sf0.001")).collect()]
    assert counts == sorted(counts, reverse=True)


def test_a_snapshot_row_without_date_is_refused(spark):
    rows = spark.createDataFrame([(1, dt.date(2025, 5, 1)), (2, dt.date(2025, 5, 1))], "job_id long, snapshot_date date")
    validate_snapshot(rows)
    with pytest.raises(ValidationError):
        validate_snapshot(rows.withColumn("snapshot_date", F.when(F.col("job_id") == 1, F.col("snapshot_date"))))
