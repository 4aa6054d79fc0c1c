"""Reposted postings are found by digests of their content."""

from __future__ import annotations

import contextlib
import io

from martkit import schemas as S
from martkit.plans.analytics import repost_groups


def postings(spark):
    # Made up for the test: two equal postings, and three that differ by null, empty text or company.
    rows = [(1, 7, "a", None, -0.0), (2, 7, "a", None, 0.0), (3, 7, "a", "", 0.0), (4, None, "a", None, 0.0), (5, 7, None, "a", 0.0)]
    given = spark.createDataFrame(rows, "job_id long, company_id long, job_location string, job_via string, salary_year_avg double")
    return given.selectExpr("*", *[f"cast(null AS {S.FACT_TYPES[c]}) AS {c}" for c in S.FACT_COLUMNS if c not in given.columns])


def test_only_equal_content_is_a_repost(spark):
    found = sorted(tuple(r) for r in repost_groups(postings(spark)).collect())
    assert found == [(1, 1, 2, True), (2, 1, 2, False)]


def test_postings_are_not_shuffled(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        repost_groups(postings(spark)).explain()
    shuffles = [line for line in out.getvalue().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("job_location" in line for line in shuffles)
