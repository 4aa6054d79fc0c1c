"""Refresh semantics on a handful of hand-built postings (made up for the test)."""

from __future__ import annotations

import datetime as dt

from martkit.plans.opportunity import opportunity_snapshot, opportunity_staging, refresh_snapshot

COLS = (
    "job_id bigint, company_id bigint, job_title_short string, job_location string, job_schedule_type string, "
    "job_work_from_home boolean, job_no_degree_mention boolean, job_health_insurance boolean, "
    "salary_year_avg double, salary_hour_avg double"
)


def fact(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_tier_only_update_delete_insert_and_idempotence(spark):
    before = [
        (1, 1, "DE", "x", "Full-time", False, True, False, 100000.0, None),
        (2, 1, "DE", "x", "Full-time", True, True, True, 140000.0, None),
        (3, 2, "DE", "x", "Full-time", None, True, False, 120000.0, None),
        (8, 2, "DS", "x", "Full-time", True, True, False, None, None),
    ]
    after = [
        (1, 1, "DE", "x", "Full-time", True, True, True, 100000.0, None),  # direct change
        (2, 1, "DE", "x", "Full-time", True, True, True, 140000.0, None),
        (3, 2, "DE", "x", "Full-time", None, True, False, 120000.0, None),  # median moves
        (9, 1, "DE", "x", "Full-time", True, True, True, 100000.0, None),  # new posting
    ]
    d0, d1 = dt.date(2025, 5, 1), dt.date(2025, 7, 1)
    target = opportunity_snapshot(opportunity_staging(fact(spark, before)), d0)
    result = refresh_snapshot(target, opportunity_staging(fact(spark, after)), d1)
    changes = {r.job_id: r.merge_action for r in result.changes.collect()}
    snap = {r.job_id: r for r in result.snapshot.collect()}
    # Engineers' median goes 120000 -> 110000: job 3 now pays above it.
    assert changes == {1: "UPDATE", 3: "UPDATE", 8: "DELETE", 9: "INSERT"}
    assert snap[2].snapshot_date == d0 and snap[1].snapshot_date == d1
    assert snap[3].opportunity_tier == "Medium" and 8 not in snap
    again = refresh_snapshot(result.snapshot, opportunity_staging(fact(spark, after)), d1)
    assert again.changes.count() == 0


def test_same_tier_change_stays_stale(spark):
    rows = [(5, None, "DA", "x", "Full-time", False, False, False, 60000.0, None),
            (6, 1, "DA", "x", "Full-time", True, False, False, 80000.0, None)]
    changed = [(5, None, "DA", "x", "Full-time", False, False, True, 60000.0, None), rows[1]]
    target = opportunity_snapshot(opportunity_staging(fact(spark, rows)), dt.date(2025, 5, 1))
    result = refresh_snapshot(target, opportunity_staging(fact(spark, changed)), dt.date(2025, 7, 1))
    assert result.changes.count() == 0
    row = [r for r in result.snapshot.collect() if r.job_id == 5][0]
    assert row.opportunity_score == 0 and row.has_health_insurance is False


def test_empty_source_deletes_everything(spark):
    rows = [(1, 1, "DE", "x", "Full-time", True, True, True, 1.0, None)]
    target = opportunity_snapshot(opportunity_staging(fact(spark, rows)), dt.date(2025, 5, 1))
    result = refresh_snapshot(target, opportunity_staging(fact(spark, [])), dt.date(2025, 7, 1))
    assert [r.merge_action for r in result.changes.collect()] == ["DELETE"]
    assert result.snapshot.count() == 0
