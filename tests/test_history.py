"""Laws of the snapshot history and of the refresh that rescores selected postings."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.jobs import refresh
from martkit.jobs.common import INITIAL_AS_OF, raw
from martkit.plans.history import snapshot_history
from martkit.plans.medians import salary_counts
from martkit.plans.refresh import refresh_selected
from martkit.sources.store import TableStore
from tests.conftest import data_dir


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_merging_the_last_batch_again_adds_nothing(spark):
    r = raw(spark, data_dir("sf0.001"))
    again = r.changes.where("batch_id = 20").withColumn("batch_id", F.lit(21).cast("long"))
    once, twice = (snapshot_history(r.postings, c, INITIAL_AS_OF) for c in (r.changes, r.changes.unionByName(again)))
    assert rows(once, *once.columns) == rows(twice, *once.columns)


def test_selected_refresh_gives_the_full_refresh(spark):
    path = data_dir("sf0.001")
    full = rows(refresh.opportunity_refresh(spark, path), *S.SNAPSHOT_COLUMNS)
    report = refresh.selective_opportunity_refresh(spark, path)
    store = TableStore(spark)
    assert rows(store.read(S.SNAPSHOT), *S.SNAPSHOT_COLUMNS) == full
    assert report.agg(F.sum("postings")).first()[0] == len(full)


def test_selected_refresh_without_valid_changes_changes_nothing(spark):
    path = data_dir("sf0.001")
    refresh.selective_opportunity_refresh(spark, path)
    store, r = TableStore(spark), raw(spark, path)
    store.replace({S.SALARY_COUNTS: salary_counts(r.postings)})
    before = rows(store.read(S.SNAPSHOT), *S.SNAPSHOT_COLUMNS)
    report = refresh_selected(store, r.postings, r.changes.where("op = 'truncate'"), INITIAL_AS_OF).collect()
    assert report and all(x.changed_postings == x.moved_postings == 0 and x.median_before == x.median_after for x in report)
    assert rows(store.read(S.SNAPSHOT), *S.SNAPSHOT_COLUMNS) == before
