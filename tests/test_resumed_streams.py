"""Streaming jobs go on where they stopped, however the feed is split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.jobs import marts, refresh
from martkit.jobs.common import changed_postings, raw
from martkit.plans.refresh import CHANGES
from martkit.sources.store import TableStore
from martkit.streaming.refresh import BatchOrderRefresher
from tests.compare import normalize_rows
from tests.conftest import data_dir


def copy_tables(spark, target: str, **replaced) -> None:
    given = raw(spark, data_dir("sf0.001"))
    tables = {"company_dim": given.company, "skills_dim": given.skills, "skills_job_dim": given.bridge, "job_postings_fact": given.postings}
    for name, df in (tables | replaced).items():
        df.write.parquet(f"{target}/{name}.parquet")


def test_late_part_of_a_delivery_is_merged(spark, tmp_path):
    given = raw(spark, data_dir("sf0.001"))
    first = [r.batch_id for r in given.changes.select("batch_id").distinct().orderBy("batch_id").limit(2).collect()]
    changes = given.changes.where(F.col("batch_id").isin(first))
    late = (F.col("batch_id") == first[0]) & (F.col("change_id") % 2 == 0)

    def snapshot(name: str, parts: list) -> list:
        sink = BatchOrderRefresher(TableStore(spark, f"{tmp_path}/{name}"), given.postings, dt.date(2025, 5, 1), given.changes.schema)
        sink.initialize()
        for epoch, part in enumerate(parts):
            sink(part, epoch)
        return normalize_rows(sink.snapshot().collect())

    whole = snapshot("whole", [changes])
    assert snapshot("split", [changes.where(~late), changes.where(late)]) == whole
    assert snapshot("without", [changes.where(~late)]) != whole


def test_tier_movement_reports_repeated_postings(spark, tmp_path):
    given = raw(spark, data_dir("sf0.001"))
    twice = given.postings.join(given.changes, "job_id", "left_anti").orderBy("job_id").limit(1).select(given.postings.columns)
    copy_tables(spark, str(tmp_path), posting_changes=given.changes, job_postings_fact=given.postings.unionByName(twice))
    moved = refresh.refresh_tier_movement(spark, str(tmp_path))
    assert moved.where("tier_before IS NOT NULL").agg(F.sum("postings")).first()[0] == given.postings.count()
    report = {r.measure: r.row_count for r in TableStore(spark).read(S.REFRESH_REPORT).collect()}
    assert report["repeated job_ids"] == 1
    assert TableStore(spark).has(CHANGES)


def test_skills_mart_replaces_its_whole_namespace(spark, tmp_path):
    given = raw(spark, data_dir("sf0.001"))
    copy_tables(spark, str(tmp_path), job_postings_fact=given.postings.where("job_posted_date IS NOT NULL AND job_title_short IS NOT NULL"))
    TableStore(spark).replace({"skills_mart.leftover": spark.range(1)})
    report = marts.skills_mart_build(spark, str(tmp_path)).collect()
    assert all(r.key_violations == 0 for r in report)
    assert TableStore(spark).tables("skills_mart") == sorted(r.table_name for r in report)
