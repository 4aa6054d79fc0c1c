"""Laws of comparing full deliveries and of merging look-alike entries."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.jobs import refresh, warehouse
from martkit.jobs.common import changed_bridge, changed_postings, raw
from martkit.operators.changefeed import apply_to_bridge, apply_to_postings
from martkit.plans.conformed import conform
from martkit.plans.delivery import posting_differences
from martkit.plans.warehouse import StarSchema
from martkit.sources.store import TableStore
from tests.conftest import data_dir


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_written_feed_turns_the_old_delivery_into_the_new(spark):
    path = data_dir("sf0.001")
    assert refresh.posting_delivery_diff(spark, path).count() > 0
    feed, r = TableStore(spark).read(S.DELIVERY_CHANGES), raw(spark, path)
    assert feed.columns == r.changes.columns and feed.schema == r.changes.select("*").schema
    assert feed.select("change_id").union(r.changes.select("change_id").distinct()).groupBy("change_id").count().where("count > 1").isEmpty()
    assert rows(apply_to_postings(r.postings, feed), *S.RAW_POSTING_COLUMNS) == rows(changed_postings(spark, path), *S.RAW_POSTING_COLUMNS)
    assert rows(apply_to_bridge(r.postings, r.bridge, feed)) == rows(changed_bridge(spark, path))


def test_swapped_and_equal_deliveries(spark):
    path = data_dir("sf0.001")
    r = raw(spark, path)
    new, bridge = changed_postings(spark, path), changed_bridge(spark, path)
    assert posting_differences(r.postings, r.postings, r.bridge, r.bridge).isEmpty()
    swap = {"insert": "delete", "delete": "insert", "update": "update"}
    there = rows(posting_differences(r.postings, new, r.bridge, bridge), "job_id", "op", "changed_columns")
    back = rows(posting_differences(new, r.postings, bridge, r.bridge), "job_id", "op", "changed_columns")
    assert sorted(((j, swap[op], c) for j, op, c in there), key=repr) == back


def test_conformed_tables_merge_no_further(spark):
    path = data_dir("odd")
    first = warehouse.conformed_warehouse(spark, path)
    assert first.agg(F.sum("merged_postings")).first()[0] == raw(spark, path).postings.count()
    store = TableStore(spark)
    named = lambda table: store.read(f"{S.CONFORMED}.{table}")
    assert named("replaced_ids").count() > 0
    again = conform(StarSchema(named(S.DIM_COMPANY), named(S.DIM_SKILLS), named(S.FACT_POSTINGS), named(S.BRIDGE)))
    assert again.replaced.isEmpty()
    assert again.merged.where("merged_postings != 1").isEmpty()
    assert rows(again.merged, "job_id", "company_id", "skill_ids") == rows(first, "job_id", "company_id", "skill_ids")
