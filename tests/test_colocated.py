"""Stored postings and their skills are joined without a shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from martkit import schemas as S
from martkit.jobs.common import raw, star
from martkit.plans.warehouse import StarSchema, load_star_schema
from martkit.sources.store import TableStore
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_replaced_tables_are_read_as_they_are(spark, tmp_path):
    store, given = TableStore(spark, str(tmp_path)), raw(spark, data_dir("sf0.001"))
    load_star_schema(store, star(spark, data_dir("sf0.001")))
    store.replace({S.BRIDGE: given.bridge.limit(3)})
    assert StarSchema.from_store(store).bridge.count() == 3
