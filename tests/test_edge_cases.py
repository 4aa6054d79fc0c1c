"""Edge cases on small hand-built warehouses (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from martkit import schemas as S
from martkit.operators.quality import ValidationError
from martkit.plans.warehouse import (
    StarSchema,
    load_star_schema,
    star_foreign_keys,
    star_primary_keys,
    star_schema_from_csv,
)
from martkit.sources.store import TableStore

FACT = ", ".join(f"{c} {t}" for c, t in S.FACT_TYPES.items())


def posting(job_id, company_id=1, title="Data Engineer", date=dt.datetime(2023, 1, 15), remote=False):
    return (job_id, company_id, title, f"{title} #{job_id}", "loc", "via", "Full-time", remote, "search",
            date, True, False, "country", "year", 100000.0, None)


def warehouse(spark, postings, bridge, companies=((1, "Acme"),), skills=((10, "sql", "programming"),)):
    return StarSchema(
        spark.createDataFrame(list(companies), "company_id bigint, company_name string"),
        spark.createDataFrame(list(skills), "skill_id bigint, skill_name string, skill_type string"),
        spark.createDataFrame(list(postings), FACT),
        spark.createDataFrame(list(bridge), "job_id bigint, skill_id bigint"),
    )


def test_key_violations_are_reported(spark):
    w = warehouse(spark, [posting(1), posting(1), posting(None), posting(3, company_id=99)],
                  [(1, 10), (1, 10), (3, 77), (42, 10)])
    pk = {(r.table_name, r.key_text, r.row_count) for r in star_primary_keys(w).collect()}
    assert (S.FACT_POSTINGS, "1", 2) in pk and (S.FACT_POSTINGS, "NULL", 1) in pk
    assert (S.BRIDGE, "1,10", 2) in pk
    fk = {(r.reference, r.key_value) for r in star_foreign_keys(w).collect()}
    assert fk == {(f"{S.FACT_POSTINGS}.company_id", 99), (f"{S.BRIDGE}.skill_id", 77), (f"{S.BRIDGE}.job_id", 42)}


def test_load_refuses_violations_and_keeps_old_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    good = warehouse(spark, [posting(1), posting(2, company_id=None)], [(1, 10)])
    load_star_schema(store, good)
    bad = warehouse(spark, [posting(5), posting(5)], [(5, 10)])
    with pytest.raises(ValidationError):
        load_star_schema(store, bad)
    assert sorted(r.job_id for r in store.read(S.FACT_POSTINGS).collect()) == [1, 2]


def test_csv_with_bad_id_fails(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    files = {
        "company": "company_id,name,link\n1,\"Birch, \"\"B\"\" Ltd\",x\n",
        "skills": "type,skills,skill_id\nprogramming,sql,10\n",
        "postings": ",".join(S.RAW_POSTING_COLUMNS) + "\n" + "abc,1,DE,t,l,v,s,true,sl,2023-01-01 00:00:00,false,false,c,year,1.0,\n",
        "bridge": "job_id,skill_id\n1,10\n",
    }
    paths = {}
    for name, text in files.items():
        os.makedirs(os.path.join(root, name))
        with open(os.path.join(root, name, "part.csv"), "w") as fh:
            fh.write(text)
        paths[name] = os.path.join(root, name)
    star = star_schema_from_csv(spark, paths["company"], paths["skills"], paths["postings"], paths["bridge"])
    assert star.company.collect()[0].company_name == 'Birch, "B" Ltd'
    with pytest.raises(Exception, match="does not cast"):
        star.fact.collect()


def test_store_reset_append_drop(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.reset({"mart.a": "x bigint", "mart.b": "y string", "other.c": "z int"})
    assert store.read("mart.a").count() == 0 and store.read("mart.a").columns == ["x"]
    store.append_rows({"mart.a": spark.createDataFrame([(1,), (2,)], "x bigint")})
    store.append_rows({"mart.a": spark.createDataFrame([(3,)], "x bigint")})
    assert sorted(r.x for r in store.read("mart.a").collect()) == [1, 2, 3]
    assert store.row_count("mart.a") == 3
    assert store.drop_namespace("mart") == ["mart.a", "mart.b"]
    assert store.tables() == ["other.c"] and not store.has("mart.a")
    store.replace({"mart.a": spark.createDataFrame([(9,)], "x bigint")})
    assert [r.x for r in store.read("mart.a").collect()] == [9]
