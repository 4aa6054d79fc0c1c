"""Large tables are joined by shuffle and not sent through the driver."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.operators import relational


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def bridge(spark):
    return spark.range(1000).select(F.col("id").alias("job_id"), (F.col("id") % 7).alias("skill_id"))


def fact(spark):
    columns = ", ".join(f"cast(null as {kind}) {name}" for name, kind in S.FACT_TYPES.items() if name not in ("job_id", "company_id"))
    return spark.range(10).selectExpr("id job_id", "id company_id", columns.split(", ")[0], *columns.split(", ")[1:])


def test_ids_above_the_bound_are_not_broadcast(spark):
    joined = spark.range(100).join(relational.bounded_broadcast(spark.range(50), max_rows=10), "id")
    assert "Broadcast" not in plan(joined) and joined.count() == 50
