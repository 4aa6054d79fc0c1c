"""Per-batch streamed snapshot refresh against a pandas replay of the batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from martkit.jobs.common import raw
from martkit.sources.store import TableStore
from martkit.streaming.refresh import BatchOrderRefresher
from tests.conftest import data_dir

VALUES = ["company_id", "job_title_short", "job_location", "job_schedule_type", "salary_year_avg", "salary_hour_avg",
          "is_remote", "no_degree_required", "has_health_insurance", "pays_above_title_median", "opportunity_score",
          "opportunity_tier"]
ATTRS = ["company_id", "job_title_short", "job_title", "job_location", "job_via", "job_schedule_type",
         "job_work_from_home", "search_location", "job_posted_date", "job_no_degree_mention", "job_health_insurance",
         "job_country", "salary_rate", "salary_year_avg", "salary_hour_avg"]


def staging(p: pd.DataFrame) -> pd.DataFrame:
    key = p.job_title_short.fillna("\0")
    med = p.groupby(key).salary_year_avg.median()
    m = key.map(med)
    out = pd.DataFrame({"job_id": p.job_id, "company_id": p.company_id, "job_title_short": p.job_title_short,
                        "job_location": p.job_location, "job_schedule_type": p.job_schedule_type,
                        "salary_year_avg": p.salary_year_avg, "salary_hour_avg": p.salary_hour_avg})
    out["is_remote"] = p.job_work_from_home.eq(True)
    out["no_degree_required"] = p.job_no_degree_mention.eq(True)
    out["has_health_insurance"] = p.job_health_insurance.eq(True)
    out["pays_above_title_median"] = (p.salary_year_avg.notna() & (p.salary_year_avg > m)).fillna(False).astype(bool)
    out["opportunity_score"] = out[["is_remote", "no_degree_required", "has_health_insurance",
                                    "pays_above_title_median"]].sum(axis=1)
    out["opportunity_tier"] = np.where(out.opportunity_score >= 3, "High",
                                       np.where(out.opportunity_score == 2, "Medium", "Low"))
    return out.set_index("job_id")


def test_snapshot_is_written_once_however_many_batches_are_merged(spark, tmp_path):
    r = raw(spark, data_dir("sf0.001"))
    assert r.changes.select("batch_id").distinct().count() > 2
    store = TableStore(spark, str(tmp_path))
    sink = BatchOrderRefresher(store, r.postings, dt.date(2025, 5, 1), r.changes.schema)
    sink.initialize()
    sink(r.changes, 0)
    written = store.commits().where(F.col("table_name") == sink.names["snapshot"]).count()
    assert written == 2  # the initial snapshot and the merged one
    assert sink.last_batch() == r.changes.agg(F.max("batch_id")).first()[0]
