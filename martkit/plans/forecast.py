"""Forecast of each skill's monthly demand.

A skill's forecast is its share of all demand over some recent months times the
expected total. How many months count, and how much of the total's growth goes
on, is chosen by forecasting earlier months from those before them. The demand
table has one row per skill with a number per month; the tasks work on blocks
of it, and only sums per month and per candidate reach the driver.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.columns import month_start
from martkit.session import cut_lineage

HORIZON = 3
SHARE_MONTHS = (1, 2, 3, 6, 12, 24)
GROWTH_KEPT = (0.0, 0.5, 1.0)
#: Months that every rehearsed forecast can look back on, where there are as many.
LOOK_BACK = 12


def _month_number(date: dt.date) -> int:
    return 12 * date.year + date.month - 1


def monthly_demand(skills: DataFrame, postings: DataFrame, bridge: DataFrame, first: int, months: int) -> DataFrame:
    """(skill_id, demand): an array with the bridge rows of each month, for every skill."""
    posted = postings.select("job_id", (12 * F.year("job_posted_date") + F.month("job_posted_date") - 1 - first).alias("month"))
    counts = bridge.join(posted.where(F.col("month").between(0, months - 1)), "job_id").groupBy("skill_id", "month").agg(F.count(F.lit(1)).alias("n"))
    by_month = counts.groupBy("skill_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("n"))
    demand = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.coalesce(F.col("n")[m], F.lit(0)).cast("double"))
    return skills.select("skill_id").join(by_month, "skill_id", "left").select("skill_id", demand.alias("demand"))


def share_forecast(demand: np.ndarray, totals: np.ndarray, months: int, growth_kept: float) -> np.ndarray:
    """Forecast (skills x HORIZON) after the months in ``demand`` (skills x months) and ``totals``."""
    recent = totals[-LOOK_BACK:]
    growth = np.polyfit(np.arange(len(recent)), np.log(np.maximum(recent, 1)), 1)[0] if len(recent) > 1 else 0.0
    share = demand[:, -months:].sum(axis=1) / max(totals[-months:].sum(), 1)
    return share[:, None] * totals[-1] * np.exp(growth_kept * growth * np.arange(1, HORIZON + 1))


def _blocks(batches):
    for batch in batches:
        if batch.num_rows:
            yield batch["skill_id"], batch["demand"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def forecast_demand(skills: DataFrame, postings: DataFrame, bridge: DataFrame) -> DataFrame:
    """(skill_id, month_start_date, predicted_postings) of the last ``HORIZON`` months with postings.

    Only earlier months are used. Skills without postings get 0; without any
    dated posting there is no row.
    """
    span = postings.agg(F.min(month_start("job_posted_date")).alias("first"), F.max(month_start("job_posted_date")).alias("last")).first()
    schema = "skill_id long, month_start_date date, predicted_postings double"
    if span["last"] is None:
        return skills.sparkSession.createDataFrame([], schema)
    first, last = _month_number(span["first"]), _month_number(span["last"])
    months = max(last - first + 1 - HORIZON, 1)
    demand = cut_lineage(monthly_demand(skills, postings.where(F.year("job_posted_date") * 12 + F.month("job_posted_date") - 1 <= last - HORIZON), bridge, first, months))
    sums = demand.select(F.posexplode("demand").alias("month", "n")).groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").collect()
    totals = np.array([row["n"] for row in sums])
    candidates = list(product(SHARE_MONTHS, GROWTH_KEPT))
    rehearsals = range(min(LOOK_BACK, max(months - HORIZON, 1)), months - HORIZON + 1)

    def errors(batches):
        found = np.zeros(len(candidates))
        for _, known in _blocks(batches):
            for end in rehearsals:
                actual = known[:, end : end + HORIZON]
                found += [np.abs(share_forecast(known[:, :end], totals[:end], *c) - actual).sum() for c in candidates]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(candidates)), pa.int32()), pa.array(found)], ["candidate", "error"])

    ranked = demand.mapInArrow(errors, "candidate int, error double").groupBy("candidate").agg(F.sum("error").alias("error"))
    best = ranked.orderBy("error", "candidate").first()
    chosen = candidates[best["candidate"] if best else 0]
    dates = [dt.date(m // 12, m % 12 + 1, 1) for m in range(last - HORIZON + 1, last + 1)]

    def predict(batches):
        for ids, known in _blocks(batches):
            found = share_forecast(known, totals, *chosen)
            keys = ids.take(pa.array(np.repeat(np.arange(len(ids)), HORIZON)))
            yield pa.RecordBatch.from_arrays([keys, pa.array(dates * len(ids), pa.date32()), pa.array(found.ravel())], ["skill_id", "month_start_date", "predicted_postings"])

    return demand.mapInArrow(predict, schema)
