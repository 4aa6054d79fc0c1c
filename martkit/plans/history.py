"""Tier history of the opportunity snapshot over the delivered change batches.

Refreshing the snapshot once per batch would rescore all postings every time.
Here all batches are worked out together. A posting's values change only in
batches that change it, and for its score only one thing outside it matters:
whether its title's median has passed its salary. So each posting becomes a few
stretches of batches with constant values, and neighbouring stretches of the
same tier are one version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.operators.changefeed import beside_changes, valid_changes
from martkit.operators.relational import partitions_for
from martkit.operators.stats import exact_median
from martkit.plans.medians import salary_counts
from martkit.plans.opportunity import scored_postings
from martkit.session import cut_lineage

#: Stands for a batch after all others.
_NEVER = (1 << 62) - 1


def batch_dates(changes: DataFrame, start: dt.date) -> dict[int, dt.date]:
    """Date of each batch: its newest change or that of an earlier batch, not before ``start``.

    One entry for each delivery, held on the driver.
    """
    rows = changes.groupBy("batch_id").agg(F.to_date(F.max("changed_at")).alias("newest")).orderBy("batch_id").collect()
    dates, newest = {0: start}, start
    for row in rows:
        newest = max(newest, row["newest"])
        dates[row["batch_id"]] = newest
    return dates


def posting_stretches(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """(from_batch, to_batch, deleted, changed, posting columns) of each posting after each batch.

    A stretch holds from a batch until before another; 0 stands for the state
    before all batches. A job's values after a batch are those of its newest
    valid change in all batches so far.
    """
    columns = S.POSTING_ATTRIBUTES
    newest = F.max(F.struct("changed_at", "change_id", "op", *columns)).alias("change")
    changed = valid_changes(changes).groupBy("job_id", "batch_id").agg(newest)
    marked = beside_changes(postings, changes).join(changed.select("job_id").distinct().withColumn("changed", F.lit(True)), "job_id", "left")
    still = marked.where("changed IS NULL").select(
        "job_id", F.lit(0).cast("long").alias("from_batch"), F.lit(_NEVER).alias("to_batch"), F.lit(False).alias("deleted"), F.lit(False).alias("changed"), *columns
    )
    first = marked.where("changed").select("job_id", F.lit(0).cast("long").alias("batch_id"), F.struct(*columns).alias("given"))
    by_batch = Window.partitionBy("job_id").orderBy("batch_id")
    moved = first.unionByName(changed, allowMissingColumns=True).select(
        "job_id",
        F.col("batch_id").alias("from_batch"),
        F.lead("batch_id", 1, _NEVER).over(by_batch).alias("to_batch"),
        F.max("change").over(by_batch).alias("change"),
        "given",
    )
    value = lambda c: F.when(F.col("change").isNull(), F.col(f"given.{c}")).otherwise(F.col(f"change.{c}")).alias(c)
    deleted = F.coalesce(F.col("change.op") == "delete", F.lit(False)).alias("deleted")
    return still.unionByName(moved.select("job_id", "from_batch", "to_batch", deleted, F.lit(True).alias("changed"), *map(value, columns)))


def median_stretches(stretches: DataFrame, batches: list[int]) -> DataFrame:
    """(title, medians): for each title, its median pay as (from_batch, to_batch, median) in order."""
    paid = stretches.where("NOT deleted AND salary_year_avg IS NOT NULL")
    keys = ["job_title_short", "salary_year_avg"]
    entered = salary_counts(paid.select(*keys, "from_batch"), "from_batch").withColumnRenamed("from_batch", "batch_id")
    left = salary_counts(paid.where(F.col("to_batch") != _NEVER).select(*keys, "to_batch"), "to_batch").withColumnRenamed("to_batch", "batch_id")
    moves = entered.unionByName(left.withColumn("postings", -F.col("postings")))
    later = F.filter(F.lit(batches).cast("array<long>"), lambda b: b >= F.col("batch_id"))
    standing = moves.select(*keys, "postings", F.explode(later).alias("batch_id")).groupBy(*keys, "batch_id").agg(F.sum("postings").alias("postings"))
    medians = exact_median(standing.where("postings > 0"), ["job_title_short", "batch_id"], "salary_year_avg", weight="postings")
    by_batch = Window.partitionBy("job_title_short").orderBy("batch_id")
    spans = medians.select("job_title_short", "median", F.col("batch_id").alias("from_batch"), F.lead("batch_id", 1, _NEVER).over(by_batch).alias("to_batch"))
    return spans.groupBy(F.col("job_title_short").alias("title")).agg(F.sort_array(F.collect_list(F.struct("from_batch", "to_batch", "median"))).alias("medians"))


def snapshot_history(postings: DataFrame, changes: DataFrame, start: dt.date) -> DataFrame:
    """Versions of each posting's scores, as if the snapshot were merged after every batch.

    A version opens when a job appears or its tier changes, and has the values
    of that moment; it ends with the next one or the job's deletion. from_batch
    and valid_from tell the opening batch and its date, valid_to the date it
    ended, null while it is open. Changes delivered again alter nothing.
    """
    dates = batch_dates(changes, start)
    stretches = cut_lineage(posting_stretches(postings, changes))
    medians = cut_lineage(median_stretches(stretches, list(dates)))

    alive = stretches.where("NOT deleted")
    joined = alive.join(medians, alive["job_title_short"].eqNullSafe(F.col("title")), "left")
    begins, ends = F.greatest("from_batch", "m.from_batch"), F.least("to_batch", "m.to_batch")
    whole = F.array(F.struct("from_batch", "to_batch", F.lit(None).cast("double").alias("median")))
    overlap = F.filter("medians", lambda m: (m["from_batch"] < F.col("to_batch")) & (m["to_batch"] > F.col("from_batch")))
    split = joined.withColumn("m", F.explode(F.when(F.col("salary_year_avg").isNull(), whole).otherwise(overlap)))
    split = split.withColumns({"from_batch": begins, "to_batch": ends})
    scores = scored_postings(split, F.col("m.median"), "from_batch", "to_batch", "changed")

    # Most postings never change and state no salary: one version, and no need to shuffle them.
    settled = (F.col("from_batch") == 0) & (F.col("to_batch") == _NEVER) & ~F.col("changed")
    gone = stretches.where("deleted").select("job_id", "from_batch")
    by_batch = Window.partitionBy("job_id").orderBy("from_batch")
    moving = scores.where(~settled).unionByName(gone, allowMissingColumns=True)
    moving = moving.repartition(partitions_for(postings), "job_id").withColumn("before", F.lag("opportunity_tier").over(by_batch))
    events = moving.where(~F.col("opportunity_tier").eqNullSafe(F.col("before")))
    events = events.withColumn("to_batch", F.lead("from_batch", 1, _NEVER).over(by_batch)).where("opportunity_tier IS NOT NULL")
    versions = scores.where(settled).unionByName(events.select(*scores.columns))

    date_of = F.create_map(*[x for batch, date in dates.items() for x in (F.lit(batch).cast("long"), F.lit(date))])
    return versions.select(
        *S.STAGING_COLUMNS,
        "from_batch",
        date_of[F.col("from_batch")].alias("valid_from"),
        F.when(F.col("to_batch") != _NEVER, date_of[F.col("to_batch")]).alias("valid_to"),
    )
