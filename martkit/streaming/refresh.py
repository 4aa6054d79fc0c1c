"""Opportunity snapshot refreshed once per delivered change batch, in batch order.

Each micro-batch's valid rows join the change log. Then every delivery batch not
yet merged is merged in ascending order: the source of a merge is the base
postings with all logged changes of batches up to it, scored by the medians of
that state, and the merge is dated by the batch's newest change. All these merges
are made posting by posting in one pass, so the snapshot is read and written
once however many batches were delivered. The snapshot and the number of the
last merged batch are committed together, so a restart neither skips nor repeats
a batch. Rows of a batch that was merged before start the merges over from the
initial snapshot, so the result does not depend on how the feed was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.operators.changefeed import decisive_by_batch, is_valid_change
from martkit.operators.merge import merge_in_order, tier_changed
from martkit.operators.relational import bounded_broadcast
from martkit.operators.stats import exact_median
from martkit.plans.opportunity import MAX_BROADCAST_GROUPS, opportunity_snapshot, opportunity_staging, scored_postings
from martkit.session import cut_lineage
from martkit.sources.store import TableStore

# The posting attributes that a snapshot row is scored from, and their names there.
SCORED_FROM = {
    "company_id": "company_id",
    "job_title_short": "job_title_short",
    "job_location": "job_location",
    "job_schedule_type": "job_schedule_type",
    "salary_year_avg": "salary_year_avg",
    "salary_hour_avg": "salary_hour_avg",
    "job_work_from_home": "is_remote",
    "job_no_degree_mention": "no_degree_required",
    "job_health_insurance": "has_health_insurance",
}


def posting_states(snapshot: DataFrame, log: DataFrame, merged: int) -> DataFrame:
    """The states of postings after batch ``merged`` that may give them another tier.

    One row for each state a logged change brings, and one for each posting with
    a salary before its first change, as its title's median may pass it. A posting
    without logged changes has its snapshot row's attributes.
    """
    changed = cut_lineage(decisive_by_batch(log, merged, tuple(SCORED_FROM)))
    first = changed.groupBy("job_id").agg(F.min("since").alias("until"))
    salaried = snapshot.where("salary_year_avg IS NOT NULL").select("job_id", *[F.col(c).alias(a) for a, c in SCORED_FROM.items()])
    unchanged = salaried.join(first, "job_id", "left").where(F.col("until").isNull() | (F.col("until") > merged))
    return changed.withColumn("present", F.col("op") != "delete").drop("op").unionByName(
        unchanged.withColumns({"since": F.lit(merged).cast("bigint"), "present": F.lit(True)})
    )


def merge_batches(snapshot: DataFrame, log: DataFrame, merged: int, pending: list) -> DataFrame:
    """``snapshot``, which holds the batches up to ``merged``, after merging each of ``pending`` in order.

    ``pending`` lists (batch_id, as_of) in ascending order.
    """
    states = posting_states(snapshot, log, merged)
    batches = F.array(*[F.struct(F.lit(b).cast("bigint").alias("batch_id"), F.lit(day).alias("as_of")) for b, day in pending])
    lasting = F.filter(batches, lambda b: (b["batch_id"] >= F.col("since")) & (F.col("until").isNull() | (b["batch_id"] < F.col("until"))))

    title, salary = "job_title_short", "salary_year_avg"
    paid = states.where(F.col("present") & F.col(salary).isNotNull()).groupBy(title, salary, "since", "until").agg(F.count(F.lit(1)).alias("postings"))
    paid = paid.select(title, salary, "postings", F.explode(F.transform(lasting, lambda b: b["batch_id"])).alias("batch_id"))
    medians = exact_median(paid, ["batch_id", title], salary, weight="postings")
    by_title = medians.groupBy(F.col(title).alias("_title")).agg(F.map_from_entries(F.collect_list(F.struct("batch_id", "median"))).alias("_medians"))
    by_title = bounded_broadcast(by_title, MAX_BROADCAST_GROUPS, materialize=True)

    above = lambda at: F.coalesce(F.col(salary) > at["median"], F.lit(False))
    scored_at = F.transform(lasting, lambda b: b.withField("median", F.col("_medians")[b["batch_id"]]))
    known = states.join(by_title, states[title].eqNullSafe(F.col("_title")), "left").withColumn("_at", scored_at)
    # A state is scored again only when the median has passed its salary.
    turns = F.filter("_at", lambda at, i: (i == 0) | (above(at) != above(F.get("_at", i - 1))))
    scored = scored_postings(known.withColumn("_at", F.explode(turns)), F.col("_at.median"), "_at", "present")
    state = F.struct("_at.batch_id", "_at.as_of", "present", *S.OPPORTUNITY_VALUE_COLUMNS)
    sources = scored.groupBy("job_id").agg(F.sort_array(F.collect_list(state)).alias("states"))
    return merge_in_order(snapshot, sources, "job_id", S.OPPORTUNITY_VALUE_COLUMNS, "snapshot_date", tier_changed())


class BatchOrderRefresher:
    def __init__(self, store: TableStore, postings: DataFrame, as_of, change_schema, prefix: str = "live_opportunity"):
        self.store = store
        self.spark = store.spark
        self.base = postings.select(*S.RAW_POSTING_COLUMNS)
        self.as_of = as_of
        self.change_schema = change_schema
        self.names = {k: f"{prefix}.{k}" for k in ("initial", "snapshot", "changes", "batches", "progress")}

    def last_batch(self) -> int:
        row = self.store.read(self.names["progress"]).agg(F.max("batch_id")).first()
        return -1 if row[0] is None else int(row[0])

    def snapshot(self) -> DataFrame:
        return self.store.read(self.names["snapshot"])

    def initialize(self) -> None:
        if self.store.has(self.names["progress"]):
            return
        first = self.store.stage({self.names["initial"]: opportunity_snapshot(opportunity_staging(self.base), self.as_of)})
        first.commit()
        self.store.replace(
            {
                self.names["snapshot"]: first.read(self.names["initial"]),
                self.names["changes"]: self.spark.createDataFrame([], self.change_schema),
                self.names["batches"]: self.spark.createDataFrame([], "batch_id bigint, last_change timestamp_ntz"),
                self.names["progress"]: self.spark.createDataFrame([(-1,)], "batch_id bigint"),
            }
        )

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        known = self.store.read(self.names["changes"]).select("change_id")
        if not batch.where(F.col("batch_id") <= self.last_batch()).join(known, "change_id", "left_anti").isEmpty():
            self.store.replace({self.names["progress"]: self.spark.createDataFrame([(-1,)], "batch_id bigint")})
        self.store.append_rows(
            {
                self.names["changes"]: batch.where(is_valid_change()),
                # Every delivered row, valid or not, dates its batch.
                self.names["batches"]: batch.groupBy("batch_id").agg(F.max("changed_at").alias("last_change")),
            }
        )
        merged = self.last_batch()
        # One row per delivery batch: a short list, bounded by the number of deliveries.
        pending = (
            self.store.read(self.names["batches"])
            .where(F.col("batch_id") > merged)
            .groupBy("batch_id")
            .agg(F.to_date(F.max("last_change")).alias("as_of"))
            .orderBy("batch_id")
            .collect()
        )
        if not pending:
            return
        before = self.snapshot() if merged >= 0 else self.store.read(self.names["initial"])
        self.store.replace(
            {
                self.names["snapshot"]: merge_batches(before, self.store.read(self.names["changes"]), merged, pending),
                self.names["progress"]: self.spark.createDataFrame([(int(pending[-1]["batch_id"]),)], "batch_id bigint"),
            }
        )
