"""Change-feed and refresh jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.jobs.common import DELIVERED_AT, INITIAL_AS_OF, REFRESH_AS_OF, changed_bridge, changed_postings, raw, star
from martkit.operators.changefeed import quarantine
from martkit.operators.quality import duplicate_keys
from martkit.operators.relational import spread, union_all
from martkit.plans import opportunity as opp
from martkit.plans.audit import Step, run_steps
from martkit.plans.delivery import as_change_feed, posting_differences
from martkit.plans.history import snapshot_history as versions_by_batch
from martkit.plans.medians import salary_counts
from martkit.plans.refresh import CHANGES, action_counts, refresh_opportunity_mart, refresh_selected, stage_feed, tier_movement, to_fact_names, to_raw_names
from martkit.session import cut_lineage
from martkit.sources.store import Staged, TableStore


def posting_change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change rows that cannot be applied, once per change_id, with the reason."""
    store = TableStore(spark)
    store.replace({S.QUARANTINE: quarantine(raw(spark, data_dir).changes)})
    return store.read(S.QUARANTINE)


def posting_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole change feed (last valid change wins) and return the postings.

    Postings, bridge and the quarantine of invalid changes are replaced together.
    """
    store, r = TableStore(spark), raw(spark, data_dir)
    store.replace(
        {
            S.QUARANTINE: quarantine(r.changes),
            S.FACT_POSTINGS: to_fact_names(changed_postings(spark, data_dir)),
            S.BRIDGE: changed_bridge(spark, data_dir),
        }
    )
    return to_raw_names(store.read(S.FACT_POSTINGS))


def bridge_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the posting-to-skill bridge by the one after the whole change feed."""
    store = TableStore(spark)
    store.replace({S.BRIDGE: changed_bridge(spark, data_dir)})
    return store.read(S.BRIDGE)


def posting_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What differs between the delivered postings and the state after the change feed, compared as full deliveries.

    The differences are also written as a change feed.
    """
    store, r = TableStore(spark), raw(spark, data_dir)
    found = store.stage({S.DELIVERY_CHANGES: posting_differences(r.postings, changed_postings(spark, data_dir), r.bridge, changed_bridge(spark, data_dir))})
    differences = found.read(S.DELIVERY_CHANGES)
    store.replace({S.DELIVERY_CHANGES: as_change_feed(differences, r.changes, DELIVERED_AT)})
    return differences.select("job_id", "op", "changed_columns")


def _prepare_and_refresh(spark: SparkSession, data_dir: str) -> TableStore:
    """Write the initial snapshot of the raw postings, then refresh it from
    the changed postings. Leaves staging, snapshot and change set committed."""
    store = TableStore(spark)
    initial = opp.opportunity_snapshot(opp.opportunity_staging(star(spark, data_dir).fact), INITIAL_AS_OF)
    opp.write_snapshot(store, initial)
    refresh_opportunity_mart(store, changed_postings(spark, data_dir), REFRESH_AS_OF)
    return store


def opportunity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot after rescoring the changed postings and merging them in."""
    return _prepare_and_refresh(spark, data_dir).read(S.SNAPSHOT)


def opportunity_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the refresh inserted, updated or deleted, with their action."""
    return _prepare_and_refresh(spark, data_dir).read(CHANGES)


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshed snapshot row count beside the staging row count."""
    store = _prepare_and_refresh(spark, data_dir)
    return opp.count_reconciliation(store.read(S.SNAPSHOT), store.read(S.STAGING))


def refresh_tier_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the refresh moved postings between tiers, and how many moved only with their title's median."""
    initial = opp.opportunity_snapshot(opp.opportunity_staging(star(spark, data_dir).fact), INITIAL_AS_OF)
    store = TableStore(spark)
    store.replace({S.SNAPSHOT: initial})
    before = store.read(S.SNAPSHOT)
    refresh_opportunity_mart(store, changed_postings(spark, data_dir), REFRESH_AS_OF, refuse_repeated=False)
    return tier_movement(before, store.read(S.SNAPSHOT), raw(spark, data_dir).changes)


def snapshot_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """job_ids repeated in the initial or the refreshed snapshot.

    Nothing is written, since a snapshot with repeated keys is refused there.
    """
    initial = cut_lineage(opp.opportunity_snapshot(opp.opportunity_staging(star(spark, data_dir).fact), INITIAL_AS_OF))
    rescored = opp.opportunity_staging(changed_postings(spark, data_dir))
    snapshots = {"initial": spread(initial.select("job_id"), "job_id"), "refreshed": opp.refresh_snapshot(initial, rescored, REFRESH_AS_OF).snapshot}
    return union_all(
        [duplicate_keys(df, ["job_id"]).select(F.lit(name).alias("snapshot"), "job_id", "row_count") for name, df in snapshots.items()]
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of each posting's scores over the change batches, closed ones included.

    The current snapshot, which is the open versions, is written with it.
    """
    store = TableStore(spark)
    r = raw(spark, data_dir)
    history = store.stage({S.SNAPSHOT_HISTORY: versions_by_batch(r.postings, r.changes, INITIAL_AS_OF)})
    still_open = history.read(S.SNAPSHOT_HISTORY).where("valid_to IS NULL")
    current = store.stage({S.SNAPSHOT: still_open.select(*S.STAGING_COLUMNS, F.col("valid_from").alias("snapshot_date"))})
    opp.validate_snapshot(current.read(S.SNAPSHOT))
    Staged(store, history.versions | current.versions).commit()
    return store.read(S.SNAPSHOT_HISTORY)


def selective_opportunity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot by rescoring only changed postings and those their title's median passed."""
    store = TableStore(spark)
    r = raw(spark, data_dir)
    initial = opp.opportunity_snapshot(opp.opportunity_staging(r.postings), INITIAL_AS_OF)
    store.replace({S.SNAPSHOT: initial, S.SALARY_COUNTS: salary_counts(r.postings)})
    return refresh_selected(store, r.postings, r.changes, REFRESH_AS_OF)


def refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshed rows whose values differ from a fresh rebuild (stale by the tier rule)."""
    refreshed = _prepare_and_refresh(spark, data_dir).read(S.SNAPSHOT)
    rebuilt = opp.opportunity_staging(changed_postings(spark, data_dir))
    r = refreshed.select("job_id", *[F.col(c).alias(f"r_{c}") for c in S.OPPORTUNITY_VALUE_COLUMNS], "snapshot_date")
    b = rebuilt.select("job_id", *[F.col(c).alias(f"b_{c}") for c in S.OPPORTUNITY_VALUE_COLUMNS])
    differs = reduce(
        lambda a, c: a | c,
        [~F.col(f"r_{c}").eqNullSafe(F.col(f"b_{c}")) for c in S.OPPORTUNITY_VALUE_COLUMNS],
    )
    return r.join(b, "job_id", "inner").where(differs).select(
        "job_id",
        F.col("r_opportunity_score").alias("refreshed_score"),
        F.col("b_opportunity_score").alias("rebuilt_score"),
        F.col("r_opportunity_tier").alias("refreshed_tier"),
        F.col("b_opportunity_tier").alias("rebuilt_tier"),
        "snapshot_date",
    )


def incremental_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a change batch end to end and log it; return counts per merge action.

    Starts from the given postings and bridge as the current warehouse
    state and their initial snapshot. Quarantine, postings, bridge and
    opportunity snapshot are then replaced in one commit: if anything fails,
    all of them stay as they were and the log says FAILED.
    """
    store = TableStore(spark)
    w = star(spark, data_dir)
    store.replace({S.FACT_POSTINGS: w.fact, S.BRIDGE: w.bridge})
    opp.write_snapshot(store, opp.opportunity_snapshot(opp.opportunity_staging(store.read(S.FACT_POSTINGS)), INITIAL_AS_OF))
    changes = raw(spark, data_dir).changes

    def refresh() -> dict[str, int]:
        fed = stage_feed(store, changes)
        return refresh_opportunity_mart(store, fed.read(S.FACT_POSTINGS), REFRESH_AS_OF, fed)

    written = (S.QUARANTINE, S.FACT_POSTINGS, S.BRIDGE, S.STAGING, S.SNAPSHOT, CHANGES, S.REFRESH_REPORT)
    result = run_steps(store, [Step("incremental_refresh", written, refresh)])
    if not result.ok:
        raise RuntimeError(f"incremental refresh failed: {result.rows[0][-1]}")
    return action_counts(store.read(CHANGES))
