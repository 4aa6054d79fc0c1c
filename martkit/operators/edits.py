"""Set-based table edits: numbered appends, updates by key set, cascaded deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import cut_lineage


def dense_row_numbers(df: DataFrame, order: Sequence[str], out: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without sending them to one task.

    Rows are range-partitioned on the order columns and materialized (so the
    sampled boundaries stay fixed), numbered within each partition, and
    shifted by the row counts of the partitions before them. Only one count
    per partition is combined globally, a table bounded by the partition
    count and therefore safe to broadcast.
    """
    order_cols = [F.col(c) for c in order]
    ranged = cut_lineage(df.repartitionByRange(*order_cols).withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    within = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    return (
        within.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_pid", "_off", "_rn")
    )


def append_next_key(table: DataFrame, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Give ``batch`` rows new keys after the table's largest key.

    Rows are numbered 1, 2, ... by ``order``; the new key is the table's
    maximum (0 for an empty table) plus that number. Returns ``batch`` with
    ``key`` set.
    """
    base = table.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    numbered = dense_row_numbers(batch, order, "_n")
    return numbered.withColumn(key, base + F.col("_n")).drop("_n")


def update_where(table: DataFrame, keys: DataFrame, key: str, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows whose ``key`` is in ``keys``; others unchanged.

    The key set is reduced to distinct values first, so a key named many
    times cannot duplicate rows, and joined with a marker column.
    """
    marked = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    j = table.join(marked, key, "left")
    hit = F.col("_hit").isNotNull()
    cols = [
        (F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c))
        for c in table.columns
    ]
    return j.select(*cols)


def delete_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is not in ``keys``."""
    return table.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")
