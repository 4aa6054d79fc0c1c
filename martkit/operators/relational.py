"""Generic relational operators over DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows of the largest table in one task of a join or grouping on a key with many values.
ROWS_PER_PARTITION = 500_000


def nest_children(
    children: DataFrame,
    key: str,
    fields: Sequence[str],
    out: str,
) -> DataFrame:
    """Collapse child rows into one sorted array of structs per ``key``.

    Duplicates are kept (``collect_list``, not a set). The array is sorted by
    the struct's fields in order, nulls first. Partial aggregation runs before
    the shuffle, so only one array per key and task crosses the network.
    """
    return children.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(out)
    )


def top_n_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n within each partition by a total order, no ties.

    Spark plans this as a per-partition top-k (``WindowGroupLimit``) before
    the shuffle, so a huge group ships only its first ``n`` rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def row_at_offset(df: DataFrame, order: Sequence[Column], offset: int) -> DataFrame:
    """The single row at 0-based ``offset`` in the given order (none if absent).

    Planned as a distributed top-k (``TakeOrderedAndProject``): each task keeps
    only its first ``offset + 1`` rows.
    """
    return df.orderBy(*order).offset(offset).limit(1)


def labelled_counts(tables: Mapping[str, DataFrame], label_col: str = "table_name") -> DataFrame:
    """One row per labelled table with its row count, as a union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias(label_col), "row_count"
        )
        for label, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def rename_select(df: DataFrame, renames: Mapping[str, str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Pick source columns by name, rename them and optionally cast them."""
    cols = []
    for src, dst in renames.items():
        c = F.col(src)
        if types is not None:
            c = c.cast(types[dst])
        cols.append(c.alias(dst))
    return df.select(*cols)


def partitions_for(*tables: DataFrame) -> int:
    """Number of shuffle partitions that keeps each one's share of the largest table bounded.

    At least as many as the session's default. The rows are counted, which
    for Parquet reads no columns.
    """
    return max(partitions_for_rows(table.sparkSession, table.count()) for table in tables)


def partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """``partitions_for`` a table whose number of rows is known."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into as many partitions as its rows need.

    A following join or grouping on the keys works in these partitions, so its
    tasks become more, not larger, as the table grows. Meant for keys with many
    values: rows are not combined before the shuffle.
    """
    return df.repartition(partitions_for(df), *keys)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000, materialize: bool = False) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. With ``materialize`` the
    frame (a small derived result such as per-group medians) is first
    checkpointed, so it is computed once for both the check and the join.
    Beyond the bound the frame is joined by a shuffle (with adaptive skew
    handling). That is asked for by name, as the planner would go by the size
    of the compressed files and could still broadcast millions of rows.
    """
    if materialize:
        from martkit.session import cut_lineage

        df = cut_lineage(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df.hint("merge")
