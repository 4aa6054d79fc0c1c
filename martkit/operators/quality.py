"""Key checks, violation reports and validation errors.

Parquet tables do not enforce keys, so each check returns the violating key
values as a DataFrame, and writers refuse to commit while any exist. Checks
aggregate before they join, so only one row per distinct key crosses a
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.relational import ROWS_PER_PARTITION, spread


class ValidationError(RuntimeError):
    """A table failed its key or not-null checks; nothing was written."""


def key_text(keys: Sequence[str]) -> Column:
    """Key parts as decimal text joined by ',', with NULL for a null part."""
    return F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once or have a null part, with counts.

    All keys with a null part in the same positions and equal other parts
    form one row (grouping treats nulls as equal). Keys are nearly all
    different, so they are shuffled before they are counted.
    """
    keys = list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        spread(df.select(*keys), *keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | any_null)
    )


def key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``row_count`` and ``violations``, the rows whose key has a
    null part or repeats. One grouping pass computes both."""
    keys = list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when((F.col("n") > 1) | any_null, F.col("n"))), F.lit(0)).alias("violations"),
        )
    )


def foreign_key_violations(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Non-null child values without a parent, with their child row counts.

    Children are counted per value first, so the anti join sees one row per
    distinct value instead of every child row. With many parents the values
    are spread over more tasks before that.
    """
    values = child.where(F.col(child_key).isNotNull()).select(child_key)
    if parent.count() > ROWS_PER_PARTITION:
        values = spread(values, child_key)
    counted = values.groupBy(child_key).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_key).alias(child_key))
    return counted.join(parents, child_key, "left_anti")


def not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is null."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their row counts."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def raise_if_any(violations: DataFrame, what: str) -> None:
    """Fail with a sample of the violations when there are any."""
    sample = violations.limit(5).collect()
    if sample:
        raise ValidationError(f"{what}: {[r.asDict() for r in sample]}")
