"""MERGE of a complete source state into a keyed snapshot, on plain Parquet.

One full outer join on the key classifies every key as matched,
source-only or target-only and carries both images, from which the new
snapshot and the change set are both selected:

- matched and ``guard(target, source)`` true  -> UPDATE, source values + as_of
- matched otherwise (guard false or null)      -> unchanged target row
- source only                                  -> INSERT, source values + as_of
- target only                                  -> DELETE (removed)

A snapshot that is due for several merges is joined only once: each key then
goes through its source states in order (:func:`merge_in_order`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.relational import spread

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def _t(c: str) -> str:
    return f"_t_{c}"


def _s(c: str) -> str:
    return f"_s_{c}"


def tier_changed(tier_col: str = "opportunity_tier") -> Callable[[Callable[[str], Column], Callable[[str], Column]], Column]:
    """Guard: update a matched row only when its tier differs."""
    return lambda t, s: t(tier_col) != s(tier_col)


def merge_classify(
    target: DataFrame,
    source: DataFrame,
    key: str,
    values: Sequence[str],
    stamp: str,
    as_of: Column,
    guard: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
) -> DataFrame:
    """Full-join the snapshot with the source and compute each key's action.

    Returns ``merge_action`` (null for unchanged rows), ``key``, ``values``
    and ``stamp``: the new image for INSERT, UPDATE and unchanged rows, the
    old target image for DELETE.
    """
    t = target.select(
        F.col(key), *[F.col(c).alias(_t(c)) for c in values], F.col(stamp).alias(_t(stamp)),
        F.lit(True).alias("_in_t"),
    )
    s = source.select(F.col(key), *[F.col(c).alias(_s(c)) for c in values], F.lit(True).alias("_in_s"))
    j = spread(t, key).join(s, key, "full")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    cond = guard(lambda c: F.col(_t(c)), lambda c: F.col(_s(c)))
    action = (
        F.when(in_t & in_s & F.coalesce(cond, F.lit(False)), F.lit(UPDATE))
        .when(in_s & ~in_t, F.lit(INSERT))
        .when(in_t & ~in_s, F.lit(DELETE))
    )
    j = j.withColumn("merge_action", action)
    take_source = F.col("merge_action").isin(INSERT, UPDATE)
    return j.select(
        "merge_action",
        key,
        *[F.when(take_source, F.col(_s(c))).otherwise(F.col(_t(c))).alias(c) for c in values],
        F.when(take_source, as_of).otherwise(F.col(_t(stamp))).alias(stamp),
    )


def merge_in_order(
    target: DataFrame,
    sources: DataFrame,
    key: str,
    values: Sequence[str],
    stamp: str,
    guard: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
) -> DataFrame:
    """The snapshot after one merge per source state, in order, by the rules above.

    ``sources`` has one row per key whose source may differ from the target:
    an array ``states`` in merge order of structs with ``present`` (false: the
    source lacks the key), ``as_of`` and ``values``. A state that equals the one
    before may be left out, as merging it again changes nothing.
    """
    row = F.struct(F.col("_in_t").isNotNull().alias("present"), *[F.col(c) for c in values], F.col(stamp))

    def merge(t: Column, s: Column) -> Column:
        new = F.struct(s["present"].alias("present"), *[s[c].alias(c) for c in values], s["as_of"].alias(stamp))
        differs = F.coalesce(guard(lambda c: t[c], lambda c: s[c]), F.lit(False))
        return F.when(~s["present"] | ~t["present"] | differs, new).otherwise(t)

    joined = spread(target.withColumn("_in_t", F.lit(True)), key).join(sources, key, "full")
    merged = F.when(F.col("states").isNull(), row).otherwise(F.aggregate("states", row, merge))
    return joined.select(key, merged.alias("_row")).where("_row.present").select(key, *[F.col(f"_row.{c}").alias(c) for c in (*values, stamp)])


def merged_snapshot(classified: DataFrame) -> DataFrame:
    """The snapshot after the merge: every row but the deleted ones."""
    return classified.where(F.col("merge_action").isNull() | (F.col("merge_action") != DELETE)).drop("merge_action")


def merge_changes(classified: DataFrame) -> DataFrame:
    """The change set: one row per inserted, updated or deleted key."""
    return classified.where(F.col("merge_action").isNotNull())
