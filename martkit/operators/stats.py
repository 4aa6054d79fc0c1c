"""Exact order statistics per group, safe for hot groups.

``F.median``/``F.percentile`` keep every distinct value of a group in one
in-memory map, and a window over a group sorts all its values in one task;
either breaks when one group holds a third of all rows. Here:

1. values are counted per (group, value) with map-side combining, so
   repeated values collapse before any shuffle;
2. a quantile sketch per group (``percentile_approx``, mergeable, combined
   map-side) cuts the group's distinct values into up to ``buckets`` ranges;
3. counts per (group, range) and their running sums, at most ``buckets`` rows
   per group, give the rank interval of every range;
4. only the ranges holding a wanted rank are sorted, each range in its own
   task, and the values at the wanted ranks are picked out.

The result is exact whatever the sketch error: the sketch only decides where
ranges are cut. A hot group is spread over up to ``buckets`` tasks. When no
group has more than ``SMALL_GROUP_VALUES`` distinct values (measured on the
counted values, one small job), steps 2 and 3 are skipped and each group's
values are sorted as one range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.relational import partitions_for_rows
from martkit.session import cut_lineage

DEFAULT_BUCKETS = 64
# Groups with at most this many distinct values are sorted in one task.
SMALL_GROUP_VALUES = 200_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    count_col: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Exact percentiles of ``value`` per group, by linear interpolation.

    For level p over the group's n sorted non-null values, the position is
    p * (n - 1) from 0; a fractional position interpolates between its two
    neighbours, so level 0.5 is the median (mean of the middle pair for an
    even count). Null keys form their own group. Groups without a non-null
    value are absent. ``count_col`` also returns n. With ``weight``, a row
    stands for that many equal values.
    """
    keys = list(keys)
    counted = cut_lineage(
        df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"))
    )
    targets = [(name, p, tag, k) for name, p in levels.items() for tag, k in _rank_positions(p)]
    widest, rows = counted.groupBy(*keys).count().agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    if buckets <= 1 or widest <= SMALL_GROUP_VALUES:
        chosen = _whole_groups(counted, keys, rows)
    else:
        cuts = [i / buckets for i in range(1, buckets)]
        bounds = counted.groupBy(*keys).agg(F.percentile_approx(value, cuts, 10 * buckets).alias("_cuts"))
        bucketed = _null_safe_join(counted, bounds, keys).select(
            *keys, value, "_c", F.size(F.filter("_cuts", _below(F.col(value)))).alias("_bucket")
        )
        by_group = Window.partitionBy(*keys)
        running = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranges = (
            bucketed.groupBy(*keys, "_bucket")
            .agg(F.sum("_c").alias("_bc"))
            .withColumn("_bhi", F.sum("_bc").over(running))
            .withColumn("_n", F.sum("_bc").over(by_group))
            .withColumn("_blo", F.col("_bhi") - F.col("_bc"))
        )
        holds = None
        for _, _, _, k in targets:
            hit = (F.col("_blo") <= k) & (k < F.col("_bhi"))
            holds = hit if holds is None else holds | hit
        needed = ranges.where(holds).select(*keys, "_bucket", "_blo", "_n")
        chosen = _null_safe_join(bucketed, needed, keys + ["_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = chosen.withColumn("_hi", F.col("_blo") + F.sum("_c").over(within)).withColumn(
        "_lo", F.col("_hi") - F.col("_c")
    )
    picks = [
        F.max(F.when((F.col("_lo") <= k) & (k < F.col("_hi")), F.col(value))).alias(f"_{name}_{tag}")
        for name, _, tag, k in targets
    ]
    agg = ranked.groupBy(*keys).agg(F.max("_n").alias("_n"), *picks)
    out = [F.col(k) for k in keys]
    if count_col:
        out.append(F.col("_n").alias(count_col))
    for name, p in levels.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return agg.select(*out)


def _whole_groups(counted: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Each group's values as one range, in more tasks where there are many groups."""
    parts = partitions_for_rows(counted.sparkSession, rows)
    if parts > partitions_for_rows(counted.sparkSession, 0):
        counted = counted.repartition(parts, *keys)
    total = F.sum("_c").over(Window.partitionBy(*keys))
    return counted.select("*", F.lit(0).alias("_bucket"), F.lit(0).alias("_blo"), total.alias("_n"))


def _below(v: Column):
    return lambda cut: cut < v


def _rank_positions(p: float):
    pos = F.lit(float(p)) * (F.col("_n") - 1)
    return (("lo", F.floor(pos)), ("hi", F.ceil(pos)))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", count_col: str | None = None, weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group (see :func:`exact_percentiles`)."""
    return exact_percentiles(df, keys, value, {out: 0.5}, count_col=count_col, weight=weight)
