"""Grouped aggregates that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.operators.joins import join_small


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    median_name: str = "median",
    count_name: str = "n",
    maxima: Sequence[str] = (),
    sums: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Exact median of `value` per group (mean of the two middle values for an even
    count; NULL values ignored), the group's row count (NULL values included), and the
    maximum of each column in `maxima` and the sum of each in `sums` under the same name.
    With `weight`, each row stands for as many equal rows as that column says.

    The rows are first reduced to a histogram of (group, value) -> count, partially on
    the map side and then shuffled by group *and* value, so a group holding a large
    share of all rows is spread over many tasks. Only the histogram, one row per
    distinct value, is then ordered within each group to find the middle ranks; the
    final per-group aggregate reuses that partitioning, so there is no third shuffle.
    """
    keys = list(keys)
    v = F.col(value)
    kept = [f"_max_{m}" for m in maxima] + [f"_sum_{s}" for s in sums]
    hist = df.groupBy(*keys, value).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"),
        *[F.max(m).alias(f"_max_{m}") for m in maxima],
        *[F.sum(s).alias(f"_sum_{s}") for s in sums],
    )
    counted = F.when(v.isNotNull(), F.col("_c")).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    running = group.orderBy(v.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        *keys,
        value,
        *kept,
        F.sum(counted).over(running).alias("_through"),
        F.sum(counted).over(group).alias("_m"),
        F.sum("_c").over(group).alias("_n"),
    )

    def at(rank: Column) -> Column:
        # Values ascend, so the first one whose running count reaches `rank` holds it.
        return F.min(F.when(v.isNotNull() & (F.col("_through") >= rank), v))

    lo_rank = F.floor((F.col("_m") + 1) / 2)
    hi_rank = F.floor(F.col("_m") / 2) + 1
    return ranked.groupBy(*keys).agg(
        F.max("_n").alias(count_name),
        ((at(lo_rank).cast("double") + at(hi_rank).cast("double")) / F.lit(2.0)).alias(median_name),
        *[F.max(f"_max_{m}").alias(m) for m in maxima],
        *[F.sum(f"_sum_{s}").alias(s) for s in sums],
    )


def exact_median_of_spread(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    step: float,
    median_name: str = "median",
    count_name: str = "n",
    sums: Sequence[str] = (),
) -> DataFrame:
    """The result of `exact_median` for values that hardly repeat, so that counting equal ones saves little.

    Rows are first counted in steps of the value. Only those in the steps that hold a group's middle
    ranks are then put in order, so no task sorts a large group. `df` is read twice; `step` sets the
    cost, not the result."""
    keys, v = list(keys), F.col(value)
    stepped = df.withColumn("_step", F.floor(v / step))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = stepped.groupBy(*keys, "_step").agg(
        F.count(v).alias("_c"), F.count("*").alias(count_name), *[F.sum(s).alias(s) for s in sums]
    )
    totals = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in (count_name, *sums)])
    n_known = F.sum("_c").over(group)
    middle = counts.select(
        *keys,
        "_step",
        "_c",
        (F.sum("_c").over(running) - F.col("_c")).alias("_below"),
        F.floor((n_known + 1) / 2).alias("_lower"),
        (F.floor(n_known / 2) + 1).alias("_upper"),
    ).where("_c > 0 and _below < _upper and _below + _c >= _lower")
    # At most two steps of each group.
    near = join_small(stepped, middle.drop("_c"), [*keys, "_step"])
    near = near.groupBy(*keys, "_step", "_below", "_lower", "_upper", value).agg(F.count("*").alias("_c"))
    in_step = Window.partitionBy(*keys, "_step").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = near.withColumn("_through", F.col("_below") + F.sum("_c").over(in_step))
    lower, upper = (F.min(F.when(F.col("_through") >= F.col(rank), v)).cast("double") for rank in ("_lower", "_upper"))
    return totals.join(placed.groupBy(*keys).agg(((lower + upper) / 2).alias(median_name)), keys, "left")
