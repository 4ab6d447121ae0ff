"""Exact order statistics and grouped summaries.

``F.percentile`` and ``F.median`` are exact and interpolate at rank
``1 + (n - 1)p``. They keep one value-to-count map per group and merge
partial maps across tasks, so memory grows with the distinct values of a
group (durations are rounded to 1/100 minute), not with its rows.

Tukey hinges have no built-in. They are found from a running count over
the distinct values of each group, so a window never holds raw rows.

Values that hardly repeat, such as distances, would make those maps grow
with the rows. ``binned_summary`` finds their exact median from counts per bin.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summary_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str | None = None) -> DataFrame:
    """Per group: sample sd, mean, exact median, max, min, IQR and row count."""
    p = prefix if prefix is not None else value
    q = F.percentile(F.col(value), [0.25, 0.75])
    return df.groupBy(*keys).agg(
        F.stddev_samp(value).alias(f"sd_{p}"),
        F.avg(value).alias(f"mean_{p}"),
        F.median(value).alias(f"median_{p}"),
        F.max(value).alias(f"maximum_{p}"),
        F.min(value).alias(f"minimum_{p}"),
        (q[1] - q[0]).alias(f"interquartile_{p}"),
        F.count(F.lit(1)).alias("count"),
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct non-null values per group with how often each occurs."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))


def counts_with_hinges(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each group's distinct values with their count ``_n``, next to the group's size and Tukey hinges.

    A running sum over the distinct values locates every rank, so rows that
    need both the hinges and the values read ``df`` once. With ``d = floor((n + 3) / 2) / 2`` the lower hinge is the mean of the
    values at ranks ``floor(d)`` and ``ceil(d)``, the upper hinge the same
    at depth ``n + 1 - d``.
    """
    n = F.col("n")
    d = F.floor((n + 3) / 2) / 2
    ranks = {
        "_lo_a": F.floor(d),
        "_lo_b": F.ceil(d),
        "_hi_a": F.floor(n + 1 - d),
        "_hi_b": F.ceil(n + 1 - d),
        "_md_a": F.floor((n + 1) / 2),
        "_md_b": F.ceil((n + 1) / 2),
    }
    group = Window.partitionBy(*keys)
    so_far = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = value_counts(df, keys, value).select(
        "*", F.sum("_n").over(so_far).alias("_cum"), F.sum("_n").over(group).alias("n"))
    at_ranks = located.select(
        "*", *[F.min(F.when(F.col("_cum") >= rank, F.col(value))).over(group).alias(name)
               for name, rank in ranks.items()])
    return at_ranks.select(
        *keys, value, "_n",
        F.col("n").cast("bigint").alias("n"),
        ((F.col("_lo_a") + F.col("_lo_b")) / 2).alias("lower_hinge"),
        ((F.col("_md_a") + F.col("_md_b")) / 2).alias("median"),
        ((F.col("_hi_a") + F.col("_hi_b")) / 2).alias("upper_hinge"),
    )


def binned_summary(df: DataFrame, keys: Sequence[str], value: str, width: float) -> DataFrame:
    """Per group: ``rows``, its non-null ``values``, and their ``mean``, exact ``median``, ``maximum`` and ``zeros``.

    For values that hardly repeat. Rows are counted per bin of ``width``; the
    bins that hold the middle ranks are known from these counts, and only their
    values are ranked. The first pass over ``df`` keeps one row per bin, the
    second a narrow slice of the rows. ``keys`` are categories: one row for each
    of their combinations is broadcast. A group without a value has a null
    mean, median and maximum.
    """
    found = F.col("_value")
    binned = df.select(*keys, F.col(value).alias("_value"), F.floor(F.col(value) / F.lit(width)).alias("_bin"))
    group = Window.partitionBy(*keys)
    bins = binned.groupBy(*keys, "_bin").agg(
        F.count(F.lit(1)).alias("rows"), F.count(found).alias("values"), F.sum(found).alias("sum"),
        F.max(found).alias("maximum"), F.count_if(found == 0).alias("zeros"))
    # Rows without a value are a bin of their own, which comes first and counts nothing.
    located = bins.select(
        "*",
        F.sum("values").over(group.orderBy("_bin")).alias("_through"),
        F.floor((F.sum("values").over(group) + 1) / 2).alias("_low"),
        F.floor(F.sum("values").over(group) / 2 + 1).alias("_high"),
    )
    below = F.col("_through") - F.col("values")
    middle = (F.col("_through") >= F.col("_low")) & (below < F.col("_high")) & F.col("_bin").isNotNull()
    totals = F.struct(
        F.sum("rows").alias("rows"), F.sum("values").alias("values"),
        F.try_divide(F.sum("sum"), F.sum("values")).alias("mean"), F.max("maximum").alias("maximum"),
        F.sum("zeros").alias("zeros"), F.min(F.when(middle, below)).alias("below"),
        F.first("_low").alias("low"), F.first("_high").alias("high"))
    groups = located.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(
        totals.alias("_total"), F.min(F.when(middle, F.col("_bin"))).alias("_first"),
        F.max(F.when(middle, F.col("_bin"))).alias("_last"))
    # A group without a value keeps its rows, which are one row after counting.
    inside = F.coalesce(F.col("_bin").between(F.col("_first"), F.col("_last")), F.col("_total.values") == 0)
    for k in keys:
        inside = inside & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    ranked = binned.join(F.broadcast(groups), inside).groupBy(*keys, "_value", "_total").agg(
        F.count(found).alias("_rows"))
    rank = F.col("_total.below") + F.sum("_rows").over(group.orderBy("_value"))
    ends = ranked.withColumn("_rank", rank).groupBy(*keys, "_total").agg(
        ((F.min(F.when(F.col("_rank") >= F.col("_total.low"), found))
          + F.min(F.when(F.col("_rank") >= F.col("_total.high"), found))) / 2).alias("median"))
    return ends.select(*keys, *[f"_total.{c}" for c in ("rows", "values", "mean")], "median",
                       "_total.maximum", "_total.zeros")


def binned_median(df: DataFrame, keys: Sequence[str], value: str, width: float) -> DataFrame:
    """Exact ``median`` of ``value`` per group, as ``binned_summary`` finds it, without groups that have no value."""
    return binned_summary(df.where(F.col(value).isNotNull()), keys, value, width).select(*keys, "median")
