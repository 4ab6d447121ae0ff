"""Counts, shares, rankings, calendar series and month pivots.

Shares divide a group's count by a total over the aggregated rows. The
total is itself a tiny aggregate joined back by broadcast (a single row,
or one row per scope value), so no window ever gathers a whole table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.columns import MONTHS
from ridelens.functions import percent_label, rounded_share


def grouped_counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per observed combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_totals(counts: DataFrame, scope: Sequence[str] = (), count: str = "count") -> DataFrame:
    """Attach ``_total``, the sum of ``count`` within each ``scope`` group (or overall)."""
    scope = list(scope)
    totals = counts.groupBy(*scope).agg(F.sum(count).alias("_total"))
    if not scope:
        return counts.crossJoin(F.broadcast(totals))
    # Null-safe keys, so a group whose scope value is null keeps its total.
    totals = totals.select(*[F.col(c).alias(f"_scope_{c}") for c in scope], "_total")
    on = [counts[c].eqNullSafe(totals[f"_scope_{c}"]) for c in scope]
    joined = counts.join(totals, on, "inner")
    return joined.drop(*[f"_scope_{c}" for c in scope])


def share_table(df: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Counts per ``keys`` with ``share`` (2-decimal fraction) and ``percent`` (``7%``).

    The denominator is the total of the rows within ``scope`` (all rows when
    empty).
    """
    counts = with_totals(grouped_counts(df, keys), scope)
    share = rounded_share(F.col("count"), F.col("_total"))
    return counts.select(*keys, "count", share.alias("share"), percent_label(share).alias("percent"))


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based rank in the given order within each partition (a total order is expected)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def end_label(period: str, last_value: str, label_from: str = "member_casual") -> Column:
    """The rider name on the series' last period, where a line chart writes it; null elsewhere."""
    return F.when(F.col(period) == F.lit(last_value), F.col(label_from)).alias("label")


def month_pivot(df: DataFrame, keys: Sequence[str], agg: Column, month: str = "month") -> DataFrame:
    """One row per observed ``keys``, one column per month Jan..Dec; absent cells are null."""
    return df.groupBy(*keys).pivot(month, MONTHS).agg(agg)
