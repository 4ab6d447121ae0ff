"""Running sums over groups of any size."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import write_table


def running_sums(df: DataFrame, keys: Sequence[str], order: str, sums: dict[str, str]) -> DataFrame:
    """Add, per group of ``keys``, the sum of each column up to and including each row's ``order``.

    ``sums`` maps new columns to the columns they add up. A plain window would
    sort a group in one task. Here ranges of rows are written, each range is summed
    on its own, and the few sums per range say where the next range starts.
    """
    ranged = write_table(df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()),
                         df.sparkSession, "ranged_rows")
    earlier_ranges = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()]).select(
        *keys, "_range", *[F.coalesce(F.sum(f"_{name}").over(earlier_ranges), F.lit(0)).alias(f"_{name}") for name in sums])
    so_far = Window.partitionBy(*keys, "_range").orderBy(order)
    return ranged.join(starts, [*keys, "_range"]).select(
        *df.columns, *[(F.sum(c).over(so_far) + F.col(f"_{name}")).alias(name) for name, c in sums.items()])
