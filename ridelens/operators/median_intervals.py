"""Bootstrap intervals for the difference of two medians, from counts of distinct values.

The bootstrap redraws a group of n values from itself, n times with
replacement. Its median depends only on the middle one or two of the redrawn
values, whose positions in the group follow a beta distribution. So a draw of
the median takes one or two random numbers and a look at the running counts,
whatever n is, and no resample is ever formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.stats import value_counts

DRAWS = 40_000
# The middle of a resample stays within this many times sqrt(n) ranks of the group's own middle.
REACH = 5


def redrawn_medians(values: np.ndarray, through: np.ndarray, n: int, pick: np.random.Generator) -> np.ndarray:
    """Medians of DRAWS resamples of a group of ``n`` rows.

    ``values`` ascend; ``through`` counts the group's rows up to each of them.
    """
    low = (n + 1) // 2
    at_low = pick.beta(low, n - low + 1, DRAWS)
    # For an even n, the next redrawn value lies at the lowest of n - low uniform positions above.
    at_high = at_low + (1 - at_low) * pick.beta(1, n - low, DRAWS) if n % 2 == 0 else at_low

    def value(share: np.ndarray) -> np.ndarray:
        return values[np.minimum(np.searchsorted(through, share * n), len(values) - 1)]

    return (value(at_low) + value(at_high)) / 2


def _median(values: np.ndarray, through: np.ndarray, n: int) -> float:
    return float(values[np.searchsorted(through, [(n + 1) // 2, n // 2 + 1])].mean())


def median_difference_intervals(df: DataFrame, key: str, group: str, first: str, second: str, value: str,
                                level: float = 0.95) -> DataFrame:
    """Per ``key``: medians of the groups ``first`` and ``second``, their difference, and its bootstrap interval.

    Keys without rows of both groups are left out. Only the distinct values
    around the middle of each group reach the task that draws.
    """
    counted = value_counts(df.where(F.col(group).isin(first, second) & F.col(key).isNotNull()), [key, group], value)
    whole = Window.partitionBy(key, group)
    ranked = counted.select("*", F.sum("_n").over(whole.orderBy(value)).alias("through"), F.sum("_n").over(whole).alias("n"))
    reach = REACH * F.sqrt("n") + 2
    middle = ranked.where((F.col("through") >= F.col("n") / 2 - reach)
                          & (F.col("through") - F.col("_n") <= F.col("n") / 2 + reach))
    names = [f"{first}_median", f"{second}_median", "difference", "low", "high"]

    def intervals(table: pa.Table) -> pa.Table:
        pick = np.random.default_rng(1)
        medians, draws = [], []
        for name in (first, second):
            rows = table.filter(pc.equal(table["group"], name)).sort_by("value")
            if not rows.num_rows:
                return pa.table({"key": pa.array([], table["key"].type), **{c: pa.array([], pa.float64()) for c in names}})
            values, through, n = rows["value"].to_numpy(), rows["through"].to_numpy(), rows["n"][0].as_py()
            medians.append(_median(values, through, n))
            draws.append(redrawn_medians(values, through, n, pick))
        ends = np.quantile(draws[0] - draws[1], [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf")
        found = [*medians, medians[0] - medians[1], *ends]
        return pa.table({"key": table["key"].slice(0, 1), **{c: [float(x)] for c, x in zip(names, found)}})

    columns = middle.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(value).cast("double").alias("value"),
                            "through", "n")
    key_type = df.schema[key].dataType.simpleString()
    found = columns.groupBy("key").applyInArrow(intervals, ", ".join([f"key {key_type}", *[f"`{c}` double" for c in names]]))
    return found.withColumnRenamed("key", key)
