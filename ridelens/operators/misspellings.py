"""Pairs of names that are few edits apart, met through an index of deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(texts: Column) -> Column:
    """Each of ``texts`` and all that one deleted character leaves of them."""
    def without_one(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.concat(
            F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text))))

    # Position 0 to length: the last one deletes nothing.
    return F.array_distinct(F.flatten(F.transform(texts, without_one)))


def close_spellings(names: DataFrame, column: str, edits: int) -> DataFrame:
    """Pairs of different values of ``column`` at most ``edits`` apart, as ``a`` < ``b`` with their ``edits``.

    Deleting up to ``edits`` characters of both leaves a common text, so only
    names that meet there are compared. Meant for lists of names, which are short.
    """
    left = F.array(F.col(column))
    for _ in range(edits):
        left = _shortened(left)
    filed = names.where(F.col(column).isNotNull()).select(column).distinct().select(
        F.col(column).alias("a"), F.explode(F.transform(left, lambda text: F.xxhash64(text))).alias("key"))
    other = filed.select(F.col("a").alias("b"), F.col("key").alias("other_key"))
    pairs = filed.join(other, (F.col("key") == F.col("other_key")) & (F.col("a") < F.col("b"))).select("a", "b").distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b")).where(F.col("edits") <= edits)
