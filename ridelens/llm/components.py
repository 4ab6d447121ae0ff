"""Connected components of links that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import write_table


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of every node on the node's smallest neighbour (itself included).

    With ``larger_only``, a node passes on its larger neighbours; otherwise
    itself and its smaller ones. Links are (high, low) with high > low.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min(F.least("high", "low")).alias("least"))
        moved = links.join(least, F.col("low") == F.col("node")).select("high", F.col("least").alias("low"))
    else:
        least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        moved = links.join(least, F.col("high") == F.col("node")).select(
            F.inline(F.array(F.struct("high", F.col("least").alias("low")),
                             F.struct(F.col("low").alias("high"), F.col("least").alias("low")))))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``): every linked ``node`` with ``component``, the smallest node it reaches.

    Alternates two steps that keep the components and shorten their paths,
    until every node hangs directly on the smallest. The number of rounds grows
    with the logarithm of the longest path. Every round is written, so a lost
    executor costs one round's tasks. Links to null or to itself count for
    nothing; repeated links count once.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()
    edges = write_table(edges, spark, "component_links")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)")),
                          F.count_distinct("high")).first()
        # Every high node has one link and nothing moved: all hang on their smallest node.
        if found[0] == 0 or tuple(found) == state:
            break
        state = tuple(found)
        edges = write_table(_toward_smallest(_toward_smallest(edges, True), False), spark, "component_links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
