"""How far each delivery of a table departs from all deliveries before it, column by column."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.running import running_sums
from ridelens.session import write_table


def column_drift(rows: DataFrame, delivery: str, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """Per delivery and column: rows, shares of nulls, share of new values, and the shift of the distribution.

    ``shift`` is the total variation distance for text and the Kolmogorov-Smirnov
    distance for numbers, both from 0 to 1. Deliveries follow the order of their names.

    The rows are read once and become one count per distinct value and
    delivery. The number of deliveries should be that of a calendar, as
    each number is looked up once in every delivery after its first.
    """
    none = {"text": F.lit(None).cast("string"), "number": F.lit(None).cast("double")}

    def cell(name: str, kind: str):
        value = none | {kind: F.col(name).cast("string" if kind == "text" else "double")}
        return F.struct(F.lit(name).alias("column_name"), *[v.alias(k) for k, v in value.items()])

    cells = F.array(*[cell(c, "text") for c in texts], *[cell(c, "number") for c in numbers])
    counts = rows.select(F.col(delivery).alias("delivery"), F.inline(cells)).groupBy(
        "delivery", "column_name", "text", "number").agg(F.count(F.lit(1)).alias("own"))
    counts = write_table(counts, rows.sparkSession, "value_counts")

    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    before = Window.partitionBy("column_name").orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("delivery", "column_name").agg(
        F.sum("own").alias("row_count"), F.sum(F.when(filled, F.col("own")).otherwise(0)).alias("values")).select(
        "*", F.sum("row_count").over(before).alias("earlier_rows"), F.sum("values").over(before).alias("earlier_values"))

    value = Window.partitionBy("column_name", "text", "number").orderBy("delivery")
    seen = counts.where(filled).select(
        "*", F.sum("own").over(value).alias("through"), F.lead("delivery").over(value).alias("until"))

    def shares(own: str, earlier: str):
        return F.try_divide(own, "values"), F.try_divide(earlier, "earlier_values")

    # A value's surplus over its earlier share counts once; the deficits of the others add up to the same.
    own, earlier = shares(F.col("own"), F.col("through") - F.col("own"))
    text_shift = seen.where(F.col("text").isNotNull()).join(sizes, ["delivery", "column_name"]).groupBy(
        "delivery", "column_name").agg(
        F.try_divide(F.sum(F.when(F.col("through") == F.col("own"), F.col("own")).otherwise(0)), F.first("values")).alias("new_values"),
        F.sum(F.greatest(own - earlier, F.lit(0.0))).alias("shift"))

    # Every number stands in its own delivery and, for its earlier rows, in all later ones.
    deliveries = counts.agg(F.array_sort(F.collect_set("delivery")).alias("deliveries"))
    later = F.filter("deliveries", lambda d: (d >= F.col("delivery")) & F.coalesce(d < F.col("until"), F.lit(True)))
    occurs = F.col("at") == F.col("delivery")
    steps = seen.where(F.col("number").isNotNull()).crossJoin(F.broadcast(deliveries)).select(
        "*", F.explode(later).alias("at")).select(
        "column_name", F.col("at").alias("delivery"), "number", F.when(occurs, F.col("own")).otherwise(0).alias("own"),
        F.when(occurs, F.col("through") - F.col("own")).otherwise(F.col("through")).alias("earlier"))
    own, earlier = shares(F.col("own_through"), F.col("earlier_through"))
    number_shift = running_sums(
        steps, ["column_name", "delivery"], "number", {"own_through": "own", "earlier_through": "earlier"}).join(
        sizes, ["delivery", "column_name"]).groupBy("delivery", "column_name").agg(
        F.lit(None).cast("double").alias("new_values"), F.max(F.abs(own - earlier)).alias("shift"))

    both_filled = (F.col("values") > 0) & (F.col("earlier_values") > 0)
    return sizes.join(text_shift.unionByName(number_shift), ["delivery", "column_name"], "left").select(
        "delivery", "column_name", "row_count",
        ((F.col("row_count") - F.col("values")) / F.col("row_count")).alias("null_share"),
        ((F.col("earlier_rows") - F.col("earlier_values")) / F.col("earlier_rows")).alias("earlier_null_share"),
        F.when(both_filled, F.col("new_values")).alias("new_value_share"), F.when(both_filled, F.col("shift")).alias("shift"))
