"""Spelling variants among the words of a collection, found through grams of variable length.

A word is taken apart into one gram for each place: the shortest run of two to
``LONGEST`` characters from there that is not frequent among all words. Frequent
grams are those that take more than a fixed share of all places, so the
dictionary of them has a size bound and can be sent to every task.

One edit touches only the grams that reach its place. A word one edit away is
therefore on the lists of all other grams. Instead of merging these long lists,
every word is filed once for each place an edit can have, under all grams that
such an edit leaves. Words that meet under one key are verified by comparing
what is left of them without the edited character. Each group then holds at
most one word per character of the alphabet, and is counted without forming pairs.

Defined cases: null words are left out; an empty table gives an empty result;
equal words are counted together; case counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import write_table

SHORTEST, LONGEST = 2, 5
# A gram is frequent if it takes more than this share of all places, so there are at most 5,000 of each length.
FREQUENT = 1 / 5_000


def frequent_grams(words: DataFrame) -> set[str]:
    """The grams, shorter than the longest, that take more than FREQUENT of all places in distinct words."""
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    starts = F.sequence(F.lit(1), F.length("word"))
    grams = [words.select(F.explode(F.transform(starts, lambda i: F.substring("word", i, size))).alias("gram"))
             .where(F.length("gram") == size) for size in range(SHORTEST, LONGEST)]
    every = grams[0]
    for more in grams[1:]:
        every = every.unionByName(more)
    common = every.groupBy("gram").count().where(F.col("count") > places * FREQUENT)
    return {row.gram for row in common.collect()}


def gram_ends(word: str, frequent: set[str]) -> list[tuple[int, bool]]:
    """Where the gram of each place ends, and whether only the word's end stopped it."""
    ends = []
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end - start < LONGEST and word[start:end] in frequent:
            end += 1
        ends.append((min(end, len(word)), end > len(word)))
    return ends


def edit_keys(word: str, frequent: set[str]) -> Iterator[tuple[int, bool, str]]:
    """For every place of an edit: whether it takes the character there or adds one before it, and the grams it leaves."""
    ends = gram_ends(word, frequent)
    grams = [word[start:end] for start, (end, _) in enumerate(ends)]
    for place in range(len(word) + 1):
        before = [g for g, (end, cut) in zip(grams[:place], ends) if end <= place and not cut]
        left = " ".join(before)
        if place < len(word):
            yield place, True, f"{left}|{' '.join(grams[place + 1:])}"
        yield place, False, f"{left}|{' '.join(grams[place:])}"


def _filed(frequent: set[str]):
    """Every word under the keys of all edits."""
    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 5_000):
                part = batch.slice(start, 5_000)
                owner, places, takes, keys = [], [], [], []
                for i, word in enumerate(part.column(0).to_pylist()):
                    for place, take, key in edit_keys(word, frequent):
                        owner.append(i)
                        places.append(place)
                        takes.append(take)
                        keys.append(key)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(owner, pa.int32())).columns, pa.array(places, pa.int32()),
                     pa.array(takes, pa.bool_()), pa.array(keys, pa.string())],
                    names=["word", "n", "place", "takes", "grams"])

    return filed


def _near_words(words: DataFrame) -> DataFrame:
    """For every word with near ones: their number and the most frequent one, as (minus its count, word)."""
    filed = words.select("word", "n").mapInArrow(
        _filed(frequent_grams(words)), "word string, n bigint, place int, takes boolean, grams string")
    place = F.col("place")
    rest = F.when(F.col("takes"), F.concat(F.left("word", place), F.expr("substring(word, place + 2)"))).otherwise(
        F.col("word"))
    # Taking any of several equal characters in a row gives the same word; only the last one counts.
    last = F.expr("substring(word, place + 1, 1) != substring(word, place + 2, 1)")
    rows = filed.select(F.xxhash64("grams").alias("key"), "place", "word", "n", "takes").select(
        "*", rest.alias("rest"), F.struct((-F.col("n")).alias("minus_n"), "word").alias("me"), last.alias("last"))
    group = Window.partitionBy("key", "place", "rest")

    def best(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("me"))).over(group)

    taken = F.col("takes")
    first = rows.select("*", F.count_if(taken).over(group).alias("replaced"), best(taken).alias("first"),
                        F.count_if(taken & F.col("last")).over(group).alias("longer"),
                        best(taken & F.col("last")).alias("best_longer"), best(~taken).alias("shorter"))
    both = first.select("*", best(taken & (F.col("me") != F.col("first"))).alias("second"))
    other = F.when(F.col("me") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(F.col("last"), F.col("shorter"))
    near = both.select(
        "word",
        F.when(taken, F.col("replaced") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(
            F.col("longer")).alias("n_near"),
        F.when(taken, F.least(other, shorter)).otherwise(F.col("best_longer")).alias("best"))
    return near.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _with_roots(variants: DataFrame) -> DataFrame:
    """Follow forms to the last one; each round doubles the steps taken."""
    spark = variants.sparkSession
    ratio, most = variants.agg(F.min(F.col("form_n") / F.col("n")), F.max("n")).first()
    # Every step multiplies the count by the ratio at least, so the way is short.
    steps = int(math.log(most, ratio)) + 1 if ratio else 0
    found = variants.withColumn("root", F.coalesce("form", "word"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        after = found.where(F.col("form").isNotNull()).select(F.col("word").alias("via"), F.col("root").alias("next"))
        found = write_table(found.join(after, F.col("root") == F.col("via"), "left").withColumn(
            "root", F.coalesce("next", "root")).drop("via", "next"), spark, "spelling_roots")
    return found


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Distinct words with the much more frequent spelling, one edit away, that each probably stands for.

    ``words`` has one row per occurrence in its column ``word``. Words of at
    least ``min_length`` characters and ``min_count`` occurrences take part. Two
    are near if inserting, deleting or replacing one character turns one into
    the other. ``form`` is the most frequent near word (the first in order, if
    several are) with at least ``ratio`` times the occurrences, which must be
    more than 1; ``root`` is where following forms ends, the word itself if it has none. ``n_near``
    counts near words.
    """
    spark = words.sparkSession
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count)
    counted = write_table(counted, spark, "spelling_words")
    near = _near_words(counted).withColumnRenamed("word", "near_word")
    has_form = -F.col("best.minus_n") >= ratio * F.col("n")
    variants = counted.join(near, F.col("word") == F.col("near_word"), "left").select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, -F.col("best.minus_n")).alias("form_n"))
    return _with_roots(write_table(variants, spark, "spelling_variants")).select(
        "word", "form", "root", "n", "n_near", "form_n")
