"""Exact Jaccard join of documents on word n-grams, by a token-group matrix.

Two documents link when their sets of n-grams have a Jaccard similarity of at
least ``percent`` / 100. The result names each document's component: the
smallest ``doc_id`` that links reach. No link is missed:

1. Documents with equal sets are one class and link by definition. Only the
   class's first document goes on.
2. N-grams are put in one order for all documents, rare ones first. A document's
   *signature* is its first n-grams: all but ``percent`` of the set, and a tenth
   of the set more. Linked documents share as many n-grams of their signatures
   as that last part of the smaller one has. A document that shares fewer with
   all others together links with nothing.
3. The rest are partitioned into groups of documents that share signatures,
   and groups are split until their n-grams fit in a task. The token-group
   matrix holds which groups an n-gram of the signatures occurs in.
4. Each document is a query to its own group and to earlier groups that the
   matrix names. There, the group's union of n-grams bounds the overlap with any
   member. A group that can't reach the similarity stays closed; in an open one
   the exact similarity decides.

A group reports links to the first document of each of its own components, not
all pairs, so a group of n near copies gives about n links.

Defined cases: a text without words (or null) has an empty set and links with
nothing; fewer words than ``size`` form one n-gram; rows that share a
``doc_id`` are one node; rows without a ``doc_id`` link with nothing and get a
null component; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.words import as_texts, coded_words, hash_words, mix, slices
from ridelens.session import write_table

# N-grams found in so many documents of a batch are counted for the common order,
# and at most so many of them are told apart; the others pass as rare.
MAX_FREQUENT = 1 << 18
MIN_FREQUENT = 8
GROUP_TOKENS = 2_000_000
GROUP_QUERIES = 4096


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as hashes, text after text, and how many each has."""
    codes, words, counts = coded_words(texts)
    hashed = hash_words(words)[codes]
    rolled = np.zeros(max(len(hashed) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashed[k:k + len(rolled)]
    rolled = mix(rolled)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(rolled[start:start + n - size + 1]))
        elif n:
            whole = n
            for h in hashed[start:start + n].tolist():
                whole = (whole * 0xD6E8FEB86659FD93 + h) % (1 << 64)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
        start += n
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), sizes


def _frequent(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column(0))
            parts = [ngram_sets(texts.slice(a, b - a), size)[0] for a, b in slices(texts)]
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                             names=["token", "n"])

    return count


def frequent_ngrams(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of all documents, ascending, with the binary magnitude of their counts."""
    found = (
        docs.select(F.col("text").cast("string")).mapInArrow(_frequent(size), "token bigint, n bigint")
        .groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_FREQUENT)
        .orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).toArrow()
    )
    tokens = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(found["n"].to_numpy()[order].astype(np.float64)).astype(np.uint64)


def _ordered(tokens: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Tokens as numbers in the common order: magnitude of the count above, hash below."""
    known, level = frequent
    rank = tokens >> np.uint64(8)
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        rank = rank | np.where(known[at] == tokens, level[at], np.uint64(0)) << np.uint64(56)
    return rank.view(np.int64)


def _sets(size: int, percent: int, frequent, whole: bool):
    """Each document's set (``whole``) or its signature, with the set's size and a 128-bit digest."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column(1))
            for start, stop in slices(texts):
                tokens, sizes = ngram_sets(texts.slice(start, stop - start), size)
                ranks, ends = _ordered(tokens, frequent.value), np.cumsum(sizes)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(k)))]) for k in (1, 2)]
                digests = [(s[ends] - s[ends - sizes]).view(np.int64) for s in sums]
                most = sizes + percent * -sizes // 100 + np.maximum(sizes // 10, 1)
                keep = sizes if whole else np.where(sizes > 0, most, 0)
                parts = [np.sort(ranks[e - n:e])[:k] for e, n, k in zip(ends.tolist(), sizes.tolist(), keep.tolist())]
                offsets = np.concatenate([[0], np.cumsum(keep)])
                held = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(sizes), *map(pa.array, digests), held],
                    names=["doc_id", "n", "digest1", "digest2", "tokens"])

    return sets


SETS = "doc_id bigint, n bigint, digest1 bigint, digest2 bigint, tokens array<bigint>"


class _Members:
    """Documents of a group with an index from n-gram to the documents that hold it."""

    def __init__(self, sets: list[np.ndarray], which: np.ndarray, percent: int):
        self.percent, self.which = percent, which
        self.sizes = np.array([len(sets[i]) for i in which], np.int64)
        tokens = np.concatenate([sets[i] for i in which])
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], np.repeat(np.arange(len(which)), self.sizes)[order]

    def linked(self, query: np.ndarray) -> np.ndarray:
        """The members that are similar enough to the query."""
        first = np.searchsorted(self.tokens, query)
        count = np.searchsorted(self.tokens, query, side="right") - first
        # No member shares more with the query than all members together.
        if 100 * np.count_nonzero(count) < self.percent * len(query):
            return self.which[:0]
        at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        shared = np.bincount(self.owner[at], minlength=len(self.which))
        return self.which[100 * shared >= self.percent * (self.sizes + len(query) - shared)]


def _components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first member that each member reaches by links inside the group."""
    root = np.full(len(sets), -1)
    index = _Members(sets, np.arange(len(sets)), percent)
    for start in range(len(sets)):
        waiting = [start] if root[start] < 0 else []
        root[waiting] = start
        while waiting:
            near = index.linked(sets[waiting.pop()])
            near = near[root[near] < 0]
            root[near] = start
            waiting += near.tolist()
            left = np.flatnonzero(root < 0)
            if not len(left):
                return root
            if 2 * len(left) < len(index.which):
                index = _Members(sets, left, percent)
    return root


def _open_group(percent: int):
    def open_group(members: pa.Table, queries: pa.Table) -> pa.Table:
        def column(table: pa.Table) -> list[np.ndarray]:
            return [row.values.to_numpy() for chunk in table["tokens"].chunks for row in chunk]

        a: list[np.ndarray] = []
        b: list[np.ndarray] = []
        if members.num_rows:
            sets, ids = column(members), members["doc_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            sets, ids = [sets[i] for i in order], ids[order]
            root = _components(sets, percent)
            a, b = [ids], [ids[root]]
            index = _Members(sets, np.arange(len(sets)), percent) if queries.num_rows else None
            for query, own in zip(queries["doc_id"].to_numpy(), column(queries)):
                near = np.unique(root[index.linked(own)])
                a.append(np.full(len(near), query))
                b.append(ids[near])
        links = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b)]
        different = links[0] != links[1]
        return pa.table({"a": pa.array(links[0][different], pa.int64()), "b": pa.array(links[1][different], pa.int64())})

    return open_group


def _least_shared(percent: int):
    """N-grams that a document's signature shares with that of any linked document, at least.

    Such a document's set has ``percent`` of this one's n-grams or more.
    """
    return F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 10))


def _links(docs: DataFrame, sets: DataFrame, shared: DataFrame, encode, percent: int) -> DataFrame:
    """Links between documents that share n-grams of their signatures (``shared``: token, doc_id, leader)."""
    spark = docs.sparkSession
    # A document joins the group of the smallest document it shares a signature with.
    placed = shared.groupBy("doc_id").agg(
        F.min("leader").alias("family"), F.max("n").alias("n"), F.count(F.lit(1)).alias("shared"))
    placed = placed.where(F.col("shared") >= _least_shared(percent))
    weights = placed.groupBy(F.col("family").alias("of")).agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("parts"))
    placed = placed.join(weights, F.col("family") == F.col("of")).select(
        "doc_id", "family", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    placed = write_table(placed, spark, "similar_groups")

    wanted = placed.select(F.col("doc_id").alias("wanted"))
    texts = docs.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")
    full = write_table(texts.mapInArrow(encode, SETS).select("doc_id", "tokens"), spark, "ngram_sets")

    group = F.struct("family", "part")
    tokens = shared.select("token", "doc_id", "n").join(
        placed.select(F.col("doc_id").alias("id"), group.alias("own")), F.col("doc_id") == F.col("id")).drop("id")
    matrix = tokens.groupBy(F.col("token").alias("held"), F.col("own").alias("group")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"))
    alike = (100 * F.col("n") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("n"))
    foreign = (
        tokens.join(matrix, (F.col("token") == F.col("held")) & (F.col("group") < F.col("own")) & alike)
        .groupBy("doc_id", "group").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= _least_shared(percent)).select("doc_id", "group.*")
    )
    foreign = write_table(foreign, spark, "group_queries")

    # Many queries to one group are dealt out over copies of the group.
    load = foreign.groupBy(F.col("family").alias("f"), F.col("part").alias("p")).agg(
        F.ceil(F.count(F.lit(1)) / GROUP_QUERIES).alias("copies"))
    here = (F.col("family") == F.col("f")) & (F.col("part") == F.col("p"))
    members = placed.join(load, here, "left").select(
        F.col("doc_id").alias("id"), "family", "part",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("copies", F.lit(1)) - 1)).alias("copy"))
    queries = foreign.join(load, here).select(
        F.col("doc_id").alias("id"), "family", "part", F.pmod(F.xxhash64("doc_id"), "copies").alias("copy"))
    names = ["family", "part", "copy", "doc_id", "tokens"]
    with_sets = [x.join(full, F.col("id") == F.col("doc_id")).select(*[F.col(c).alias(c) for c in names])
                 for x in (members, queries)]
    members, queries = [x.groupBy("family", "part", "copy") for x in with_sets]
    return members.cogroup(queries).applyInArrow(_open_group(percent), "a bigint, b bigint")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` of every document."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    frequent = spark.sparkContext.broadcast(frequent_ngrams(docs, size))
    signed = write_table(docs.mapInArrow(_sets(size, percent, frequent, False), SETS), spark, "signatures")

    known = signed.where("n > 0 AND doc_id IS NOT NULL")
    same = ["n", "digest1", "digest2"]
    classes = write_table(known.groupBy(*same).agg(F.min("doc_id").alias("first_id")), spark, "equal_sets")
    firsts = known.join(classes.select(F.col("first_id")).distinct(), F.col("doc_id") == F.col("first_id"), "left_semi")
    by_token = Window.partitionBy("token")
    shared = (
        firsts.select("doc_id", "n", F.explode("tokens").alias("token"))
        .select("*", F.min("doc_id").over(by_token).alias("leader"), F.max("doc_id").over(by_token).alias("last"))
        .where("leader < last").drop("last")
    )
    shared = write_table(shared, spark, "shared_signatures")
    links = _links(docs, signed, shared, _sets(size, percent, frequent, True), percent)
    components = connected_components(links)

    merged = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        *[F.col(c).alias(f"of_{c}") for c in same], F.coalesce("component", "first_id").alias("component_id"))
    match = [F.col(c) == F.col(f"of_{c}") for c in same]
    return signed.drop("tokens").join(merged, match, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
