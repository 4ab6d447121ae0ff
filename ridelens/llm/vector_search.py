"""Exact top-k inner products between integer vectors, pruned block by block.

Vectors of neighbouring ids form blocks. A block knows the largest and smallest
value of each component, and so the highest score that a query can reach in it.
Every query visits blocks in the order of that bound and stops once it falls
below the query's k-th score so far; inside a block, all vectors are scored by
one matrix product.

Queries come in groups and blocks in shards; each task has one group and one
shard. Results are exact whatever the bounds save.

Defined cases: vectors that are null or hold null, NaN or infinity take no part;
shorter vectors are as if zeros followed; a vector is no result for the query
of the same ``vec_id``; equal scores go to the smaller ``vec_id``; a query with
fewer than ``k`` candidates gets them all; other columns are ignored. A query
that comes several times is answered once; different queries under one ``vec_id``
get ``k`` results each. Scores beyond 64 bits count as the largest or smallest
64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import write_table

BLOCK_VECTORS = 512
SHARD_BLOCKS = 128
GROUP_BLOCKS = 16
BLOCKS = "ids binary, components binary, width bigint"
LONG = np.iinfo(np.int64)
# Whole numbers up to here, and so their sums, are exact in floating point.
EXACT = float(1 << 53)


def finite_components(vector: Column) -> Column:
    """The vector in double precision; null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, vector.cast("array<double>"))


def _blocks(scale: int):
    """Pack rows of ids and vectors into blocks, with ``floor(scale * x)`` of every component."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                rows = batch.slice(at, BLOCK_VECTORS)
                lists = rows.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                width = int(lengths.max(initial=0))
                matrix = np.zeros((rows.num_rows, width), "<f8")
                matrix[np.arange(width) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy())
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows.column(0).to_numpy().astype("<i8").tobytes()]), pa.array([matrix.tobytes()]),
                    pa.array([width], pa.int64()),
                ], names=["ids", "components", "width"])

    return blocks


def _read(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids and matrices of blocks."""
    ids = [np.frombuffer(x, "<i8") for x in table["ids"].to_pylist()]
    return ids, [np.frombuffer(x, "<f8").reshape(len(i), w)
                 for x, i, w in zip(table["components"].to_pylist(), ids, table["width"].to_pylist())]


def _as_wide(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _reaching(queries: np.ndarray, block: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and exact score of all pairs that may score at least the query's ``least``."""
    scores = queries @ block.T
    size, largest = np.abs(queries).sum(axis=1), np.abs(block).max(axis=1, initial=0)
    if size.max() * largest.max() < EXACT:
        row, column = np.nonzero(scores >= least[:, None])
        return row, column, scores[row, column].astype(np.int64)
    # Rounding may have moved a larger score by this much; pairs that could still qualify are worked out in whole numbers.
    limit = np.outer(size, largest)
    row, column = np.nonzero(~(scores + limit * (_rounding(block) * (limit >= EXACT)) < least[:, None]))
    found = np.empty(len(row), np.int64)
    plain = limit[row, column] < EXACT
    found[plain] = scores[row[plain], column[plain]].astype(np.int64)
    whole = {}
    for i in np.flatnonzero(~plain):
        a, b = (whole.get(key) or whole.setdefault(key, [int(x) for x in vector])
                for key, vector in ((("query", row[i]), queries[row[i]]), (("vector", column[i]), block[column[i]])))
        found[i] = min(max(sum(map(mul, a, b)), LONG.min), LONG.max)
    return row, column, found


def _rounding(block: np.ndarray) -> float:
    """Largest relative error of a floating-point product with a vector of the block."""
    return (block.shape[1] + 2) * 2.0 ** -52


def top_in_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: list[np.ndarray], block_ids: list[np.ndarray],
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the query, id and score of each query's ``k`` best vectors."""
    high, low = np.stack([b.max(axis=0) for b in blocks]), np.stack([b.min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    limit = np.outer(np.abs(queries).sum(axis=1), np.maximum(np.abs(high), np.abs(low)).max(axis=1, initial=0))
    bounds += np.where(limit < EXACT, 0, limit * _rounding(high))
    bounds[np.isnan(bounds)] = np.inf
    order = np.argsort(-bounds, axis=1, kind="stable")
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    kth = np.full(len(queries), -np.inf)
    for visit in range(len(blocks)):
        block = order[:, visit]
        active = np.flatnonzero(bounds[np.arange(len(queries)), block] >= kth)
        if not len(active):
            break
        parts = [found]
        for b in np.unique(block[active]):
            asking = active[block[active] == b]
            row, column, scores = _reaching(queries[asking], blocks[b], kth[asking])
            other = block_ids[b][column] != query_ids[asking[row]]
            parts.append((asking[row[other]], block_ids[b][column[other]], scores[other]))
        owner, ids, scores = (np.concatenate(x) for x in zip(*parts))
        best = np.lexsort((ids, ~scores, owner))
        owner, ids, scores = owner[best], ids[best], scores[best]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        # The next smaller number, as the score itself may be rounded up.
        kth[owner[place == k - 1]] = np.nextafter(scores[place == k - 1].astype(float), -np.inf)
        found = tuple(x[place < k] for x in (owner, ids, scores))
    return found


def _search(k: int):
    def search(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        owner = ids = scores = query_ids = numbers = np.empty(0, np.int64)
        if blocks.num_rows and queries.num_rows:
            (block_ids, matrices), (asked, wanted) = _read(blocks), _read(queries)
            width = max(m.shape[1] for m in matrices + wanted)
            query_ids = np.concatenate(asked)
            numbers = np.concatenate([n * BLOCK_VECTORS + np.arange(len(a)) for n, a in zip(queries["number"].to_pylist(), asked)])
            owner, ids, scores = top_in_blocks(
                np.concatenate([_as_wide(m, width) for m in wanted]), query_ids,
                [_as_wide(m, width) for m in matrices], block_ids, k)
        return pa.table({"query": numbers[owner], "query_id": query_ids[owner], "vec_id": ids, "score": scores})

    return search


def _numbered(blocks: DataFrame, per_part: int, least: int) -> tuple[DataFrame, int]:
    """Blocks dealt out over parts of about ``per_part`` blocks, but over ``least`` parts if there are as many blocks."""
    count = blocks.count()
    parts = max(1, -(-count // per_part), min(least, count))
    return blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts))), parts


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both inputs have ``vec_id`` and ``embedding``; components count as
    ``floor(scale * x)``. Blocks are written once and sent to each group of
    queries, so the data moved grows with the number of groups, not of queries.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("bigint"), finite_components(F.col("embedding")).alias("x")).dropna()

    def pack(rows: DataFrame, name: str) -> DataFrame:
        ordered = rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
        blocks = ordered.mapInArrow(_blocks(scale), BLOCKS)
        return write_table(blocks.withColumn("number", F.monotonically_increasing_id()), spark, name)

    shards, shard_count = _numbered(pack(usable(vectors), "vector_blocks"), SHARD_BLOCKS, spark.sparkContext.defaultParallelism)
    groups, group_count = _numbered(pack(usable(queries).distinct(), "query_blocks"), GROUP_BLOCKS, 1)
    sent = shards.select("*", F.explode(F.sequence(F.lit(0), F.lit(group_count - 1))).alias("group"))
    asked = groups.withColumnRenamed("part", "group").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1))).alias("part"))
    best = sent.groupBy("group", "part").cogroup(asked.groupBy("group", "part")).applyInArrow(
        _search(k), "query bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
