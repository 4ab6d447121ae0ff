"""Token ids of documents in binary shards, found by key through a minimal perfect hash.

Documents are range-partitioned by ``doc_id``; each task writes one shard: a
file of raw ids, document after document in ascending order, and an index
file. The index holds no keys. A minimal perfect hash gives every key of the
shard its own slot; the slot stores a fingerprint of the key, which turns away
keys the shard does not hold (but for one in four billion), and where the
document's ids lie.

A shard counts only when it is listed in the manifest, a Parquet table that
Spark commits as a whole. A task that is run again writes new files, and those
of the lost attempt are never read.

Defined cases: a null text is empty and gives the end id alone; rows that share
a ``doc_id`` stand next to each other and are found together, in the order of
their texts; rows without a ``doc_id`` can have no key and are not stored; an
empty table gives an empty store; other columns are ignored.
"""

from __future__ import annotations

import io
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.storage import locate, make_folder, new_file
from ridelens.llm.tokenizing import binary_rows, shared_encoder
from ridelens.llm.words import mix

MANIFEST = ("ids_file string, index_file string, first_key bigint, last_key bigint, documents bigint, "
            "tokens bigint, id_bytes bigint")
READ_BYTES = 4 << 20
# Stored ids, in bytes, that one task reads back.
TASK_BYTES = 16 << 20


class PerfectHash:
    """Distinct 64-bit keys to the numbers from 0, each number used once.

    Level by level, keys are hashed into a bit array; a key alone on its bit
    keeps it, the others go on to the next level. A key's number is the count
    of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.bitwise_count(bits).astype(np.int64) for bits in levels]
        self.before = [np.cumsum(c) - c for c in counts]
        self.first = np.concatenate([[0], np.cumsum([c.sum() for c in counts])]).astype(np.int64)

    @staticmethod
    def _place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + seed) % np.uint64(64 * words)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels: list[np.ndarray] = []
        while len(keys):
            words = len(keys) * 3 // 128 + 1
            place = cls._place(keys, len(levels), words)
            alone = np.bincount(place, minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not built in gets any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = self._place(keys[left], level, len(bits))
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            here = (bits[word] >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.first[level] + self.before[level][word] + below)[here]
            left = left[~here]
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


def _write_index(path: str, keys: np.ndarray, lengths: np.ndarray) -> None:
    ends = np.cumsum(lengths)
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    distinct = distinct.view(np.uint64)
    hashed = PerfectHash.build(distinct)
    slot = hashed.find(distinct)
    out = {"rows": np.zeros((len(distinct), 2), np.int64), "prints": np.zeros(len(distinct), np.uint32),
           "ends": np.concatenate([[0], ends])}
    out["rows"][slot] = np.stack([first, copies], axis=1)
    out["prints"][slot] = _fingerprints(distinct)
    data = io.BytesIO()
    np.savez(data, **out, **{f"level{i:03d}": bits for i, bits in enumerate(hashed.levels)})
    store, name = locate(path)
    with store.open_output_stream(name) as file:
        file.write(data.getbuffer())


class ShardIndex:
    """The index file of one shard."""

    def __init__(self, path: str):
        store, name = locate(path)
        with store.open_input_file(name) as file:
            held = np.load(io.BytesIO(file.read()))
            self.rows, self.prints, self.ends = held["rows"], held["prints"], held["ends"]
            self.hash = PerfectHash([held[k] for k in sorted(held.files) if k.startswith("level")])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each key; none for keys that are not here."""
        keys = keys.view(np.uint64)
        slot = self.hash.find(keys)
        known = (slot >= 0) & (self.prints[slot] == _fingerprints(keys))
        rows = self.rows[np.where(known, slot, 0)]
        return rows[:, 0], np.where(known, rows[:, 1], 0)


def _write_shards(folder: str, tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path, end_id)
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4")
        ids_file, index_file = new_file(folder, ".ids"), new_file(folder, ".index")
        keys, lengths, out = [], [], None
        for batch in batches:
            for start, stop, text in encoder.encode(batch.column(1)):
                if out is None:
                    store, name = locate(ids_file)
                    out = store.open_output_stream(name)
                out.write(text.ids.astype(kind).data)
                keys.append(batch.column(0).slice(start, stop - start).to_numpy())
                lengths.append(text.lengths)
        if out is not None:
            out.close()
            keys, lengths = np.concatenate(keys), np.concatenate(lengths)
            _write_index(index_file, keys, lengths)
            yield pa.RecordBatch.from_pylist([{
                "ids_file": ids_file, "index_file": index_file, "first_key": int(keys[0]), "last_key": int(keys[-1]),
                "documents": len(keys), "tokens": int(lengths.sum()), "id_bytes": kind.itemsize,
            }])

    return write


def write_token_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``text`` by ``doc_id`` into shards under ``folder``; returns the manifest, one row per shard.

    ``folder`` must be new, on storage that every executor reaches.
    """
    make_folder(f"{folder}/shards")
    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(_write_shards(f"{folder}/shards", tokenizer_path, end_id), MANIFEST).write.parquet(
        f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _read_rows(shard: dict, index: ShardIndex, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of ascending rows of a shard, reading neighbouring rows in one go."""
    size = shard["id_bytes"]
    begin, end = index.ends[rows], index.ends[rows + 1]
    store, name = locate(shard["ids_file"])
    with store.open_input_file(name) as file:
        at = 0
        while at < len(rows):
            stop = at + 1
            while stop < len(rows) and begin[stop] == end[stop - 1] and (end[stop] - begin[at]) * size <= READ_BYTES:
                stop += 1
            file.seek(int(begin[at]) * size)
            raw = file.read(int(end[stop - 1] - begin[at]) * size)
            yield np.arange(at, stop), np.frombuffer(raw, f"<u{size}").astype("<u4")
            at = stop


def _look_up(shards: list[dict]):
    firsts = [s["first_key"] for s in shards]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, index = -1, None
        for batch in batches:
            keys = batch.column(0).to_numpy()
            at = 0
            while at < len(keys):
                k = max(0, bisect_right(firsts, keys[at]) - 1)
                stop = int(np.searchsorted(keys, firsts[k + 1])) if k + 1 < len(firsts) else len(keys)
                part, at = keys[at:stop], stop
                if k != opened:
                    opened, index = k, ShardIndex(shards[k]["index_file"])
                first, copies = index.find(part)
                key = np.repeat(part, copies)
                rows = np.repeat(first - (np.cumsum(copies) - copies), copies) + np.arange(len(key))
                for which, ids in _read_rows(shards[k], index, rows):
                    begin = index.ends[rows[which]]
                    lengths = index.ends[rows[which] + 1] - begin
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[which]), pa.array(shards[k]["start"] + begin), binary_rows(ids, lengths)],
                        names=["doc_id", "start", "ids"])

    return look_up


def read_token_store(manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored ids of every distinct ``doc_id`` of ``keys``; keys that are not stored give no row.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers. The manifest is one short row per
    shard, not per document, and goes to every task. The keys are short beside the ids,
    so the number of tasks follows from the bytes that they will fetch.
    """
    shards, start = [], 0
    for row in manifest.orderBy("first_key").collect():
        shards.append(row.asDict() | {"start": start})
        start += row["tokens"]
    wanted = keys.select(F.col("doc_id").cast("bigint")).where(F.col("doc_id").isNotNull() & F.lit(bool(shards)))
    share = min(1.0, wanted.count() / sum(s["documents"] for s in shards)) if shards else 0
    tasks = int(share * sum(s["tokens"] * s["id_bytes"] for s in shards)) // TASK_BYTES + 1
    wanted = wanted.distinct().repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    return wanted.mapInArrow(_look_up(shards), "doc_id bigint, start bigint, ids binary")
