"""Training sequences of neighbouring documents, packed along a space-filling curve.

Every document becomes a point: the sum of its words' hashed vectors, scaled to
length one. The points' keys on a Hilbert curve order the documents, so that
documents with similar words stand next to each other. Each range of the curve
is packed by one task, which cuts the stream of ids every ``length`` tokens.
What is left at the end of a range is cut into sequences whose lengths are
powers of two, so no sequence needs padding.

Defined cases: a null text is empty and gives the end id alone; rows that
repeat, ``doc_id`` included, are packed row by row; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tokenizing import Encoded, TextEncoder, binary_rows
from ridelens.llm.words import hash_words
from ridelens.session import write_table

DIMENSIONS = 4
BITS = 12
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.large_binary()),
])


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with whole coordinates below ``2**bits``.

    Coordinates are folded from the top bit down (each level's sub-cube is
    reflected or has two axes swapped), Gray-decoded, and their bits
    interleaved.
    """
    x = [points[:, d].astype(np.int64) for d in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(len(x)):
            set_here = (x[d] >> level & 1).astype(bool)
            swap = np.where(set_here, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(set_here, x[0] ^ low, x[0] ^ swap)
            if d:
                x[d] = x[d] ^ swap
    for d in range(1, len(x)):
        x[d] = x[d] ^ x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip = np.where(x[-1] >> level & 1, flip ^ ((1 << level) - 1), flip)
    keys = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for values in x:
            keys = keys << 1 | ((values ^ flip) >> level & 1)
    return keys


def document_keys(text: Encoded) -> np.ndarray:
    """The curve position of each encoded text; a text without words lies in the middle of the space."""
    fields = hash_words(text.words).view(np.uint16).reshape(-1, 4)[:, :DIMENSIONS]
    vectors = fields.astype(np.float32) / 32768 - 1
    sums = np.zeros((len(text.word_counts), DIMENSIONS))
    ends = np.cumsum(text.word_counts)
    full = text.word_counts > 0
    if full.any():
        sums[full] = np.add.reduceat(vectors[text.codes], (ends - text.word_counts)[full], axis=0, dtype=np.float64)
    size = np.sqrt((sums ** 2).sum(axis=1, keepdims=True))
    unit = sums / np.where(size > 0, size, 1)
    return hilbert_keys(((unit + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS)


def _encode(tokenizer_path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path, end_id)
        for batch in batches:
            for start, stop, text in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), pa.array(document_keys(text)),
                    binary_rows(text.ids.astype(np.uint16) if text.ids.max(initial=0) < 1 << 16 else text.ids,
                                text.lengths),
                    pa.array(text.lengths),
                ], names=["doc_id", "curve_key", "ids", "tokens"])

    return encode


class _Stream:
    """Documents, or what is left of them, whose ids stand one after the other."""

    def __init__(self, doc_id: list, first: np.ndarray, length: np.ndarray, total: np.ndarray, ids: np.ndarray):
        self.doc_id, self.first, self.length, self.total, self.ids = doc_id, first, length, total, ids

    def after(self, kept: "_Stream | None") -> "_Stream":
        if kept is None:
            return self
        return _Stream(kept.doc_id + self.doc_id, *[
            np.concatenate([getattr(kept, k), getattr(self, k)]) for k in ("first", "length", "total", "ids")])

    def cut(self, edges: np.ndarray, sequence: int) -> tuple[pa.RecordBatch, "_Stream | None"]:
        """The pieces of the sequences that end at ``edges``, and the rest of the stream."""
        ends = np.cumsum(self.length)
        begins = ends - self.length
        cuts = np.unique(np.concatenate([begins, edges, [0]]))
        cuts = cuts[cuts < len(self.ids)]
        owner = np.searchsorted(ends, cuts, side="right")
        length = np.diff(np.append(cuts, len(self.ids)))
        start = self.first[owner] + cuts - begins[owner]
        done = int(np.searchsorted(cuts, edges[-1])) if len(edges) else 0
        number = np.searchsorted(edges, cuts[:done], side="right")
        opened = np.concatenate([[0], edges])[number]
        docs = [self.doc_id[i] for i in owner]
        batch = pa.RecordBatch.from_arrays([
            pa.array(docs[:done], pa.int64()), pa.array(start[:done]), pa.array(length[:done]),
            pa.array(self.total[owner[:done]]), pa.array(sequence + number), pa.array(cuts[:done] - opened),
            binary_rows(self.ids[:edges[-1] if len(edges) else 0], length[:done]),
        ], schema=PIECES)
        rest = _Stream(docs[done:], start[done:], length[done:], self.total[owner[done:]],
                       self.ids[edges[-1] if len(edges) else 0:].copy())
        return batch, rest if len(rest.ids) else None


def _read_ids(column: pa.Array, tokens: np.ndarray) -> np.ndarray:
    rows = [np.frombuffer(r.as_buffer(), np.uint16 if r.as_buffer().size == 2 * n else np.uint32)
            for r, n in zip(column, tokens)]
    return np.concatenate(rows).astype(np.uint32) if rows else np.empty(0, np.uint32)


def _pack(length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        kept: _Stream | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                tokens = rows.column(2).to_numpy()
                stream = _Stream(rows.column(0).to_pylist(), np.zeros(len(tokens), np.int64), tokens, tokens,
                                 _read_ids(rows.column(1), tokens)).after(kept)
                edges = np.arange(length, len(stream.ids) + 1, length)
                pieces, kept = stream.cut(edges, sequence)
                sequence += len(edges)
                yield pieces
        if kept is not None:
            left = len(kept.ids)
            powers = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
            yield kept.cut(np.cumsum(powers), sequence)[0]

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``. Each row of the result is one piece:
    ``start`` and ``length`` in its document of ``doc_tokens`` ids (``end_id``
    is the last), its ``sequence_id``, its ``offset`` there, and ``ids`` as
    little-endian unsigned 32-bit integers.

    Encoded documents are written once, so the range exchange, which reads
    its input twice, does not encode twice. ``doc_id`` is part of the order:
    copies share a key and still spread over several ranges.
    """
    encoded = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _encode(tokenizer_path, end_id), "doc_id bigint, curve_key bigint, ids binary, tokens bigint")
    stored = write_table(encoded, docs.sparkSession, "encoded_documents")
    ordered = stored.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
    return ordered.select("doc_id", "ids", "tokens").mapInArrow(
        _pack(length), "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, ids binary")
