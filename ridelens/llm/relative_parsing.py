"""Removal of passages that an earlier document has, found by relative Lempel-Ziv parsing.

A document is parsed into factors: from its first word on, each factor is the
longest run of words that the reference text continues with. Factors of
``size`` words or more are repeated passages. A repeated window can also cross
the end of a factor, so parsing goes on with the first window that does.

The reference is the whole collection. It is cut into blocks by content, so
that every piece of text meets the one block that can repeat it instead of all
of them. Of the runs of ``GRAM`` words in a window, the one with the smallest
hash is its anchor. Equal windows have equal anchors, and all pieces of text
around one anchor form a block, in the order of ``doc_id`` and with an index of
its windows. Anchors that occur once have nothing to repeat and are left out.
Very common anchors would make large blocks; each window around them is a block
of its own. Repeats inside a few megabytes of text are settled there, so even a
passage that every document has reaches its block only once per such part.

Words are runs of characters other than ASCII white space, compared as they
are. A window counts as repeated if a document with a smaller ``doc_id`` has it;
all windows are judged on the given texts.

Defined cases: a null text stays null; texts shorter than a window stay as they
are; rows that share a ``doc_id`` never repeat each other; a null ``doc_id``
comes first in the order; an empty table gives an empty result; other columns
pass through unchanged, whatever they are called.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelens.llm.words import as_texts, coded_words, hash_words, mix

WINDOW = 13
GRAM = 6
PART_BYTES = 3 << 20
# Anchors with more pieces of text than this are split by window, which bounds the index of a block.
COMMON = 10_000
NO_ID = -(1 << 63)
PIECES = "block bigint, id bigint, part int, doc int, first int, last int, words string"


class _Part:
    """The documents of one part by ascending id, as one run of coded words."""

    def __init__(self, table: pa.Table, size: int):
        self.order = np.lexsort((table["version"].to_numpy(), table["id"].to_numpy()))
        table = table.take(pa.array(self.order))
        self.rows = table["row"].combine_chunks()
        self.ids = table["id"].to_numpy()
        texts = as_texts(self.rows.field(self.rows.type.get_field_index("text")))
        self.codes, self.words, self.counts = coded_words(texts, lower=False)
        self.starts = np.cumsum(self.counts) - self.counts
        self.size = size

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word and document of every window, the place of its anchor, and the hash of every gram."""
        size, gram = self.size, min(GRAM, self.size)
        if len(self.codes) < size:
            return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.int64),)
        hashes = hash_words(self.words)[self.codes]
        n = len(hashes) - gram + 1
        grams = np.zeros(n, np.uint64)
        for k in range(gram):
            grams = mix(grams + hashes[k:k + n])
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        first = np.flatnonzero(owner[:len(owner) - size + 1] == owner[size - 1:])
        choices = np.lib.stride_tricks.sliding_window_view(grams, size - gram + 1)
        anchor = first + choices.argmin(axis=1)[first]
        return first, owner[first], anchor, grams.view(np.int64)


def _anchors(size: int):
    """Every anchor of a part, with the number of places where it stands."""
    def anchors(table: pa.Table) -> pa.Table:
        first, doc, anchor, grams = _Part(table, size).windows()
        found, n = np.unique(grams[np.unique(anchor)], return_counts=True)
        part = np.full(len(found), table["part"][0].as_py(), np.int32)
        return pa.table({"anchor": found, "part": part, "n": n.astype(np.int32)})

    return anchors


def _joined(words: pa.Array, codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The words from ``first`` up to ``last`` of each piece, joined by spaces."""
    lengths = last - first
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - lengths), lengths)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                     words.take(pa.array(codes[at])).cast(pa.string()))
    return pc.binary_join(lists, " ")


def _pieces(size: int):
    """The text around shared anchors, for their blocks; repeats within the part are settled and carry no text."""
    def pieces(table: pa.Table, shared: pa.Table) -> pa.Table:
        part = _Part(table, size) if len(table) and len(shared) else None
        first, doc, anchor, grams = part.windows() if part else (np.empty(0, np.int64),) * 4
        known = np.sort(shared["anchor"].to_numpy())
        common = shared.filter(shared["common"])["anchor"].to_numpy()
        keep = np.isin(grams[anchor], known) if len(first) else np.empty(0, bool)
        if not keep.any():
            return pa.table({name.split()[0]: pa.array([], t) for name, t in zip(PIECES.split(", "), _TYPES)})
        first, doc, anchor = first[keep], doc[keep], anchor[keep]
        alone = np.isin(grams[anchor], common)
        # Neighbouring windows with one anchor make one piece.
        opens = np.append(True, (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1) | alone[1:])
        begin = np.flatnonzero(opens)
        end = first[np.append(begin[1:], len(first)) - 1] + size
        text = _joined(part.words, part.codes, first[begin], end)
        ids, doc, block = part.ids[doc[begin]], doc[begin], grams[anchor[begin]]
        alone = np.flatnonzero(alone[begin])
        block = block.copy()
        block[alone] = hash_words(text.take(pa.array(alone))).view(np.int64)
        # The first of equal pieces stands for the later ones of this part.
        same = text.dictionary_encode().indices.to_numpy()
        earliest = np.unique(same, return_index=True)[1]
        settled = ids > ids[earliest[same]]
        spread = mix(np.arange(len(block)).astype(np.uint64) + block.view(np.uint64)).view(np.int64)
        offset = part.starts[doc]
        number = np.full(len(doc), table["part"][0].as_py(), np.int32)
        found = pa.table({
            "block": np.where(settled, spread, block), "id": ids, "part": number, "doc": doc.astype(np.int32),
            "first": (first[begin] - offset).astype(np.int32), "last": (end - offset).astype(np.int32),
            "words": pc.if_else(pa.array(settled), pa.scalar(None, pa.string()), text)})
        return pa.concat_tables([found.filter(~settled), _runs(found.filter(settled))])

    return pieces


_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.string()]


def _runs(spans: pa.Table) -> pa.Table:
    """Settled spans of each document, which come in order, merged where they overlap or touch."""
    if not len(spans):
        return spans
    doc, first, last = (spans[c].to_numpy() for c in ("doc", "first", "last"))
    opens = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (first[1:] > last[:-1])))
    ends = last[np.append(opens[1:], len(doc)) - 1]
    return spans.take(pa.array(opens)).set_column(5, "last", pa.array(ends))


class _Block:
    """Reference text around one anchor, with the first place of each of its windows."""

    def __init__(self, size: int):
        self.size = size
        self.texts: dict[str, int] = {}
        self.windows: dict[str, tuple[list[str], int, int]] = {}

    def factors(self, text: str, id_: int) -> Iterator[tuple[int, int]]:
        """Long factors of ``text`` relative to documents before ``id_``; then ``text`` joins the reference."""
        words = text.split(" ")
        if self.texts.setdefault(text, id_) < id_:
            yield 0, len(words)
            return
        at = 0
        while at + self.size <= len(words):
            window = " ".join(words[at:at + self.size])
            source, place, owner = self.windows.setdefault(window, (words, at, id_))
            if owner >= id_:
                at += 1
                continue
            n = self.size
            while at + n < len(words) and place + n < len(source) and words[at + n] == source[place + n]:
                n += 1
            yield at, at + n
            # The windows that cross the factor's end come next.
            at += n - self.size + 1


def _parse(size: int):
    """Repeated spans of pieces that come sorted by block and document."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, None
        for batch in batches:
            spans = []
            columns = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            for key, id_, part, doc, first, last, text in zip(*columns):
                if text is None:
                    spans.append((part, doc, first, last))
                    continue
                if key != current:
                    current, block = key, _Block(size)
                spans.extend((part, doc, first + a, first + b) for a, b in block.factors(text, id_))
            table = np.array(spans, np.int32).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(table[:, i]) for i in range(4)],
                                             names=["part", "doc", "first", "last"])

    return parse


def _cut(size: int):
    """The documents of a part without the words that ``spans`` cover."""
    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        part = _Part(table, size)
        total = len(part.codes)
        change = np.zeros(total + 1, np.int64)
        if len(spans):
            base = part.starts[spans["doc"].to_numpy()]
            np.add.at(change, base + spans["first"].to_numpy(), 1)
            np.add.at(change, base + spans["last"].to_numpy(), -1)
        gone = np.cumsum(change[:total]) > 0
        owner = np.repeat(np.arange(len(part.counts)), part.counts)
        removed = np.bincount(owner[gone], minlength=len(part.counts)).astype(np.int64)
        texts = part.rows.field(part.rows.type.get_field_index("text"))
        changed = np.flatnonzero(removed)
        if len(changed):
            kept = part.codes[~gone & (removed > 0)[owner]]
            ends = np.cumsum((part.counts - removed)[changed])
            new = _joined(part.words, kept, np.append(0, ends[:-1]).astype(np.int64), ends)
            texts = pc.replace_with_mask(texts, pa.array(removed > 0), new.cast(texts.type))
        fields = [texts if f.name == "text" else part.rows.field(i) for i, f in enumerate(part.rows.type)]
        rows = pa.StructArray.from_arrays(fields, fields=list(part.rows.type))
        return pa.table({"row": rows, "n_words": part.counts, "n_removed": removed})

    return cut


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, report: str | None = None) -> DataFrame:
    """``docs`` without the words of windows that a document with a smaller ``doc_id`` has.

    Texts that lose words have the others joined by single spaces. ``report``
    names a column to add with the numbers of words found and removed
    (``n_words``, ``n_removed``); it replaces a column of that name.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keys = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64("text").alias("version"))
    part = F.pmod(F.xxhash64("id", "version"), F.lit(total // PART_BYTES + 1)).cast("int").alias("part")
    # All three steps over the texts read this one shuffle.
    parts = keys.select(part, "id", "version", "row").groupBy("part")

    anchors = parts.applyInArrow(_anchors(size), "anchor bigint, part int, n int")
    places = F.sum("n").over(Window.partitionBy("anchor"))
    shared = anchors.withColumn("places", places).where("places > 1").select(
        "part", "anchor", (F.col("places") > COMMON).alias("common"))
    pieces = parts.cogroup(shared.groupBy("part")).applyInArrow(_pieces(size), PIECES)
    spans = pieces.repartition("block").sortWithinPartitions("block", "id").mapInArrow(
        _parse(size), "part int, doc int, first int, last int")
    result = StructType([StructField("row", docs.schema), StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])
    found = parts.cogroup(spans.groupBy("part")).applyInArrow(_cut(size), result)
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != report]
    return found.select(*columns, *([F.struct("n_words", "n_removed").alias(report)] if report else []))
