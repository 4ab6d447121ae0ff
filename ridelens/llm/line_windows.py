"""Removal of passages that repeat across documents, found as repeated runs of lines.

Every three consecutive lines of a document form a window; windows overlap, so
a passage of n lines gives n - 2 of them. A window's first occurrence, by
``doc_id`` and position, stays. The lines that later occurrences cover are
merged into runs, which are removed.

Prose often stands on one long line per paragraph, so a line also ends where a
sentence does: behind a full stop that follows a lower-case letter. What is
longer than ``SPAN`` words ends at words chosen by content as well: the one with
the smallest hash of every ``SPAN`` words in a row. A repeated passage thus has
the same lines wherever it stands, but for its first and last words, and any
6 * ``SPAN`` - 2 repeated words hold three whole lines. Characters of scripts
that are written without spaces count as words.

Lines are compared without outer white space. Blank lines belong to no window,
and go when the lines around them go. Runs of fewer than ``MIN_CHARS``
characters are too short to be a passage and are left alone.

Defined cases: a null text stays null; texts of fewer than three lines stay as
they are; rows that share both ``doc_id`` and text are one document and are cut
alike, while different texts with one ``doc_id`` are cut in a fixed order; a
null ``doc_id`` comes first in the order; an empty table gives an
empty result; other columns pass through unchanged, whatever they are called.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.words import as_texts, mix, running_hash, slices

WINDOW = 3
MIN_CHARS = 60
SPAN = 8
# Splits behind a line break or a sentence's end and keeps every character.
LINE_END = r"(?<=\n)|(?<=\p{Ll}\. )"
BLANK = " \t\r\n"
NO_ID = -(1 << 63)
TEXT_BYTES = 2 << 20
# Full-width values stand first and side by side, which compresses best on the way.
WINDOWS = "hash bigint, version int, first int, length int, id bigint, later boolean"


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _word_starts(raw: np.ndarray, space: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where words start; in scripts without spaces (Thai, Lao, kana, Chinese characters) every character does."""
    after = np.concatenate([[True], space[:-1]])
    after[at[:-1][at[:-1] < len(raw)]] = True
    thai = np.zeros(len(raw), bool)
    thai[:-1] = (raw[:-1] == 0xE0) & (raw[1:] >= 0xB8)
    return np.flatnonzero(~space & (after | thai | ((raw >= 0xE3) & (raw <= 0xE9))))


def _sentence_ends(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places of full stops between a lower-case letter and a space."""
    stops = np.flatnonzero((raw[1:-1] == ord(".")) & (raw[2:] == ord(" "))) + 1
    before = raw[stops - 1]
    lower = (before >= ord("a")) & (before <= ord("z"))
    for i in np.flatnonzero(before >= 0x80):
        letter = raw[max(stops[i] - 4, 0):stops[i]].tobytes().decode(errors="ignore")[-1:]
        lower[i] = letter != "" and unicodedata.category(letter) == "Ll"
    stops = stops[lower]
    return stops[~np.isin(stops, at) & ~np.isin(stops + 1, at)]


def _lines(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every line that is not blank, in texts that start at the places ``at``."""
    space = np.isin(raw, np.frombuffer(BLANK.encode(), np.uint8))
    starts = _word_starts(raw, space, at)
    if not len(starts):
        return starts, starts, starts.astype(np.uint64)
    text = np.searchsorted(at, starts, side="right")  # the place in ``at`` of the text's end
    following = np.minimum(np.append(starts[1:], len(raw)), at[text])
    breaks = np.append(np.flatnonzero(raw == ord("\n")), len(raw))
    line_break = breaks[np.searchsorted(breaks, starts)]
    last_word = np.append(text[1:] != text[:-1], True)
    closed = last_word | (line_break < following)
    ends = np.where(line_break < following, line_break + 1, following)
    stops = _sentence_ends(raw, at)
    stopped = np.searchsorted(starts, stops, side="right") - 1
    closed[stopped], ends[stopped] = True, stops + 2

    hash_of = running_hash(raw, ~space)
    hashes = hash_of(starts, np.append(starts[1:], len(raw)))
    chosen = closed.copy()
    if len(starts) >= SPAN:
        before = np.cumsum(closed) - closed
        inside = np.flatnonzero(before[SPAN - 1:] == before[:len(before) - SPAN + 1])
        smallest = np.lib.stride_tricks.sliding_window_view(hashes, SPAN).argmin(axis=1)
        chosen[inside + smallest[inside]] = True

    last = np.flatnonzero(chosen)
    first = np.concatenate([[0], last[:-1] + 1])
    # A line starts where the one before it ends, or behind the last line break or the text's start.
    broken = np.concatenate([[0], breaks[:-1] + 1])[np.searchsorted(breaks[:-1], starts[first])]
    begin = np.maximum(np.maximum(broken, at[text[first] - 1]), np.concatenate([[0], ends[last[:-1]]]))
    return begin, ends[last], hash_of(starts[first], np.append(starts[first[1:]], len(raw)))


def _moved(place: tuple[np.ndarray, ...], same: np.ndarray) -> np.ndarray:
    """For sorted windows but the first: whether they stand elsewhere than the first one of their hash."""
    group = np.maximum.accumulate(np.where(np.append(False, same), 0, np.arange(len(same) + 1)))[1:]
    return np.any([x[1:] != x[group] for x in place], axis=0)


def _merged(owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that come in order, merged where they overlap or touch: the number of each run's first one, and its end."""
    if not len(owner):
        return owner, last
    opens = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (first[1:] > last[:-1])))
    return opens, last[np.append(opens[1:], len(owner)) - 1]


def _windows(size: int):
    """Windows of texts; ``later`` ones repeat another of the same few megabytes of text."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column(2))
            for start, stop in slices(texts, TEXT_BYTES):
                part = pa.concat_arrays([texts.slice(start, stop - start)])
                at = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
                if at[-1] == at[0]:
                    continue
                raw, at = np.frombuffer(part.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]
                begin, end, hashes = _lines(raw, at)
                text = np.searchsorted(at, begin, side="right") - 1
                n = max(len(begin) - size + 1, 0)
                hash_ = np.zeros(n, np.uint64)
                for k in range(size):
                    hash_ = mix(hash_ + hashes[k:k + n])
                whole = np.flatnonzero(text[:n] == text[size - 1:])
                owner = text[whole]
                first = begin[whole] - at[owner]
                length = end[whole + size - 1] - begin[whole]
                hash_ = hash_[whole]
                ids, versions = (batch.column(i).to_numpy()[owner + start] for i in (0, 1))
                order = np.lexsort((first, versions, ids, hash_))
                same = hash_[order[1:]] == hash_[order[:-1]]
                later = np.zeros(len(order), bool)
                later[order[1:]] = same & _moved((ids[order], versions[order], first[order]), same)
                # The first of a hash here stands for it. Later ones are settled, so their runs go anywhere.
                runs = np.flatnonzero(later)
                opens, ends = _merged(owner[runs], first[runs], (first + length)[runs])
                runs = runs[opens]
                sent = np.concatenate([np.flatnonzero(~later), runs])
                hash_[runs] = mix(hash_[runs] + runs.astype(np.uint64))
                length[runs] = ends - first[runs]
                yield pa.RecordBatch.from_arrays([
                    pa.array(hash_[sent].view(np.int64)), pa.array(versions[sent]), pa.array(first[sent].astype(np.int32)),
                    pa.array(length[sent].astype(np.int32)), pa.array(ids[sent]), pa.array(later[sent])],
                    names=[field.split()[0] for field in WINDOWS.split(", ")])

    return windows


def _runs(places: Column) -> Column:
    """Windows, given by first and last byte, merged where they overlap or touch."""
    def runs(p: Column) -> Column:
        first = F.filter(p, lambda x, i: (i == 0) | (x["first"] > F.get(p, i - 1)["last"]))
        last = F.filter(p, lambda x, i: (i == F.size(p) - 1) | (F.get(p, i + 1)["first"] > x["last"]))
        return F.zip_with(first, last, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))

    return _with(F.sort_array(places), runs)


def _piece(data: Column, first: Column, last: Column) -> Column:
    return F.substring(data, first + 1, last - first).cast("string")


def _long_runs(data: Column, runs: Column, min_chars: int) -> Column:
    """The runs of at least ``min_chars`` characters, without white space that starts a line."""
    return F.filter(runs, lambda r: F.length(
        F.regexp_replace(_piece(data, r["first"], r["last"]), r"\n[ \t\r\n]+", "\n")) >= min_chars)


def _without(data: Column, runs: Column) -> Column:
    """The text without ``runs``."""
    kept = F.transform(runs, lambda r, i: _piece(data, F.when(i == 0, 0).otherwise(F.get(runs, i - 1)["last"]), r["first"]))
    end = F.coalesce(F.get(runs, F.size(runs) - 1)["last"], F.lit(0))
    return F.concat(F.array_join(kept, ""), _piece(data, end, F.octet_length(data)))


def _line_count(data: Column, runs: Column) -> Column:
    """The number of lines and sentences that ``runs`` hold, whole or in part."""
    return F.aggregate(runs, F.lit(0), lambda n, r: n + F.size(
        F.filter(F.split(_piece(data, r["first"], r["last"]), LINE_END), lambda line: line != "")))


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW, min_chars: int = MIN_CHARS,
                          report: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated windows cut out of ``text``.

    ``report`` names a column to add with the number of lines removed.

    Every few megabytes of text settle their own repeats and send one window
    per hash to be compared with the rest, so no hash is hot, however frequent a
    passage is. Only the places to cut return to the documents.
    """
    text = F.col("text").cast("string")
    keys = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"), F.hash(text).alias("version")]
    windows = docs.select(*keys, text.alias("text")).mapInArrow(_windows(size), WINDOWS)
    # Rows of one document have the same places and the same rank; other texts with its id come after it.
    rank = F.rank().over(Window.partitionBy("hash").orderBy("id", "version", "first"))
    later = windows.withColumn("rank", rank).where(F.col("later") | (F.col("rank") > 1))
    # Places travel as plain rows: few of a document's meet before, and sets of one are large.
    places = later.select(F.col("version").alias("cut_version"), "first", "length", F.col("id").alias("cut_id"))
    cuts = places.repartition("cut_id", "cut_version").groupBy("cut_id", "cut_version").agg(
        _runs(F.collect_set(F.struct("first", (F.col("first") + F.col("length")).alias("last")))).alias("runs"))
    found = docs.select(F.struct("*").alias("row"), *keys).join(
        cuts, (F.col("id") == F.col("cut_id")) & (F.col("version") == F.col("cut_version")), "left")
    content = F.col("row")["text"].cast("string")
    data = content.cast("binary")
    gone = found.select("row", F.when(F.col("runs").isNotNull(), _long_runs(data, F.col("runs"), min_chars)).alias("gone"))
    cut = F.when(F.size("gone") > 0, _without(data, F.col("gone"))).otherwise(content)
    counted = [F.coalesce(_line_count(data, F.col("gone")), F.lit(0)).alias(report)] if report else []
    columns = [cut.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return gone.select(*columns, *counted)
