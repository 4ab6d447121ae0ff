"""SentencePiece encoding and decoding, word by word through a shared-prefix trie.

A text with its spaces marked splits into words that no piece crosses. A task
sorts the distinct words of some texts, which lays them out as a trie in
depth-first order: each word keeps the forward states of the prefix it shares
with the word before it, and computes only the rest.

The state of a prefix is the end of its best segmentation. For unigram models
that is the highest sum of piece scores (Viterbi). For merge (BPE) models one
segmentation of every prefix survives: its last piece is the one that merging
would leave standing beside the piece before it. Both give the ids that the
SentencePiece library gives.

Defined cases: a null text is empty and has no ids; characters without a piece
become byte pieces; decoding gives the text back, or what the model's own
rules make of it; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tokenizing import binary_rows
from ridelens.llm.words import as_texts, slices

SPACE = "▁"
CACHED_WORDS = 150_000
CACHED_PAIRS = 1_000_000
SLICE_BYTES = 6 << 20  # the more words are sorted at once, the longer the prefixes they share
UNIGRAM, MERGES = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNKNOWN_PENALTY = 10.0
BREAK = "\0"


class Pieces:
    """The pieces of a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that leave text as it is, behind one leading space, are supported")
        self.kind = model.trainer_spec.model_type
        if self.kind not in (UNIGRAM, MERGES):
            raise ValueError("only unigram and BPE models are supported")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = [p.score for p in model.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        # The longest piece with a given ending of up to three characters.
        self.longest: dict[str, int] = {}
        for piece in self.ids:
            self.longest[piece[-3:]] = max(len(piece), self.longest.get(piece[-3:], 0))
        self.least = min(p.score for p in model.pieces if p.type == NORMAL) - UNKNOWN_PENALTY
        spelled = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else
                   p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_ends = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])


class Segmenter:
    """Forward states of one word at a time, keeping those of the prefix shared with the last word."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.word = pieces, ""
        self.beside: dict[tuple[str, str], bool] = {}
        # For each prefix: where its last piece starts, that piece, and the score so far.
        self.states: list[tuple[int, str, float]] = [(0, "", 0.0)]

    def _stand(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from its characters ends with these two pieces."""
        known = self.beside.get((left, right))
        if known is None:
            parts, ids, scores = list(left + right), self.pieces.ids, self.pieces.scores
            while len(parts) > 1:
                best = max(((scores[ids[a + b]], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids),
                           default=None)
                if best is None:
                    break
                i = -best[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if len(self.beside) >= CACHED_PAIRS:
                self.beside.clear()
            known = self.beside[left, right] = parts == [left, right]
        return known

    def _first_start(self, word: str, end: int) -> int:
        """No piece that ends at ``end`` starts before this place."""
        return max(0, end - self.pieces.longest.get(word[max(0, end - 3):end], 2))

    def _merged(self, word: str, end: int) -> tuple[int, str, float]:
        ids, states = self.pieces.ids, self.states
        for start in range(self._first_start(word, end), end):
            piece = word[start:end]
            if (piece in ids or start == end - 1) and (start == 0 or self._stand(states[start][1], piece)):
                return start, piece, 0.0
        raise AssertionError("a single character always stands")

    def _best(self, word: str, end: int) -> tuple[int, str, float]:
        ids, scores, states = self.pieces.ids, self.pieces.scores, self.states
        best = None
        for start in range(self._first_start(word, end), end):
            piece = word[start:end]
            at = ids.get(piece)
            if at is None and start < end - 1:
                continue
            total = states[start][2] + (self.pieces.least if at is None else scores[at])
            if best is None or total > best[2]:
                best = start, piece, total
        return best

    def segment(self, word: str) -> list[str]:
        shared = 0
        for a, b in zip(word, self.word):
            if a != b:
                break
            shared += 1
        del self.states[shared + 1:]
        step = self._merged if self.pieces.kind == MERGES else self._best
        for end in range(shared + 1, len(word) + 1):
            self.states.append(step(word, end))
        self.word, end, found = word, len(word), []
        while end:
            end, piece, _ = self.states[end]
            found.append(piece)
        return found[::-1]


class PieceEncoder:
    """Encodes texts with the model file at ``path``."""

    def __init__(self, path: str):
        self.pieces = Pieces(path)
        self.segmenter = Segmenter(self.pieces)
        self.known: dict[str, list[int]] = {}

    def _ids(self, word: str) -> list[int]:
        out = []
        for piece in self.segmenter.segment(word):
            at = self.pieces.ids.get(piece)
            if at is not None:
                out.append(at)
            elif self.pieces.bytes:
                out += [self.pieces.bytes[b] for b in piece.encode()]
            elif not out or out[-1] != self.pieces.unknown:
                out.append(self.pieces.unknown)
        return out

    def _marked_words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Codes, distinct words and word counts of texts, each word led by its marked spaces."""
        marked = pc.replace_substring(texts, " ", BREAK + SPACE)
        lead, nothing = pa.scalar(SPACE, pa.large_string()), pa.scalar("", pa.large_string())
        marked = pc.if_else(pc.equal(texts, ""), nothing, pc.binary_join_element_wise(lead, marked, nothing))
        # Runs of spaces stay together, and so do marks and breaks that the text itself holds.
        odd = pc.match_substring_regex(texts, f"  |^ |{SPACE}|{BREAK}").to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(marked, BREAK)
        if odd.any():
            split = lists.to_pylist()
            for i in np.flatnonzero(odd):
                whole = SPACE + texts[int(i)].as_py().replace(" ", SPACE)
                split[i] = re.findall(f"{SPACE}+[^{SPACE}]*", whole)
            lists = pa.array(split, pa.list_(pa.large_string()))
        words = lists.flatten()
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(counts)), counts)
        coded = words.filter(pa.array(full)).dictionary_encode()
        return (coded.indices.to_numpy(zero_copy_only=False), coded.dictionary,
                np.bincount(owner[full], minlength=len(counts)).astype(np.int64))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Ids and their number for each text, a few megabytes of text at a time."""
        texts = as_texts(column)
        for start, stop in slices(texts, SLICE_BYTES):
            codes, distinct, counts = self._marked_words(texts.slice(start, stop - start))
            words = distinct.to_pylist()
            new = {w: self._ids(w) for w in sorted(w for w in words if w not in self.known)}
            found = [new[w] if w in new else self.known[w] for w in words]
            for word in words if len(self.known) < CACHED_WORDS else ():
                if word in new:
                    self.known[word] = new[word]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
            ids, ends = _gather(flat, np.concatenate([[0], np.cumsum(sizes)]), codes)
            yield start, stop, ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])


def _gather(values: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that the codes name, after each other, and where each one ends."""
    sizes = (ends[1:] - ends[:-1])[codes]
    out_ends = np.concatenate([[0], np.cumsum(sizes)])
    take = np.repeat(ends[:-1][codes] - out_ends[:-1], sizes)
    take += np.arange(len(take))
    return values[take], out_ends


def decode_ids(pieces: Pieces, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Texts from the ids of consecutive texts, without the space that encoding puts in front."""
    raw, ends = _gather(pieces.spelled, pieces.spelled_ends, ids)
    bounds = ends[np.concatenate([[0], np.cumsum(lengths)])]
    sizes = np.diff(bounds)
    keep = np.ones(len(raw), bool)
    first = bounds[:-1][sizes > 0]
    keep[first[raw[first] == 32]] = False
    dropped = np.concatenate([[0], np.cumsum(~keep)])
    return binary_rows(raw[keep], np.diff(bounds - dropped[bounds]))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, little-endian unsigned 32-bit piece ids of each text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        for batch in batches:
            for start, stop, ids, lengths in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), binary_rows(ids, lengths)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                lengths = pc.divide(pc.binary_length(rows.column(1)), 4).to_numpy(zero_copy_only=False).astype(np.int64)
                ids = np.frombuffer(b"".join(pc.fill_null(rows.column(1), b"").to_pylist()), "<u4")
                text = decode_ids(pieces, ids, np.nan_to_num(lengths)).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, text], names=["doc_id", "ids", "text"])

    found = encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, text binary")
    return found.withColumn("text", F.col("text").cast("string"))
