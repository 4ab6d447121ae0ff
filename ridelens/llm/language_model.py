"""Text probabilities from a log-bilinear neural language model.

A token is a word or the end of its text. The model works on 4096 *units*: the
end, the most frequent words, and classes that gather all other words by their
last letters. The vectors of the four units before a token add up to a
prediction of what comes next. Units are dealt into groups: products with the
vectors of all groups score the next unit's group, and products with the vectors
of that group's units score the unit. Matrix products score thousands of tokens
at once, and both steps are normalised over all they choose from, so
probabilities add up to 1 at a small part of the work of scoring every unit.
Within its class, a word has its share of the class's count in the corpus, with
0.1 added to every word and to one unknown word.

Counts cover all training texts. The vectors learn by noise-contrastive
estimation: tell the true next group, and unit of that group, from others drawn by
their frequency in all training texts. A first model learns from a bounded sample of all of them, long
texts in spans; then every task improves it on its own part of the
training texts, and the results are averaged by the number of tokens.

The words of a large corpus do not fit in a task. The ``HEAD_WORDS`` most
frequent ones go to every task; the rest, each of which is rare, meets its
count in a join.

Defined cases: a null text is empty and has its end as its only token; rows
that share a ``doc_id`` are scored one by one; a null ``doc_id`` counts as the
text "null" where texts are held out; without training texts every word is
unknown; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.words import as_texts, coded_words, slices
from ridelens.session import write_table

END = ""  # no word is empty, so the empty string can stand for a text's end
ADDED = 0.1
UNITS = 4096
GROUPS = 32  # unit u is in group u % GROUPS, so that every group has frequent and rare units
CLASSES = 128
TOP_WORDS = UNITS - CLASSES - 1  # units 1 to TOP_WORDS; unit 0 is the end
CONTEXT = 4
WIDTH = 24
HEAD_WORDS = 1 << 18
COUNT_BYTES = 16 << 20
FIRST_TOKENS = 2_000_000
SPAN = 1000
BATCH = 16384
FIRST_STEPS = 250  # a small corpus is gone through again until the first model has learned so many batches
NOISE = 16
# What AdaGrad starts its sums of squared gradients with. A gradient is a mean over a batch, so rare units have small ones.
FIRST_SQUARE = 1e-6


def _class_of(words: pa.Array) -> np.ndarray:
    """The class of each word, by its last two characters."""
    ending = pc.utf8_slice_codeunits(words, -2, None).dictionary_encode()
    classes = np.array([zlib.crc32(x.encode()) % CLASSES for x in ending.dictionary.to_pylist()], np.int64)
    return classes[ending.indices.to_numpy(zero_copy_only=False)] if len(words) else np.empty(0, np.int64)


def _class_column(word: Column) -> Column:
    return (F.crc32(F.right(word, F.lit(2)).cast("binary")) % CLASSES).cast("int")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_texts(batch.column(0))
        for start, stop in slices(texts, COUNT_BYTES):
            codes, words, _ = coded_words(texts.slice(start, stop - start))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words, pa.array([END], pa.large_string())]),
                 pa.array(np.append(np.bincount(codes, minlength=len(words)), stop - start))], names=["word", "n"])


@dataclass
class Corpus:
    """Counts of the training texts, as far as every task needs them."""

    tokens: int
    distinct: int
    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    class_tokens: np.ndarray
    class_distinct: np.ndarray

    def base(self, n: np.ndarray) -> np.ndarray:
        """log10 probability of words by frequency alone."""
        return np.log10((n + ADDED) / (self.tokens + ADDED * (self.distinct + 1)))

    def within(self, n: np.ndarray, units: np.ndarray) -> np.ndarray:
        """log10 probability of words inside their unit; 0 for words that are a unit themselves."""
        c = np.maximum(units - TOP_WORDS - 1, 0)
        share = (n + ADDED) / (self.class_tokens[c] + ADDED * (self.class_distinct[c] + 1))
        return np.where(units <= TOP_WORDS, 0.0, np.log10(share))

    def frequency(self) -> np.ndarray:
        """The share of every unit in the training texts; units without a token have next to none."""
        counts = np.zeros(UNITS)
        single = (self.units > 0) & (self.units <= TOP_WORDS)
        counts[self.units[single]] = self.counts[single]
        counts[TOP_WORDS + 1:] = self.class_tokens
        counts[0] = self.tokens - counts.sum()
        # Words of a class can be new, so its count is never 0.
        counts[TOP_WORDS + 1:] += 1
        counts = np.maximum(counts, 1e-6)
        return counts / counts.sum()


def read_corpus(counts: DataFrame) -> Corpus:
    """Totals, and the most frequent words, of a table of ``word`` and ``n``."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    words = head["word"].combine_chunks().cast(pa.large_string())
    n = head["n"].to_numpy().astype(np.int64)
    units = _class_of(words) + TOP_WORDS + 1
    order = np.flatnonzero(pc.not_equal(words, END).to_numpy(zero_copy_only=False))[:TOP_WORDS]
    units[order] = np.arange(1, len(order) + 1)
    units[pc.equal(words, END).to_numpy(zero_copy_only=False)] = 0
    single = [END, *words.take(pa.array(order)).to_pylist()]
    rest = counts.where(~F.col("word").isin(single)).groupBy(_class_column(F.col("word")).alias("c")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
    sums = np.zeros((2, CLASSES), np.int64)
    for row in rest.collect():
        sums[:, row["c"]] = row["n"], row["v"]
    return Corpus(tokens, distinct, words, n, units, *sums)


def _encode(shared):
    """Per text: its units, what its frequent words add to both scores, and its other words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus = shared.value
        end = pc.index_in(pa.array([END], pa.large_string()), corpus.words)[0].as_py()
        end_n = corpus.counts[end] if end is not None else 0
        for batch in batches:
            texts = as_texts(batch.column(2))
            for start, stop in slices(texts):
                codes, words, sizes = coded_words(texts.slice(start, stop - start))
                at = pc.fill_null(pc.index_in(words, corpus.words), -1).to_numpy(zero_copy_only=False)
                n = np.where(at >= 0, corpus.counts[at], 0) if len(corpus.counts) else np.zeros(len(words), np.int64)
                units = _class_of(words) + TOP_WORDS + 1
                units[at >= 0] = corpus.units[at[at >= 0]]
                found = at >= 0
                values = [np.where(found, corpus.base(n), 0), np.where(found, corpus.within(n, units), 0), found]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                base, within, known = (
                    np.diff(np.concatenate([[0], np.cumsum(v[codes].astype(np.float64))])[ends]) for v in values)
                sequence = np.insert(units[codes], ends[1:], 0).astype(np.uint16)
                rare = ~found[codes]
                rare_ends = np.concatenate([[0], np.cumsum(rare)])[ends]
                unit_ends = (2 * (ends + np.arange(len(ends)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start),
                    pa.array(sizes + 1), pa.array(known.round().astype(np.int64) + int(end_n > 0)),
                    pa.array(base + corpus.base(np.array(end_n))), pa.array(within),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(unit_ends), pa.py_buffer(sequence)]),
                    pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), words.take(pa.array(codes[rare])).cast(pa.string())),
                ], names=[field.split()[0] for field in ENCODED.split(", ")])

    return encode


ENCODED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, within double, "
           "units binary, rare array<string>")


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen column's share in each row, after exponentials."""
    top = scores.max(axis=1)
    score = scores[np.arange(len(scores)), chosen] - top
    return score - np.log(np.exp(scores - top[:, None]).sum(axis=1))


def _by_group(units: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each group's units."""
    groups = units % GROUPS
    order = np.argsort(groups, kind="stable")
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS))
    for group in range(GROUPS):
        places = order[ends[group - 1] if group else 0:ends[group]]
        if len(places):
            yield group, places


@dataclass
class LogBilinear:
    """Vectors of units in each context place; vectors and biases of units, and of groups, as what comes next."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    group_target: np.ndarray
    group_bias: np.ndarray

    @classmethod
    def start(cls, frequency: np.ndarray) -> "LogBilinear":
        random = np.random.default_rng(0)
        return cls(random.normal(0, 0.1, (CONTEXT, UNITS, WIDTH)).astype(np.float32),
                   random.normal(0, 0.1, (UNITS, WIDTH)).astype(np.float32), np.log(frequency).astype(np.float32),
                   random.normal(0, 0.1, (GROUPS, WIDTH)).astype(np.float32),
                   np.log(frequency.reshape(-1, GROUPS).sum(axis=0)).astype(np.float32))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.context, self.target, self.bias, self.group_target, self.group_bias

    def values(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts()]).astype(np.float64)

    @classmethod
    def of(cls, values: np.ndarray) -> "LogBilinear":
        shapes = [(CONTEXT, UNITS, WIDTH), (UNITS, WIDTH), (UNITS,), (GROUPS, WIDTH), (GROUPS,)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])[:-1]
        return cls(*[part.reshape(shape) for part, shape in zip(np.split(values.astype(np.float32), ends), shapes)])

    def predict(self, before: np.ndarray) -> np.ndarray:
        return sum(self.context[i][before[i]] for i in range(CONTEXT))

    def log10(self, units: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of every unit of a sequence of texts, each with its end."""
        before, out = contexts(units), np.empty(len(units))
        for a in range(0, len(units), BATCH):
            predicted, true = self.predict(before[:, a:a + BATCH]), units[a:a + BATCH].astype(np.int64)
            found = _log_share(predicted @ self.group_target.T + self.group_bias, true % GROUPS).astype(np.float64)
            for group, places in _by_group(true):
                scores = predicted[places] @ self.target[group::GROUPS].T + self.bias[group::GROUPS]
                found[places] += _log_share(scores, true[places] // GROUPS)
            out[a:a + BATCH] = found
        return out / np.log(10)


def contexts(units: np.ndarray) -> np.ndarray:
    """The units before each one, nearest first; places before a text's start hold the end unit."""
    before = np.zeros((CONTEXT, len(units)), np.uint16)
    open_text = np.ones(len(units), bool)
    for i in range(CONTEXT):
        shifted = np.concatenate([np.zeros(i + 1, np.uint16), units])[:len(units)]
        open_text &= shifted != 0
        before[i] = np.where(open_text, shifted, 0)
    return before


def _sums(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` by place."""
    return np.stack([np.bincount(places, v, size) for v in values.T], axis=1).astype(np.float32)


class Trainer:
    """Noise-contrastive estimation with AdaGrad, one batch of tokens at a time.

    The noise of a batch is shared by its tokens, or by those with one group, so
    that all scores come from matrix products.
    """

    def __init__(self, model: LogBilinear, frequency: np.ndarray, rate: float, seed: int = 0):
        self.model, self.rate = model, rate
        table = frequency.reshape(-1, GROUPS)
        self.group_frequency = table.sum(axis=0)
        self.within = (table / self.group_frequency).T
        self.random = np.random.default_rng(seed)
        self.squares = [np.full_like(x, FIRST_SQUARE) for x in model.parts()]
        self.tokens = 0

    def learn(self, units: np.ndarray) -> None:
        before = contexts(units)
        for a in range(0, len(units), BATCH):
            self._step(units[a:a + BATCH].astype(np.int64), before[:, a:a + BATCH])
        self.tokens += len(units)

    def _contrast(self, predicted: np.ndarray, true: np.ndarray, target: np.ndarray, bias: np.ndarray,
                  frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gradients of the predictions, targets and biases when ``true`` is told from noise."""
        noise = self.random.choice(len(frequency), NOISE, p=frequency)
        chance = np.log(NOISE * frequency).astype(np.float32)
        score = np.einsum("ij,ij->i", predicted, target[true]) + bias[true] - chance[true]
        wrong = predicted @ target[noise].T + bias[noise] - chance[noise]
        up = 1 / (1 + np.exp(np.clip(score, -40, 40)))
        down = -1 / (1 + np.exp(-np.clip(wrong, -40, 40)))
        to_target = _sums(true, up[:, None] * predicted, len(target))
        to_bias = np.bincount(true, up, len(target)).astype(np.float32)
        np.add.at(to_target, noise, down.T @ predicted)
        np.add.at(to_bias, noise, down.sum(axis=0))
        return up[:, None] * target[true] + down @ target[noise], to_target, to_bias

    def _step(self, true: np.ndarray, before: np.ndarray) -> None:
        m = self.model
        predicted = m.predict(before)
        toward, group_target, group_bias = self._contrast(
            predicted, true % GROUPS, m.group_target, m.group_bias, self.group_frequency)
        target, bias = np.zeros_like(m.target), np.zeros_like(m.bias)
        for group, places in _by_group(true):
            own = slice(group, None, GROUPS)
            more, target[own], bias[own] = self._contrast(
                predicted[places], true[places] // GROUPS, m.target[own], m.bias[own], self.within[group])
            toward[places] += more
        context = np.stack([_sums(before[i], toward, UNITS) for i in range(CONTEXT)])
        for value, gradient, square in zip(m.parts(), (context, target, bias, group_target, group_bias), self.squares):
            gradient /= len(true)
            square += gradient ** 2
            value += self.rate * gradient / np.sqrt(square)


def _improve(shared, frequency: np.ndarray):
    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(LogBilinear.of(shared.value), frequency, rate=0.02)
        for batch in batches:
            for text in _joined(batch.column(0)):
                trainer.learn(text)
        if trainer.tokens:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(shared.value))), pa.array(trainer.model.values() * trainer.tokens),
                 pa.array(np.full(len(shared.value), trainer.tokens))], names=["place", "value", "tokens"])

    return improve


def _joined(column: pa.Array, rows: int = 512) -> Iterator[np.ndarray]:
    """The units of some texts after each other."""
    for at in range(0, len(column), rows):
        yield np.frombuffer(b"".join(column.slice(at, rows).to_pylist()), np.uint16)


def _sample(texts: DataFrame, tokens: int) -> np.ndarray:
    """The units of about FIRST_TOKENS of all ``tokens``, as spans chosen by hash, in mixed order."""
    limit = min(1.0, FIRST_TOKENS / max(tokens, 1)) * (1 << 40)
    starts = F.filter(F.sequence(F.lit(0), F.octet_length("units") - 1, F.lit(2 * SPAN)),
                      lambda i: F.pmod(F.xxhash64("row_id", i), F.lit(1 << 40)) < F.lit(limit))
    spans = [r[0] for r in texts.select(F.explode(F.transform(starts, lambda i: F.substring("units", i + 1, F.lit(2 * SPAN))))).collect()]
    order = np.random.default_rng(0).permutation(len(spans))
    return np.frombuffer(b"".join(spans[i] for i in order), np.uint16)


def train(encoded: DataFrame, corpus: Corpus) -> LogBilinear:
    """Learn from the ``units`` of all encoded texts that are not held out."""
    spark = encoded.sparkSession
    texts = encoded.where("NOT held_out").select("row_id", "units")
    units, frequency = _sample(texts, corpus.tokens), corpus.frequency()
    first = Trainer(LogBilinear.start(frequency), frequency, rate=0.1)
    for _ in range(max(2, -(-FIRST_STEPS * BATCH // max(len(units), BATCH))) if len(units) else 0):
        first.learn(units)
    shared = spark.sparkContext.broadcast(first.model.values())
    parts = texts.select("units").mapInArrow(_improve(shared, frequency), "place bigint, value double, tokens bigint")
    mean = parts.groupBy("place").agg((F.sum("value") / F.sum("tokens")).alias("value")).orderBy("place").toArrow()
    return LogBilinear.of(mean["value"].to_numpy()) if mean.num_rows else first.model


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                ends = np.cumsum(pc.binary_length(rows.column(5)).to_numpy() // 2)
                each = shared.value.log10(next(_joined(rows.column(5))))
                total = np.diff(np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], ends])])
                yield pa.RecordBatch.from_arrays([*rows.columns[:5], pa.array(total)],
                                                 names=["row_id", "doc_id", "held_out", "n_tokens", "n_known", "units"])

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the texts that are not ``held_out`` and score all.

    ``base_score`` is the log10 probability of the text's tokens by frequency
    alone, ``score`` that of the model; ``n_known`` counts tokens that occur in
    the ``train_tokens`` tokens learned from.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    counts = write_table(
        rows.where("NOT held_out").select("text").mapInArrow(_count, "word string, n bigint")
        .groupBy("word").agg(F.sum("n").alias("n")), spark, "word_counts")
    corpus = read_corpus(counts)
    shared = spark.sparkContext.broadcast(corpus)
    encoded = write_table(
        rows.mapInArrow(_encode(shared), ENCODED).withColumn("row_id", F.monotonically_increasing_id()),
        spark, "encoded_texts")
    model = spark.sparkContext.broadcast(train(encoded, corpus))

    # Words outside the head are rare, so no key of this join is hot.
    rare = encoded.select(F.col("row_id").alias("of"), F.explode("rare").alias("rare_word"))
    n = F.coalesce("n", F.lit(0))
    base = F.log10((n + ADDED) / (corpus.tokens + ADDED * (corpus.distinct + 1)))
    sizes = F.array(*[F.lit(float(t + ADDED * (v + 1))) for t, v in zip(corpus.class_tokens, corpus.class_distinct)])
    within = F.log10((n + ADDED) / F.get(sizes, _class_column(F.col("rare_word"))))
    added = rare.join(counts, F.col("rare_word") == F.col("word"), "left").groupBy("of").agg(
        F.sum(base).alias("rare_base"), F.sum(within).alias("rare_within"), F.count("n").alias("rare_known"))
    scored = encoded.select("row_id", "doc_id", "held_out", "n_tokens", "n_known", "units").mapInArrow(
        _score(model), "row_id bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, units double")
    parts = encoded.select(F.col("row_id").alias("in_row"), "base", "within")
    zero = F.lit(0.0)
    return scored.join(parts, F.col("row_id") == F.col("in_row")).join(added, F.col("row_id") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(corpus.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("units") + F.col("within") + F.coalesce("rare_within", zero)).alias("score"))
