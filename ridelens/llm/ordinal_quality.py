"""Document quality on an ordered scale, from hashed text.

Ratings are grades 0, 1, .., K - 1. A cumulative-link model gives every text one
score and compares it with K - 1 ordered thresholds: the probability that the
grade is above k is ``sigmoid(score - threshold[k])``. All grades share the
weights, so a word that drags texts down does so at every threshold. The
probabilities add up to the expected grade, and the last one is the tail
probability by which documents are selected.

The score adds up a weight for each distinct word (hashed, without outer
punctuation and case), for the share of words of each shape (capitals, last
character), and for the share of words that repeat the word before them.

Defined cases: a null text is empty; ratings that are null or have no document
are not learned from; repeated ratings count each; without any rating, fitting fails
with a ValueError; if no rated document is in the table, every text gets the
shares of the grades among the ratings; an empty table gives an empty result;
other columns pass through unchanged, whatever they are called.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.words import as_texts, coded_words, hash_words, slices

WORD_BUCKETS = 1 << 18
SHAPES = 128
# At most about so many rated documents of each grade are fitted on.
SAMPLE_PER_GRADE = 3000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For some texts: owners and buckets of their distinct words, and the matrix of shares per shape."""
    codes, words, counts = coded_words(texts, lower=False)
    rows, owner = len(counts), np.repeat(np.arange(len(counts)), counts)
    bare = pc.utf8_trim(pc.utf8_lower(words), characters=PUNCTUATION)
    bucket = (hash_words(pc.if_else(pc.equal(bare, ""), words, bare)) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    pairs = np.unique(owner * WORD_BUCKETS + bucket[codes])

    last = pc.utf8_slice_codeunits(words, -1, None)
    shape = hash_words(pc.if_else(pc.utf8_is_alpha(last), "", last)) % np.uint64(SHAPES // 2)
    shape = shape.astype(np.int64) + SHAPES // 2 * pc.utf8_is_upper(words).to_numpy(zero_copy_only=False)
    shares = np.zeros((rows, SHAPES + 1))
    shares[:, :SHAPES] = np.bincount(owner * SHAPES + shape[codes], minlength=rows * SHAPES).reshape(rows, SHAPES)
    repeats = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    shares[:, SHAPES] = np.bincount(owner[1:][repeats], minlength=rows)
    return pairs // WORD_BUCKETS, pairs % WORD_BUCKETS, shares / np.maximum(counts, 1)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Shared weights of words and shapes, and the ordered thresholds between grades."""

    words: np.ndarray
    shapes: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """Per text, the probabilities that its grade is above 0, 1, .., K - 2."""
        owner, bucket, shares = text_features(texts)
        score = np.bincount(owner, self.words[bucket], minlength=len(texts)) + shares @ self.shapes
        return _sigmoid(score[:, None] - self.thresholds)


def fit(owner: np.ndarray, bucket: np.ndarray, shares: np.ndarray, grade: np.ndarray, weight: np.ndarray,
        steps: int = 250, rate: float = 0.05, sparsity: float = 0.04, min_docs: int = 5) -> OrdinalModel:
    """Fit by proximal Adam: words that tell little get a weight of exactly zero.

    Long texts have thousands of words, so many small random weights would
    drown the few that matter; the fewer texts there are to learn from, the more
    a word has to tell. Words of fewer than ``min_docs`` texts tell
    nothing about others and are left out.
    """
    rows, levels = len(grade), int(grade.max()) + 1
    weight = weight / weight.sum()
    sparsity = sparsity / np.sqrt(rows)
    seen = np.bincount(bucket, minlength=WORD_BUCKETS)[bucket] >= min_docs
    owner, bucket = owner[seen], bucket[seen]
    used, column = np.unique(bucket, return_inverse=True)
    n = len(used)
    x = np.zeros(n + shares.shape[1] + max(levels - 1, 1))
    x[n + shares.shape[1]:] = np.arange(max(levels - 1, 1)) - (levels - 1) / 2
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        cuts = np.sort(x[n + shares.shape[1]:])
        score = np.bincount(owner, x[column], minlength=rows) + shares @ x[n:n + shares.shape[1]]
        over = _sigmoid(score[:, None] - cuts)
        # P(grade) is the drop between neighbouring tail probabilities.
        tails = np.concatenate([np.ones((rows, 1)), over, np.zeros((rows, 1))], axis=1)
        chance = np.maximum(tails[np.arange(rows), grade] - tails[np.arange(rows), grade + 1], 1e-9)
        slope = over * (1 - over)
        sign = np.where(np.arange(over.shape[1]) == grade[:, None] - 1, 1, 0) - (
            np.arange(over.shape[1]) == grade[:, None])
        per_cut = -weight[:, None] * sign * slope / chance[:, None]
        by_score = per_cut.sum(axis=1)
        gradient = np.concatenate([np.bincount(column, by_score[owner], minlength=n), by_score @ shares,
                                   -per_cut.sum(axis=0)])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        scale = np.sqrt(second / (1 - 0.999 ** step)) + 1e-5
        x = x - rate * first / (1 - 0.9 ** step) / scale
        x[:n] = np.sign(x[:n]) * np.maximum(np.abs(x[:n]) - rate * sparsity / scale[:n], 0)
        x[n + shares.shape[1]:] = np.sort(x[n + shares.shape[1]:])
    words = np.zeros(WORD_BUCKETS)
    words[used] = x[:n]
    return OrdinalModel(words, x[n:n + shares.shape[1]], x[n + shares.shape[1]:])


def _sample_features(batches):
    for batch in batches:
        texts = as_texts(batch.column(1))
        for start, stop in slices(texts):
            owner, bucket, shares = text_features(texts.slice(start, stop - start))
            ends = np.searchsorted(owner, np.arange(stop - start + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, stop - start),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket, pa.int32())),
                pa.ListArray.from_arrays(pa.array(np.arange(stop - start + 1) * shares.shape[1], pa.int32()),
                                         pa.array(shares.ravel(), pa.float32())),
            ], names=["grade", "buckets", "shares"])


def _uninformed(totals: dict[int, int]) -> OrdinalModel:
    """A model that knows no texts: it gives the shares of the grades in ``totals``."""
    counts = np.array([totals.get(grade, 0) for grade in range(max(totals, default=1) + 1)]) + 1e-9
    above = 1 - np.cumsum(counts)[:-1] / counts.sum() if len(counts) > 1 else np.array([0.5])
    above = np.clip(above, 1e-9, 1 - 1e-9)
    return OrdinalModel(np.zeros(WORD_BUCKETS), np.zeros(SHAPES + 1), np.log(1 - above) - np.log(above))


def fit_quality_model(docs: DataFrame, ratings: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> OrdinalModel:
    """Learn from ``ratings`` (``doc_id``, ``grade``) of ``docs`` (``doc_id``, ``text``).

    About ``per_grade`` documents of every grade, chosen by a hash of their id,
    are fitted on; each counts for as many ratings as it stands for. The bound
    keeps the sample, which the driver fits, small at any size of the input.
    """
    known = ratings.select(F.col("doc_id").alias("rated_id"), F.col("grade").cast("int")).dropna()
    totals = {r["grade"]: r["count"] for r in known.groupBy("grade").count().collect()}
    if not totals and not docs.isEmpty():
        raise ValueError("there are no ratings to learn from")
    if not totals:
        return _uninformed(totals)
    share = F.element_at(F.create_map(*[F.lit(v) for g, n in totals.items() for v in (g, per_grade / n)]), F.col("grade"))
    sample = known.where(F.pmod(F.xxhash64("rated_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("rated_id")).select("grade", "text")
    found = rows.mapInArrow(_sample_features, "grade int, buckets array<int>, shares array<float>").toArrow()
    if not found.num_rows:
        return _uninformed(totals)
    grade = found["grade"].to_numpy().astype(np.int64)
    buckets = found["buckets"].combine_chunks()
    owner = np.repeat(np.arange(len(grade)), pc.list_value_length(buckets).to_numpy(zero_copy_only=False))
    shares = found["shares"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(grade), -1)
    sampled = np.bincount(grade, minlength=max(totals) + 1)
    weight = np.array([totals.get(g, 0) / max(sampled[g], 1) for g in range(max(totals) + 1)])
    return fit(owner, buckets.flatten().to_numpy(zero_copy_only=False), shares.astype(np.float64), grade, weight[grade])


def grade_columns(docs: DataFrame, model: OrdinalModel, text: str = "text") -> Column:
    """A struct column with ``expected_grade`` and ``top_probability``, the chance of the highest grade."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected_grade: double, top_probability: double>")
    def grade(column: pa.Array) -> pa.Array:
        texts = as_texts(column)
        above = [shared.value.above(texts.slice(a, b - a)) for a, b in slices(texts)]
        above = np.concatenate(above) if above else np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                                          names=["expected_grade", "top_probability"])

    return grade(F.col(text).cast("string"))
