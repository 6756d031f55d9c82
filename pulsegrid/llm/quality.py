"""Quality scores of texts from a factorisation machine.

Features of a text are its hashed words and bins of statistics about its
structure and size. Each feature has a weight and a short vector; the score adds the
weights and the products of all pairs of vectors. The sum over all pairs is half
the squared sum of the vectors less the sum of their squares, so scoring takes
time in proportion to the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.labelled import fold, training_rows
from pulsegrid.llm.tables import read_table
from pulsegrid.llm.text_arrays import lower_ascii, slices, text_bytes, word_hashes

WORD_BUCKETS = 1 << 14
BINS = 24
FACTORS = 6
TRAINING_ROWS = 10_000
"""Labelled rows that the model is fitted on at most."""
ACCEPTED = 0.3
FOLDS, HELD_OUT = 5, 0

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SIGN = np.zeros(256, bool)
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_SIGN[[44, 46]] = False
_LINE = np.zeros(256, bool)
_LINE[10] = True
STATISTICS = 10


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, and where each text's begin (with the end)."""
    data, starts = text_bytes(texts)
    n, sizes = len(texts), np.diff(starts)
    words, of_text = word_hashes(lower_ascii(data), starts, ~_SPACE)
    owner = np.repeat(np.arange(n), np.diff(of_text))
    count = np.diff(of_text)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(sizes, 1)

    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    bucket = (words >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
    keys, times = np.unique(owner * WORD_BUCKETS + bucket, return_counts=True)
    text_of, buckets = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    distinct = np.bincount(text_of, minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, text_of, times)
    norm = np.sqrt(np.bincount(text_of, times.astype(float) ** 2, minlength=n))
    some = np.maximum(count, 1)
    statistics = np.stack([
        np.sqrt(share(_UPPER[data])), np.sqrt(share(_DIGIT[data])), np.sqrt(share(_SIGN[data])),
        np.sqrt(share(_LINE[data])), np.sqrt(np.bincount(owner, again, minlength=n) / some), distinct / some,
        np.sqrt(most / some), np.minimum(sizes / some / 24, 1), np.log2(1 + count) / 24, np.log2(1 + sizes) / 32,
    ], axis=1)
    bins = WORD_BUCKETS + np.arange(STATISTICS) * BINS + np.minimum((statistics * BINS).astype(np.int64), BINS - 1)
    number = np.concatenate((bins.ravel(), buckets)).astype(np.int32)
    value = np.concatenate((np.ones(bins.size), times / norm[text_of])).astype(np.float32)
    order = np.argsort(np.concatenate((np.repeat(np.arange(n), STATISTICS), text_of)), kind="stable")
    return number[order], value[order], np.concatenate(([0], np.cumsum(distinct + STATISTICS)))


@dataclass
class FactorisationMachine:
    """Weights and vectors of all features."""

    bias: float
    table: np.ndarray
    """A row for each feature: its vector, then its weight."""

    def raw(self, number: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score before the logistic function; also the sums of the vectors, and each feature's row times its value."""
        rows = self.table[number] * value[:, None]
        sums = np.add.reduceat(rows, starts[:-1], axis=0)
        squares = np.add.reduceat(np.square(rows[:, :-1]).sum(axis=1), starts[:-1])
        return self.bias + sums[:, -1] + (np.square(sums[:, :-1]).sum(axis=1) - squares) / 2, sums, rows

    def scores(self, number: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Score of each text, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.raw(number, value, starts)[0], -30, 30).astype(np.float64)))

    @classmethod
    def fit(
        cls, number: np.ndarray, value: np.ndarray, starts: np.ndarray, target: np.ndarray, steps: int = 300, batch: int = 128
    ) -> FactorisationMachine:
        """Fit by stochastic gradient steps, scaled by each feature's past gradients."""
        size, random = WORD_BUCKETS + STATISTICS * BINS, np.random.default_rng(7)
        table = np.concatenate((random.normal(0, 0.02, (size, FACTORS)), np.zeros((size, 1))), axis=1).astype(np.float32)
        share = (target.sum() + 1) / (len(target) + 2)
        model, past = cls(float(np.log(share / (1 - share))), table), np.full(table.shape, 1e-3, np.float32)
        for _ in range(-(-steps * batch // len(target)) if len(target) else 0):
            order = random.permutation(len(target))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                places = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen.tolist()])
                bounds = np.concatenate(([0], np.cumsum(np.diff(starts)[chosen])))
                own, x = number[places], value[places]
                raw, sums, rows = model.raw(own, x, bounds)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - target[chosen]).astype(np.float32)
                of = np.repeat(np.arange(len(chosen)), np.diff(bounds))
                slope = np.concatenate((sums[of, :-1] - rows[:, :-1], np.ones((len(own), 1), np.float32)), axis=1)
                slope *= (error[of] * x)[:, None]
                used, at = np.unique(own, return_inverse=True)
                step = np.stack([np.bincount(at, slope[:, k]) for k in range(slope.shape[1])], axis=1) / len(chosen)
                step += 1e-5 * model.table[used]
                past[used] += np.square(step)
                model.table[used] -= (0.05 * step / np.sqrt(past[used])).astype(np.float32)
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit the model to ``labels.quality`` of at most ``limit`` documents outside the held-out fold.

    Without any labelled row all texts get a score of one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            number, value, starts = features(rows["text"])
            bounds = pa.array(starts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows["target"], *(pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (number, value))],
                ["target", "number", "value"],
            )

    rows = training_rows(docs, labels, "quality", FOLDS, HELD_OUT, limit)
    found = rows.mapInArrow(run, "target int, number array<int>, value array<float>").toArrow().combine_chunks()
    sizes = pc.list_value_length(found["number"]).to_numpy()
    flat = [found[c].combine_chunks().flatten().to_numpy() if len(found) else np.zeros(0) for c in ("number", "value")]
    return FactorisationMachine.fit(*flat, np.concatenate(([0], np.cumsum(sizes))).astype(np.int64), found["target"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """Score all texts for quality; higher means that label 1 is likelier.

    Returns for each row ``doc_id``, ``held_out`` (its label is never learnt),
    ``score`` and ``predicted`` (1 from a score of 0.3 on). Only the text is
    looked at. A null text is scored as the empty one; a null ``doc_id`` isn't
    held out.
    """
    model = fit_quality(docs, labels, limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            scores = model.scores(*features(rows["text"]))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["held_out"], pa.array(scores), pa.array((scores >= ACCEPTED).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    held_out = F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out")
    return docs.select("doc_id", "text", held_out).mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int"
    )


def accept_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text gets a score of 0.3 or more."""
    model = fit_quality(docs, labels, limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield rows.filter(pa.array(model.scores(*features(rows["text"])) >= ACCEPTED))

    return docs.mapInArrow(run, docs.schema)


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
