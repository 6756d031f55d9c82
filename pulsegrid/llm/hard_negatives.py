"""Hard negatives for training embedding models: near, but of another label.

For an anchor and each of its best positives, the rows of other labels are wanted whose
scores lie in a window below the positive's. Scores are inner products of whole
numbers. Most of them are never computed: each vector's angles to a few reference
directions are stored, and by the triangle inequality for angles they bound the angle
between two vectors from both sides. Times the norms, that gives an interval for
the score, and only rows whose interval meets an open window are scored.

Anchors are taken in blocks of bounded size. Each block is held against all rows where
these lie, and every task passes on its best rows for each search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.vectors import as_lists, as_matrix, require_shape, usable, whole_numbers
from pulsegrid.session import materialize

REFERENCES = 6
"""Reference directions that each vector's angles are stored for."""
BLOCK_ANCHORS = 4096
"""Anchors that are searched for at once, on average."""
_SLACK = 2e-6
"""More than rounding can move a cosine; angles are stored with 24 bits."""
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def reference_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of ``vectors`` that point in different directions: the first, then always the one farthest from those taken."""
    units = vectors[vectors.any(axis=1)].astype(np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    taken = [0] if len(units) else []
    while len(taken) < min(count, len(units)):
        taken.append(int((units @ units[taken].T).max(axis=1).argmin()))
    return units[taken]


def angles_to(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to the reference directions (0 for null vectors)."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ references.T / np.where(norms, norms, 1)[:, None]
    return norms, np.where(norms[:, None] > 0, np.arccos(np.clip(cosines, -1, 1)), 0)


def score_bounds(norms: np.ndarray, angles: np.ndarray, norm: float, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product that each vector can have with one of norm ``norm`` and angles ``own``."""
    nearest = np.abs(angles - own).max(axis=1, initial=0)
    both = angles + own
    farthest = np.minimum(both, 2 * np.pi - both).min(axis=1, initial=np.pi)
    size = norms * norm
    slack = _SLACK * (size + 1)
    return size * np.cos(farthest) - slack, size * np.cos(nearest) + slack


class _Searches:
    """The best rows so far for a block of searches, each with a window of scores."""

    def __init__(self, anchors: pa.Table, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, keep: int):
        self.ids = anchors["vec_id"].to_numpy()
        self.labels = anchors["label"].to_numpy()
        self.vectors = as_matrix(anchors["whole"].combine_chunks(), np.float64)
        self.norms = anchors["norm"].to_numpy()
        self.angles = as_matrix(anchors["angles"].combine_chunks(), np.float64)
        order = np.argsort(anchor, kind="stable")
        self.number, self.low, self.high = order, low[order].copy(), high[order]
        self.cuts = np.searchsorted(anchor[order], np.arange(len(self.ids) + 1))
        self.same, self.keep = same, keep
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(order)

    def add(self, batch: pa.RecordBatch) -> None:
        by_id = np.argsort(batch["vec_id"].to_numpy(), kind="stable")
        ids, labels = batch["vec_id"].to_numpy()[by_id], batch["label"].to_numpy()[by_id]
        vectors = as_matrix(batch["whole"], np.float64)[by_id]
        norms, angles = batch["norm"].to_numpy()[by_id], as_matrix(batch["angles"], np.float64)[by_id]
        for a in range(len(self.ids)):
            searches = range(self.cuts[a], self.cuts[a + 1])
            if not searches:
                continue
            rows = np.flatnonzero((labels == self.labels[a]) == self.same)
            least, most = score_bounds(norms[rows], angles[rows], self.norms[a], self.angles[a])
            low, high = min(self.low[s] for s in searches), max(self.high[s] for s in searches)
            rows = rows[(most >= low) & (least <= high) & (ids[rows] != self.ids[a])]
            scores = (vectors[rows] @ self.vectors[a]).astype(np.int64)
            order = np.argsort(-scores, kind="stable")  # equal scores stay in the order of their ids
            scores, found = scores[order], ids[rows[order]]
            for s in searches:
                first = np.searchsorted(-scores, -self.high[s], side="left")
                self._merge(s, scores[first : first + self.keep], found[first : first + self.keep])

    def _merge(self, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = scores >= self.low[search]
        old_scores, old_ids = self.best[search]
        scores, ids = np.append(old_scores, scores[fits]), np.append(old_ids, ids[fits])
        best = np.lexsort((ids, -scores))[: self.keep]
        self.best[search] = scores[best], ids[best]
        if len(best) == self.keep:
            self.low[search] = scores[best[-1]]  # lower scores are of no use any more

    def result(self) -> pa.RecordBatch:
        sizes = [len(ids) for _, ids in self.best]
        scores, ids = (np.concatenate([b[i] for b in self.best] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.number, sizes)), pa.array(ids), pa.array(scores)], ["search", "found_id", "score"]
        )


def _best_rows(
    vectors: DataFrame, anchors: pa.Table, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, keep: int
) -> DataFrame:
    """For each search (``anchor``: its row in ``anchors``) the first ``keep`` rows with a score from ``low`` to ``high``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Searches(anchors, anchor, low, high, same, keep)
        for batch in batches:
            state.add(batch)
        yield state.result()

    found = vectors.mapInArrow(search, "search long, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def _prepare(embeddings: DataFrame, anchor: Column, scale: int) -> DataFrame:
    """One row for each id, with its norm and its angles to reference directions taken from the vectors."""
    row = F.struct(F.col("label").cast("long").alias("label"), whole_numbers(scale).alias("whole"), anchor.alias("anchor"))
    known = embeddings.where(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = known.select("vec_id", row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = materialize(rows.select("vec_id", "row.*"), "vectors")
    dims = require_shape(rows, "whole", exact_bits=53)
    some = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(1000).select("whole").collect()
    references = reference_directions(np.array([r["whole"] for r in some]).reshape(len(some), dims), REFERENCES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = angles_to(as_matrix(batch["whole"], np.float64), references)
            columns = [*batch.columns, pa.array(norms), as_lists(angles.astype(np.float32))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "norm", "angles"])

    schema = "vec_id long, label long, whole array<int>, anchor boolean, norm double, angles array<float>"
    return materialize(rows.mapInArrow(measure, schema), "angles")


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` that ``anchor`` holds for.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product
    with the anchor. Higher scores come first, then smaller ids. An anchor's
    positives are the first ``positives`` other rows of its label. For each of them, the
    first ``negatives`` rows of other labels are returned whose score is between the two
    percentages in ``window`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id, a label (a whole number) or a vector
    of finite components take no part. Of several rows with one id, only that with the
    smallest label, then vector, does. An anchor without positives has no rows, nor has a positive whose window
    is empty. Vectors of different lengths are an error. Other columns are not read.
    """
    vectors = _prepare(embeddings, anchor, scale)
    chosen = vectors.where("anchor")
    blocks = -(-chosen.count() // block_anchors)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined = [vectors.sparkSession.createDataFrame([], schema)]
    for block in range(blocks):
        anchors = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        every = np.arange(anchors.num_rows)
        near = _best_rows(vectors, anchors, every, np.full(len(every), _LOWEST), np.full(len(every), _HIGHEST), True, positives)
        pairs = near.select("search", "found_id", "score").toArrow()  # a few for each anchor of the block
        score = pairs["score"].to_numpy()
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        found = _best_rows(vectors, anchors, pairs["search"].to_numpy(), low, high, False, negatives)
        names = pa.table({
            "pair": pa.array(np.arange(len(score))), "anchor_id": anchors["vec_id"].take(pairs["search"]),
            "positive_id": pairs["found_id"], "positive_score": pairs["score"],
        })
        named = found.join(F.broadcast(vectors.sparkSession.createDataFrame(names)), F.col("search") == F.col("pair"))
        mined.append(materialize(named.select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ), "hard-negatives"))
    return reduce(DataFrame.unionByName, mined[1:] or mined)
