"""Compression of vectors to short codes, with codebooks fitted to all vectors.

Vectors are cut into parts. Each part position has a codebook, and a vector's code
names the nearest entry for each of its parts. The codebooks are fitted in rounds
over all vectors. Most distances between parts and entries are never computed:
every part's distances to a few fixed pivots are stored once, and with an entry's
distances to the same pivots they bound how near the entry can be. Entries are
tried in the order of these bounds, and only those that may still win are compared.
All comparisons are of whole numbers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.tables import read_table
from pulsegrid.llm.vectors import as_lists, as_matrix, require_shape, usable, whole_numbers
from pulsegrid.session import materialize

PIVOTS = 4
"""Fixed pivots for each part position."""
_SLACK = 1e-6
"""More than rounding can move a bound, for each unit of distance to the pivots; these are stored with 24 bits."""


def _distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances between parts and points, both with a row for each."""
    return ((parts[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries that lie far from each other: the first, then always the one farthest from those taken."""
    taken = [0]
    while len(taken) < min(count, len(entries)):
        taken.append(int(_distances(entries, entries[taken]).min(axis=1).argmax()))
    return entries[taken]


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each part (the first of equally near ones), its squared distance, and how many distances were computed.

    ``to_pivots`` has the distances of the parts to the pivots. By the triangle
    inequality, an entry is at least as far from a part as their distances to any pivot differ.
    """
    of_entries = np.sqrt(_distances(entries, pivots))
    bounds = np.zeros((len(parts), len(entries)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - of_entries[None, :, pivot]), out=bounds)
    bounds -= _SLACK * (1 + to_pivots.max(axis=1, initial=0)[:, None])
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(parts), -1)
    least = np.full(len(parts), np.iinfo(np.int64).max)
    open_rows, computed = np.arange(len(parts)), 0
    for entry in order.T:
        # The bounds grow along the order, so a row is done when its next entry can't be as near as its best.
        next_bound = np.maximum(bounds[open_rows, entry[open_rows]], 0)
        open_rows = open_rows[next_bound**2 <= least[open_rows]]
        if not len(open_rows):
            break
        tried = entry[open_rows]
        found = ((parts[open_rows] - entries[tried]) ** 2).sum(axis=1)
        computed += len(found)
        better = (found < least[open_rows]) | ((found == least[open_rows]) & (tried < best[open_rows]))
        best[open_rows[better]], least[open_rows[better]] = tried[better], found[better]
    return best, least, computed


def _assigner(codebooks: np.ndarray, pivots: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
    """For a batch of vectors: their parts, the nearest entries and squared distances, by part position."""
    n_parts, _, width = codebooks.shape

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = as_matrix(batch["whole"]).reshape(-1, n_parts, width)
        to_pivots = as_matrix(batch["to_pivots"], np.float64).reshape(len(parts), n_parts, -1)
        found = [nearest_entries(parts[:, p], to_pivots[:, p], codebooks[p], pivots[p])[:2] for p in range(n_parts)]
        return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    return assign


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    n_parts, _, width = pivots.shape

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = as_matrix(batch["whole"]).reshape(-1, n_parts, width)
            far = np.concatenate([np.sqrt(_distances(parts[:, p], pivots[p])) for p in range(n_parts)], axis=1)
            columns = [*batch.columns, as_lists(far.astype(np.float32))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, label string, whole array<int>, to_pivots array<float>")


def _refit(vectors: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of its parts, rounded down."""
    n_parts, _, width = codebooks.shape
    assign = _assigner(codebooks, pivots)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            parts, nearest, _ = assign(batch)
            for p in range(n_parts):
                np.add.at(sums[p], nearest[:, p], parts[:, p])
                np.add.at(counts[p], nearest[:, p], 1)
        part, entry = np.nonzero(counts)
        totals = [pa.array(sums[part, entry, i]) for i in range(width)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), *totals],
            ["part", "entry", "parts", *(f"sum_{i}" for i in range(width))],
        )

    names = ["parts", *(f"sum_{i}" for i in range(width))]
    schema = ", ".join(f"{c} long" for c in ("part", "entry", *names))
    totals = vectors.mapInArrow(add_up, schema).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in names))
    new = codebooks.copy()
    for row in totals.collect():  # one row for each entry of the codebooks
        new[row["part"], row["entry"]] = [row[f"sum_{i}"] // row["parts"] for i in range(width)]
    return new


def compress_vectors(
    embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    Components are multiplied by ``scale`` and rounded down. The codebooks begin as the
    parts of the vectors with the smallest ``vec_id`` and are refitted ``rounds`` times
    to all vectors; entries that no part is nearest to stay as they are.

    Returns ``vec_id``, ``label`` (as text), ``codes`` (an index for each part) and
    ``error``, the sum of the parts' squared distances to their entries. Rows whose vector
    is null or has a null or non-finite component are left out; repeated rows count as often
    as they stand there, a null ``vec_id`` is larger than all others, and of equal ids the
    smaller vector comes first. Without any vector the result is empty. Vectors of different
    lengths, or of a length that ``parts`` doesn't divide, are an error. Other columns are not read.
    """
    kept = embeddings.where(usable()).select("vec_id", F.col("label").cast("string"), whole_numbers(scale).alias("whole"))
    kept = materialize(kept, "vectors")
    dims = require_shape(kept, "whole", exact_bits=60)
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    start = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, dims // parts)
    codebooks = start.transpose(1, 0, 2).copy()
    schema = "vec_id long, label string, codes array<int>, error long"
    if not len(first) or not dims:
        return kept.sparkSession.createDataFrame([], schema), codebooks
    pivots = np.stack([choose_pivots(book, PIVOTS) for book in codebooks])
    vectors = materialize(_with_pivot_distances(kept, pivots), "pivot-distances")
    for _ in range(rounds):
        codebooks = _refit(vectors, codebooks, pivots)
    assign = _assigner(codebooks, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, far = assign(batch)
            columns = [batch["vec_id"], batch["label"], as_lists(nearest.astype(np.int32)), pa.array(far.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    return vectors.mapInArrow(encode, schema), codebooks


def corpus_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings with their errors, summed by label too, and the codebooks' checksum."""
    coded, codebooks = compress_vectors(read_table(spark, root, "embeddings"))
    coded = materialize(coded, "codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
