"""Fingerprints of texts by context-triggered piecewise hashing.

A hash over the last seven bytes decides where a text is cut into chunks, so
an edit moves only the cuts near it. Each chunk gives one character of the
fingerprint. The mean chunk size is a power of two that depends on the text's
length; a fingerprint has the signature for that size and for twice it, so that
texts of somewhat different lengths can be compared. Likeness is 1 less the
edit distance of two signatures of the same chunk size, as a share of the longer one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.tables import read_table
from pulsegrid.llm.text_arrays import mix, slices
from pulsegrid.session import materialize

WINDOW = 7
CHUNKS = 48
"""Chunks that a text has on average at most; on average at least half as many."""
LONGEST = 64
"""Characters of a signature at most; the last one then stands for all that is left."""

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprints(texts: list[bytes]) -> list[str]:
    """Fingerprint ``size:signature:signature`` of each text; equal texts have equal ones."""
    gap = b"\0" * WINDOW
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + WINDOW) - sizes
    # The seven bytes that end at each place, as one number.
    eight = np.ndarray((len(data) - WINDOW,), "<u8", data.tobytes() + b"\0", 0, (1,))
    windows = mix((eight << np.uint64(8)) + np.uint64(1))
    rolling = np.concatenate((np.zeros(WINDOW - 1, np.uint64), windows, np.zeros(1, np.uint64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(rolling)))

    level = np.zeros(len(texts), np.int64)
    while (long := sizes >> level > CHUNKS).any():
        level[long] += 1
    inside = np.repeat(np.arange(len(texts)), sizes)
    places = np.arange(len(inside)) + (starts - (np.cumsum(sizes) - sizes))[inside]
    values = rolling[places]

    signatures = []
    for more in (0, 1):
        mask = ((np.uint64(1) << (level + more).astype(np.uint64)) - np.uint64(1))[inside]
        cut = (values & mask) == mask
        places, inside, values = places[cut], inside[cut], values[cut]
        signatures.append(_signature(places, inside, starts, sizes, sums))
    return [f"{1 << k}:{a}:{b}" for k, a, b in zip(level.tolist(), *signatures)]


def _signature(places, inside, starts, sizes, sums) -> list[str]:
    """A character for each chunk: up to each cut, and from the last cut to the end of the text."""
    number = np.arange(len(places)) - np.searchsorted(inside, inside)
    keep = number < LONGEST - 1
    ends, owner = places[keep] + 1, inside[keep]
    filled = np.flatnonzero(sizes > 0)
    ends = np.concatenate((ends, (starts + sizes)[filled]))
    owner = np.concatenate((owner, filled))
    order = np.lexsort((ends, owner))
    ends, owner = ends[order], owner[order]
    begins = np.concatenate(([0], ends[:-1]))
    head = np.concatenate(([True], owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, bool)
    begins[head] = starts[owner[head]]
    real = ends > begins
    ends, begins, owner = ends[real], begins[real], owner[real]
    letters = _LETTERS[(mix(sums[ends] - sums[begins]) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
    bounds = np.searchsorted(owner, np.arange(len(starts) + 1)).tolist()
    return [letters[a:b] for a, b in zip(bounds, bounds[1:])]


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Edit distance of each pair of strings of at most 64 characters.

    Bit-parallel: the rows of a pair's distance table are the bits of a number,
    and one step handles the next column of all pairs.
    """
    n = len(left)
    a, b = (np.array([x.encode().ljust(LONGEST, b"\0") for x in side], f"S{LONGEST}") for side in (left, right))
    a, b = (x.view(np.uint8).reshape(n, LONGEST) for x in (a, b))
    m, width = (np.fromiter(map(len, side), np.int64, n) for side in (left, right))
    match = np.zeros((n, 128), np.uint64)
    rows = np.arange(n)
    for i in range(LONGEST):
        own = np.flatnonzero(i < m)
        match[own, a[own, i]] |= np.uint64(1 << i)
    one = np.uint64(1)
    last = one << np.maximum(m - 1, 0).astype(np.uint64)
    up, down, score = np.full(n, 2**64 - 1, np.uint64), np.zeros(n, np.uint64), m.copy()
    for j in range(int(width.max(initial=0))):
        eq = match[rows, b[:, j]]
        same = (((eq & up) + up) ^ up) | eq | down
        rise, fall = down | ~(same | up), same & up
        live = j < width
        score += (live & ((rise & last) != 0)).astype(np.int64) - (live & ((fall & last) != 0))
        rise, fall = (rise << one) | one, fall << one
        up, down = np.where(live, fall | ~(same | rise), up), np.where(live, rise & same, down)
    return np.where(m == 0, width, score)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness of each pair of fingerprints, 0 to 1; 0 if their chunk sizes are more than a factor 2 apart."""
    pairs, best = [], np.zeros(len(left))
    for i, (x, y) in enumerate(zip(left, right)):
        if x == y:
            best[i] = 1.0
            continue
        (k, *a), (l, *b) = x.split(":"), y.split(":")
        k, l = int(k), int(l)
        sides = [(a[0], b[0]), (a[1], b[1])] if k == l else [(a[1], b[0])] if l == 2 * k else [(a[0], b[1])] if k == 2 * l else []
        pairs += [(i, p, q) for p, q in sides if p and q]
    if pairs:
        at, p, q = map(list, zip(*pairs))
        longest = np.maximum([len(x) for x in p], [len(x) for x in q])
        np.maximum.at(best, np.array(at), 1 - edit_distances(p, q) / longest)
    return best


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of the following text."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_RESULT = """doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,
near_edited double, near_next double"""


def _compare(doc_ids: pa.Array, texts: list[str], following: list[str], own: list[str], after: list[str]) -> dict:
    changed = [edited(t, f).encode() for t, f in zip(texts, following)]
    marks = fingerprints(changed)
    return dict(zip(_COLUMNS, [
        doc_ids,
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t).hexdigest() for t in changed], pa.string()),
        pa.array(own, pa.string()),
        pa.array(marks, pa.string()),
        pa.array(likeness(own, marks)),
        pa.array(likeness(own, after)),
    ]))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text, of the text edited with the next one, and how alike they are.

    The next text is that of the next row by ascending ``doc_id`` (null first,
    equal ids by text), after the last row the first one. Returns a row for
    each row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``. A null text is
    empty; two empty texts are alike. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held = TaskContext.get().partitionId(), None, None
        for rows in slices(batches):
            texts = [t or "" for t in rows["text"].to_pylist()]
            marks = fingerprints([t.encode() for t in texts])
            doc_ids = rows["doc_id"]
            if first is None:
                first = texts[0]
            else:
                doc_ids = pa.concat_arrays([held[0], doc_ids])
                texts, marks = [held[1], *texts], [held[2], *marks]
            held = doc_ids.slice(len(doc_ids) - 1), texts[-1], marks[-1]
            if len(texts) > 1:
                done = _compare(doc_ids.slice(0, len(doc_ids) - 1), texts[:-1], texts[1:], marks[:-1], marks[1:])
                empty = pa.nulls(len(texts) - 1, pa.string())
                yield pa.RecordBatch.from_pydict(
                    done | {"part": pa.array([None] * (len(texts) - 1), pa.int32()), "first_text": empty, "last_text": empty}
                )
        if held:
            row = dict.fromkeys(_COLUMNS) | {"doc_id": held[0][0].as_py(), "part": part, "first_text": first, "last_text": held[1]}
            yield pa.RecordBatch.from_pylist([row], schema=_EDGE_ARROW)

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "last_text"):
            texts, following = rows["last_text"].to_pylist(), rows["following"].to_pylist()
            marks = [fingerprints([t.encode() for t in side]) for side in (texts, following)]
            yield pa.RecordBatch.from_pydict(_compare(rows["doc_id"], texts, following, *marks))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    done = materialize(ordered.mapInArrow(run, f"{_RESULT}, part int, first_text string, last_text string"), "neighbours")
    # The last text of each sorted part meets the first one of the next part.
    ends = done.where("part is not null")
    parts = sorted(part for (part,) in ends.select("part").collect())  # one for each task
    following = [(a, b) for a, b in zip(parts, parts[1:] + parts[:1])]
    links = docs.sparkSession.createDataFrame(following, "part int, next_part int")
    firsts = ends.select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    joined = ends.join(links, "part").join(firsts, "next_part").select("doc_id", "last_text", "following")
    return done.where("part is null").select(*_COLUMNS).unionByName(joined.mapInArrow(join_ends, _RESULT))


_EDGE_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string()),
])


def corpus_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and how alike each is to its edited text and to the next document."""
    return compare_neighbours(read_table(spark, root, "documents"))
