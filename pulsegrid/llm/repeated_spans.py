"""Removal of long passages that stand more than once in a corpus.

Every string of ``length`` bytes has a leader: the piece of half that length
with the smallest hash in it. Equal strings have equal leaders, so only
stretches of text around equal leaders have to meet. Stretches that are equal
as a whole are repeated as they are; a suffix array of the others tells where
they share long strings, and these are then checked to the byte. Where too many
different stretches have one leader, such as at the edges of a passage that very
many texts share, they are cut by ever longer leaders instead, down to single
strings, so that no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsegrid.llm.suffix_array import suffix_array
from pulsegrid.llm.tables import read_table
from pulsegrid.llm.text_arrays import (
    gram_hashes,
    mix,
    run_hashes,
    slices,
    text_bytes,
    whole_groups,
    window_leaders,
)
from pulsegrid.session import materialize

_PHRASE_GRAM, _PHRASE_WINDOW = 8, 32
"""Phrases end where a piece of 8 bytes has the smallest hash of 32 places."""
LEADER_PART = 4
"""Leaders have this fraction of the strings' length: shorter ones stand further apart, but meet by chance more often."""
MOST_STRETCHES = 1000
"""Different stretches with one leader that are compared in one task at most."""


def _stretches(data: np.ndarray, starts: np.ndarray, length: int, piece: int) -> tuple[np.ndarray, ...]:
    """Runs of places where strings with the same leader of ``piece`` bytes start: text, first start, number of starts, leader, content."""
    grams = gram_hashes(data, piece)
    leaders = window_leaders(grams, length - piece + 1)
    text = np.searchsorted(starts, np.arange(len(leaders)), side="right") - 1
    fits = np.arange(len(leaders)) + length <= starts[text + 1]
    new = fits.copy()
    new[1:] &= (leaders[1:] != leaders[:-1]) | ~fits[:-1] | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    until = np.concatenate((first[1:], [len(leaders)]))
    text = text[first]
    count = np.minimum(until, starts[text + 1] - length + 1) - first
    # The hashes of the first and last string and of the number of strings stand for the whole stretch.
    strings = gram_hashes(data, length)
    content = np.zeros(len(first), np.uint64)
    if len(first):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(strings))))
        content = mix(sums[first + count] - sums[first] + strings[first] * np.uint64(3))
    return text, first - starts[text], count, grams[leaders[first]], content


def shared_strings(stretches: list[bytes], length: int, copies_only: bool = False) -> list[np.ndarray]:
    """For each stretch, the places where a string of ``length`` bytes starts that also starts elsewhere.

    With ``copies_only``, the first place of each string is left out.
    """
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b"".join(stretches), np.uint8)
    # Phrases: runs of bytes that end at places which depend on the bytes around them alone.
    ends = np.unique(window_leaders(gram_hashes(data, _PHRASE_GRAM), _PHRASE_WINDOW))
    phrases = np.unique(np.concatenate((starts[:-1], ends)))
    names, symbols = np.unique(run_hashes(data, phrases), return_inverse=True)
    bounds = np.searchsorted(phrases, starts)
    heads = bounds[1:] + np.arange(len(stretches))  # a separator follows the phrases of each stretch
    text = np.insert(symbols + 2, bounds[1:], 1)
    places = np.insert(phrases, bounds[1:], starts[1:])
    text = np.append(text, 0)
    places = np.append(places, len(data))
    order = np.array(suffix_array(text))

    # Neighbours in the suffix array that share enough whole phrases.
    reach = _PHRASE_GRAM + _PHRASE_WINDOW
    needed = length - 4 * reach
    left, right = order[:-1], order[1:]
    live = np.flatnonzero((text[left] > 1) & (text[left] == text[right]))
    marked = np.zeros(len(text), bool)
    step = np.zeros(len(live), np.int64)
    while len(live):
        a = left[live] + step
        same = (text[a] > 1) & (text[a] == text[right[live] + step])
        live, step, a = live[same], step[same] + 1, a[same]
        enough = places[a + 1] - places[left[live]] >= needed
        marked[left[live[enough]]] = marked[right[live[enough]]] = True
        live, step = live[~enough], step[~enough]

    # Strings that start shortly before such a phrase are compared as a whole.
    near = np.zeros(len(data) + 1, np.int64)
    spots = places[marked]
    np.add.at(near, np.maximum(spots - 2 * reach, 0), 1)
    np.add.at(near, spots + 1, -1)
    fits = np.zeros(len(data), bool)
    fits[np.concatenate([np.arange(a, b - length + 1) for a, b in zip(starts, starts[1:])])] = True
    likely = np.flatnonzero((np.cumsum(near)[:-1] > 0) & fits)
    strings = gram_hashes(data, length)[likely]
    _, original, number, count = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
    repeated = count[number] > 1
    if copies_only:
        repeated[original] = False
    found = likely[repeated]
    cuts = np.searchsorted(found, starts)
    return [found[a:b] - s for a, b, s in zip(cuts, cuts[1:], starts)]


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    if not len(places):
        return []
    cut = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.append(0, cut + 1)].tolist(), places[np.append(cut, len(places) - 1)].tolist()))


def _meet(texts: DataFrame, length: int, piece: int, copies_only: bool, carry: bool = False) -> tuple[DataFrame, DataFrame]:
    """Bring together the stretches of ``texts`` that have the same leader of ``piece`` bytes.

    ``texts`` has ``text_key``, ``text`` and ``begin``, the place of ``text`` in the
    whole text. Returns the ``spans`` of stretches that are repeated as a whole (with ``copies_only``,
    all but the original of each), and the original of each different stretch whose leader others
    have too, with its bytes if ``carry`` is set.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            data, starts = text_bytes(rows["text"])
            if len(data) < length:
                continue
            found = _stretches(data, starts, length, piece)
            # One row for each different stretch of a text, however often the text repeats it.
            order = np.lexsort((found[1], found[4], found[3], found[0]))
            text, first, count, leader, content = (values[order] for values in found)
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (leader[1:] != leader[:-1]) | (content[1:] != content[:-1])
            new = np.flatnonzero(new)
            places = pa.array(first + rows["begin"].to_numpy()[text])
            places = pa.ListArray.from_arrays(np.append(new, len(text)).astype(np.int32), places)
            text, first, count, leader, content = (values[new] for values in (text, first, count, leader, content))
            columns = [
                rows["text_key"].take(pa.array(text)), pa.array(leader.view(np.int64)), pa.array(content.view(np.int64)),
                places, pa.array(count.astype(np.int32)),
            ]
            if carry:
                begins = (first + starts[text]).tolist()
                columns.append(pa.array([data[i : i + n].tobytes() for i, n in zip(begins, (count + length - 1).tolist())], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "text_key long, leader long, content long, places array<long>, starts int" + ", stretch binary" * carry
    names = [c.split()[0] for c in schema.split(", ")]
    stretches = materialize(texts.select("text_key", "begin", "text").mapInArrow(describe, schema), "stretches")
    copies = F.sum(F.size("places")).alias("copies")
    leaders = stretches.groupBy("leader").agg(copies, (F.min("content") < F.max("content")).alias("differ"))
    # Written first, so that the join can split a leader with very many stretches over tasks.
    leaders = materialize(leaders.where("copies > 1").drop("copies"), "leaders")
    met = materialize(stretches.join(leaders, "leader"), "met-stretches")
    first = F.col("places")[0].alias("first")
    original = F.min(F.struct("text_key", first, "starts", *["stretch"] * carry)).alias("original")
    contents = met.groupBy("leader", "content", "differ").agg(copies, original)
    contents = materialize(contents.select("leader", "content", "differ", "copies", "original.*"), "contents")
    again = contents.where("copies > 1").select("leader", "content", F.col("text_key").alias("original_key"), "first")
    whole = met.join(again, ["leader", "content"])
    if copies_only:
        is_original = F.col("text_key") == F.col("original_key")
        left = F.filter("places", lambda place: ~(is_original & (place == F.col("first"))))
        whole = whole.withColumn("places", left)
    runs = F.transform("places", lambda place: F.struct(place.alias("begin"), (place + F.col("starts") - 1).alias("end")))
    return whole.select("text_key", runs.alias("spans")), contents.where("differ").drop("differ")


def repeated_spans(docs: DataFrame, length: int = 400, copies_only: bool = False) -> DataFrame:
    """Where texts have strings of ``length`` bytes that also start anywhere else.

    Returns ``text_key`` (``xxhash64`` of the text) and ``spans``, an array of the
    first and last start of each run of such strings. Equal texts have one key
    and so one row; texts without such strings have none. With ``copies_only``, one
    place of each string is left out: the first in the text with the smallest key.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["leader"], 2000):
            rows = table.combine_chunks()
            found = shared_strings(rows["stretch"].to_pylist(), length, copies_only)
            spans = [
                {"text_key": key, "begin": first + a, "end": first + b}
                for key, first, copies, places in zip(
                    rows["text_key"].to_pylist(), rows["first"].to_pylist(), rows["copies"].to_pylist(), found
                )
                if copies == 1 or copies_only
                for a, b in _runs(places)
            ]
            if spans:
                yield pa.RecordBatch.from_pylist(spans, pa.schema([(c, pa.int64()) for c in ("text_key", "begin", "end")]))

    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_key"))
    whole, contents = _meet(texts.withColumn("begin", F.lit(0).cast("long")), length, length // LEADER_PART, copies_only)
    frequent = contents.groupBy("leader").agg(F.count("*").alias("contents")).where(F.col("contents") > MOST_STRETCHES)
    frequent = materialize(frequent.select("leader", F.lit(True).alias("frequent")), "frequent-leaders")
    # The texts are sent to their stretches once; from here on, stretches carry their bytes.
    stretch = F.expr(f"substring(cast(text AS binary), cast(first AS int) + 1, starts + {length - 1})")
    wanted = contents.join(frequent, "leader", "left")
    cut = texts.join(wanted, "text_key").select("leader", "copies", "text_key", "first", "frequent", stretch.alias("stretch"))
    cut = materialize(cut.dropDuplicates(["text_key", "first"]), "cut-stretches")
    compared = (
        cut.where("frequent IS NULL").drop("frequent")
        .repartition("leader")
        .sortWithinPartitions("leader", "text_key", "first")
        .mapInArrow(compare, "text_key long, begin long, end long")
    )
    if not frequent.isEmpty():
        cut = cut.where("frequent")
        for piece in (length - length // 20, length):  # a leader as long as the string is the string itself
            parts = cut.select("text_key", F.col("first").alias("begin"), F.col("stretch").alias("text"))
            repeated, cut = _meet(parts, length, piece, copies_only, carry=True)
            whole = whole.unionByName(repeated)
    spans = whole.unionByName(compared.select("text_key", F.array(F.struct("begin", "end")).alias("spans"))).distinct()
    return spans.groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(
    docs: DataFrame, length: int = 400, carry: tuple[str, ...] = (), copies_only: bool = False
) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns for each row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept`` (the bytes that are left) and ``kept_text`` (the
    text without the characters of which all bytes were removed). All places of
    a repeated string go, in the same text too; with ``copies_only``, one of them stays
    (as far as no other string's copy covers it). Strings never cross texts. A
    null text is empty. The text of a repeated row is repeated as a whole.
    Columns named in ``carry`` come back in the struct ``row``; others are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            kept, whole, removed, runs, sizes = [], [], [], [], []
            for text, spans in zip(rows["text"].to_pylist(), rows["spans"].to_pylist()):
                text = (text or "").encode()
                merged: list[list[int]] = []
                for begin, end in sorted((s["begin"], s["end"] + length) for s in spans or []):
                    if merged and begin <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([begin, end])
                edges = [0, *(x for run in merged for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                parts = [
                    text[_character_start(text, a) if i else 0 : _character_end(text, b)]
                    for i, (a, b) in enumerate(zip(edges[::2], edges[1::2]))
                    if a < b
                ]
                whole.append(b"".join(parts).decode())
                removed.append(sum(b - a for a, b in merged))
                runs.append(len(merged))
                sizes.append(len(text))
            numbers = (pa.array(x, pa.int64()) for x in (sizes, removed, runs))
            yield pa.RecordBatch.from_arrays(
                [rows["row"], *numbers, pa.array(kept, pa.binary()), pa.array(whole, pa.string())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept", "kept_text"],
            )

    row = F.struct("doc_id", *(c for c in carry if c != "doc_id")).alias("row")
    keyed = docs.select(row, "text", F.xxhash64("text").alias("text_key"))
    found = keyed.join(repeated_spans(docs, length, copies_only), "text_key", "left").select("row", "text", "spans")
    result = StructType([found.schema["row"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        result = result.add(name, "long")
    done = found.mapInArrow(cut, result.add("kept", "binary").add("kept_text", "string"))
    return done.select("row.doc_id", *done.columns) if carry else done.select("row.doc_id", *done.columns[1:])


def _character_start(text: bytes, place: int) -> int:
    """Start of the character that the byte at ``place`` belongs to."""
    while 0 < place < len(text) and text[place] & 0xC0 == 0x80:
        place -= 1
    return place


def _character_end(text: bytes, place: int) -> int:
    """End of the character whose bytes ``place`` cuts, or ``place``."""
    while place < len(text) and text[place] & 0xC0 == 0x80:
        place += 1
    return place


def corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without their repeated strings of 400 bytes.

    ``text`` is the text that is left, so that the result can be read like the table of documents.
    """
    cut = remove_repeats(read_table(spark, root, "documents"))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", digest, F.col("kept_text").alias("text"))
