"""License notices in texts, found by an exact set-similarity join.

Known notices are sets of words. Their words are put in one order, rarest in
the corpus first. A text is cut into overlapping blocks of words; a block that
holds at least a share ``threshold`` of a notice's words must hold one of the
notice's few rarest ones (the prefix), so only blocks with such a word are
looked at. A block with too few words (length) or too few words of the notice
left after its first match (position) falls out before its words are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.tables import read_table
from pulsegrid.llm.text_arrays import lower_ascii, ranges, slices, text_bytes, word_hashes

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""License names that count wherever their words stand one after the other."""

NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-notice",
    "licensed under the apache license version 2 0": "apache-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
    "subject to the terms of the mozilla public license v 2 0": "mpl-notice",
}
"""Wordings of license notices; a block of text can differ a little from them."""

BLOCK_WORDS = 64
"""Words in a block; blocks start every half of that, and a notice has no more words than that half."""

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SCHEMA = """doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,
score double, notices array<struct<label: string, block_start: long, containment: double>>"""


@dataclass
class _Template:
    """A notice: its label, the numbers of its words by rarity, and the words in reading order if it is a phrase."""

    label: str
    words: np.ndarray
    needed: int
    phrase: np.ndarray | None


def _vocabulary() -> tuple[np.ndarray, list[tuple[str, bool, np.ndarray]]]:
    """Hashes of all words of the notices, sorted, and each notice's label, kind and words by their number."""
    texts = [*PHRASES, *NOTICES]
    data, starts = text_bytes(pa.array(texts))
    hashes, of_text = word_hashes(data, starts, _IN_WORD)
    known = np.unique(hashes)
    labels = [*PHRASES.values(), *NOTICES.values()]
    words = [np.searchsorted(known, hashes[a:b]) for a, b in zip(of_text, of_text[1:])]
    return known, [(label, i < len(PHRASES), w) for i, (label, w) in enumerate(zip(labels, words))]


class _Words:
    """The words of a slice of texts, and which of them occur in notices."""

    def __init__(self, texts: pa.Array, known: np.ndarray) -> None:
        data, starts = text_bytes(texts)
        hashes, self.of_text = word_hashes(lower_ascii(data), starts, _IN_WORD)
        likely = np.zeros(1 << 16, bool)
        likely[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
        places = np.flatnonzero(likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        numbers = np.minimum(np.searchsorted(known, hashes[places]), len(known) - 1)
        same = known[numbers] == hashes[places]
        self.places, self.numbers = places[same], numbers[same]


def count_words(docs: DataFrame) -> np.ndarray:
    """How often each word of the notices stands in all texts."""
    known, _ = _vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for rows in slices(batches):
            total += np.bincount(_Words(rows["text"], known).numbers, minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "places"])

    sums = docs.select("text").mapInArrow(run, "word long, places long").groupBy("word").agg(F.sum("places"))
    total = np.zeros(len(known), np.int64)
    for word, places in sums.collect():  # a row for each word of the notices
        total[word] = places
    return total


def _blocks_with(words: _Words, template: _Template, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks that hold enough of a notice: text, first word in the text, share of the notice's words."""
    half = BLOCK_WORDS // 2
    rarity = np.full(words.numbers.max(initial=-1) + 2, -1)
    small = template.words[template.words < len(rarity)]
    rarity[small] = np.flatnonzero(template.words < len(rarity))
    rank = rarity[words.numbers]
    own = rank >= 0
    places, rank, text = words.places[own], rank[own], owner[own]
    inside = places - words.of_text[text]
    prefix = rank <= len(template.words) - template.needed
    blocks = np.concatenate((inside[prefix] // half, inside[prefix] // half - 1))
    texts = np.tile(text[prefix], 2)
    real = blocks >= 0
    pairs = np.unique(np.stack((texts[real], blocks[real])), axis=1)
    texts, first = pairs[0], pairs[1] * half
    size = np.minimum(words.of_text[texts + 1] - words.of_text[texts] - first, BLOCK_WORDS)
    texts, first = texts[size >= template.needed], first[size >= template.needed]
    low = words.of_text[texts] + first
    high = np.minimum(low + BLOCK_WORDS, words.of_text[texts + 1])
    at, block = ranges(np.searchsorted(places, low), np.searchsorted(places, high))
    m = len(template.words)
    best = np.full(len(texts), m)
    np.minimum.at(best, block, rank[at])
    can = (m - best >= template.needed)[block]
    found = np.unique(block[can] * m + rank[at[can]]) // m
    count = np.bincount(found, minlength=len(texts))
    enough = count >= template.needed
    return texts[enough], first[enough], count[enough] / m


def scan_licenses(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """License names and notices in every text.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_base``
    (places where a license name's words stand one after the other),
    ``first_word`` and ``last_word`` (their first and last start, in words from
    0; null without any), ``base_labels`` (of those names), ``labels`` (of the
    notices too), ``score`` (largest share of a notice's words in a block that
    met the threshold, else 0) and ``notices`` (each such block). Labels are
    distinct, sorted and joined by commas. A null or empty text has no words
    and no labels. Other columns are not read.
    """
    known, notices = _vocabulary()
    places = count_words(docs)
    templates = []
    for label, is_phrase, words in notices:
        distinct = np.unique(words)
        by_rarity = distinct[np.argsort(places[distinct], kind="stable")]
        needed = len(distinct) if is_phrase else math.ceil(threshold * len(distinct))
        templates.append(_Template(label, by_rarity, needed, words if is_phrase else None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = _Words(rows["text"], known)
            n = rows.num_rows
            owner = np.searchsorted(words.of_text, words.places, side="right") - 1
            number_at = dict(zip(words.places.tolist(), words.numbers.tolist()))
            names: list[list[tuple[int, str]]] = [[] for _ in range(n)]
            found: list[list[dict]] = [[] for _ in range(n)]
            for template in templates:
                texts, first, share = _blocks_with(words, template, owner)
                if template.phrase is None:
                    for t, f, s in zip(texts.tolist(), first.tolist(), share.tolist()):
                        found[t].append({"label": template.label, "block_start": f, "containment": s})
                    continue
                phrase, seen = template.phrase.tolist(), set()
                for t, f in zip(texts.tolist(), first.tolist()):
                    base, end = int(words.of_text[t]), int(words.of_text[t + 1])
                    low, high = np.searchsorted(words.places, (base + f, min(base + f + BLOCK_WORDS, end)))
                    for p in words.places[low:high][words.numbers[low:high] == phrase[0]].tolist():
                        whole = p + len(phrase) <= end and all(number_at.get(p + i) == w for i, w in enumerate(phrase))
                        if whole and p not in seen:
                            seen.add(p)
                            names[t].append((p - base, template.label))
            starts = [[p for p, _ in x] for x in names]
            base_labels = [{label for _, label in x} for x in names]
            columns = {
                "doc_id": rows["doc_id"],
                "n_words": pa.array(np.diff(words.of_text)),
                "n_base": pa.array([len(x) for x in names], pa.int64()),
                "first_word": pa.array([min(x, default=None) for x in starts], pa.int64()),
                "last_word": pa.array([max(x, default=None) for x in starts], pa.int64()),
                "base_labels": pa.array([",".join(sorted(x)) for x in base_labels], pa.string()),
                "labels": pa.array(
                    [",".join(sorted(a | {y["label"] for y in b})) for a, b in zip(base_labels, found)], pa.string()
                ),
                "score": pa.array(
                    [1.0 if a else max((y["containment"] for y in b), default=0.0) for a, b in zip(names, found)],
                    pa.float64(),
                ),
                "notices": pa.array(found, _NOTICES_TYPE),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


_NOTICES_TYPE = pa.list_(
    pa.struct([("label", pa.string()), ("block_start", pa.int64()), ("containment", pa.float64())])
)


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in all documents."""
    return scan_licenses(read_table(spark, root, "documents")).drop("notices")

