"""Toxicity scores of texts whose insults may be disguised.

Words written with digits and signs for letters, with gaps between their
letters or with letters drawn out are restored first: each such word is a
lattice in which every character stands for itself or for a letter, and the best
path under a character model of the corpus is taken (Viterbi). The restored text
is then scored by words and word beginnings that mark toxic texts among the
labelled ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.labelled import fold, training_rows
from pulsegrid.llm.tables import read_table
from pulsegrid.llm.text_arrays import _BYTE_AT, lower_ascii, mix, slices, text_bytes
from pulsegrid.session import materialize

STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
"""Letters that a digit or sign can stand for."""
AS_WRITTEN = math.log(0.1)
"""Log-probability that such a digit or sign inside a word stands for itself."""
AFTER_NUMBERS = "st nd rd th am pm".split()
"""Endings that make a word of a number: ordinals and times of day."""

TRAINING_ROWS = 20_000
"""Labelled rows from which the marks of toxic texts are learnt at most."""
LEAST_EVIDENCE = 14.0
"""Log-likelihood ratio between a mark's share of toxic texts and that of all texts, so that few marks are chance."""
BEGINNINGS = (4, 5, 6, 7)
"""Bytes of a word's beginning that count as a mark, besides the whole word."""
TOXIC = 0.3
FOUND = 0.995
"""Share of the toxic training texts with a sure enough mark that are to be called toxic."""
FOLDS, HELD_OUT = 4, 2

_SIGNS = "@$!|+€£"
_NUMBER = rf"[0-9]++(?:{'|'.join(AFTER_NUMBERS)})(?![^\W_])"
_MIXED = rf"(?<![^\W_])(?<![{_SIGNS}])(?!{_NUMBER})(?=[a-z]*+[0-9{_SIGNS}]++[a-z])[a-z0-9{_SIGNS}]{{3,}}"
_SPACED = r"(?<![^\W_])[a-z0-9@$!](?:[ .\-_*][a-z0-9@$!]){3,}(?![^\W_])"
_DRAWN = r"(?<![^\W\d_])[a-z]*([a-z])\1\1[a-z]*"
_DISGUISED = re.compile(f"{_SPACED}|{_MIXED}|{_DRAWN}", re.IGNORECASE | re.ASCII)
_GAPS = str.maketrans("", "", " .-_*")

_SYMBOLS = 27
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after the two before it, counted over all texts.

    Letters are a to z; 0 stands for anything else.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for rows in slices(batches):
            s = _SYMBOL[lower_ascii(text_bytes(rows["text"])[0])]
            total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["letters", "places"])

    counts = docs.select("text").mapInArrow(run, "letters long, places long").groupBy("letters").agg(F.sum("places"))
    total = np.full(_SYMBOLS**3, 0.5)
    for letters, places in counts.collect():  # 27**3 rows at most
        total[letters] += places
    total = total.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(total / total.sum(axis=2, keepdims=True)).astype(np.float32)


def readings(character: str, times: int) -> list[tuple[str, float]]:
    """What a character written ``times`` times in a row may stand for, each with its log-probability.

    Letters that are drawn out (three or more) stand for one or two. A digit or
    sign that stands for itself keeps its number.
    """
    lengths = (1, 2) if times > 2 else (times,)
    if character not in STANDS_FOR:
        return [(character * n, 0.0) for n in (lengths if character.isalpha() else (times,))]
    letters = [(letter * n, 0.0) for letter in STANDS_FOR[character] for n in lengths]
    return [*letters, (character * times, AS_WRITTEN * times)]


class Restorer:
    """Finds disguised words and restores them under a character model."""

    def __init__(self, model: np.ndarray) -> None:
        self._model = model.tolist()
        self._short = lru_cache(200_000)(self._word)

    def word(self, word: str) -> str:
        """The likeliest reading of a word, without the gaps between its letters; a word without letters stays."""
        return self._short(word) if len(word) <= 64 else self._word(word)  # keeps the cache small

    def _word(self, word: str) -> str:
        written = word.lower().translate(_GAPS)
        if not re.search("[a-z]", written):
            return word
        model = self._model
        # The best path to each pair of last letters: its score and its readings, the last one first.
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", written):
            found: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for reading, cost in readings(run[1], len(run[0])):
                symbols = [ord(c) - 96 if "a" <= c <= "z" else 0 for c in reading]
                for (x, y), (score, path) in best.items():
                    total = score + cost
                    for c in symbols:
                        total += model[x][y][c]
                        x, y = y, c
                    if (x, y) not in found or total > found[x, y][0]:
                        found[x, y] = total, (path, reading)
            best = found
        _, path = max(best.items(), key=lambda b: b[1][0] + model[b[0][0]][b[0][1]][0])[1]
        parts = []
        while path:
            path, reading = path
            parts.append(reading)
        return "".join(reversed(parts))

    def text(self, text: str) -> str:
        """The text with its disguised words restored."""
        return _DISGUISED.sub(lambda m: self.word(m[0]), text)


def word_marks(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, the number of the word that each is from, and the text of each word."""
    data, starts = text_bytes(pa.array(texts, pa.string()))
    data = lower_ascii(data)
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    first[heads] = inside[heads]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = data[inside]
    at = (np.cumsum(inside) - 1)[begins]
    sizes = np.diff(np.append(at, len(letters)))
    place = np.minimum(np.arange(len(letters)) - np.repeat(at, sizes), 255)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_AT[(place << 8) | letters])))
    owner = np.searchsorted(starts, begins, side="right") - 1
    hashes, words = [mix(sums[at + sizes] - sums[at])], [np.arange(len(at))]
    for size in BEGINNINGS:
        long = np.flatnonzero(sizes > size)
        hashes.append(mix(sums[at[long] + size] - sums[at[long]] + np.uint64(size)))
        words.append(long)
    return np.concatenate(hashes), np.concatenate(words), owner


def marks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the words and word beginnings of each text, and the text of each."""
    hashes, words, owner = word_marks(texts)
    owners = owner[words]
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def _evidence(toxic: int, texts: int, usual: float) -> float:
    """Log-likelihood ratio of ``toxic`` out of ``texts`` at their own share against the usual one."""
    clean = texts - toxic
    return toxic * math.log(toxic / texts / usual) + (clean * math.log(clean / texts / (1 - usual)) if clean else 0)


_ALL = 0
"""Stands for all texts among the counted marks."""


def toxic_marks(training: DataFrame, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of toxic texts, sorted by hash, and the share of toxic ones among the labelled texts with each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for rows in slices(batches):
            found, owner = marks([restorer.text(t or "") for t in rows["text"].to_pylist()])
            target = rows["target"].to_numpy()
            toxic = target[owner]
            distinct, number = np.unique(found, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(distinct.view(np.int64), _ALL)),
                    pa.array(np.append(np.bincount(number, toxic, minlength=len(distinct)), target.sum()).astype(np.int64)),
                    pa.array(np.append(np.bincount(number, minlength=len(distinct)), len(target))),
                ],
                ["mark", "toxic", "texts"],
            )

    counts = training.mapInArrow(run, "mark long, toxic long, texts long")
    sums = counts.groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    rows = sums.where((F.col("mark") == _ALL) | (F.col("toxic") > 3)).collect()  # bounded by the sample
    every, toxic_texts = next(((n, t) for mark, t, n in rows if mark == _ALL), (0, 0))
    usual = toxic_texts / max(every, 1)
    rows = [
        (mark, t / (n + 1))
        for mark, t, n in rows
        if mark != _ALL and t > usual * n and _evidence(t, n, usual) >= LEAST_EVIDENCE
    ]
    hashes = np.array([m for m, _ in rows], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.minimum(np.array([s for _, s in rows], float), 0.999)[order]


def marked(texts: list[str], known: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odds of each text's surest mark, and the part of its words that are marked."""
    found, word, owner = word_marks(texts)
    at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
    hit = known[at] == found if len(known) else np.zeros(len(found), bool)
    sure, surest = np.zeros(len(owner)), np.zeros(len(texts))
    np.maximum.at(sure, word[hit], share[at[hit]])
    np.maximum.at(surest, owner, sure)
    with_mark, words = (np.bincount(x, minlength=len(texts)) for x in (owner[sure > 0], owner))
    return surest / (1 - surest), with_mark / np.maximum(words, 1)


def usual_density(training: DataFrame, model: np.ndarray, known: np.ndarray, share: np.ndarray) -> float:
    """Part of a text's words that are marked in a usual toxic text, learnt from the training rows.

    Nearly all toxic training texts (``FOUND``) with a sure enough mark are called toxic
    at twice this density. The marks were learnt from these very texts, so others hold fewer of them.
    """
    least_odds = TOXIC / (1 - TOXIC)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for rows in slices(batches):
            odds, density = marked([restorer.text(t or "") for t in rows["text"].to_pylist()], known, share)
            yield pa.RecordBatch.from_arrays([pa.array((density * odds / least_odds)[odds >= least_odds])], ["reached"])

    toxic = training.where("target = 1").select("text").mapInArrow(run, "reached double")
    return (toxic.agg(F.percentile("reached", F.lit(1 - FOUND))).first()[0] or 2.0) / 2


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """Score all texts for toxicity; higher means that label 1 is likelier.

    The score is the chance that the surest mark in the restored text is right.
    Its odds are those of the labelled texts with the mark, and less where few of
    the text's words are marked than is usual in toxic ones: long clean texts
    have an odd mark by chance.
    Returns for each row ``doc_id``, ``held_out`` (its label is never
    learnt), ``score``, ``predicted`` (1 from a score of 0.3 on) and
    ``n_restored`` (disguised words). Only the text is looked at. Null and empty
    texts score 0, as do all texts without labelled rows to learn from. A null
    ``doc_id`` isn't held out.
    """
    model = character_model(docs)
    training = materialize(training_rows(docs, labels, "toxic", FOLDS, HELD_OUT, limit), "toxicity-training")
    known, share = toxic_marks(training, model)
    dense = usual_density(training, model, known, share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for rows in slices(batches):
            texts = [t or "" for t in rows["text"].to_pylist()]
            changes = [_DISGUISED.subn(lambda m: restorer.word(m[0]), t) for t in texts]
            odds, density = marked([t for t, _ in changes], known, share)
            odds *= np.minimum(density / dense, 1)
            score = odds / (1 + odds)
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"], rows["held_out"], pa.array(score), pa.array((score >= TOXIC).astype(np.int32)),
                    pa.array([n for _, n in changes], pa.int64()),
                ],
                ["doc_id", "held_out", "score", "predicted", "n_restored"],
            )

    held_out = F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out")
    return docs.select("doc_id", "text", held_out).mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int, n_restored long"
    )


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
