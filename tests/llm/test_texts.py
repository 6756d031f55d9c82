"""License names, fingerprints and classifiers of texts, and the whole pipeline."""

import hashlib
import itertools
import random
import re

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm.byte_bpe import load_vocabulary
from pulsegrid.llm.license_scan import PHRASES, scan_licenses
from pulsegrid.llm.piecewise_hash import compare_neighbours, edit_distances, fingerprints, likeness
from pulsegrid.llm.quality import corpus_quality, score_quality
from pulsegrid.llm.toxicity import Restorer, character_model, corpus_toxicity, readings, score_toxicity


def _names(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = [(i, n) for i in range(len(words)) for p, n in PHRASES.items() if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({n for _, n in found}))


def test_license_names(odd_docs, odd_rows, no_docs):
    found = scan_licenses(odd_docs).collect()
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found)
    assert got == sorted((i, *_names(t)) for i, t in odd_rows)
    assert scan_licenses(no_docs).count() == 0


def test_license_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person who obtains a copy of this software"
    rows = [(1, "word " * 100 + notice + " word" * 100), (2, "free software to copy"), (3, None)]
    found = {r.doc_id: (r.labels, r.base_labels) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("mit-notice", ""), 2: ("", ""), 3: ("", "")}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distances():
    letters = random.Random(6)
    left = ["".join(letters.choice("abc") for _ in range(letters.randint(0, 64))) for _ in range(300)]
    right = left[5:] + left[:5]
    assert edit_distances(left, right).tolist() == [_distance(a, b) for a, b in zip(left, right)]


def test_neighbours(odd_docs, odd_rows, no_docs):
    rows = sorted(odd_rows, key=lambda r: (r[0], r[1] or ""))
    expected = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        quarter = len(text) // 4
        changed = (text[: len(text) - quarter] + following[:quarter]).encode()
        marks = fingerprints([text.encode(), changed, following.encode()])
        near = likeness([marks[0]] * 2, marks[1:]).tolist()
        expected.append((doc_id, len(text), hashlib.sha256(changed).hexdigest(), *marks[:2], *near))
    assert sorted(map(tuple, compare_neighbours(odd_docs).collect())) == sorted(expected)
    assert compare_neighbours(no_docs).count() == 0


def _held_out(scores, labels, target):
    rows = scores.join(labels, "doc_id").where(F.col("held_out") & F.col(target).isNotNull()).select("score", "predicted", target).collect()
    good, bad = ([r.score for r in rows if r[2] == k] for k in (1, 0))
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    return ranked, sum(r.predicted == r[2] for r in rows) / len(rows)


@pytest.mark.parametrize("job, target, ranked, right", [(corpus_quality, "quality", 0.98, 0.95), (corpus_toxicity, "toxic", 0.9, 0.9)])
def test_held_out_labels(spark, data_dir, job, target, ranked, right):
    folder = f"{data_dir}/sf0.1"
    found = _held_out(job(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), target)
    assert found[0] >= ranked and found[1] >= right


def test_toxic_texts_are_found_in_all_languages(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id")
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = corpus_toxicity(spark, folder).where("held_out").join(toxic, "doc_id").join(languages, "doc_id")
    found = {r.lang: (r.found, r.texts) for r in rows.groupBy("lang").agg(F.sum("predicted").alias("found"), F.count("*").alias("texts")).collect()}
    assert len(found) == 4 and all(n >= 0.9 * texts for n, texts in found.values()), found


def test_scores_of_odd_rows(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(3, 1, None), (None, 0, 1), (10, None, 0)], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        for known in (labels, labels.where("false")):
            found = score(odd_docs, known).collect()
            assert len(found) == len(odd_rows) and all(0 <= r.score <= 1 for r in found)
        assert score(no_docs, labels).count() == 0


def test_disguised_words(spark, data_dir):
    """The disguised words are made up for the test."""
    restore = Restorer(character_model(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))).text
    assert restore("a l0ser, s t u p i d and p@thetic, looooser") == "a loser, stupid and pathetic, loser"
    assert restore("mail8 at 10:30, version 2.0") == "mail8 at 10:30, version 2.0"


def test_numbers_stay_as_written(spark, data_dir):
    restore = Restorer(character_model(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))).text
    text = "the 3rd and 4th at 8am, 11pm, 1 0 0 0 or !!!!"
    assert restore(text) == text


def test_best_reading_among_all():
    """The path found equals that of a search through all readings, under a random character model."""
    model = np.log(np.random.default_rng(4).dirichlet(np.ones(27), (27, 27)))
    letters, restorer = random.Random(8), Restorer(model)

    def score(path):
        total, x, y = sum(cost for _, cost in path), 0, 0
        for c in "".join(r for r, _ in path) + " ":
            c = ord(c) - 96 if "a" <= c <= "z" else 0
            total, x, y = total + model[x][y][c], y, c
        return total

    for _ in range(300):
        word = "x" + "".join(letters.choice("ab01$|2") * letters.choice((1, 1, 2, 4)) for _ in range(5))
        runs = [readings(c, len(list(own))) for c, own in itertools.groupby(word)]
        best = max(itertools.product(*runs), key=score)
        assert restorer.word(word) == "".join(r for r, _ in best)


def test_long_disguised_words():
    """The words are made up for the test; each is read whole, in time that grows with its length."""
    restorer = Restorer(np.zeros((27, 27, 27)))
    assert restorer.text("s0" * 50_000) == "so" * 50_000
    assert restorer.text("!" * 100_000) == "!" * 100_000
    assert restorer.text(" ".join("so" * 50_000)) == "so" * 50_000


def test_pipeline_stages(spark, odd_docs, odd_rows, data_dir):
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = [r.doc_id for r in docs.collect()]
    assert len(kept) == len(set(kept)) < len(odd_rows)
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, "").collect()} == set(kept)


def test_pipeline_returns_the_tokens(spark, vocabularies):
    docs = spark.createDataFrame([(1, "some words " * 900), (2, "a é \U0001f600"), (3, "")], "doc_id long, text string")
    bpe, ids = load_vocabulary(f"{vocabularies}/byte_bpe_50k.json"), {}
    for piece in sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda p: (p.doc_id, p.start)):
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(bytes(piece.ids), "<u4"))
    assert {i: bpe.decode(np.array(x[:-1], np.int64)).decode() for i, x in ids.items()} == {r.doc_id: r.text for r in docs.collect()}


def test_pipeline_on_documents(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 100 < pieces.select("doc_id").distinct().count() < 200
