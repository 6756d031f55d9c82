"""Exact copies, near copies and repeated passages against plain comparison of all texts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from support import assert_same_rows

import corpus_pipeline
from pulsegrid.llm import repeated_spans
from pulsegrid.llm.exact_dedup import CORPUS_COPIES_SQL, corpus_copies, find_copies
from pulsegrid.llm.repeated_spans import remove_repeats
from pulsegrid.llm.suffix_array import suffix_array


def _copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


@pytest.mark.parametrize("bucket_keys", [2, 1000])
def test_exact_copies(odd_docs, odd_rows, bucket_keys):
    assert sorted(map(tuple, find_copies(odd_docs, bucket_keys).collect())) == _copies(odd_rows)


def test_exact_copies_against_sql(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        assert_same_rows(corpus_copies(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", CORPUS_COPIES_SQL)


def test_exact_copies_with_null_ids(no_docs, null_id_docs):
    assert find_copies(no_docs).count() == 0
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(null_id_docs).collect()}
    assert found == {(None, 4, 2, False), (4, 4, 2, True), (None, 5, 2, False), (5, 5, 2, True)}


def _components(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(b"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((d, len(s), smallest[r]) for (d, _), s, r in zip(rows, sets, root))


def test_suffix_array():
    random = np.random.default_rng(4)
    for _ in range(2000):
        text = [*random.integers(1, random.choice([2, 3, 4, 12]), random.integers(1, 30)).tolist(), 0]
        assert suffix_array(np.array(text)) == sorted(range(len(text)), key=lambda i: text[i:])


def _kept(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for (doc_id, _), text in zip(rows, texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                covered[i : i + length] = True
        runs = int((np.diff(np.append(False, covered).astype(int)) == 1).sum())
        kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
        result.append((doc_id, len(text), int(covered.sum()), runs, kept))
    return sorted(result)


def test_repeated_passages(odd_docs, odd_rows):
    found = remove_repeats(odd_docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == _kept(odd_rows, 400)
    assert all(len(r.kept_text.encode()) - len(r.kept) in range(7 * r.n_spans + 1) for r in found)


def test_corpus_without_repeated_passages_has_its_texts(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(120))
    rows = [(1, f"first {passage}"), (2, f"{passage} second"), (3, "short"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = repeated_spans.corpus_repeats(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in found} == {1: "first ", 2: " second", 3: "short", 4: ""}
    assert all(r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in found)


def test_passage_that_very_many_texts_share(spark, monkeypatch, tmp_path):
    """Its edges differ in all texts, but no task compares more of them than allowed."""
    letters = np.random.default_rng(7)
    shared, *rest = ("".join(letters.choice(list("abcdefgh "), n)) for n in (900, *letters.integers(150, 700, 120)))
    rows = [(i, a + shared[i % 3 :] + b) for i, (a, b) in enumerate(zip(rest[::2], rest[1::2]))]
    rows += [(100 + i, rows[0][1]) for i in range(30)]
    whole_groups = repeated_spans.whole_groups

    def noted(batches, keys, least_rows):
        for table in whole_groups(batches, keys, least_rows):
            largest = max(Counter(table["leader"].to_pylist()).values())
            (tmp_path / str(largest)).touch()
            yield table

    monkeypatch.setattr(repeated_spans, "whole_groups", noted)
    monkeypatch.setattr(repeated_spans, "MOST_STRETCHES", 20)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == _kept(rows, 400)
    assert all(int(f.name) <= 20 for f in tmp_path.iterdir())


def _without_copies(rows, length):
    """Each string stays where it stands first, going through the texts by their keys."""
    seen, result = set(), []
    for doc_id, _, text in sorted(rows, key=lambda r: r[1]):
        text = text.encode()
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if text[i : i + length] in seen:
                covered[i : i + length] = True
            seen.add(text[i : i + length])
        result.append((doc_id, np.frombuffer(text, np.uint8)[~covered].tobytes()))
    return sorted(result)


@pytest.mark.parametrize("most_stretches", [5, 1000])
def test_one_copy_of_each_passage_stays(spark, odd_rows, monkeypatch, most_stretches):
    monkeypatch.setattr(repeated_spans, "MOST_STRETCHES", most_stretches)
    letters = np.random.default_rng(8)
    words = ["".join(letters.choice(list("abcdefgh"), n)) for n in letters.integers(3, 8, 400)]
    passages = [" ".join(letters.choice(words, 55)) for _ in range(3)]
    texts = {t for _, t in odd_rows if t}
    texts |= {f"{' '.join(letters.choice(words, 30))} {passages[i % 3]} {' '.join(letters.choice(words, 30))}" for i in range(40)}
    docs = spark.createDataFrame(list(enumerate(sorted(texts))), "doc_id long, text string")
    rows = [tuple(r) for r in docs.selectExpr("doc_id", "xxhash64(text)", "text").collect()]
    found = remove_repeats(docs, 200, copies_only=True).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == _without_copies(rows, 200)
    assert [sum(p in r.kept_text for r in found) for p in passages] == [1, 1, 1]


def test_repeated_passages_without_rows(no_docs, null_id_docs):
    assert remove_repeats(no_docs).count() == 0
    found = remove_repeats(null_id_docs, carry=("text",)).collect()
    assert sorted((str(r.doc_id), r.n_bytes == r.n_removed) for r in found) == [("4", True), ("5", True), ("None", True), ("None", True)]


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()
