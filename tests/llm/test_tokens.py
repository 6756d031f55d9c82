"""Token ids against the libraries' own encoders, and round trips through files and sequences."""

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from pulsegrid.llm.byte_bpe import ByteBPE, encode_decode
from pulsegrid.llm.packing import cut_pieces, pack_documents
from pulsegrid.llm.token_files import PerfectHash, fetch_documents, read_token_digests, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranked(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return path, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def merged(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return path, lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_ids_and_decoded_bytes(odd_docs, odd_rows, ranked):
    path, library = ranked
    found = sorted((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256, tuple(r.ids)) for r in encode_decode(odd_docs, path).collect())
    expected = []
    for doc_id, text in odd_rows:
        ids = library.encode_ordinary(text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode()))
        expected.append((doc_id, len(ids), *digests, tuple(ids)))
    assert found == sorted(expected)


def test_characters_split_over_tokens(ranked):
    bpe = ByteBPE(ranked[0])
    ids, starts = bpe.encode(["a\U0001f9ffb", "", "ꙮ"])
    assert [bpe.decode(ids[a:b]).decode() for a, b in zip(starts, starts[1:])] == ["a\U0001f9ffb", "", "ꙮ"]
    assert bpe.offsets(ids[: starts[1]])[-1] == 6


def test_token_files(spark, odd_docs, odd_rows, merged, tmp_path):
    path, encode = merged
    write_token_files(odd_docs, str(tmp_path / "ids"), path)
    found = [tuple(r) for r in read_token_digests(spark, str(tmp_path / "ids")).collect()]
    expected, before = [], 0
    for doc_id, text in sorted(odd_rows, key=lambda r: (r[0], r[1] or "")):
        ids = encode(text or "")
        expected.append((doc_id, before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        before += len(ids)
    assert sorted(found) == expected

    wanted = [odd_rows[0][0], odd_rows[1][0], 1, 10**9]
    fetched = sorted((r.doc_id, r.ids) for r in fetch_documents(spark, str(tmp_path / "ids"), wanted).collect())
    assert fetched == sorted((i, encode(t or "")) for i, t in odd_rows if i in wanted)


def test_token_files_without_rows_or_ids(spark, no_docs, null_id_docs, merged, tmp_path):
    write_token_files(no_docs, str(tmp_path / "none"), merged[0])
    assert read_token_digests(spark, str(tmp_path / "none")).count() == 0
    write_token_files(null_id_docs, str(tmp_path / "null"), merged[0])
    assert sorted(str(r.doc_id) for r in read_token_digests(spark, str(tmp_path / "null")).collect()) == ["4", "5", "None", "None"]


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 2**64, 5000, dtype=np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_packing(odd_docs, odd_rows, merged):
    path, encode = merged
    pieces = pack_documents(odd_docs, path).collect()
    texts = defaultdict(list)
    for doc_id, text in odd_rows:
        texts[doc_id].append(encode(text or ""))
    ids_of = defaultdict(lambda: defaultdict(list))
    for p in pieces:
        assert p.length * 4 == len(p.ids)
        ids_of[p.doc_id][p.start].append(np.frombuffer(bytes(p.ids), "<u4").tolist())
    for doc_id, copies in texts.items():  # copies of a row are cut alike
        whole = [x for start in sorted(ids_of[doc_id]) for x in ids_of[doc_id][start][0]]
        assert whole == copies[0] and {len(x) for x in ids_of[doc_id].values()} == {len(copies)}

    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    padding = 0
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
        padding += 0 if ends[-1].bit_count() == 1 else 1024 - ends[-1]
    assert sorted(sequences) == list(range(len(sequences)))
    assert padding < 0.05 * sum(p.length for p in pieces)


def test_packing_without_rows(no_docs, merged):
    assert pack_documents(no_docs, merged[0]).count() == 0


def test_pieces_cover_documents():
    sizes = np.array([1, 16, 17, 1023, 1024, 1025, 5000])
    owner, start, length, share = cut_pieces(sizes, 1024, 16)
    assert (np.bincount(owner, length) == sizes).all() and (length <= share).all()
    assert [start[owner == i][0] for i in range(7)] == [0] * 7
