"""Byte-level BPE: texts to token ids and back.

A text is split into pieces (words with their leading space, numbers, runs of
signs, white space), and every piece is encoded by itself. The split runs on
all characters of a slice at once; the ``tokenizers`` library then encodes
each distinct piece once, and the ids are dealt out to all places where the
piece stands. Decoding looks up the bytes of each id, so a character whose
bytes lie in several tokens comes out whole again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from pulsegrid.llm.tables import read_table
from pulsegrid.llm.text_arrays import mix, ranges, slices

CACHED_PIECES = 500_000
"""Distinct pieces that a Python worker remembers before it starts anew."""

_END, _SPACE, _LETTER, _NUMBER, _SIGN, _UNKNOWN = range(6)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def _printable_bytes() -> list[str]:
    """The character that stands for each byte in vocabularies of this kind.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


BYTE_CHARACTERS = _printable_bytes()
_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))
_TO_BYTES = {c: b for b, c in enumerate(BYTE_CHARACTERS)}


def _merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The two parts from which each longer token is made, by rank."""
    found = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=joined.__getitem__)
            if joined[at] >= rank:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found.append((parts[0], parts[1]))
    return found


class ByteBPE:
    """A byte-level BPE vocabulary read from a tokenizers file (.json) or a rank file (.tiktoken)."""

    def __init__(self, path: str) -> None:
        if path.endswith(".json"):
            self._model = Tokenizer.from_file(path).model
            self.vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
        else:
            with open(path, "rb") as lines:
                ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
            name = {t: "".join(BYTE_CHARACTERS[b] for b in t) for t in ranks}
            self.vocabulary = {name[t]: r for t, r in ranks.items()}
            self._model = models.BPE(
                self.vocabulary, [(name[a], name[b]) for a, b in _merges(ranks)], ignore_merges=True
            )
        size = max(self.vocabulary.values()) + 1
        self.token_bytes = [b""] * size
        for token, i in self.vocabulary.items():
            own = all(c in _TO_BYTES for c in token)
            self.token_bytes[i] = bytes(map(_TO_BYTES.__getitem__, token)) if own else token.encode()
        self._class = np.full(0x110001, _UNKNOWN, np.uint8)
        self._class[0x110000] = _END
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._slot = np.zeros(0, np.int64)
        self._begin = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _classes(self, characters: np.ndarray) -> np.ndarray:
        """Kind of each character, as the library's own patterns tell it."""
        kinds = self._class[characters]
        if (kinds == _UNKNOWN).any():
            new = np.unique(characters[kinds == _UNKNOWN])
            self._class[new] = _SIGN
            for pattern, kind in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER), (r"\s", _SPACE)):
                others = pre_tokenizers.Split(Regex(pattern), "removed")
                for part in (new[i : i + 500] for i in range(0, len(new), 500)):
                    text = "".join(map(chr, part))
                    left = {c for piece, _ in others.pre_tokenize_str(text) for c in piece}
                    self._class[[ord(c) for c in text if c not in left]] = kind
            kinds = self._class[characters]
        return kinds

    def _piece_starts(self, characters: np.ndarray) -> np.ndarray:
        """Where pieces start; texts are set apart by the character 0x110000."""
        kinds = self._classes(characters)
        n = len(characters)
        start = np.ones(n, bool)
        start[1:] = kinds[1:] != kinds[:-1]
        # A contraction ('s, 're ...) is a piece where a match starts at its apostrophe.
        quotes = np.flatnonzero((characters == 39) & start)
        quotes = quotes[(quotes == 0) | (characters[quotes - 1] != 32)]
        padded = np.append(characters, [0x110000] * 3)
        for tail in _CONTRACTIONS:
            at = quotes
            for k, c in enumerate(tail, 1):
                at = at[padded[at + k] == ord(c)]
            start[at + 1] = False
            after = at + 1 + len(tail)
            start[after[after < n]] = True
        # The last character of white space before something else is a piece of its own,
        # or the head of the next piece if it is a plain space.
        heads = np.flatnonzero(start & (kinds != _SPACE) & (kinds != _END))
        heads = heads[heads > 0]
        heads = heads[kinds[heads - 1] == _SPACE]
        start[heads - 1] = True
        start[heads[characters[heads - 1] == 32]] = False
        return np.flatnonzero(start & (kinds != _END))

    def _encode_piece(self, piece: str) -> list[int]:
        as_characters = piece.encode().decode("latin-1").translate(_TO_CHARACTERS)
        return [token.id for token in self._model.tokenize(as_characters)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (with the end as last entry)."""
        joined = "\0".join(texts) + "\0"
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        characters[ends] = 0x110000
        starts = self._piece_starts(characters)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        stops = np.append(starts[1:], len(characters))
        text_of = np.searchsorted(ends, starts)
        stops = np.minimum(stops, ends[text_of])

        sizes = np.diff(np.concatenate(([0], starts, [len(characters)])))
        place = np.arange(len(characters)) - np.repeat(np.append(0, starts), sizes)
        values = mix((characters.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
        values[characters == 0x110000] = 0
        keys = np.add.reduceat(values, starts)

        distinct, first, number = np.unique(keys, return_index=True, return_inverse=True)
        slots = self._slots(distinct, first, starts, stops, joined)[number]
        lows, highs = self._begin[slots], self._begin[slots + 1]
        ids = self._ids[ranges(lows, highs)[0]]
        before = np.concatenate(([0], np.cumsum(highs - lows)))
        pieces_before = np.searchsorted(text_of, np.arange(len(texts) + 1))
        return ids, before[pieces_before]

    def _slots(self, keys, first, starts, stops, joined) -> np.ndarray:
        """Where the ids of each distinct piece are kept; new pieces are encoded now."""
        if len(self._keys) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            encoded = [
                self._encode_piece(joined[a:b])
                for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist())
            ]
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            slots = len(self._begin) - 1 + np.arange(len(new))
            self._begin = np.append(self._begin, self._begin[-1] + np.cumsum(sizes))
            self._ids = np.append(self._ids, np.fromiter((i for e in encoded for i in e), np.uint32, sizes.sum()))
            self._keys = np.insert(self._keys, at[new], keys[new])
            self._slot = np.insert(self._slot, at[new], slots)
            at = np.searchsorted(self._keys, keys)
        return self._slot[at]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """First byte of each token in the decoded text (with the end as last entry)."""
        return np.concatenate(([0], np.cumsum([len(self.token_bytes[i]) for i in ids.tolist()], dtype=np.int64)))


_loaded: dict[str, ByteBPE] = {}


def load_vocabulary(path: str) -> ByteBPE:
    """The vocabulary in ``path``, read once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteBPE(path)
    return _loaded[path]


def texts_of(batch: pa.RecordBatch) -> list[str]:
    """The texts of a batch; nulls are empty."""
    return [t or "" for t in batch["text"].to_pylist()]


def encode_decode(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Token ids of each text, and the text's bytes decoded from them again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` (of the decoded bytes) and, with
    ``with_ids``, ``ids``. One row for each row of ``docs``, repeated ones too;
    a null or empty text has no tokens. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_vocabulary(vocabulary)
        for part in slices(batches):
            ids, starts = bpe.encode(texts_of(part))
            own = [ids[a:b] for a, b in zip(starts, starts[1:])]
            columns = [
                part["doc_id"],
                pa.array(np.diff(starts), pa.int64()),
                pa.array([hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in own]),
                pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in own]),
            ]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_decode(read_table(spark, root, "documents"), path, with_ids=False)
