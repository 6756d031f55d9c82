"""Token ids of a corpus in files, with constant-time access by document id.

The files are Parquet, so they can lie in any store that Spark reaches. Each
row is a shard: the ids of consecutive documents as one block of raw
little-endian integers (two bytes each where the vocabulary allows it, else
four), and an index of the documents in it. The index is a minimal perfect
hash: ``n`` documents get the slots 0 to ``n - 1`` without their keys being
stored; a slot holds a fingerprint of its document's key, which tells foreign
keys off, and the place of its ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.byte_bpe import load_vocabulary, texts_of
from pulsegrid.llm.tables import read_table
from pulsegrid.llm.text_arrays import mix, slices
from pulsegrid.session import fresh_work_path

_ROUND = 0x9E3779B97F4A7C15

SHARD_SCHEMA = """part int, shard int, start_in_part long, n_ids long, id_bytes int, first_id long, last_id long,
doc_ids array<long>, ids binary, round_sizes array<int>, taken binary, fingerprints binary, begins binary, sizes binary
"""


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Each round throws the keys that are left at a row of bits; keys that have
    a bit to themselves keep it, the others go on to the next round. A key's
    slot is the number of taken bits before its own.
    """

    def __init__(self, round_sizes: list[int], taken: np.ndarray) -> None:
        self.round_sizes, self.taken = round_sizes, taken
        self._before = np.concatenate(([0], np.cumsum(taken)))

    @staticmethod
    def _bits(keys: np.ndarray, number: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(_ROUND * (number + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, rows, left = [], [], keys
        while len(left):
            size = 2 * len(left)
            at = cls._bits(left, len(sizes), size)
            count = np.bincount(at, minlength=size)
            rows.append(count == 1)
            sizes.append(size)
            left = left[count[at] > 1]
        return cls(sizes, np.concatenate(rows) if rows else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for some keys that were not in the set, any slot for others."""
        found = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for number, size in enumerate(self.round_sizes):
            at = base + self._bits(keys[left], number, size)
            hit = self.taken[at]
            found[left[hit]] = self._before[at[hit]]
            left, base = left[~hit], base + size
        return found


def _keys(doc_ids: list[int | None], copies: np.ndarray) -> np.ndarray:
    """Key of the n-th row of a document id; a null id has keys of its own."""
    numbers = np.array([0 if d is None else d for d in doc_ids], np.int64).view(np.uint64)
    null = np.array([d is None for d in doc_ids], np.uint64)
    return mix(mix(numbers + null * np.uint64(_ROUND)) + copies.astype(np.uint64) * np.uint64(2) + null)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(_ROUND)) >> np.uint64(32)).astype("<u4")


def _copy_numbers(doc_ids: list[int | None]) -> np.ndarray:
    """How many rows of the shard with the same id come before each row; equal ids stand together."""
    numbers = np.zeros(len(doc_ids), np.int64)
    for i in range(1, len(doc_ids)):
        if doc_ids[i] == doc_ids[i - 1]:
            numbers[i] = numbers[i - 1] + 1
    return numbers


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode all texts and write their ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows the ids of each document, so a null or empty text has
    that one id. A null ``doc_id`` comes first. Rows with the same ``doc_id``
    are all written, in the order of their texts. An empty table gives a file
    without shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_vocabulary(vocabulary)
        width = 2 if len(bpe.token_bytes) <= 1 << 16 else 4
        part, start = TaskContext.get().partitionId(), 0
        for shard, rows in enumerate(slices(batches)):
            ids, starts = bpe.encode(texts_of(rows))
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            doc_ids = rows["doc_id"].to_pylist()
            keys = _keys(doc_ids, _copy_numbers(doc_ids))
            index = PerfectHash.build(keys)
            order = np.argsort(index.slots(keys))
            known = [d for d in doc_ids if d is not None]
            yield pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "start_in_part": start, "n_ids": len(ids), "id_bytes": width,
                "first_id": min(known, default=None), "last_id": max(known, default=None), "doc_ids": doc_ids,
                "ids": ids.astype(f"<u{width}").tobytes(), "round_sizes": index.round_sizes,
                "taken": np.packbits(index.taken).tobytes(), "fingerprints": _fingerprints(keys)[order].tobytes(),
                "begins": starts[:-1][order].astype("<i8").tobytes(),
                "sizes": np.diff(starts)[order].astype("<i8").tobytes(),
            }], schema=_SHARD_ARROW)
            start += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


_SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
    ("id_bytes", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ids", pa.binary()), ("round_sizes", pa.list_(pa.int32())), ("taken", pa.binary()),
    ("fingerprints", pa.binary()), ("begins", pa.binary()), ("sizes", pa.binary()),
])


def _find(shard: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which keys are in the shard, and where the ids of those begin and how many they are."""
    n_bits = sum(shard["round_sizes"])
    taken = np.unpackbits(np.frombuffer(shard["taken"], np.uint8), count=n_bits).astype(bool)
    slots = PerfectHash(shard["round_sizes"], taken).slots(keys)
    own = (slots >= 0) & (np.frombuffer(shard["fingerprints"], "<u4")[slots] == _fingerprints(keys))
    slots = slots[own]
    return own, np.frombuffer(shard["begins"], "<i8")[slots], np.frombuffer(shard["sizes"], "<i8")[slots]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, np.frombuffer(row["ids"], f"<u{row['id_bytes']}")


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    Every document is looked up in its shard's index. The checksum is over
    the ids as little-endian 32-bit integers.
    """
    shards = spark.read.parquet(path)
    totals = sorted(shards.groupBy("part").agg(F.sum("n_ids")).collect())  # one row for each part written
    before = np.concatenate(([0], np.cumsum([n for _, n in totals], dtype=np.int64)))
    base = {part: int(n) for (part, _), n in zip(totals, before)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ids in _shards(batches):
            doc_ids = shard["doc_ids"]
            own, begins, sizes = _find(shard, _keys(doc_ids, _copy_numbers(doc_ids)))
            assert own.all(), "a document is missing from its shard's index"
            crc = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(begins.tolist(), sizes.tolist())]
            start = base[shard["part"]] + shard["start_in_part"] + begins
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(start), pa.array(sizes), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def fetch_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """Token ids of a few documents by their keys: ``doc_id``, ``ids``, one row for each stored row.

    Only shards whose range of ids holds a wanted one are read; in them, each
    key takes one look at the index. Ids that the files lack give no row.
    """
    wanted = sorted(set(doc_ids))
    near = F.exists(F.lit(wanted), lambda d: d.between(F.col("first_id"), F.col("last_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ids in _shards(batches):
            left, copy = [d for d in wanted if shard["first_id"] <= d <= shard["last_id"]], 0
            while left:
                own, begins, sizes = _find(shard, _keys(left, np.full(len(left), copy)))
                left, copy = [d for d, there in zip(left, own) if there], copy + 1
                found = [ids[a : a + n].tolist() for a, n in zip(begins.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(left, pa.int64()), "ids": pa.array(found, pa.list_(pa.int32()))})

    return spark.read.parquet(path).where(near).mapInArrow(run, "doc_id long, ids array<int>")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and read each document back from the files."""
    path = fresh_work_path(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, root, "documents"), path, vocabulary)
    return read_token_digests(spark, path)
