"""Packing documents into sequences of a fixed number of tokens.

Harmonic packing: a piece of at most ``capacity / k`` tokens goes to class
``k``, and a bin of class ``k`` takes ``k`` pieces. Which bin a piece gets
follows from its number in its class alone, so all tasks fill bins at the same
time, without looking at each other's. Documents are cut such that nearly all
pieces fill their share of the bin (``capacity`` tokens, then a half, a
quarter and so on); only a document's last piece can be shorter than the
smallest share.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.byte_bpe import load_vocabulary, texts_of
from pulsegrid.llm.tables import read_table
from pulsegrid.llm.text_arrays import slices
from pulsegrid.session import materialize

PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, ids binary,
part int, share int, number long"""


def cut_pieces(sizes: np.ndarray, capacity: int, smallest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of ``sizes`` tokens: each piece's document, start, length and share of a bin."""
    full = sizes // capacity
    owners, lengths, shares = [np.repeat(np.arange(len(sizes)), full)], [np.full(full.sum(), capacity)], [None]
    shares[0] = lengths[0]
    share = capacity // 2
    while share >= smallest:
        own = np.flatnonzero(sizes & share)
        owners, lengths, shares = [*owners, own], [*lengths, np.full(len(own), share)], [*shares, np.full(len(own), share)]
        share //= 2
    rest = sizes % smallest
    own = np.flatnonzero(rest)
    owners, lengths, shares = [*owners, own], [*lengths, rest[own]], [*shares, np.full(len(own), smallest)]
    owner, length, share_of = map(np.concatenate, (owners, lengths, shares))
    order = np.argsort(owner, kind="stable")
    owner, length, share_of = owner[order], length[order], share_of[order]
    before = np.cumsum(length) - length
    return owner, before - (np.cumsum(sizes) - sizes)[owner], length, share_of


def _pieces(docs: DataFrame, vocabulary: str, capacity: int, smallest: int, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, numbers = load_vocabulary(vocabulary), TaskContext.get().partitionId(), {}
        for rows in slices(batches):
            ids, starts = bpe.encode(texts_of(rows))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            sizes = np.diff(starts) + 1
            owner, start, length, share = cut_pieces(sizes, capacity, smallest)
            number = np.empty(len(owner), np.int64)
            for kind in np.unique(share).tolist():
                own = np.flatnonzero(share == kind)
                number[own] = numbers.get(kind, 0) + np.arange(len(own))
                numbers[kind] = numbers.get(kind, 0) + len(own)
            ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32) * 4
            payload = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"].take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(sizes[owner]), payload,
                    pa.array(np.full(len(owner), part, np.int32)), pa.array(share.astype(np.int32)), pa.array(number),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids", "part", "share", "number"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def _bin_of_rest(place: Column, rest: Column, per_bin: int) -> tuple[Column, Column]:
    """Bin and slot of the pieces that don't fill a whole bin.

    They go to bins of 2**i pieces, one for each bit of their count, so these
    sequences have a power of two as their length and need no padding.
    """
    number, slot = F.lit(0).cast("long"), place
    for bit in range(per_bin.bit_length() - 1, -1, -1):
        before = F.shiftleft(F.shiftright(rest, bit + 1), bit + 1)
        inside = (rest.bitwiseAND(1 << bit) != 0) & (place >= before)
        number = F.when(inside, F.bit_count(before).cast("long")).otherwise(number)
        slot = F.when(inside, place - before).otherwise(slot)
    return number, slot


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, smallest: int = 16, end_id: int = 0
) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most ``capacity`` tokens.

    ``capacity`` and ``smallest`` (the smallest share of a bin) are powers of
    two. Returns a row for each piece of a document: ``doc_id``, ``start`` (ids
    of the document before it), ``length``, ``doc_tokens``, ``ids`` (little-endian
    32-bit), ``sequence_id`` and ``offset`` (its place there, without gaps from
    0). ``end_id`` follows each document's ids, so a null or empty text is one
    piece of one id. Repeated rows are packed like others; an empty table gives
    no rows. Other columns are not read.
    """
    pieces = materialize(_pieces(docs, vocabulary, capacity, smallest, end_id), "pieces")
    counts = pieces.groupBy("share", "part").agg(F.count("*").alias("pieces"))
    bins, classes = 0, []
    for share, n in sorted(counts.groupBy("share").agg(F.sum("pieces")).collect(), reverse=True):  # a row for each class
        per_bin = capacity // share
        classes.append((share, per_bin, n // per_bin, n % per_bin, bins))
        bins += n // per_bin + (n % per_bin).bit_count()
    schema = "share int, per_bin long, whole_bins long, rest long, first_bin long"
    known = docs.sparkSession.createDataFrame(classes, schema)
    order = Window.partitionBy("share").orderBy("part")
    before = counts.select("share", "part", (F.sum("pieces").over(order) - F.col("pieces")).alias("before"))
    # One row for each class and task, so the pieces stay where they are.
    placed = pieces.join(F.broadcast(before.join(F.broadcast(known), "share")), ["share", "part"])

    place = F.col("before") + F.col("number")
    whole = F.col("whole_bins") * F.col("per_bin")
    rest_bin, rest_slot = _bin_of_rest(place - whole, F.col("rest"), capacity // smallest)
    number = F.when(place < whole, F.floor(place / F.col("per_bin"))).otherwise(F.col("whole_bins") + rest_bin)
    slot = F.when(place < whole, place % F.col("per_bin")).otherwise(rest_slot)
    found = placed.withColumns({"sequence_id": F.col("first_bin") + number, "slot": slot})
    earlier = Window.partitionBy("sequence_id").orderBy("slot")
    exact = found.where(F.col("share") > smallest).withColumn("offset", F.col("slot") * F.col("share"))
    short = found.where(F.col("share") == smallest).withColumn("offset", F.sum("length").over(earlier) - F.col("length"))
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return exact.select(*columns).unionByName(short.select(*columns))


def packed_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Pieces of the documents with their ids and a checksum of these; ``folder`` holds the vocabularies."""
    vocabulary = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(docs, vocabulary)
    return pieces.select(
        "doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def corpus_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, with a checksum in place of the ids."""
    return packed_documents(read_table(spark, root, "documents")).drop("ids")
