"""Exact deduplication of texts with an extendible-hash index.

Every text's 64-bit hash is its key. The index holds one entry for each key,
in buckets that each own a range of keys: a directory over the first bits of
the keys is doubled until no bucket is overfull, and slots of the directory
that need fewer bits share a bucket. The index is written to the shared
folder, bucket by bucket. Keys with several rows are chains; the bytes of their
texts are compared, so texts that only share a hash stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.tables import read_table
from pulsegrid.session import materialize

BUCKET_KEYS = 1 << 17
"""Keys that a bucket of the index holds at most."""


def _first_bits(depth: int):
    """Slot of a key in a directory of 2**depth slots."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(chains: DataFrame, bucket_keys: int) -> tuple[DataFrame, int]:
    """Directory (``slot``, ``bucket``) over the first bits of the keys, and how many bits.

    The directory doubles while a slot has more than ``bucket_keys`` keys.
    Then each slot goes to the bucket with the fewest bits that isn't overfull.
    """
    depth = 0
    while True:
        slots = chains.groupBy(_first_bits(depth).alias("slot")).agg(F.count("*").alias("keys"))
        fullest = slots.agg(F.max("keys")).first()[0] or 0
        if fullest <= bucket_keys:
            break
        depth += max(1, (fullest // bucket_keys).bit_length() - 1)
    levels = F.explode(F.sequence(F.lit(0), F.lit(depth)))
    sums = slots.select("slot", "keys", levels.alias("bits")).withColumn("prefix", F.expr(f"shiftright(slot, {depth} - bits)"))
    small = sums.groupBy("bits", "prefix").agg(F.sum("keys").alias("keys")).where(F.col("keys") <= bucket_keys)
    found = sums.drop("keys").join(small, ["bits", "prefix"]).groupBy("slot").agg(F.min("bits").alias("bits"))
    first_key = F.expr(f"shiftleft(shiftright(slot, {depth} - bits), {depth} - bits)")
    return found.select("slot", first_key.alias("bucket")), depth


def build_index(marks: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of ``marks`` (``key``, ``doc_id``): ``bucket``, ``key``, ``rows``, ``last_id``."""
    chains = materialize(marks.groupBy("key").agg(F.count("*").alias("rows"), F.max("doc_id").alias("last_id")), "chains")
    directory, depth = bucket_directory(chains, bucket_keys)
    if depth:
        placed = chains.withColumn("slot", _first_bits(depth)).join(directory, "slot").drop("slot")
    else:
        placed = chains.withColumn("bucket", F.lit(0).cast("long"))
    return materialize(placed.repartitionByRange("bucket", "key"), "index")


def find_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The group of equal texts that each row is in.

    Returns for every row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with the same text), ``group_size`` (rows), ``kept`` and
    ``text_sha256``. A null text equals the empty one. Rows that repeat a
    ``doc_id`` with the same text count as one document each and are all kept
    or all dropped; a null ``doc_id`` is smaller than all others, and a group of
    only such rows has a null ``keep_id`` and is kept. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("text"))
    marks = materialize(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "marks")
    index = build_index(marks, bucket_keys)

    repeated = index.where("rows > 1").select("bucket", "key")
    groups = (
        texts.join(repeated, "key")
        .groupBy("bucket", "key", "text")
        .agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id")
    )
    found = marks.join(groups, ["key", "text_sha256"], "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def corpus_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return find_copies(read_table(spark, root, "documents"))


CORPUS_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
