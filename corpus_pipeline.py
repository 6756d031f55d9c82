"""From a table of documents to packed training sequences.

Each stage works on the documents that the one before it kept. ``run`` writes
every stage's result to the shared folder and reads it again, so a lost executor
never sends the job back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.exact_dedup import find_copies
from pulsegrid.llm.jaccard_join import near_duplicates
from pulsegrid.llm.packing import packed_documents
from pulsegrid.llm.quality import accept_quality
from pulsegrid.llm.repeated_spans import remove_repeats
from pulsegrid.llm.tables import read_table
from pulsegrid.session import materialize, sent_to_rows


def accept_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return accept_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id.

    Null texts equal empty ones. A row that is repeated stays once; a null id is smaller than all others.
    """
    def row(text_sha256: Column) -> Column:
        return F.concat_ws(":", "doc_id", text_sha256)  # leaves out a null id

    kept = find_copies(docs).where("kept").select(row(F.col("text_sha256")).alias("_row")).distinct()
    keyed = docs.withColumn("_row", row(F.sha2(F.coalesce("text", F.lit("")), 256)))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts: five-word shingles, similarity 0.8 or more."""
    found = near_duplicates(docs, words=5, percent=80)
    kept = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = found.groupBy(F.col("doc_id").alias("dropped_id")).agg(kept.alias("kept"))
    # Few documents go, so their ids are sent to the texts and not the texts to the ids.
    dropped = sent_to_rows(materialize(ids.where("NOT kept").select("dropped_id"), "near-copies"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]), "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with one copy left of each passage of 200 bytes or more (30 to 50 words) that stands in several places.

    Null texts become empty.
    """
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    carry = tuple(c for c in docs.columns if c not in new)
    cut = remove_repeats(docs, length=200, carry=carry, copies_only=True)
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents, with their token ids, in sequences of 1,024 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", accept_good_texts),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
