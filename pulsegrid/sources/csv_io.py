"""Headered CSV sources.

A CSV schema supplied to Spark binds columns by position, so CSV files are
read as text with their header and the declared columns are then picked and
cast by name (``select_declared``): reordered files bind correctly, unknown
columns are ignored and a missing column becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.sources.schemas import CPU_LANDED, ENVELOPE_LANDED, MEM_LANDED, WIDE_SAMPLES
from pulsegrid.sources.tables import select_declared

# Headered CSV whose text comes back exactly: spaces around it are kept and quotes are doubled.
EXACT_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_LANDED = {"cpu": CPU_LANDED, "mem": MEM_LANDED, "net": ENVELOPE_LANDED, "disk": ENVELOPE_LANDED}


def read_headered_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headered CSV files as text and bind ``schema`` by column name.

    Text may hold line breaks, so each file is read by one task.
    """
    raw = spark.read.options(**EXACT_TEXT, inferSchema=False, multiLine=True).csv(path)
    return select_declared(raw, schema)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Wide agent samples from headered CSV; measures that do not parse become NULL."""
    return read_headered_csv(spark, path, WIDE_SAMPLES)


def read_landed_csv(spark: SparkSession, path: str, metric: str) -> DataFrame:
    """A landed metric table from headered CSV, every field kept as text; empty text is NULL."""
    rows = read_headered_csv(spark, path, _LANDED[metric])
    return rows.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns))
