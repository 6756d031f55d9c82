"""Reading the telemetry tables with their declared schemas.

A *root* is a folder that holds one entry per table, either
``<root>/<name>.parquet`` (a file or a folder of part files) or
``<root>/<name>`` (a folder of part files).  Columns are bound by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import path_exists
from pulsegrid.sources.schemas import TABLE_SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    The declared schema is handed to the Parquet reader, so only the declared
    columns are scanned (column pruning) and unknown extra columns are ignored.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(spark, root, name))


def read_landed(spark: SparkSession, root: str, metric: str) -> DataFrame:
    """Read the landed table of ``metric`` ('cpu', 'mem', 'net' or 'disk')."""
    return read_table(spark, root, f"{metric}_landed")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Read the broker message log (Kafka record layout)."""
    return read_table(spark, root, "metric_messages")


def read_wide(spark: SparkSession, root: str) -> DataFrame:
    """Read the wide sample table."""
    return read_table(spark, root, "wide_samples")


def select_declared(df: DataFrame, schema) -> DataFrame:
    """Pick the declared columns of ``df`` by name and cast them to the declared types.

    Used for sources without a schema of their own, such as headered CSV files
    read as text: a missing column becomes NULL, extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
