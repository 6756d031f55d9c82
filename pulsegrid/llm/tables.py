"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` in folder ``root``, by any path that Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
