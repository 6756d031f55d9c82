"""Uneven samples turned into series with a value at every step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.plans.landed import TYPED_SAMPLES_CTE, deduped_landed


def regular_series(dedup: DataFrame, step: int = 10, longest_gap: int = 30, bucket_seconds: int = 86400) -> DataFrame:
    """A value for each multiple of ``step`` seconds, per metric and server.

    It is the sample's own at that second (``measured``), else on the straight line
    between the samples around it if these are at most ``longest_gap`` seconds apart.

    Samples are ordered within a day of a series. Those of a day's first
    ``longest_gap`` seconds also close the day before, so lines across midnight
    need no second pass and no task orders a whole series.
    """
    known = dedup.filter(F.col("second").isNotNull() & F.col("value").isNotNull() & F.col("server_id").isNotNull())
    day, earlier = (F.floor((F.col("second") - F.lit(n)) / F.lit(bucket_seconds)) for n in (0, longest_gap))
    samples = known.select(F.col("table_name").alias("metric"), "server_id", "second", "value", day.alias("day"),
                           F.explode(F.array_distinct(F.array(day, earlier))).alias("bucket"))
    following = Window.partitionBy("metric", "server_id", "bucket").orderBy("second")
    lines = samples.withColumns({
        "next_second": F.lead("second").over(following), "next_value": F.lead("value").over(following),
    }).filter(F.col("day") == F.col("bucket"))

    apart = F.col("next_second") - F.col("second")
    last = F.when(apart <= longest_gap, F.col("next_second") - 1).otherwise(F.col("second"))
    first = F.col("second") + F.pmod(-F.col("second"), F.lit(step))
    steps = F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))
    placed = lines.withColumn("at", F.explode(steps))
    measured = F.col("at") == F.col("second")
    on_line = F.col("value") + (F.col("next_value") - F.col("value")) * (F.col("at") - F.col("second")) / apart
    return placed.select("metric", "server_id", F.col("at").alias("second"),
                         F.when(measured, F.col("value")).otherwise(on_line).alias("value"), measured.alias("measured"))


def regular_metric_series(spark: SparkSession, root: str) -> DataFrame:
    """The landed samples of all four metrics as series with a value every 10 seconds."""
    return regular_series(deduped_landed(spark, root))


# Each step's neighbours looked up on both sides.
REGULAR_METRIC_SERIES_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
s AS (SELECT table_name AS metric, server_id, second, value FROM dd
      WHERE second IS NOT NULL AND value IS NOT NULL AND server_id IS NOT NULL),
g AS (SELECT DISTINCT metric, server_id, unnest(range((second // 10 - 4) * 10, second + 31, 10)) AS step FROM s),
b AS (SELECT g.*, s.second AS s1, s.value AS v1 FROM g ASOF JOIN s
      ON g.metric = s.metric AND g.server_id = s.server_id AND g.step >= s.second),
n AS (SELECT b.*, s.second AS s2, s.value AS v2 FROM b ASOF JOIN s
      ON b.metric = s.metric AND b.server_id = s.server_id AND b.step <= s.second)
SELECT metric, server_id, step AS second,
       CASE WHEN s1 = s2 THEN v1 ELSE v1 + (v2 - v1) * (step - s1) / (s2 - s1) END AS value, s1 = s2 AS measured
FROM n WHERE s2 - s1 <= 30
"""
