"""pulsegrid: server telemetry alerting on Apache Spark.

The package turns wide per-server samples into per-metric messages, lands
them as tables, cleans and aligns the series, aggregates them over sliding
time windows and classifies the windows into alert reports.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions (parsing, rounding, labels, JSON payloads)
* ``sources``    declared schemas, table readers, CSV and broker sinks
* ``operators``  DataFrame -> DataFrame building blocks (pairing, windows, ...)
* ``plans``      end-to-end jobs that read tables by folder and return reports
* ``streaming``  Structured Streaming versions of the landing and alert jobs
"""

__version__ = "0.1.0"
