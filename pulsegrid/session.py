"""Spark session helpers.

All jobs compute in UTC epoch seconds; the session zone only affects how
``TIMESTAMP`` results are displayed, but pinning it to UTC keeps displayed
values equal to the stored instants.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "pulsegrid", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session configured for the telemetry jobs.

    Adaptive query execution is on, so shuffle partitions are coalesced and
    skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables of this application.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``,
    and it is an error to leave that unset: executors would each write to their
    own disk.  In local mode a private temporary folder serves instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="pulsegrid-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Used for intermediates that several branches of a job read (for example
    the paired samples that feed both the time bounds and the window
    aggregate): they are computed once instead of once per branch, and the
    written table cuts the lineage, so a lost executor does not send the job
    back to the raw tables.  The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.parquet(path)


def sent_to_rows(small: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``small``, to be joined with a table of wide rows that should stay where they are.

    It is broadcast while it has at most ``most`` rows (some 150 MB), whatever the
    session's own limit is; a larger one is joined by shuffling both tables. Its rows are
    counted here, so it should be a written table.
    """
    return F.broadcast(small) if small.count() <= most else small


def observed_rows(observation: Observation) -> int:
    """The count named ``rows`` of an observation whose query has ended."""
    try:
        return int(observation.get["rows"])
    except Py4JJavaError:
        # Adaptive execution leaves an empty result's observation out of the plan, and reading it then fails.
        return 0
