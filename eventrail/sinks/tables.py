"""Writing result tables without ever replacing files.

Tables are Parquet folders. Output tables grow by insert-only merges keyed
by the table's key (:func:`append_new`): a rerun on the same input adds
nothing, so it gives the same table, and no existing file is rewritten or
removed. Intermediate tables of a job go to a fresh folder per attempt
(:func:`fresh_path`, :func:`write_new`) whose path the job records when it
commits, so a failed attempt leaves files nobody reads instead of files that
must be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventrail.session import scratch_path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (its success marker is present)."""
    return _exists(spark, path.rstrip("/") + "/_SUCCESS")


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it is missing, so that a stream can watch it before the first file comes."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def fresh_path(base: str, name: str) -> str:
    """A folder below ``base`` that no earlier attempt used."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new table at ``path``; fails rather than replace anything there."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new table in the session's checkpoint folder.

    Later steps read the table instead of recomputing its plan, also after
    executors were lost, and Spark chooses joins by its known size.
    """
    path = write_new(df, scratch_path(df.sparkSession, name))
    return read_back(df.sparkSession, path, df.schema)


def append_new(spark: SparkSession, candidates: DataFrame, path: str,
               key: list[str], partition_by: list[str] | None = None) -> int:
    """Insert-only merge: append the ``candidates`` whose ``key`` the table lacks.

    Existing rows are never rewritten, so a key keeps its first write and a
    rerun with the same candidates appends nothing. Assumes one writer per
    table at a time. Returns the number of rows added.
    """
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(*key)
        new = candidates.join(existing, key, "left_anti")
    else:
        new = candidates
    obs = Observation(f"appended-{uuid.uuid4().hex[:8]}")
    w = new.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    try:
        return int(obs.get["rows"])
    except Exception:
        return 0
