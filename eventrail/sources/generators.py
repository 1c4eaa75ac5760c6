"""Event generators: the numbered source, the tagged parallel source, the text source.

Batch forms use ``spark.range``, which numbers rows in parallel without a
shuffle. A rate-limited source has to pace real time, so it runs Spark's
``rate`` stream (``rowsPerSecond``) and stamps each row with the stream's
emission time; the same stream, left running, is the unbounded source, and a
restart on its checkpoint resumes at the saved position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventrail.functions.payloads import PAYLOAD_WIDTH, nul_payload
from eventrail.session import scratch_path


def sequence_stream(spark: SparkSession, rps: int | None = None, start: int = 0,
                    width: int = PAYLOAD_WIDTH, partitions: int | None = None,
                    rows_per_batch: int = 100_000) -> DataFrame:
    """Unbounded stream of events ``start``, ``start + 1``, … at ``rps`` rows per second.

    ``created_ms`` is the stream's emission time of the row. Unthrottled
    (``rps=None``), each trigger emits ``rows_per_batch`` rows stamped with
    the batch time. A restart on the same checkpoint resumes numbering at the
    saved position.
    """
    if rps is None:
        reader = (spark.readStream.format("rate-micro-batch")
                  .option("rowsPerBatch", int(rows_per_batch)).option("startTimestamp", 0))
    else:
        reader = spark.readStream.format("rate").option("rowsPerSecond", int(rps))
    if partitions:
        reader = reader.option("numPartitions", partitions)
    s = reader.load()
    created = (F.unix_millis(F.current_timestamp()) if rps is None
               else F.unix_millis(F.col("timestamp")))
    return s.select((F.col("value") + F.lit(start)).alias("seq"),
                    nul_payload(width).alias("payload"),
                    created.alias("created_ms"))


def sequence_source(spark: SparkSession, n: int, rps: int | None = None, start: int = 0,
                    width: int = PAYLOAD_WIDTH, work_dir: str | None = None) -> DataFrame:
    """Events ``start`` .. ``start + n - 1`` with the fixed payload and emission time.

    Unthrottled, the rows are generated in parallel and all carry the job's
    start time. With ``rps`` the rate stream paces emission; its output is
    written below ``work_dir`` (default: the checkpoint folder) and read back.
    """
    if rps is None:
        return spark.range(start, start + n).select(
            F.col("id").alias("seq"), nul_payload(width).alias("payload"),
            F.unix_millis(F.current_timestamp()).alias("created_ms"))
    work = work_dir or scratch_path(spark, "sequence-source")
    written = {"rows": 0}

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"sequence-batch-{batch_id}")
        batch.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            f"{work}/rows")
        written["rows"] += int(obs.get["rows"])

    stream = sequence_stream(spark, rps=rps, start=start, width=width)
    query = (stream.writeStream.foreachBatch(append_batch)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(processingTime="1 second").start())
    try:
        while written["rows"] < n and query.isActive:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    rows = spark.read.parquet(f"{work}/rows")
    return rows.filter(F.col("seq") < F.lit(start + n)).select("seq", "payload", "created_ms")


def tagged_source(spark: SparkSession, n: int, instances: int,
                  width: int = PAYLOAD_WIDTH) -> DataFrame:
    """Events 0 .. n-1 made by ``instances`` parallel instances; ``key`` is the maker.

    ``spark.range`` with one partition per instance gives each instance a
    contiguous, increasing block of n / instances numbers.
    """
    return spark.range(0, n, 1, instances).select(
        F.col("id").alias("seq"), F.spark_partition_id().cast("int").alias("key"),
        nul_payload(width).alias("payload"))


def tagged_stream(spark: SparkSession, rps: int, instances: int,
                  width: int = PAYLOAD_WIDTH) -> DataFrame:
    """Unbounded keyed source: ``instances`` parallel generators at ``rps`` rows per second.

    Each partition of Spark's ``rate`` stream is one instance; ``key`` is its
    index and ``seq`` the stream's number.
    """
    s = (spark.readStream.format("rate").option("rowsPerSecond", int(rps))
         .option("numPartitions", int(instances)).load())
    return s.select(F.col("value").alias("seq"), F.spark_partition_id().cast("int").alias("key"),
                    nul_payload(width).alias("payload"),
                    F.unix_millis(F.col("timestamp")).alias("created_ms"))


def bounded_text_source(runs: DataFrame, count: int = 10) -> DataFrame:
    """Per run, the strings ``"0"`` .. ``"<count-1>"``, then end of input."""
    return runs.select("run_id", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("d")
                       ).select("run_id", F.col("d").cast("string").alias("value"))
