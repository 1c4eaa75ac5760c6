"""A consumer of the output topics that keeps each event once, however often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail import schemas as S
from eventrail.operators import topics as TP
from eventrail.session import scratch_path
from eventrail.streaming.jobs import file_stream, run_query, use_rocksdb_state

EVENT = ["topic", "seq"]


class TopicConsumer:
    """Archived output topics, read as a stream into a table with one row per event.

    Of an event's records the earliest counts, by record time, partition and offset. Spark
    keeps the earliest one of every event in state, without a watermark, as an event may
    come again at any time. A micro-batch adds only the events whose record changed, so the
    table is the smallest of an event's versions, also if a micro-batch was replayed. It takes
    up to ``files_per_batch`` new files.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str | None = None,
                 files_per_batch: int = 1):
        self.spark, self.source, self.files_per_batch = spark, source, files_per_batch
        self.folder = folder or scratch_path(spark, "topic-consumer")

    @staticmethod
    def _earliest(records: DataFrame) -> DataFrame:
        record = F.struct("record_ts", "kafka_partition", "kafka_offset", "latency_ms")
        return records.groupBy(*EVENT).agg(F.min(record).alias("record"))

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*EVENT, "record.*").write.mode("append").parquet(f"{self.folder}/versions")

    def start(self, available_now: bool = True) -> list:
        """Consume the files present (or keep running); returns the streaming queries."""
        use_rocksdb_state(self.spark)
        good, bad = TP.decode_records(
            file_stream(self.spark, self.source, S.CONSUMED_RECORDS, self.files_per_batch))
        events = self._earliest(good).writeStream.outputMode("update").foreachBatch(self._append)
        rejected = bad.writeStream.format("parquet").option("path", f"{self.folder}/quarantine")
        return [run_query(events, f"{self.folder}/events-checkpoint", available_now),
                run_query(rejected, f"{self.folder}/quarantine-checkpoint", available_now)]

    def events(self) -> DataFrame:
        """topic, seq, kafka_partition, kafka_offset, record_ts, latency_ms: one row for each event."""
        return self._earliest(self.spark.read.parquet(f"{self.folder}/versions")).select(
            *EVENT, *[f"record.{c}" for c in ("kafka_partition", "kafka_offset", "record_ts", "latency_ms")])

    def rejected(self) -> DataFrame:
        """Malformed records, with the reason."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")
