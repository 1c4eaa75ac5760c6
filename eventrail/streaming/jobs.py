"""Streaming forms of the jobs over growing run logs.

Each class owns a folder with its checkpoints and tables and exposes
``start()`` (one run of the streaming queries, by default until the files
present are drained) and readers for its results. Starting again on the same
folder resumes from the checkpoints.

- :class:`BufferStream`: stage buffers in checkpointed state, rows forwarded
  to a discarding sink; the state is read back as a table.
- :class:`FirstSeenStream`: first-seen times of emissions and latencies of acks. New
  ledger entries and stamped rows are committed together, micro-batch by micro-batch.
- :class:`LiveRuns`: the main and keyed job for all runs, also those that are submitted
  with their savepoints while the streams run.
- :func:`throughput_per_minute`: windowed counts with a watermark.

Logs, savepoints and submitted runs are folders of Parquet files that grow. The cost of a
micro-batch follows its own rows: lookups are in keyed state, not in tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrail import schemas as S
from eventrail.functions import records as R
from eventrail.functions import routing as RT
from eventrail.operators import buffers as B
from eventrail.operators import events as E
from eventrail.operators import firstseen as FS
from eventrail.operators import runs as RU
from eventrail.session import scratch_path
from eventrail.sinks import record_sinks as RS
from eventrail.sinks.tables import ensure_folder, written
from eventrail.streaming import buffers as SB
from eventrail.streaming import firstseen as SF
from eventrail.streaming.settings import with_settings


ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                   "RocksDBStateStoreProvider")
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors keep several state variables per operator, which needs RocksDB.

    The provider is recorded in a query's checkpoint on its first run, so this
    only matters for new queries.
    """
    if spark.conf.get(PROVIDER_KEY, None) != ROCKSDB_PROVIDER:
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A parquet folder read as a stream with an explicit schema, oldest files first.

    A micro-batch takes up to ``files_per_batch`` new files.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def run_query(query_builder, checkpoint: str, available_now: bool = True):
    """Start a query on ``checkpoint``; with ``available_now`` wait until its sources are drained."""
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def known_runs(spark: SparkSession, runs: DataFrame | str) -> DataFrame:
    """The runs submitted so far."""
    return spark.read.schema(S.BENCH_RUNS).parquet(runs) if isinstance(runs, str) else runs


def streamed_runs(spark: SparkSession, runs: DataFrame | str, files_per_batch: int = 1) -> DataFrame:
    """A table of runs as it is, a folder of submitted runs as a stream."""
    return file_stream(spark, runs, S.BENCH_RUNS, files_per_batch) if isinstance(runs, str) else runs


class BufferStream:
    """Stage buffers of the valid runs of ``jobs`` as a stream.

    ``runs`` is the table of submitted runs, or the path of the folder where they arrive.
    ``emissions`` and ``savepoints`` are folders of log files; a micro-batch takes up to
    ``files_per_batch`` new ones of each folder.
    """

    def __init__(self, spark: SparkSession, runs: DataFrame | str, emissions: str,
                 savepoints: str | None = None, folder: str | None = None,
                 jobs: Sequence[str] = (RU.ROUTED,), stages: Sequence[int] = B.ALL_STAGES,
                 spare: int = SB.SPARE_ENTRIES, files_per_batch: int = 1):
        self.spark, self.runs, self.files_per_batch = spark, runs, files_per_batch
        self.emissions, self.savepoints = emissions, savepoints
        self.folder = folder or scratch_path(spark, "buffer-stream")
        self.jobs, self.stages, self.spare = tuple(jobs), tuple(stages), spare

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def forwarded(self) -> DataFrame:
        """The emission log passed through every buffer, unchanged."""
        spark, files = self.spark, self.files_per_batch
        rows = SB.as_rows(file_stream(spark, self.emissions, S.EMISSIONS, files), SB.EVENT,
                          logged_us=F.unix_micros("logged_at"))
        if self.savepoints:
            rows = rows.union(SB.as_rows(file_stream(spark, self.savepoints, S.SAVEPOINTS, files), SB.SAVED))
        rows = with_settings(rows, SB.setting_columns(streamed_runs(spark, self.runs, files), self.jobs))
        if RU.KEYED in self.jobs:
            rows = SB.with_owners(rows)
        # A keyed run's slot is the same at every stage, a routed run's is not.
        routes = B.routed_routes() if RU.ROUTED in self.jobs else B.keyed_routes()
        for route in routes:
            stages = [s for s in route.stages if s in self.stages]
            if stages:
                rows = SB.buffered(rows, route.part, stages, self.spare)
        events = rows.filter(F.col("kind").isin(SB.EVENT, SB.REPLACED))
        return events.withColumn("logged_at", F.timestamp_micros("logged_us")).select(*S.EMISSIONS.names)

    def start(self, available_now: bool = True):
        """Process the log files present (or keep running); the rows are discarded."""
        use_rocksdb_state(self.spark)
        return run_query(self.forwarded().writeStream.format("noop"), self.checkpoint, available_now)

    def last_batch(self) -> int | None:
        """The id of the last micro-batch committed to the checkpoint."""
        commits = f"{self.checkpoint}/commits"
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(commits)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        ids = [int(st.getPath().getName()) for st in fs.listStatus(path)
               if st.getPath().getName().isdigit()]
        return max(ids) if ids else None

    def state(self, batch_id: int | None = None) -> DataFrame:
        """The buffers as of ``batch_id`` (default: the last committed micro-batch).

        Columns: run_id, stage, part, seq, payload, copies. Ordering the entries of one
        buffer is bounded work, as it holds little more than its capacity. A keyed buffer
        that lost more numbers than it had spare entries is completed from the log, which
        therefore has to be drained; of an earlier micro-batch it has the entries it held.
        """
        spark, held = self.spark, None
        for s in self.stages:
            stage = SB.read_state_variable(spark, self.checkpoint, f"stage{s}", batch_id=batch_id).select(
                F.col("key.run").alias("run_id"), F.lit(s).alias("stage"), F.col("key.part").alias("part"),
                "list_element.*")
            held = stage if held is None else held.unionByName(stage)
        runs = known_runs(spark, self.runs)
        settings = RU.valid_runs_of(runs, *self.jobs).select("run_id", "job", "capacities")
        buffer = Window.partitionBy("run_id", "stage", "part")
        held = (held.join(settings, "run_id").withColumn("cap", F.element_at("capacities", F.col("stage")))
                .withColumn("rank", F.row_number().over(buffer.orderBy("dropped", F.desc("seq"), F.desc("prio"))))
                .withColumn("n", F.count(F.when(~F.col("dropped"), 1)).over(buffer)))
        padding = (F.col("job") == RU.ROUTED) & (F.col("rank") == F.col("n")) & (F.col("n") <= F.col("cap"))
        state = held.filter(~F.col("dropped") & (F.col("rank") <= F.col("cap"))).select(
            "run_id", F.col("stage").cast("int"), F.col("part").cast("int"), "seq", "payload",
            F.when(padding, F.col("cap") - F.col("n") + 1).otherwise(1).cast("bigint").alias("copies"))
        if RU.KEYED not in self.jobs or batch_id is not None:
            return state
        short = held.filter(F.col("dropped") & (F.col("n") < F.col("cap"))).select("run_id", "stage", "part")
        short = written(short, "short-buffers")
        if short.isEmpty():
            return state
        saved = (spark.read.schema(S.SAVEPOINTS).parquet(self.savepoints) if self.savepoints
                 else spark.createDataFrame([], S.SAVEPOINTS))
        whole = B.keyed_stage_state(runs.join(short, "run_id", "left_semi"),
                                    spark.read.schema(S.EMISSIONS).parquet(self.emissions), saved,
                                    self.stages).withColumnRenamed("key", "part")
        slot = ["run_id", "stage", "part"]
        return state.join(short, slot, "left_anti").unionByName(
            whole.join(short, slot, "left_semi").withColumn("copies", F.lit(1).cast("bigint")))


class FirstSeenStream:
    """First-seen times of emissions and, if there is an ack log, the latencies of acks.

    A time once written never changes: new entries of the ledger are committed to the
    result table by the same micro-batch as the rows they stamp, and a micro-batch that
    failed is replayed from the state it began with.

    ``known`` (scope, seq, first_ms) is the ledger at the start. If it is ``complete``,
    no emission log is needed. A micro-batch takes up to ``files_per_batch`` new files of
    each folder.
    """

    def __init__(self, spark: SparkSession, runs: DataFrame | str, known: DataFrame,
                 emissions: str | None = None, acks: str | None = None, folder: str | None = None,
                 files_per_batch: int = 1):
        self.spark, self.runs, self.known, self.files_per_batch = spark, runs, known, files_per_batch
        self.emissions, self.acks = emissions, acks
        self.folder = folder or scratch_path(spark, "first-seen-stream")

    @property
    def table(self) -> str:
        return f"{self.folder}/stamped"

    def start(self, available_now: bool = True):
        use_rocksdb_state(self.spark)
        logs = [(self.emissions, S.EMISSIONS, SF.EMITTED, "clock_ms"),
                (self.acks, S.SINK_ACKS, SF.ACKED, "sink_ms")]
        rows = None
        for path, schema, kind, at_ms in logs:
            if path:
                log = SF.timed_rows(file_stream(self.spark, path, schema, self.files_per_batch), kind, at_ms)
                rows = log if rows is None else rows.union(log)
        out = SF.stamped(rows, streamed_runs(self.spark, self.runs, self.files_per_batch), self.known,
                         complete=self.emissions is None)
        return run_query(out.writeStream.format("parquet").partitionBy("kind").option("path", self.table),
                    f"{self.folder}/checkpoint", available_now)

    def _rows(self, kind: str) -> DataFrame:
        return self.spark.read.schema(SF.STAMPED).parquet(self.table).filter(F.col("kind") == kind)

    def stamped(self, jobs: Sequence[str] = RU.WITH_SINK) -> DataFrame:
        """Each emission of runs of ``jobs`` once: run_id, seq, incarnation, first_ms."""
        return self._rows(SF.EMITTED).filter(F.col("job").isin(*jobs)).select(*E.EMISSION_KEY, "first_ms")

    def ledger(self) -> DataFrame:
        """The ledger: scope, seq, first_ms, and the run that made the entry, if one did."""
        return (self.known.select("scope", "seq", "first_ms", F.lit(None).cast("bigint").alias("origin_run_id"))
                .unionByName(self._rows(SF.ENTERED).select("scope", "seq", "first_ms",
                                                           F.col("run_id").alias("origin_run_id"))))

    def latencies(self, jobs: Sequence[str] = RU.WITH_SINK) -> DataFrame:
        """Each ack of runs of ``jobs`` whose event has a first-seen time, or each if the ledger is complete."""
        latency_ms = F.col("at_ms") - F.col("first_ms")
        return self._rows(SF.ACKED).filter(F.col("job").isin(*jobs)).select(
            *E.EMISSION_KEY, "first_ms", F.col("at_ms").alias("sink_ms"), "topic",
            latency_ms.alias("latency_ms"), R.scaled_latency(latency_ms).alias("latency"))


def output_records(stamped: DataFrame) -> DataFrame:
    """The records of the main job among the rows of a :class:`FirstSeenStream`'s table."""
    latency_ms = F.col("at_ms") - F.col("first_ms")
    return (stamped.filter((F.col("kind") == SF.ACKED) & F.col("valid") & (F.col("job") == RU.ROUTED)
                           & F.col("at_ms").isNotNull())
            .select(*E.EMISSION_KEY, "topic", latency_ms.alias("latency_ms"),
                    R.record_text(F.col("seq"), latency_ms).alias("value")))


class LiveRuns:
    """Runs served by streams that don't restart for them: ledger, records and stage buffers.

    ``runs`` is a table, or the path of the folder where submitted runs arrive; then runs
    may come at any time, also after their events, acks and savepoints. Records are published
    at least once, after their ledger entries are committed: to Kafka when reachable, else
    to ``<folder>/published``. ``producer_options`` are Kafka producer settings. A micro-batch
    takes up to ``files_per_batch`` new files of each folder.
    """

    def __init__(self, spark: SparkSession, runs: DataFrame | str, dump: DataFrame, emissions: str,
                 acks: str, savepoints: str, folder: str | None = None,
                 jobs: Sequence[str] = (RU.ROUTED, RU.KEYED), bootstrap_servers: str | None = None,
                 producer_options: dict[str, str] | None = None, files_per_batch: int = 1):
        self.spark, self.runs = spark, runs
        self.folder = folder or scratch_path(spark, "live-runs")
        known = FS.scoped_dump(dump).withColumnRenamed("dump_ms", "first_ms")
        self.first_seen = FirstSeenStream(spark, runs, known, emissions, acks, f"{self.folder}/first-seen",
                                          files_per_batch)
        self.buffers = BufferStream(spark, runs, emissions, savepoints, f"{self.folder}/buffers", jobs,
                                    files_per_batch=files_per_batch)
        self.bootstrap_servers, self.producer_options = bootstrap_servers, producer_options

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        RS.publish(batch, f"{self.folder}/published", self.bootstrap_servers, self.producer_options)

    def start(self, available_now: bool = True) -> list:
        """Stamp and keep, then publish; returns the streaming queries."""
        queries = [self.first_seen.start(available_now), self.buffers.start(available_now)]
        ensure_folder(self.spark, self.first_seen.table)
        stamped = self.spark.readStream.schema(SF.STAMPED).parquet(self.first_seen.table)
        records = output_records(stamped).select("topic", F.lit(None).cast("binary").alias("key"),
                                                 R.record_bytes(F.col("value")).alias("value"))
        queries.append(run_query(records.writeStream.foreachBatch(self._publish),
                            f"{self.folder}/publish-checkpoint", available_now))
        return queries

    def records(self) -> DataFrame:
        """One record for each delivered event: run_id, seq, incarnation, topic, latency_ms, value."""
        return output_records(self.spark.read.schema(SF.STAMPED).parquet(self.first_seen.table))

    def rejected(self) -> DataFrame:
        """Runs with invalid settings, which are not served, and the reason."""
        return RU.quarantined_runs(known_runs(self.spark, self.runs))

    def stage_state(self) -> DataFrame:
        return self.buffers.state()


def throughput_per_minute(stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Emitted events per run and minute of source clock; rows later than ``lateness`` are dropped.

    The event time is the source clock; the watermark trails the largest
    clock seen by ``lateness``, and a minute is emitted once the watermark
    passes its end (append mode), so state stays bounded.
    """
    timed = stream.withColumn("clock_ts", F.timestamp_millis(F.col("clock_ms")))
    return (timed.withWatermark("clock_ts", lateness)
            .dropDuplicatesWithinWatermark(E.EMISSION_KEY)
            .groupBy("run_id", F.window("clock_ts", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
            .select("run_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "events"))
