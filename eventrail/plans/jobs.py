"""The main job, the keyed job and the minimum slice, as restartable batch jobs.

A job keeps everything it needs to continue in one folder (by default a
fresh folder under the session's ``spark.checkpoint.dir``):

``ledger/``     insert-only first-seen times per (scope, seq); a key keeps its first write
``state/``      one folder per attempt: the stage buffers (kept entries with their tie-break)
``records/``    insert-only output records keyed by (run_id, seq, incarnation), by batch
``deferred/``   one folder per attempt: acks whose first-seen time was not yet known
``runs/``       one folder per attempt: the runs whose logs and savepoints are in the state
``position/``   per committed run: the last logged_at and sink_ms processed, and the
                state, deferred and runs folders that run wrote
``quarantine/`` insert-only: runs rejected by validation, with the reason

Each run is given the whole logs. It takes the emissions stored since the saved
position, and all those of runs it has not seen before, merges them into the
ledger and the buffers, writes the records of acks that have none yet,
publishes them, and appends the position last. Nothing is ever rewritten or removed: merges are
insert-only and each attempt writes fresh folders, which only count once a
position row names them. A run that dies is simply run again and neither
loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventrail.functions import ledger as L
from eventrail.functions import records as R
from eventrail.operators import buffers as B
from eventrail.operators import events as E
from eventrail.operators import firstseen as FS
from eventrail.operators import runs as RU
from eventrail.session import scratch_path
from eventrail.sinks import record_sinks as RS
from eventrail.sinks import tables as TB
from eventrail.tables import RunLogs

RECORD_KEY = ["run_id", "seq", "incarnation"]
RECORD_COLUMNS = ["run_id", "seq", "incarnation", "topic", "latency_ms", "value"]


class JobFolder:
    """Paths and the committed position of one job's folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def last_position(self):
        """The latest committed position row, or None before the first run."""
        if not TB.table_exists(self.spark, self.path("position")):
            return None
        pos = self.spark.read.parquet(self.path("position"))
        return pos.orderBy(F.col("batch").desc()).first()

    def commit_position(self, batch: int, logged_us, sink_ms, state_path: str,
                        deferred_path: str | None = None, runs_path: str | None = None) -> None:
        row = self.spark.range(1).select(
            F.lit(batch).cast("int").alias("batch"),
            F.lit(logged_us).cast("bigint").alias("logged_us"),
            F.lit(sink_ms).cast("bigint").alias("sink_ms"),
            F.lit(state_path).cast("string").alias("state_path"),
            F.lit(deferred_path).cast("string").alias("deferred_path"),
            F.lit(runs_path).cast("string").alias("runs_path"))
        row.write.mode("append").parquet(self.path("position"))

    def attempt_path(self, name: str, batch: int) -> str:
        return TB.fresh_path(self.path(name), f"run{batch}")


def _unseen_runs(spark: SparkSession, runs: DataFrame, pos) -> DataFrame:
    """run_id of the runs that no committed run of the job has read."""
    ids = runs.select("run_id").distinct()
    return ids if pos is None else ids.join(spark.read.parquet(pos["runs_path"]), "run_id",
                                            "left_anti")


def _moved_runs(emissions: DataFrame, pos) -> DataFrame:
    """run_id of runs in which a number came back from another instance since ``pos``.

    A restart replays a run's last numbers, so earlier rows are compared only from the
    lowest number on that came since.
    """
    at = F.timestamp_micros(F.lit(pos["logged_us"]))
    since = emissions.filter(F.col("logged_at") >= at).select(
        "run_id", "seq", F.col("instance").alias("now"))
    lowest = TB.written(since.groupBy("run_id").agg(F.min("seq").alias("lowest")), "lowest-numbers")
    before = (emissions.filter(F.col("logged_at") <= at).join(lowest, "run_id")
              .filter(F.col("seq") >= F.col("lowest")).select("run_id", "seq", "instance"))
    return (before.join(since, ["run_id", "seq"]).filter(F.col("instance") != F.col("now"))
            .select("run_id").distinct())


def _increment(emissions: DataFrame, pos, whole: DataFrame) -> DataFrame:
    """Rows stored since ``pos``, and every row of the runs in ``whole``.

    Rows that share the position's last microsecond are read again, as some
    of them may have been stored later; merges drop those already held.
    """
    if pos is None or pos["logged_us"] is None:
        return emissions
    at = F.timestamp_micros(F.lit(pos["logged_us"]))
    since = emissions.filter(F.col("logged_at") >= at)
    if whole.isEmpty():
        return since
    earlier = emissions.filter(F.col("logged_at") < at)
    return since.unionByName(earlier.join(whole, "run_id", "left_semi"))


def _observed(obs: Observation, name: str, df: DataFrame, column, how: str = "max"):
    """A metric observed during an earlier write; aggregated again if none was recorded.

    Spark records no metrics row when the observed plan was pruned to nothing
    (an empty increment), and then ``get`` fails; the fallback aggregate is
    cheap in exactly that case.
    """
    try:
        return obs.get[name]
    except Exception:
        agg = F.count(column) if how == "count" else F.max(column)
        return df.agg(agg).first()[0]


def _largest(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def merge_ledger(spark: SparkSession, path: str, runs: DataFrame, emissions: DataFrame,
                 dump: DataFrame) -> int:
    """Append first-seen times of numbers new to their scope; dump entries take precedence."""
    scoped = FS.scoped_emissions(emissions, runs)
    from_dump = FS.scoped_dump(dump).select(
        "scope", "seq", F.col("dump_ms").alias("first_ms"),
        F.lit(None).cast("bigint").alias("origin_run_id"), F.lit("dump").alias("source"))
    from_runs = (FS.earliest_emissions(scoped).join(from_dump.select(*FS.SCOPE_KEY),
                                                    FS.SCOPE_KEY, "left_anti")
                 .select("scope", "seq", F.col("run_first_ms").alias("first_ms"),
                         "origin_run_id", F.lit("run").alias("source")))
    return TB.append_new(spark, from_dump.unionByName(from_runs), path, FS.SCOPE_KEY)


def merge_state(settings: DataFrame, old_state: DataFrame | None, new_events: DataFrame,
                savepoints: DataFrame | None, routes, padded: bool) -> DataFrame:
    """Buffers after adding ``new_events`` and ``savepoints`` to ``old_state``.

    A number already held with a higher (or equal) incarnation keeps its entry;
    a newer incarnation replaces the held entry.
    """
    held = []
    if old_state is not None:
        old = old_state.select("run_id", "stage", F.col("part").alias("slot"), "seq", "payload",
                               "prio", "incarnation")
        old_events = old.filter(F.col("prio") == B.EVENT_PRIORITY)
        newest_held = old_events.groupBy("run_id", "seq").agg(F.max("incarnation").alias("held_inc"))
        new_events = (new_events.join(newest_held, ["run_id", "seq"], "left")
                      .filter(F.col("held_inc").isNull() | (F.col("incarnation") > F.col("held_inc")))
                      .drop("held_inc"))
        replaced = new_events.select("run_id", "seq", F.lit(True).alias("_replaced"))
        old = (old.join(replaced, ["run_id", "seq"], "left")
               .filter(F.col("_replaced").isNull() | (F.col("prio") != B.EVENT_PRIORITY))
               .drop("_replaced"))
        held.append(old)
    if savepoints is not None:
        held.append(B.distinct_saved(savepoints).select(
            "run_id", "stage", "slot", "seq", "payload", "prio", "incarnation"))
    saved = held[0]
    for extra in held[1:]:
        saved = saved.unionByName(extra)
    return B.stage_buffers(settings, new_events, saved, routes, padded=padded)


class RoutedJob:
    """The main job over run logs: first-seen stamping, five buffered stages, latency records."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 bootstrap_servers: str | None = None,
                 producer_options: dict[str, str] | None = None):
        self.spark = spark
        self.jf = JobFolder(spark, folder or scratch_path(spark, "routed-job"))
        self.bootstrap_servers = bootstrap_servers
        self.producer_options = producer_options

    def run(self, runs: DataFrame, emissions: DataFrame, acks: DataFrame, dump: DataFrame,
            savepoints: DataFrame) -> int:
        """Process what the whole logs have beyond earlier runs; returns this run's batch number."""
        spark, jf = self.spark, self.jf
        pos = jf.last_position()
        batch = 0 if pos is None else pos["batch"] + 1
        resolved = RU.resolve_runs(runs)
        TB.append_new(spark, resolved.filter((F.col("job") == RU.ROUTED) & ~F.col("valid"))
                      .select("run_id", "job", "reason"), jf.path("quarantine"), ["run_id"])
        settings = resolved.filter(F.col("valid") & (F.col("job") == RU.ROUTED))
        # The new position is observed while the rows are processed, not rescanned.
        em_seen = Observation(f"emissions-{batch}")
        runs_path = TB.write_new(runs.select("run_id").distinct(), jf.attempt_path("runs", batch))
        unseen = _unseen_runs(spark, runs, pos)
        new_em = _increment(emissions, pos, unseen).observe(
            em_seen, F.max(F.unix_micros("logged_at")).alias("logged_us"))
        merge_ledger(spark, jf.path("ledger"), runs, new_em, dump)
        # Stage buffers.
        old_state = spark.read.parquet(pos["state_path"]) if pos is not None else None
        newest = B.newest_emissions(new_em, settings, B.routed_routes())
        state = merge_state(settings, old_state, B.latest_events(newest),
                            savepoints.join(unseen, "run_id", "left_semi"), B.routed_routes(),
                            padded=True)
        state_path = TB.write_new(state, jf.attempt_path("state", batch))
        # Acks without a record yet, in whatever order they arrived, and those deferred last time.
        acks_new = acks.filter(F.col("sink_ms").isNotNull()).select(*RECORD_KEY, "sink_ms")
        if pos is not None and pos["deferred_path"]:
            acks_new = acks_new.unionByName(spark.read.parquet(pos["deferred_path"]))
        if TB.table_exists(spark, jf.path("records")):
            recorded = spark.read.parquet(jf.path("records")).select(*RECORD_KEY)
            acks_new = acks_new.join(recorded, RECORD_KEY, "left_anti")
        acks_seen = Observation(f"acks-{batch}")
        acks_new = acks_new.observe(acks_seen, F.max("sink_ms").alias("sink_ms"))
        ledger = spark.read.parquet(jf.path("ledger")).select("scope", "seq", "first_ms")
        scoped = (acks_new.join(settings.select("run_id", "ledger", "publish_topic"), "run_id")
                  .withColumn("scope", L.scope_of_run(F.col("ledger"), F.col("run_id")))
                  .repartition(*FS.SCOPE_KEY)
                  .dropDuplicates(["scope", "seq", "run_id", "incarnation"])
                  .join(ledger, FS.SCOPE_KEY, "left"))
        deferred_path = TB.write_new(
            scoped.filter(F.col("first_ms").isNull()).select(*RECORD_KEY, "sink_ms"),
            jf.attempt_path("deferred", batch))
        latency_ms = F.col("sink_ms") - F.col("first_ms")
        recs = scoped.filter(F.col("first_ms").isNotNull()).select(
            *RECORD_KEY, F.col("publish_topic").alias("topic"), latency_ms.alias("latency_ms"),
            R.record_text(F.col("seq"), latency_ms).alias("value"),
            F.lit(batch).alias("batch"))
        TB.append_new(spark, recs, jf.path("records"), RECORD_KEY)
        published = (spark.read.parquet(jf.path("records")).filter(F.col("batch") == batch)
                     .select("topic", F.lit(None).cast("binary").alias("key"),
                             R.record_bytes(F.col("value")).alias("value")))
        RS.publish(published, jf.path("published"), self.bootstrap_servers, self.producer_options)
        top_sink = _observed(acks_seen, "sink_ms", acks_new, F.col("sink_ms"))
        top_logged = _observed(em_seen, "logged_us", new_em, F.unix_micros("logged_at"))
        sink_pos = _largest(top_sink, pos["sink_ms"] if pos is not None else None)
        logged = _largest(top_logged, pos["logged_us"] if pos is not None else None)
        jf.commit_position(batch, logged, sink_pos, state_path, deferred_path, runs_path)
        return batch

    def records(self) -> DataFrame:
        """All records published so far."""
        return self.spark.read.parquet(self.jf.path("records")).select(*RECORD_COLUMNS)

    def stage_state(self) -> DataFrame:
        """The stage buffers after the last committed run, with a stage column."""
        pos = self.jf.last_position()
        return self.spark.read.parquet(pos["state_path"]).select(*B.STATE_COLUMNS)


class KeyedJob:
    """The keyed variant: five per-key buffers, events forwarded to a discarding sink."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.jf = JobFolder(spark, folder or scratch_path(spark, "keyed-job"))

    def run(self, runs: DataFrame, emissions: DataFrame, savepoints: DataFrame) -> int:
        spark, jf = self.spark, self.jf
        pos = jf.last_position()
        batch = 0 if pos is None else pos["batch"] + 1
        resolved = RU.resolve_runs(runs)
        TB.append_new(spark, resolved.filter((F.col("job") == RU.KEYED) & ~F.col("valid"))
                      .select("run_id", "job", "reason"), jf.path("quarantine"), ["run_id"])
        settings = resolved.filter(F.col("valid") & (F.col("job") == RU.KEYED))
        # The stages forward every event and the sink discards it; the rows are
        # counted as they flow into the buffers, so the log is read once.
        em_seen = Observation(f"keyed-emissions-{batch}")
        runs_path = TB.write_new(runs.select("run_id").distinct(), jf.attempt_path("runs", batch))
        rebuilt = _unseen_runs(spark, runs, pos)
        old_state = None
        if pos is not None:
            # A number that moved to another key leaves a gap in its old buffer, which only
            # the log can fill: the buffers of such runs are built anew.
            if pos["logged_us"] is not None:
                rebuilt = rebuilt.union(_moved_runs(emissions, pos)).distinct()
            rebuilt = spark.read.parquet(TB.write_new(rebuilt, jf.attempt_path("rebuilt", batch)))
            old_state = spark.read.parquet(pos["state_path"]).join(rebuilt, "run_id", "left_anti")
        new_em = (_increment(emissions, pos, rebuilt)
                  .join(settings.select("run_id"), "run_id", "left_semi")
                  .observe(em_seen, F.max(F.unix_micros("logged_at")).alias("logged_us"),
                           F.count(F.lit(1)).alias("rows")))
        newest = B.newest_emissions(new_em, settings, B.keyed_routes())
        state = merge_state(settings, old_state, B.latest_events(newest),
                            savepoints.join(rebuilt, "run_id", "left_semi"), B.keyed_routes(),
                            padded=False)
        state_path = TB.write_new(state, jf.attempt_path("state", batch))
        forwarded = _observed(em_seen, "rows", new_em, F.lit(1), how="count")
        spark.range(1).select(F.lit(batch).alias("batch"),
                              F.lit(forwarded).cast("bigint").alias("rows_discarded")
                              ).write.mode("append").parquet(jf.path("sink_counts"))
        top_logged = _observed(em_seen, "logged_us", new_em, F.unix_micros("logged_at"))
        logged = _largest(top_logged, pos["logged_us"] if pos is not None else None)
        jf.commit_position(batch, logged, None, state_path, runs_path=runs_path)
        return batch

    def stage_state(self) -> DataFrame:
        pos = self.jf.last_position()
        return (self.spark.read.parquet(pos["state_path"])
                .select("run_id", "stage", F.col("part").alias("key"), "seq", "payload"))


def routed_job(spark: SparkSession, root: str, folder: str | None = None,
               bootstrap_servers: str | None = None,
               producer_options: dict[str, str] | None = None) -> DataFrame:
    """Run the main job over the logs of ``root`` and return its records."""
    t = RunLogs(spark, root)
    job = RoutedJob(spark, folder, bootstrap_servers, producer_options)
    job.run(t.runs, t.emissions, t.acks, t.ledger_dump, t.savepoints)
    return job.records()


def keyed_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the keyed job over the logs of ``root`` and return each stage's retained state."""
    t = RunLogs(spark, root)
    job = KeyedJob(spark, folder)
    job.run(t.runs, t.emissions, t.savepoints)
    return job.stage_state()


def redelivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Latency of each delivery on the shared events table, from the first emission.

    Every event is delivered once at its time; every tenth is delivered again
    a minute later. The sink clock is fixed: ``emitted + (seq * 37) mod 2000``.
    """
    ev = RunLogs(spark, root).events
    d = ev.select(F.col("event_id").alias("seq"), F.expr(
        "timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)").alias("created_ms"))
    first = d.groupBy("seq").agg(F.min("created_ms").alias("first_ms"))
    attempts = d.select("seq", "created_ms", F.explode(
        F.when(F.pmod("seq", F.lit(10)) == 0, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    ).alias("attempt"))
    emitted = F.col("created_ms") + F.when(F.col("attempt") == 2, F.lit(60_000)).otherwise(F.lit(0))
    observed = emitted + F.pmod(F.col("seq") * 37, F.lit(2000))
    return attempts.join(first, "seq").select(
        "seq", F.col("attempt").cast("int"), F.pmod("seq", F.lit(4)).cast("int").alias("part"),
        (observed - F.col("first_ms")).alias("latency_ms"))
