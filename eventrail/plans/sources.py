"""Source, sink and ingestion jobs of the run logs.

Generators take their settings from a run of ``bench_runs`` and their size
from that run's log, so their work grows with the data. Ingestion jobs write
the clean table and a quarantine below ``out`` (default: a fresh folder in
the session's checkpoint folder) and return the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail import schemas as S
from eventrail.functions import config as C
from eventrail.operators import events as E
from eventrail.operators import runs as RU
from eventrail.session import scratch_path
from eventrail.sinks import record_sinks as RS
from eventrail.sinks import tables as TB
from eventrail.sources import generators as G
from eventrail.sources import logs as LG
from eventrail.tables import RunLogs


def _first_run(runs: DataFrame, job: str):
    """The earliest submitted run of ``job`` (by started_at, run_id), as a Row."""
    return (runs.filter(F.col("job") == job)
            .orderBy(F.col("started_at").asc_nulls_last(), "run_id").limit(1).first())


def _distinct_seq_count(emissions: DataFrame, run_id: int) -> int:
    return emissions.filter(F.col("run_id") == run_id).select("seq").distinct().count()


def sequence_source(spark: SparkSession, root: str) -> DataFrame:
    """The numbered source configured like the earliest routed run, as long as its log.

    Emits one row per number 0 .. n-1, n being the distinct numbers that run
    emitted, at the run's rate (unthrottled when it has none).
    """
    t = RunLogs(spark, root)
    run = _first_run(t.runs, RU.ROUTED)
    n = _distinct_seq_count(t.emissions, run["run_id"])
    return G.sequence_source(spark, n, rps=run["rps"])


def tagged_source(spark: SparkSession, root: str) -> DataFrame:
    """The keyed job's parallel source, configured like the earliest keyed run.

    P instances (the run's parallelism) emit n rows, n the largest multiple
    of P not above the distinct numbers that run emitted.
    """
    t = RunLogs(spark, root)
    run = _first_run(t.runs, RU.KEYED)
    p = int(run["parallelism"])
    n = _distinct_seq_count(t.emissions, run["run_id"]) // p * p
    return G.tagged_source(spark, n, p)


def bounded_text_source(spark: SparkSession, root: str) -> DataFrame:
    """The smoke job's finite source: per smoke run the strings 0 to 9."""
    runs = RunLogs(spark, root).runs.filter(F.col("job") == RU.SMOKE)
    return G.bounded_text_source(runs)


def smoke_text_job(spark: SparkSession, root: str, out: str | None = None,
                   bootstrap_servers: str | None = None,
                   producer_options: dict[str, str] | None = None) -> DataFrame:
    """Publish the ten strings 0-9 of each smoke run to its topic and finish.

    Without a reachable broker the records go to ``<out>/records`` in the
    Kafka frame. Returns the published records with their run.
    """
    out = out or scratch_path(spark, "smoke-text-job")
    runs = RunLogs(spark, root).runs.filter(F.col("job") == RU.SMOKE)
    texts = G.bounded_text_source(runs.select("run_id"))
    records = texts.join(runs.select("run_id", "topic"), "run_id").select(
        "run_id", C.publish_topic(F.col("topic")).alias("topic"),
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
    TB.append_new(spark, records, f"{out}/published", ["run_id", "value"])
    published = TB.read_back(spark, f"{out}/published")
    RS.publish(published, f"{out}/records", bootstrap_servers, producer_options)
    return published


def kafka_sink(spark: SparkSession, root: str, out: str | None = None,
               bootstrap_servers: str | None = None,
               producer_options: dict[str, str] | None = None) -> DataFrame:
    """Publish the smoke runs' events as unkeyed records to each run's topic.

    Returns the records as published (with their emission's run, seq and
    incarnation); without a broker they are written to ``<out>/records``.
    """
    out = out or scratch_path(spark, "kafka-sink")
    t = RunLogs(spark, root)
    smoke = t.runs.filter(F.col("job") == RU.SMOKE).select("run_id", "topic")
    em = E.distinct_emissions(t.emissions.join(smoke.select("run_id"), "run_id", "left_semi"))
    records = em.join(smoke, "run_id").select(
        "run_id", "seq", "incarnation", C.publish_topic(F.col("topic")).alias("topic"),
        F.lit(None).cast("binary").alias("key"), F.encode("payload", "UTF-8").alias("value"))
    TB.append_new(spark, records, f"{out}/published", ["run_id", "seq", "incarnation"])
    published = TB.read_back(spark, f"{out}/published")
    RS.publish(published, f"{out}/records", bootstrap_servers, producer_options)
    return published


def discard_sink(spark: SparkSession, root: str) -> DataFrame:
    """Consume every emission row, write nothing, and report how many passed."""
    seen = RS.discard(RunLogs(spark, root).emissions)
    return spark.range(1).select(F.lit(seen).cast("bigint").alias("rows_seen"))


def load_emissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean emission table (one folder per run) plus a quarantine of invalid rows."""
    out = out or scratch_path(spark, "load-emissions")
    t = RunLogs(spark, root)
    clean, bad = LG.validate_emissions(t.emissions, t.runs)
    TB.append_new(spark, clean, f"{out}/emissions", E.EMISSION_KEY, partition_by=["run_id"])
    TB.append_new(spark, bad, f"{out}/quarantine", E.EMISSION_KEY)
    return TB.read_back(spark, f"{out}/emissions", S.EMISSIONS).select(*LG.EMISSION_COLUMNS)


def load_sink_acks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean ack table plus a quarantine of acks matching no emission."""
    out = out or scratch_path(spark, "load-sink-acks")
    t = RunLogs(spark, root)
    clean, bad = LG.validate_acks(t.acks, t.emissions)
    TB.append_new(spark, clean, f"{out}/acks", E.EMISSION_KEY)
    TB.append_new(spark, bad, f"{out}/quarantine", E.EMISSION_KEY)
    return TB.read_back(spark, f"{out}/acks", S.SINK_ACKS).select(*LG.ACK_COLUMNS)
