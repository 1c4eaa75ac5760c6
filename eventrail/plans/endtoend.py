"""Jobs and reports that follow events across the logs of source, sink and consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.functions import records as R
from eventrail.operators import endtoend as EE
from eventrail.operators import recovery as RC
from eventrail.session import scratch_path
from eventrail.sinks import record_sinks as RS
from eventrail.sinks import tables as TB
from eventrail.tables import RunLogs


def _followed(t: RunLogs, name: str) -> DataFrame:
    followed = EE.followed_events(t.runs, t.emissions, t.acks, t.consumer_log, t.ledger_dump)
    return TB.written(followed, name)


def end_to_end_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Follow every event of the consumed runs to its consumer, and find where events get lost.

    Writes ``<out>/events`` and ``<out>/quarantine``: consumer rows of unknown runs or of
    numbers that their run never emitted, with the reason. Returns the events.
    """
    out = out or scratch_path(spark, "end-to-end")
    t = RunLogs(spark, root)
    followed = _followed(t, "followed-events")
    consumed = TB.written(EE.consumed_runs(t.runs, t.consumer_log), "consumed-runs")
    TB.append_new(spark, EE.end_to_end(followed, consumed), f"{out}/events", ["run_id", "seq"])
    TB.append_new(spark, EE.unexplained_reads(followed, t.runs, t.consumer_log), f"{out}/quarantine",
                  t.consumer_log.columns)
    return TB.read_back(spark, f"{out}/events")


def end_to_end_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run with a consumer: events emitted, acknowledged and read, and those that fell between."""
    t = RunLogs(spark, root)
    return EE.end_to_end_audit(t.runs, t.emissions, t.acks, t.consumer_log)


def backlog_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per routed run and minute: events emitted, delivered and still inside the job."""
    t = RunLogs(spark, root)
    return EE.backlog_per_minute(t.runs, t.emissions, t.acks)


def recovery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per restart of a routed run: the gap in deliveries, and how long replays held new events up."""
    t = RunLogs(spark, root)
    return RC.recovery_report(t.runs, t.emissions, t.acks)


def region_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per checkpoint region setting: replayed events, downtime and time to catch up."""
    t = RunLogs(spark, root)
    return RC.region_comparison(t.runs, t.emissions, t.acks)


def redeliver_missing(spark: SparkSession, root: str, out: str | None = None,
                      bootstrap_servers: str | None = None,
                      producer_options: dict[str, str] | None = None) -> DataFrame:
    """Publish a record for each event of a valid routed run that never reached its topic.

    The sink clock is read once for each record, and the records are saved in
    ``<out>/records`` before they are published. So running the job again after a failure
    publishes the same records: those of attempts that did not get to their end. Without a
    reachable broker they go to ``<out>/published``, with a warning if one was asked for.
    """
    out = out or scratch_path(spark, "redeliver-missing")
    t = RunLogs(spark, root)
    clock_ms = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("bigint")
    made = EE.missing_events(_followed(t, "followed-events"), t.runs).select(
        "*", clock_ms.alias("sink_ms"), F.lit(TB.fresh_path("", "attempt")).alias("attempt"))
    TB.append_new(spark, made, f"{out}/records", ["run_id", "seq"])
    records = TB.read_back(spark, f"{out}/records")
    records = records.withColumn("value", R.record_text(F.col("seq"), F.col("sink_ms") - F.col("first_ms")))
    due = records
    if TB.table_exists(spark, f"{out}/attempts"):
        due = records.join(TB.read_back(spark, f"{out}/attempts"), "attempt", "left_anti")
    attempts = due.select("attempt").distinct().collect()
    if attempts:
        RS.publish(due.select("topic", F.lit(None).cast("binary").alias("key"),
                              R.record_bytes(F.col("value")).alias("value")),
                   f"{out}/published", bootstrap_servers, producer_options)
        spark.createDataFrame(attempts).write.mode("append").parquet(f"{out}/attempts")
    return records.select("run_id", "seq", "topic", "first_ms", "sink_ms", "value")
