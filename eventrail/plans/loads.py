"""The hourly load: retained stage state as a feed of changes that grows by one attempt a call.

``changes/``    one folder per attempt: entries that came into a buffer or left it, by hour
``position/``   per committed attempt: the end of the last hour taken in, and its folder
``quarantine/`` insert-only: runs rejected by validation, with the reason
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.operators import loads as LD
from eventrail.operators import runs as RU
from eventrail.plans.jobs import JobFolder
from eventrail.session import scratch_path
from eventrail.sinks import tables as TB
from eventrail.tables import RunLogs


def _end_of_logs(runs: DataFrame, emissions: DataFrame) -> int | None:
    """The end of the last hour in which anything came, in epoch microseconds."""
    latest = emissions.select(F.col("logged_at").alias("at")).union(runs.select("started_at"))
    return latest.agg(F.unix_micros(LD.hour_of(F.max("at"))) + LD.HOUR * 1_000_000).first()[0]


def saved_changes(spark: SparkSession, out: str) -> DataFrame:
    """All changes that committed attempts wrote to the job folder ``out``."""
    attempts = TB.read_back(spark, f"{out}/position").select("state_path").collect()
    return spark.read.parquet(*[a["state_path"] for a in attempts])


def hourly_state_load(spark: SparkSession, root: str, out: str | None = None,
                      before_us: int | None = None) -> DataFrame:
    """What each hourly load added to and removed from the stage buffers of all runs.

    Takes in the hours since the last call on ``out`` that ended by ``before_us`` (epoch
    microseconds, the start of an hour; default: all hours in the logs) and reads the logs of
    only those runs that had news in them. Name the current hour while it is still being
    logged, as an hour is taken in once. An attempt that dies is simply run again.
    """
    out = out or scratch_path(spark, "hourly-state")
    t = RunLogs(spark, root)
    job = JobFolder(spark, out)
    end = before_us if before_us is not None else _end_of_logs(t.runs, t.emissions)
    before = F.timestamp_micros(F.lit(end).cast("bigint"))
    runs = t.runs.filter(F.col("started_at") < before)
    emissions = t.emissions.filter(F.col("logged_at") < before)
    last = job.last_position()
    if last is None or last["logged_us"] is None or last["logged_us"] < (end or 0):
        since = None
        if last is not None and last["logged_us"] is not None:
            since = F.timestamp_micros(F.lit(last["logged_us"]))
            runs = LD.runs_with_news(runs, emissions, since)
        changes = LD.entry_changes(runs, emissions, t.savepoints)
        if since is not None:
            changes = changes.filter(F.col("load_hour") >= since)
        TB.append_new(spark, RU.quarantined_runs(runs), job.path("quarantine"), ["run_id"])
        batch = 1 if last is None else last["batch"] + 1
        path = TB.write_new(changes, job.attempt_path("changes", batch))
        job.commit_position(batch, end, None, path)
    return LD.load_report(saved_changes(spark, out))
