"""Stage-buffer jobs: the retained state of the main and keyed jobs as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.operators import buffers as B
from eventrail.session import scratch_path
from eventrail.sinks import tables as TB
from eventrail.tables import RunLogs


def partition_buffer(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1 of the main job: per partition the padded buffer of recent payloads."""
    t = RunLogs(spark, root)
    return B.partition_buffer(t.runs, t.emissions, t.savepoints)


def keyed_buffer(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1 of the keyed job: per key the last N payloads."""
    t = RunLogs(spark, root)
    return B.keyed_buffer(t.runs, t.emissions, t.savepoints)


def routed_stage_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All five stages' partition buffers after every event of each valid routed run.

    Writes the state table to ``out`` (one folder per stage) and returns it.
    """
    out = out or scratch_path(spark, "routed-stage-state")
    t = RunLogs(spark, root)
    TB.append_new(spark, B.routed_stage_state(t.runs, t.emissions, t.savepoints), out,
                  ["run_id", "stage", "part", "seq"], partition_by=["stage"])
    return TB.read_back(spark, out).select(*B.STATE_COLUMNS)


def buffer_restore(spark: SparkSession, root: str) -> DataFrame:
    """Final buffers of restored runs: savepoint contents continued with new events."""
    t = RunLogs(spark, root)
    return B.buffer_restore(t.runs, t.emissions, t.savepoints)


def log_midpoint(emissions: DataFrame):
    """The instant halfway between the first and last logged emission."""
    row = emissions.agg(F.min(F.unix_micros("logged_at")).alias("lo"),
                        F.max(F.unix_micros("logged_at")).alias("hi")).first()
    return (row["lo"] + row["hi"]) // 2


def buffer_snapshot(spark: SparkSession, root: str, as_of_micros: int | None = None) -> DataFrame:
    """The main job's five stage buffers as they stood at a point of the log.

    ``as_of_micros`` is the instant in epoch microseconds; by default the
    midpoint of the emission log.
    """
    t = RunLogs(spark, root)
    at = as_of_micros if as_of_micros is not None else log_midpoint(t.emissions)
    return B.buffer_snapshot(t.runs, t.emissions, t.savepoints, F.timestamp_micros(F.lit(at)))


def restart_state_history(spark: SparkSession, root: str) -> DataFrame:
    """For every restart of a routed run, the stage buffers it restored."""
    t = RunLogs(spark, root)
    return B.restart_state_history(t.runs, t.emissions, t.savepoints)


def buffer_state_size(spark: SparkSession, root: str) -> DataFrame:
    """Occupied slots and payload characters per stage of each routed run."""
    t = RunLogs(spark, root)
    return B.buffer_state_size(B.routed_stage_state(t.runs, t.emissions, t.savepoints))


def savepoint_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks of saved buffers before a restore: repeats, holes, offsets, capacity."""
    t = RunLogs(spark, root)
    return B.savepoint_check(t.runs, t.savepoints)


def buffer_restore_rescaled(spark: SparkSession, root: str, extra_partitions: int = 1) -> DataFrame:
    """Restored routed runs restarted with ``extra_partitions`` more partitions than they had.

    Saved buffers are re-split evenly over the new partitions and the run's
    events are routed with the new parallelism.
    """
    t = RunLogs(spark, root)
    return B.buffer_restore_rescaled(t.runs, t.emissions, t.savepoints,
                                     F.col("parallelism") + F.lit(extra_partitions))
