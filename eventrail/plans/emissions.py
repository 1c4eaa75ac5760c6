"""Emission-log jobs: collapsed events, restarts, logging lag, rates and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrail.operators import emissions as EM
from eventrail.operators import events as E
from eventrail.tables import RunLogs


def effective_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event number of a run, from the latest incarnation that emitted it."""
    return E.effective_events(RunLogs(spark, root).emissions)


def restart_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and incarnation: where the source resumed, replays and the restart gap."""
    return EM.restart_report(RunLogs(spark, root).emissions)


def late_log_report(spark: SparkSession, root: str) -> DataFrame:
    """How late emission rows reach the log, per run, to size stream watermarks."""
    return EM.late_log_report(RunLogs(spark, root).emissions)


def rate_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Whether each throttled run's source kept to its rows per second."""
    t = RunLogs(spark, root)
    return EM.rate_compliance(t.runs, t.emissions)


def resume_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Where each run's source resumes numbering."""
    t = RunLogs(spark, root)
    return EM.resume_sequence(t.runs, t.emissions)


def distinct_events_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct event numbers per run."""
    return EM.distinct_events_approx(RunLogs(spark, root).emissions)


def partition_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition of each stage under the main job's routes."""
    t = RunLogs(spark, root)
    return EM.partition_load(t.runs, t.emissions)


def attach_payload(spark: SparkSession, root: str) -> DataFrame:
    """The routed runs' emissions carrying the job's fixed NUL payload."""
    t = RunLogs(spark, root)
    return EM.attach_payload(t.runs, t.emissions)
