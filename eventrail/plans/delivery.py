"""Delivery jobs: per-ack latency, record encoding, audits and latency reports.

Each function reads the run logs of ``root`` and returns the report as a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrail.operators import delivery as D
from eventrail.operators import latency as LA
from eventrail.operators import runs as RU
from eventrail.tables import RunLogs


def _latencies(t: RunLogs) -> DataFrame:
    return LA.ack_latencies(RU.resolve_runs(t.runs), t.emissions, t.acks, t.ledger_dump)


def event_latency(spark: SparkSession, root: str) -> DataFrame:
    """Latency of every delivered record from its event's first-seen time."""
    t = RunLogs(spark, root)
    return LA.event_latency(t.runs, t.emissions, t.acks, t.ledger_dump)


def encode_record(spark: SparkSession, root: str) -> DataFrame:
    """The record bytes the sink writes for each delivered event."""
    return D.encode_records(_latencies(RunLogs(spark, root)))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run with a sink: emitted versus delivered numbers, repeats and redeliveries."""
    t = RunLogs(spark, root)
    return D.delivery_audit(t.runs, t.emissions, t.acks)


def ack_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of consecutive emitted numbers that never reached the topic."""
    t = RunLogs(spark, root)
    return D.ack_gaps(t.runs, t.emissions, t.acks)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Numbers delivered more than once after a replay, and how late the copies came."""
    t = RunLogs(spark, root)
    return D.duplicate_deliveries(t.runs, t.acks)


def replay_cost(spark: SparkSession, root: str) -> DataFrame:
    """Latency that restarts add: replayed deliveries against first deliveries."""
    t = RunLogs(spark, root)
    return D.replay_cost(_latencies(t), t.emissions)


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency statistics per routed run."""
    return D.latency_summary(_latencies(RunLogs(spark, root)))


def latency_by_incarnation(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency percentiles per routed run and incarnation."""
    return D.latency_by_incarnation(_latencies(RunLogs(spark, root)))


def partition_latency_skew(spark: SparkSession, root: str) -> DataFrame:
    """Latency and load per routed run and output topic partition."""
    return D.partition_latency_skew(_latencies(RunLogs(spark, root)))


def latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per routed run, for very large runs."""
    return D.latency_quantiles_approx(_latencies(RunLogs(spark, root)))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Latency distribution per routed run in power-of-two millisecond buckets."""
    return D.latency_histogram(_latencies(RunLogs(spark, root)))


def latency_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records and mean and maximum latency per routed run and minute of sink time."""
    return D.latency_per_minute(_latencies(RunLogs(spark, root)))


def slowest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The ten slowest records of each routed run."""
    return D.slowest_deliveries(_latencies(RunLogs(spark, root)))


def latency_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail latency per state budget and parallelism."""
    return D.latency_by_config(_latencies(RunLogs(spark, root)))


def latency_vs_state_fit(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line fit of mean latency against total buffer capacity."""
    return D.latency_vs_state_fit(_latencies(RunLogs(spark, root)))


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """One result row per run: settings, restarts, delivery completeness and latency."""
    t = RunLogs(spark, root)
    runs = RU.resolve_runs(t.runs)
    lat = LA.ack_latencies(runs, t.emissions, t.acks, t.ledger_dump)
    return D.run_report(runs, t.emissions, t.acks, lat)
