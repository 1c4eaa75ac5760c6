"""Per-delivery latency, counted from the event's first-seen time.

``latency_ms = sink_ms - first_ms`` (negative when the sink clock is behind;
null when the sink clock was not read) and ``latency`` is that value in the
job's unit, ms / 1,000,000, as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.functions import ledger as L
from eventrail.functions import records as R
from eventrail.operators import firstseen as FS
from eventrail.operators import runs as RU


def ack_latencies(runs: DataFrame, emissions: DataFrame, acks: DataFrame,
                  dump: DataFrame, jobs: tuple[str, ...] = RU.WITH_SINK) -> DataFrame:
    """One row per distinct ack of runs of ``jobs``, with first_ms and latency.

    ``runs`` must be resolved (see :func:`resolve_runs`); its settings columns
    ride along for reports that group by them.
    """
    scoped = FS.scoped_emissions(emissions, runs)
    settings = runs.filter(F.col("job").isin(*jobs)).select(
        "run_id", "job", "ledger", "publish_topic", "statesize_resolved", "parallelism",
        "valid", "capacities")
    a = acks.join(settings, "run_id")
    a = a.withColumn("scope", L.scope_of_run(F.col("ledger"), F.col("run_id")))
    a = (a.repartition(*FS.SCOPE_KEY)
         .dropDuplicates(["scope", "seq", "run_id", "incarnation"]))
    a = FS.attach_first_seen(a, scoped, dump).drop("from_dump", "origin_run_id")
    latency_ms = F.col("sink_ms") - F.col("first_ms")
    return a.withColumns({"latency_ms": latency_ms,
                          "latency": R.scaled_latency(latency_ms)})


def event_latency(runs: DataFrame, emissions: DataFrame, acks: DataFrame,
                  dump: DataFrame) -> DataFrame:
    """Every distinct ack of a routed or smoke run with first_ms and latency."""
    return ack_latencies(RU.resolve_runs(runs), emissions, acks, dump).select(
        "run_id", "seq", "incarnation", "first_ms", "latency_ms", "latency")
