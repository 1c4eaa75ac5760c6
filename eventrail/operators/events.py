"""Deduplicated emissions and acks, and the collapsed per-event view.

The collector resends some rows; rows equal in ``(run_id, seq,
incarnation)`` are copies, so deduplication keys on those three columns only
and never hashes the (possibly very long) payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMISSION_KEY = ["run_id", "seq", "incarnation"]


def distinct_emissions(emissions: DataFrame) -> DataFrame:
    return emissions.dropDuplicates(EMISSION_KEY)


def distinct_acks(acks: DataFrame) -> DataFrame:
    return acks.dropDuplicates(EMISSION_KEY)


def effective_events(emissions: DataFrame) -> DataFrame:
    """One row per (run_id, seq): the latest incarnation's emission.

    ``emissions`` counts the distinct incarnations that emitted the number and
    ``first_clock_ms`` is the clock of the lowest one. One aggregation, with
    map-side partial aggregation, so a run with a huge share of the rows is
    still spread over tasks by ``seq``.
    """
    latest = F.max_by(F.struct("incarnation", "instance", "payload", "clock_ms"),
                      F.col("incarnation"))
    return (emissions.groupBy("run_id", "seq")
            .agg(latest.alias("e"),
                 F.min_by("clock_ms", "incarnation").alias("first_clock_ms"),
                 F.size(F.collect_set("incarnation")).cast("bigint").alias("emissions"))
            .select("run_id", "seq", "e.incarnation", "e.instance", "e.payload",
                    "e.clock_ms", "first_clock_ms", "emissions"))
