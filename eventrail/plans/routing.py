"""Routing jobs: events placed in the partitions the main job's routes name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrail.operators import routing as RO
from eventrail.tables import RunLogs


def route_modulo(spark: SparkSession, root: str) -> DataFrame:
    """Routed runs' events placed in partition seq mod P."""
    t = RunLogs(spark, root)
    return RO.route_modulo(t.runs, t.emissions)


def route_block(spark: SparkSession, root: str) -> DataFrame:
    """Routed runs' events placed in partition floor(seq / P) mod P."""
    t = RunLogs(spark, root)
    return RO.route_block(t.runs, t.emissions)


def route_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Keyed runs' events brought to one partition per key, with rows and shares."""
    t = RunLogs(spark, root)
    return RO.route_by_key(t.runs, t.emissions)
