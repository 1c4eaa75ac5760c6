"""Run settings reports: validation and the per-stage budget split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrail.operators import runs as RU
from eventrail.session import scratch_path
from eventrail.sinks import tables as TB
from eventrail.tables import RunLogs


def validate_run_configs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each run's resolved topic and budget, whether it is valid and why not.

    Invalid runs are also written to ``<out>/quarantine`` so later jobs can skip them.
    """
    out = out or scratch_path(spark, "run-configs")
    runs = RunLogs(spark, root).runs
    TB.append_new(spark, RU.quarantined_runs(runs), f"{out}/quarantine", ["run_id"])
    return RU.validate_run_configs(runs)


def stage_capacities(spark: SparkSession, root: str) -> DataFrame:
    """Buffer capacity of each stage of each valid run, with truncating arithmetic."""
    return RU.stage_capacities(RunLogs(spark, root).runs)
