"""Run settings resolved: defaults applied, budget split, validity.

Every job reads ``bench_runs`` through :func:`resolve_runs`, so defaults and
rejection rules live in one place. The settings table is small (one row per
submitted run); joins against it are left to Catalyst, which broadcasts it
when its measured size is under the broadcast threshold and shuffles
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.functions import config as C

ROUTED = "routed"
KEYED = "keyed"
SMOKE = "smoke"
WITH_SINK = (ROUTED, SMOKE)


def resolve_runs(runs: DataFrame) -> DataFrame:
    """``runs`` plus topic_resolved, statesize_resolved, units, capacities, valid, reason."""
    statesize = C.resolved_statesize(F.col("statesize"))
    items = C.ratio_items(F.col("stateratio"))
    out = runs.withColumns({
        "topic_resolved": C.resolved_topic(F.col("topic"), F.col("job")),
        "publish_topic": C.publish_topic(F.col("topic")),
        "statesize_resolved": statesize,
        "_items": items,
    })
    out = out.withColumn("units", C.stage_units(F.col("_items"), F.col("statesize_resolved")))
    out = out.withColumn("reason", C.rejection_reason(
        F.col("statesize_resolved"), F.col("_items"), F.col("units")))
    out = out.withColumns({
        "valid": F.col("reason").isNull(),
        "capacities": C.capacities(F.col("units")),
    })
    return out.drop("_items")


def validate_run_configs(runs: DataFrame) -> DataFrame:
    """One row per run: resolved topic and budget, validity and the rejection reason."""
    return resolve_runs(runs).select(
        "run_id", "topic_resolved", "statesize_resolved", "valid", "reason")


def quarantined_runs(runs: DataFrame) -> DataFrame:
    """Runs rejected by validation, with the reason; later jobs skip them."""
    return resolve_runs(runs).filter(~F.col("valid")).select("run_id", "job", "reason")


def stage_capacities(runs: DataFrame) -> DataFrame:
    """One row per valid run and stage 1-5: units and capacity in entries."""
    return (resolve_runs(runs).filter("valid")
            .select("run_id", F.posexplode("units").alias("pos", "units"))
            .select("run_id", (F.col("pos") + 1).cast("int").alias("stage"),
                    F.col("units").cast("bigint").alias("units"),
                    (F.col("units") * C.ENTRIES_PER_UNIT).cast("bigint").alias("capacity")))


def valid_runs_of(runs: DataFrame, *jobs: str) -> DataFrame:
    """Resolved, valid runs of the given job kinds."""
    return resolve_runs(runs).filter(F.col("valid") & F.col("job").isin(*jobs))
