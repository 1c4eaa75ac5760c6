"""What restarts cost: time without deliveries, replayed events and the time to catch up.

Incarnations are few, so running values over them are taken from one row for each; the logs
themselves are only aggregated, or read once beside those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrail.operators import runs as RU
from eventrail.operators.stats import nearest_rank
from eventrail.sinks.tables import written

RESTART = ["run_id", "incarnation"]


def _repeats(log: DataFrame, name: str) -> DataFrame:
    """Per (run_id, incarnation) the numbers in ``log`` that a lower incarnation has there too."""
    number = Window.partitionBy("run_id", "seq")
    return (log.select("run_id", "seq", "incarnation").repartition("run_id", "seq").distinct()
            .withColumn("lowest", F.min("incarnation").over(number))
            .filter(F.col("incarnation") > F.col("lowest"))
            .groupBy(*RESTART).agg(F.count(F.lit(1)).cast("bigint").alias(name)))


def _of_routed(log: DataFrame, runs: DataFrame) -> DataFrame:
    return log.join(runs.filter(F.col("job") == RU.ROUTED).select("run_id"), "run_id", "left_semi")


def recovery_report(runs: DataFrame, emissions: DataFrame, acks: DataFrame) -> DataFrame:
    """Per restart of a routed run: down_ms, catch_up_ms and the numbers that were delivered again.

    ``down_ms`` runs from the last delivery of any earlier incarnation to the restart's
    first one, ``catch_up_ms`` from there to the first delivery of a number that no earlier
    incarnation had emitted. Either is null if one of its times is missing.
    """
    emissions, acks = _of_routed(emissions, runs), _of_routed(acks, runs)
    emitted = emissions.groupBy(*RESTART).agg(F.max("seq").alias("top"), F.lit(True).alias("emitted"))
    delivered = acks.groupBy(*RESTART).agg(F.min("sink_ms").alias("up_ms"), F.max("sink_ms").alias("last_ms"))
    before = Window.partitionBy("run_id").orderBy("incarnation").rowsBetween(Window.unboundedPreceding, -1)
    restarts = written(
        emitted.join(delivered, RESTART, "full")
        .select(*RESTART, "emitted", "up_ms", F.max("top").over(before).alias("top_before"),
                F.max("last_ms").over(before).alias("last_before"))
        .filter(F.col("emitted") & F.col("top_before").isNotNull()), "restarts")
    new = (acks.join(restarts.select(*RESTART, "top_before"), RESTART).filter(F.col("seq") > F.col("top_before"))
           .groupBy(*RESTART).agg(F.min("sink_ms").alias("new_ms")))
    return (restarts.join(new, RESTART, "left").join(_repeats(acks, "redelivered"), RESTART, "left")
            .select(*RESTART, (F.col("up_ms") - F.col("last_before")).alias("down_ms"),
                    (F.col("new_ms") - F.col("up_ms")).alias("catch_up_ms"),
                    F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered")))


def region_comparison(runs: DataFrame, emissions: DataFrame, acks: DataFrame) -> DataFrame:
    """Per checkpoint region setting of valid routed runs, what their restarts cost."""
    valid = RU.valid_runs_of(runs, RU.ROUTED).select("run_id", "sg")
    valid = written(valid.join(emissions.select("run_id").distinct(), "run_id", "left_semi"), "region-runs")
    emissions, acks = (log.join(valid, "run_id", "left_semi") for log in (emissions, acks))
    restarts = written(recovery_report(runs, emissions, acks).join(_repeats(emissions, "replayed"), RESTART, "left")
                       .join(valid, "run_id"), "region-restarts")
    out = valid.groupBy("sg").agg(F.count(F.lit(1)).cast("bigint").alias("runs"))
    out = out.join(restarts.groupBy("sg").agg(
        F.count(F.lit(1)).alias("restarts"), F.sum("replayed").alias("replayed"),
        F.max("down_ms").alias("max_down_ms")), "sg", "left")
    for measure in ("down_ms", "catch_up_ms"):
        out = out.join(nearest_rank(restarts, ["sg"], measure, {f"p50_{measure}": 50}), "sg", "left")
    return out.select("sg", "runs", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("restarts", "replayed")],
                      "p50_down_ms", "max_down_ms", "p50_catch_up_ms")
