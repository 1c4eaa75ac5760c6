"""Retained stage state kept current load by load, as a feed of changes.

A load takes in what one UTC hour brought: emissions logged in it and runs
started in it, with their savepoints. What a load does to a run's buffers is a
list of entries that came and entries that went. Added up, the changes give the
state after any load, so the feed only grows and no state is copied for hours
in which a run was idle.

A later incarnation may emit a number from another instance. The number then
leaves the buffer of its old key, and the newest number that had been pushed
out comes back, so changes can't be found from the last state alone. For each
load, blocks of numbers are counted per buffer, and only numbers of the blocks
that a buffer can still hold are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrail.operators import buffers as B
from eventrail.operators import runs as RU
from eventrail.sinks.tables import written

HOUR = 3600


def hour_of(time: Column) -> Column:
    """The start of the UTC hour that ``time`` falls in."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR)))


def _held_after_loads(arrived: DataFrame, loads: DataFrame, settings: DataFrame,
                      savepoints: DataFrame, routes: Sequence[B.Route]) -> DataFrame:
    """Entries in the buffers after each load of a run: run_id, load, stage, part, seq."""
    # An emission places its number from its own load until a higher incarnation's arrives.
    higher = (Window.partitionBy("run_id", "seq").orderBy(F.col("incarnation").desc())
              .rangeBetween(Window.unboundedPreceding, -1))
    versions = (arrived.join(loads, ["run_id", "load_hour"])
                .withColumn("until", F.min("load").over(higher))
                .filter(F.col("until").isNull() | (F.col("load") < F.col("until")))
                .groupBy("run_id", "seq", "incarnation")
                .agg(F.min("load").alias("since"), F.min("until").alias("until"),
                     F.max("instance").alias("instance")))
    placed = B.placed_numbers(versions, settings, routes, B.ALL_STAGES)

    buffer = ["run_id", "route", "part"]
    steps = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("n")),
                    F.struct(F.col("until").alias("at"), F.lit(-1).alias("n")))
    counts = (placed.select(*buffer, "top", "block", F.inline(steps)).filter("at is not null")
              .groupBy(*buffer, "top", "block", "at").agg(F.sum("n").alias("n"))
              .join(loads.select("run_id", "load"), "run_id").filter("load >= at")
              .groupBy(*buffer, "top", "block", "load").agg(F.sum("n").alias("n")))
    newer = (Window.partitionBy(*buffer, "load").orderBy(F.col("block").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    needed = (counts.withColumn("newer", F.coalesce(F.sum("n").over(newer), F.lit(0)))
              .filter((F.col("n") > 0) & (F.col("newer") < F.col("top")))
              .select(*buffer, "block", "load"))
    current = (placed.join(needed, [*buffer, "block"])
               .filter((F.col("since") <= F.col("load"))
                       & (F.col("until").isNull() | (F.col("load") < F.col("until")))))
    saved = B.distinct_saved(savepoints).join(loads.select("run_id", "load"), "run_id")
    return (B.newest_entries(current, settings, saved, scope=["load"])
            .select("run_id", "load", F.col("stage").cast("int"), F.col("part").cast("int"), "seq"))


def _changes(settings: DataFrame, emissions: DataFrame, savepoints: DataFrame,
             routes: Sequence[B.Route]) -> DataFrame:
    started = hour_of(F.col("started_at"))
    arrived = emissions.join(settings.select("run_id", "started_at"), "run_id").select(
        "run_id", "seq", "incarnation", "instance",
        F.greatest(hour_of(F.col("logged_at")), started).alias("load_hour"))
    hours = arrived.select("run_id", "load_hour").union(settings.select("run_id", started)).distinct()
    # One row per run and hour with news; written, so that Spark knows its size in the joins.
    loads = written(hours.withColumn("load", F.row_number().over(
        Window.partitionBy("run_id").orderBy("load_hour"))), "run-loads")

    entry = ["run_id", "stage", "part", "seq"]
    in_order = F.dense_rank().over(Window.partitionBy(*entry).orderBy("load"))
    stretches = (_held_after_loads(arrived, loads, settings, savepoints, routes)
                 .withColumn("stretch", F.col("load") - in_order).groupBy(*entry, "stretch")
                 .agg(F.min("load").alias("first"), F.max("load").alias("last")))
    # The load after a stretch removed the entry; after a run's last load there is none.
    ends = F.array(F.struct(F.col("first").alias("load"), F.lit(True).alias("held")),
                   F.struct((F.col("last") + 1).alias("load"), F.lit(False).alias("held")))
    return (stretches.select(*entry, F.inline(ends)).join(loads, ["run_id", "load"])
            .select("load_hour", "run_id", "stage", F.col("part").alias("slot"), "seq", "held"))


def entry_changes(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame) -> DataFrame:
    """Every entry that a load put into a buffer (held) or took out of one (not held).

    Columns: load_hour, run_id, stage, slot, seq, held. Slots are partitions of
    routed runs and keys of keyed runs; invalid runs have none. Emissions logged
    before their run's start count from the hour of the start.
    """
    routed = _changes(RU.valid_runs_of(runs, RU.ROUTED), emissions, savepoints, B.routed_routes())
    keyed = _changes(RU.valid_runs_of(runs, RU.KEYED), emissions, savepoints, B.keyed_routes())
    return routed.unionByName(keyed)


def runs_with_news(runs: DataFrame, emissions: DataFrame, since: Column) -> DataFrame:
    """The runs that started, or had emissions logged, at ``since`` or later."""
    logged = emissions.filter(F.col("logged_at") >= since).select("run_id")
    return runs.join(logged.union(runs.filter(F.col("started_at") >= since).select("run_id"))
                     .distinct(), "run_id", "left_semi")


def state_after(changes: DataFrame, load_hour: Column | None = None) -> DataFrame:
    """Entries held after a load (default: the last one): run_id, stage, slot, seq."""
    seen = changes if load_hour is None else changes.filter(F.col("load_hour") <= load_hour)
    return (seen.groupBy("run_id", "stage", "slot", "seq")
            .agg(F.max_by("held", "load_hour").alias("held")).filter("held").drop("held"))


def load_report(changes: DataFrame) -> DataFrame:
    """Per load, run and stage with a change: entries added, removed, and held afterwards."""
    so_far = Window.partitionBy("run_id", "stage").orderBy("load_hour")
    return (changes.groupBy("load_hour", "run_id", "stage")
            .agg(F.count_if("held").alias("added"), F.count_if(~F.col("held")).alias("removed"))
            .withColumn("held", F.sum(F.col("added") - F.col("removed")).over(so_far)))
