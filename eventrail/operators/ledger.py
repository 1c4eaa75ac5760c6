"""The typed first-seen ledger and audits of shared ledgers.

The store dump is parsed into ``(ledger, seq, first_ms)``; rows that are not
canonical go to a quarantine with the reason. The merged ledger holds every
canonical dump entry plus, for each event number a run emitted on a named
ledger without a dump entry, the time of its first emission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.functions import ledger as L
from eventrail.operators import events as E
from eventrail.operators import firstseen as FS
from eventrail.operators import runs as RU

KEY_NOT_CANONICAL = "key not canonical"
VALUE_NOT_CANONICAL = "value not canonical"
LEDGER_KEY = ["ledger", "seq"]


def parse_dump(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger table rows, quarantined rows with ``reason``)."""
    parsed = dump.withColumns({
        "seq": L.parsed_key(F.col("offset_key")),
        "first_ms": L.parsed_value(F.col("first_value")),
    })
    reason = (F.when(F.col("seq").isNull(), F.lit(KEY_NOT_CANONICAL))
              .when(F.col("first_ms").isNull(), F.lit(VALUE_NOT_CANONICAL)))
    parsed = parsed.withColumn("reason", reason)
    clean = parsed.filter(F.col("reason").isNull()).select("ledger", "seq", "first_ms")
    bad = parsed.filter(F.col("reason").isNotNull()).select(
        "ledger", "offset_key", "first_value", "reason")
    return clean, bad


def ledger_candidates(runs: DataFrame, emissions: DataFrame, dump: DataFrame) -> DataFrame:
    """The merged ledger's rows: dump entries, then first emissions of new numbers."""
    clean, _ = parse_dump(dump)
    from_dump = clean.select("ledger", "seq", "first_ms", F.lit("dump").alias("source"),
                             F.lit(None).cast("bigint").alias("run_id"))
    named = runs.filter(F.col("ledger").isNotNull())
    scoped = FS.scoped_emissions(emissions, named)
    first = FS.earliest_emissions(scoped).join(
        FS.scoped_dump(dump).select("scope", "seq"), FS.SCOPE_KEY, "left_anti")
    scopes = FS.ranked_runs(named).select("scope", "ledger").distinct()
    from_runs = first.join(scopes, "scope").select(
        "ledger", "seq", F.col("run_first_ms").alias("first_ms"),
        F.lit("run").alias("source"), F.col("origin_run_id").alias("run_id"))
    return from_dump.unionByName(from_runs)


def ledger_usage(runs: DataFrame, emissions: DataFrame, dump: DataFrame) -> DataFrame:
    """Per ledger name: runs sharing it, dump entries, malformed dump rows, new entries."""
    clean, bad = parse_dump(dump)
    named = runs.filter(F.col("ledger").isNotNull())
    n_runs = named.groupBy("ledger").agg(F.count(F.lit(1)).cast("bigint").alias("runs"))
    n_dump = clean.groupBy("ledger").agg(F.count(F.lit(1)).cast("bigint").alias("dump_entries"))
    n_bad = bad.groupBy("ledger").agg(F.count(F.lit(1)).cast("bigint").alias("malformed"))
    emitted = (emissions.select("run_id", "seq").join(named.select("run_id", "ledger"), "run_id")
               .select("ledger", "seq").distinct())
    n_new = (emitted.join(clean.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
             .groupBy("ledger").agg(F.count(F.lit(1)).cast("bigint").alias("new_entries")))
    names = named.select("ledger").unionByName(dump.select("ledger")).distinct()
    out = (names.join(n_runs, "ledger", "left").join(n_dump, "ledger", "left")
           .join(n_bad, "ledger", "left").join(n_new, "ledger", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("ledger", *[F.coalesce(c, zero).alias(c)
                                  for c in ("runs", "dump_entries", "malformed", "new_entries")])


def first_write_not_earliest(runs: DataFrame, emissions: DataFrame,
                             dump: DataFrame) -> DataFrame:
    """Events whose first-seen time is later than another clock reading of the run's own."""
    stamped = FS.stamp_emissions(emissions, runs, dump, RU.WITH_SINK)
    g = stamped.groupBy("run_id", "seq").agg(F.first("first_ms").alias("first_ms"),
                                            F.min("clock_ms").alias("min_clock_ms"))
    return (g.filter(F.col("min_clock_ms") < F.col("first_ms"))
            .select("run_id", "seq", "first_ms", "min_clock_ms",
                    (F.col("first_ms") - F.col("min_clock_ms")).alias("ahead_ms")))


def first_seen_inherited(runs: DataFrame, emissions: DataFrame, dump: DataFrame) -> DataFrame:
    """Events of routed runs on a named ledger whose time came from the dump or another run."""
    routed = runs.filter((F.col("job") == RU.ROUTED) & F.col("ledger").isNotNull())
    scoped = FS.scoped_emissions(emissions, runs)
    mine = scoped.join(routed.select("run_id"), "run_id", "left_semi")
    own = mine.groupBy("scope", "seq", "run_id").agg(
        F.min_by("clock_ms", "incarnation").alias("own_ms"))
    stamped = FS.attach_first_seen(own, scoped, dump)
    inherited = F.col("from_dump") | (F.col("origin_run_id") != F.col("run_id"))
    return (stamped.filter(inherited)
            .select("run_id", "seq", "origin_run_id", "first_ms", "own_ms",
                    (F.col("own_ms") - F.col("first_ms")).alias("inherited_ms")))


def distinct_emissions_of(runs: DataFrame, emissions: DataFrame, *jobs: str) -> DataFrame:
    wanted = runs.filter(F.col("job").isin(*jobs)).select("run_id")
    return E.distinct_emissions(emissions.join(wanted, "run_id", "left_semi"))


def ledger_conflicts(runs: DataFrame, emissions: DataFrame, threshold_ms: int = 300_000) -> DataFrame:
    """Per shared ledger, numbers whose runs first emitted them more than ``threshold_ms`` apart.

    A run's own first time is that of its lowest incarnation. ``clock_spread_ms`` compares
    the times since each run's start, so that runs of different days can be compared.
    """
    start = F.floor(F.unix_micros("started_at") / 1_000)
    named = runs.filter(F.col("ledger").isNotNull()).select("run_id", "ledger", start.alias("start_ms"))
    own = (emissions.select("run_id", "seq", "incarnation", "clock_ms").join(named, "run_id")
           .repartition(*LEDGER_KEY)
           .groupBy(*LEDGER_KEY, "run_id", "start_ms").agg(F.min_by("clock_ms", "incarnation").alias("ms")))
    since = F.col("ms") - F.col("start_ms")
    return own.groupBy(*LEDGER_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"), F.min("ms").alias("min_ms"), F.max("ms").alias("max_ms"),
        F.min_by("run_id", F.struct("ms", "run_id")).alias("min_run_id"),
        F.min_by("run_id", F.struct(-F.col("ms"), "run_id")).alias("max_run_id"),
        (F.max("ms") - F.min("ms")).alias("spread_ms"),
        (F.max(since) - F.min(since)).cast("bigint").alias("clock_spread_ms"),
    ).filter((F.col("runs") >= 2) & (F.col("spread_ms") > threshold_ms))
