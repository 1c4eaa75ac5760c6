"""First-seen times: the first write to a run's ledger wins.

The job keeps, per ledger namespace, the time each event number was first
emitted; a replayed event gets its original time back, and a run sharing a
ledger with earlier runs inherits their times. Here the ledger is rebuilt
from the logs as one aggregation: per (scope, seq) the emission that comes
first by (started_at, run_id, incarnation), overridden by a canonical entry
of the old store dump. ``scope`` is the run's ledger, or a private scope for
a run without one.

All steps key on (scope, seq): the emission log is shuffled once, and the
aggregation and both lookups (earliest emission, dump entry) are
co-partitioned joins on that key. The emission order is folded into one
``long`` (rank of the run in the small settings table, then incarnation), so
the earliest emission is a hash aggregate with map-side partial results; a
hot run or ledger is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrail.functions import ledger as L

SCOPE_KEY = ["scope", "seq"]
_INCARNATION_SPAN = 1 << 32
_INCARNATION_OFFSET = 1 << 31


def canonical_dump(dump: DataFrame) -> DataFrame:
    """Dump rows with a canonical key and value, as (ledger, seq, first_ms)."""
    parsed = dump.select("ledger",
                         L.parsed_key(F.col("offset_key")).alias("seq"),
                         L.parsed_value(F.col("first_value")).alias("first_ms"))
    return parsed.filter(F.col("seq").isNotNull() & F.col("first_ms").isNotNull())


def ranked_runs(runs: DataFrame) -> DataFrame:
    """Runs with their scope and ``run_rank``, the position by (started_at, run_id).

    The settings table has one row per submitted run, so ranking it in one
    window is cheap; the rank turns the emission order into a single long.
    """
    order = Window.orderBy(F.col("started_at").asc_nulls_last(), F.col("run_id"))
    return runs.select(
        "run_id", "job", "ledger",
        L.scope_of_run(F.col("ledger"), F.col("run_id")).alias("scope"),
        F.row_number().over(order).cast("bigint").alias("run_rank"))


def order_key(run_rank, incarnation):
    return run_rank * F.lit(_INCARNATION_SPAN) + (incarnation.cast("bigint") + F.lit(_INCARNATION_OFFSET))


def scoped_emissions(emissions: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct emissions of known runs with their scope and emission order key.

    Partitioned by (scope, seq) so later steps on that key need no shuffle.
    """
    r = ranked_runs(runs).select("run_id", "scope", "run_rank")
    em = emissions.join(r, "run_id")
    em = em.withColumn("order_key", order_key(F.col("run_rank"), F.col("incarnation")))
    return em.repartition(*SCOPE_KEY).dropDuplicates(["scope", "seq", "run_id", "incarnation"])


def earliest_emissions(scoped: DataFrame) -> DataFrame:
    """Per (scope, seq): clock and run of the first emission by start order."""
    return scoped.groupBy(*SCOPE_KEY).agg(
        F.min_by("clock_ms", "order_key").alias("run_first_ms"),
        F.min_by("run_id", "order_key").alias("origin_run_id"))


def scoped_dump(dump: DataFrame) -> DataFrame:
    return canonical_dump(dump).select(L.scope_of_ledger(F.col("ledger")).alias("scope"),
                                       "seq", F.col("first_ms").alias("dump_ms"))


def attach_first_seen(frame: DataFrame, scoped: DataFrame, dump: DataFrame) -> DataFrame:
    """``frame`` (with scope and seq) plus first_ms, from_dump and origin_run_id.

    A canonical dump entry of the scope wins; otherwise the earliest emission
    of the number in the scope. ``origin_run_id`` is null for dump times.
    """
    out = (frame.join(earliest_emissions(scoped), SCOPE_KEY, "left")
           .join(scoped_dump(dump), SCOPE_KEY, "left"))
    from_dump = F.col("dump_ms").isNotNull()
    return out.withColumns({
        "first_ms": F.coalesce("dump_ms", "run_first_ms"),
        "from_dump": from_dump,
        "origin_run_id": F.when(~from_dump, F.col("origin_run_id")),
    }).drop("dump_ms", "run_first_ms")


def stamp_emissions(emissions: DataFrame, runs: DataFrame, dump: DataFrame,
                    jobs: tuple[str, ...]) -> DataFrame:
    """Distinct emissions of runs of ``jobs`` with their first-seen time."""
    scoped = scoped_emissions(emissions, runs)
    wanted = runs.filter(F.col("job").isin(*jobs)).select("run_id")
    mine = scoped.join(wanted, "run_id", "left_semi")
    return attach_first_seen(mine, scoped, dump)


def first_seen_time(emissions: DataFrame, runs: DataFrame, dump: DataFrame,
                    jobs: tuple[str, ...] = ("routed", "smoke")) -> DataFrame:
    """Every distinct emission of runs with a sink, stamped with its first-seen time."""
    return stamp_emissions(emissions, runs, dump, jobs).select(
        "run_id", "seq", "incarnation", "first_ms", "from_dump")
