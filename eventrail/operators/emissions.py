"""Reports over the emission log: restarts, logging lag, source rate, routing load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrail.functions import payloads as PL
from eventrail.functions import routing as RT
from eventrail.operators import events as E
from eventrail.operators import ordered as O
from eventrail.operators import runs as RU

LATE_LOG_MS = 600_000


def _count(name: str):
    return F.count(F.lit(1)).cast("bigint").alias(name)


def restart_report(emissions: DataFrame) -> DataFrame:
    """Per (run, incarnation): numbers covered, replays and the clock gap at the restart."""
    d = E.distinct_emissions(emissions).select("run_id", "seq", "incarnation", "clock_ms")
    lowest = d.groupBy("run_id", "seq").agg(F.min("incarnation").alias("low_inc"))
    d = d.join(lowest, ["run_id", "seq"])
    per = d.groupBy("run_id", "incarnation").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        _count("events"),
        F.count(F.when(F.col("low_inc") < F.col("incarnation"), 1)).cast("bigint").alias("replayed"),
        F.min("clock_ms").alias("first_clock_ms"), F.max("clock_ms").alias("last_clock_ms"))
    # One row per incarnation: a run has few, so ordering them per run is cheap.
    w = Window.partitionBy("run_id").orderBy("incarnation")
    gap = F.col("first_clock_ms") - F.lag("last_clock_ms").over(w)
    return per.withColumn("gap_ms", gap).withColumn("clock_back", F.col("gap_ms") < 0).select(
        "run_id", "incarnation", "first_seq", "last_seq", "events", "replayed",
        "first_clock_ms", "last_clock_ms", "gap_ms", "clock_back")


def late_log_report(emissions: DataFrame, late_ms: int = LATE_LOG_MS,
                    bits: int = 20) -> DataFrame:
    """Per run: rows, rows logged over ``late_ms`` late, the largest lag, out-of-order rows.

    A row is out of order when a row of the same run and incarnation logged
    strictly earlier carries a larger clock. The running maximum is computed
    block-wise over ``logged_at`` (blocks of about a second), so one long run
    is not sorted in a single task.
    """
    # Copies share their logged_at, so deduplicating within (run, incarnation,
    # time block) is exact, and the running maximum reuses that partitioning.
    d = emissions.select("run_id", "seq", "incarnation", "clock_ms",
                         F.unix_micros("logged_at").alias("logged_us"))
    d = d.withColumn("_t", F.shiftright("logged_us", bits))
    d = (d.repartition("run_id", "incarnation", "_t")
         .dropDuplicates(["run_id", "incarnation", "_t", "seq"]))
    d = d.withColumn("lag_ms", F.call_function("div", F.col("logged_us"), F.lit(1000)) - F.col("clock_ms"))
    d = O.prefix_agg(d, ["run_id", "incarnation"], "logged_us", "clock_ms", "earlier_max",
                     how="max", strict=True, bits=bits, block="_t")
    return d.groupBy("run_id").agg(
        _count("rows"),
        F.count(F.when(F.col("lag_ms") > late_ms, 1)).cast("bigint").alias("late_rows"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("clock_ms") < F.col("earlier_max"), 1)).cast("bigint")
        .alias("out_of_order"))


def rate_compliance(runs: DataFrame, emissions: DataFrame) -> DataFrame:
    """Per throttled run: the busiest second, seconds over the rate, and whether it went over."""
    throttled = runs.filter(F.col("rps").isNotNull()).select("run_id", "rps")
    d = E.distinct_emissions(emissions.join(throttled, "run_id", "left_semi"))
    second = F.call_function("div", F.col("clock_ms") - F.pmod("clock_ms", F.lit(1000)), F.lit(1000))
    per_sec = d.groupBy("run_id", second.alias("second")).agg(_count("n"))
    per_sec = per_sec.join(throttled, "run_id")
    return per_sec.groupBy("run_id", "rps").agg(
        F.max("n").alias("peak_per_second"),
        F.count(F.when(F.col("n") > F.col("rps"), 1)).cast("bigint").alias("seconds_over"),
    ).withColumn("over", F.col("peak_per_second") > F.col("rps")).select(
        "run_id", "rps", "peak_per_second", "seconds_over", "over")


def resume_sequence(runs: DataFrame, emissions: DataFrame) -> DataFrame:
    """Per run: the next number its source emits (one past its highest, else the saved position)."""
    top = emissions.groupBy("run_id").agg(F.max("seq").alias("top"))
    return runs.select("run_id", "start_offset").join(top, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("top") + 1, F.col("start_offset"), F.lit(0).cast("bigint"))
        .alias("next_seq"))


def distinct_events_approx(emissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: HyperLogLog++ estimate of distinct event numbers (relative error ``rsd``)."""
    return emissions.groupBy("run_id").agg(
        F.approx_count_distinct("seq", rsd).cast("bigint").alias("approx_events"))


def partition_load(runs: DataFrame, emissions: DataFrame) -> DataFrame:
    """Rows each partition of each stage receives under the main job's routes, zeros included."""
    routed = runs.filter(F.col("job") == RU.ROUTED).select("run_id", "parallelism")
    d = E.distinct_emissions(emissions.join(routed, "run_id", "left_semi")).select("run_id", "seq")
    d = d.join(routed, "run_id")
    routes = d.select("run_id", RT.modulo_part(F.col("seq"), F.col("parallelism")).alias("mod_part"),
                      RT.block_part(F.col("seq"), F.col("parallelism")).alias("blk_part"))
    by_mod = routes.groupBy("run_id", F.col("mod_part").alias("part")).agg(_count("mod_rows"))
    by_blk = routes.groupBy("run_id", F.col("blk_part").alias("part")).agg(_count("blk_rows"))
    present = d.select("run_id").distinct().join(routed, "run_id")
    grid = (present.select("run_id", "parallelism",
                           F.explode(F.sequence(F.lit(1), F.lit(5))).alias("stage"))
            .select("run_id", "stage",
                    F.explode(F.sequence(F.lit(0), F.col("parallelism") - 1)).alias("part")))
    grid = grid.join(by_mod, ["run_id", "part"], "left").join(by_blk, ["run_id", "part"], "left")
    rows = F.when(F.col("stage").isin(*RT.BLOCK_STAGES), F.col("blk_rows")).otherwise(F.col("mod_rows"))
    return grid.select("run_id", F.col("stage").cast("int"), F.col("part").cast("int"),
                       F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows"))


def attach_payload(runs: DataFrame, emissions: DataFrame) -> DataFrame:
    """Every distinct emission of a routed run carrying the job's 1,024-NUL payload."""
    routed = runs.filter(F.col("job") == RU.ROUTED).select("run_id")
    d = E.distinct_emissions(emissions.select("run_id", "seq", "incarnation")
                             .join(routed, "run_id", "left_semi"))
    return d.select("run_id", "seq", "incarnation", PL.nul_payload().alias("payload"))
