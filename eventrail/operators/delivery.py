"""Delivery audits and latency reports over the sink's acks.

All counts are aggregations keyed by run (and seq), combined map-side before
the shuffle; percentiles use the exact histogram method of
:mod:`eventrail.operators.stats`; gaps use the block-wise island finder of
:mod:`eventrail.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrail.functions import records as R
from eventrail.operators import ordered as O
from eventrail.operators import runs as RU
from eventrail.operators.stats import nearest_rank

RUN_SEQ = ["run_id", "seq"]


def _count(name: str):
    return F.count(F.lit(1)).cast("bigint").alias(name)


def delivery_audit(runs: DataFrame, emissions: DataFrame, acks: DataFrame) -> DataFrame:
    """Per run with a sink: emitted, acked, missing, ack rows, repeats and redeliveries."""
    sink_runs = runs.filter(F.col("job").isin(*RU.WITH_SINK)).select("run_id")
    emitted = emissions.select(*RUN_SEQ).distinct()
    ack_keys = (acks.repartition(*RUN_SEQ)
                .groupBy("run_id", "seq", "incarnation").agg(_count("copies")))
    ack_seq = ack_keys.groupBy(*RUN_SEQ).agg(_count("incs"))
    per_ack = ack_keys.groupBy("run_id").agg(_count("ack_rows"),
                                            F.sum("copies").cast("bigint").alias("total_rows"))
    per_seq = ack_seq.groupBy("run_id").agg(
        _count("acked"), F.count(F.when(F.col("incs") >= 2, 1)).cast("bigint").alias("redelivered"))
    per_em = emitted.groupBy("run_id").agg(_count("emitted"))
    missing = (emitted.join(ack_seq, RUN_SEQ, "left_anti").groupBy("run_id")
               .agg(_count("missing")))
    out = (sink_runs.join(per_em, "run_id", "left").join(per_seq, "run_id", "left")
           .join(missing, "run_id", "left").join(per_ack, "run_id", "left"))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
    return out.select("run_id", z("emitted"), z("acked"), z("missing"), z("ack_rows"),
                      (F.coalesce("total_rows", F.lit(0)) - F.coalesce("ack_rows", F.lit(0)))
                      .cast("bigint").alias("repeated_rows"),
                      z("redelivered"))


def ack_gaps(runs: DataFrame, emissions: DataFrame, acks: DataFrame) -> DataFrame:
    """Ranges of consecutive emitted numbers of a run that no ack covers."""
    sink_runs = runs.filter(F.col("job").isin(*RU.WITH_SINK)).select("run_id")
    emitted = emissions.select(*RUN_SEQ).join(sink_runs, "run_id", "left_semi")
    unacked = emitted.join(acks.select(*RUN_SEQ), RUN_SEQ, "left_anti")
    gaps = O.islands(unacked, ["run_id"], pos="seq")
    return gaps.select("run_id", F.col("start").alias("gap_start"),
                       F.col("end").alias("gap_end"),
                       (F.col("end") - F.col("start") + 1).alias("length"))


def distinct_sink_acks(runs: DataFrame, acks: DataFrame) -> DataFrame:
    sink_runs = runs.filter(F.col("job").isin(*RU.WITH_SINK)).select("run_id")
    return (acks.join(sink_runs, "run_id", "left_semi").repartition(*RUN_SEQ)
            .dropDuplicates(["run_id", "seq", "incarnation"]))


def duplicate_deliveries(runs: DataFrame, acks: DataFrame) -> DataFrame:
    """Numbers delivered under two or more incarnations, with the spread of sink times."""
    a = distinct_sink_acks(runs, acks)
    g = a.groupBy(*RUN_SEQ).agg(
        _count("deliveries"),
        F.countDistinct("incarnation").alias("incs"),
        F.min("sink_ms").alias("first_sink_ms"),
        F.max("sink_ms").alias("last_sink_ms"))
    return (g.filter(F.col("incs") >= 2)
            .select("run_id", "seq", "deliveries", "first_sink_ms", "last_sink_ms",
                    (F.col("last_sink_ms") - F.col("first_sink_ms")).alias("spread_ms")))


def timed_latencies(latencies: DataFrame, *jobs: str) -> DataFrame:
    """Latencies of acks with a sink clock, for runs of ``jobs``."""
    return latencies.filter(F.col("sink_ms").isNotNull() & F.col("job").isin(*jobs))


def replay_cost(latencies: DataFrame, emissions: DataFrame) -> DataFrame:
    """Per routed run with replayed deliveries: their count and mean and max latency."""
    lat = timed_latencies(latencies, RU.ROUTED)
    lowest = emissions.groupBy(*RUN_SEQ).agg(F.min("incarnation").alias("low_inc"))
    lat = lat.join(lowest, RUN_SEQ, "left").withColumn(
        "replay", F.coalesce(F.col("low_inc") < F.col("incarnation"), F.lit(False)))
    g = lat.groupBy("run_id").agg(
        F.count(F.when(F.col("replay"), 1)).cast("bigint").alias("replay_acks"),
        F.avg(F.when(F.col("replay"), F.col("latency_ms"))).alias("replay_mean_ms"),
        F.avg(F.when(~F.col("replay"), F.col("latency_ms"))).alias("other_mean_ms"),
        F.max(F.when(F.col("replay"), F.col("latency_ms"))).alias("max_replay_ms"))
    return g.filter(F.col("replay_acks") > 0)


def latency_summary(latencies: DataFrame) -> DataFrame:
    """Per routed run: count, min, max, mean and nearest-rank p50, p95, p99 of latency."""
    lat = timed_latencies(latencies, RU.ROUTED)
    return nearest_rank(
        lat, ["run_id"], "latency_ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99},
        {"acks": "rows", "min_ms": "min", "max_ms": "max", "mean_ms": "mean"}).select(
        "run_id", "acks", "min_ms", "max_ms", "mean_ms", "p50_ms", "p95_ms", "p99_ms")


def latency_by_incarnation(latencies: DataFrame) -> DataFrame:
    """Per routed run and incarnation: acks, mean, nearest-rank p50 and p99, and max latency.

    Separates the deliveries of each restart, so the cost of replays shows in
    the tail rather than only in a mean.
    """
    lat = timed_latencies(latencies, RU.ROUTED)
    return nearest_rank(
        lat, ["run_id", "incarnation"], "latency_ms", {"p50_ms": 50, "p99_ms": 99},
        {"acks": "rows", "mean_ms": "mean", "max_ms": "max"}).select(
        "run_id", "incarnation", "acks", "mean_ms", "p50_ms", "p99_ms", "max_ms")


def partition_latency_skew(latencies: DataFrame) -> DataFrame:
    """Per routed run and output partition: acks, their share of the run, p50, p99 and max latency.

    A slow or overloaded topic partition shows as a higher tail or a larger
    share than its siblings.
    """
    lat = timed_latencies(latencies, RU.ROUTED)
    keys = ["run_id", "kafka_partition"]
    basic = lat.groupBy(*keys).agg(_count("acks"), F.max("latency_ms").alias("max_ms"))
    totals = basic.groupBy("run_id").agg(F.sum("acks").alias("_run_acks"))
    pct = nearest_rank(lat, keys, "latency_ms", {"p50_ms": 50, "p99_ms": 99})
    return (basic.join(totals, "run_id").join(pct, keys)
            .select("run_id", "kafka_partition", "acks",
                    (F.col("acks") / F.col("_run_acks")).cast("double").alias("share"),
                    "p50_ms", "p99_ms", "max_ms"))


def latency_quantiles_approx(latencies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per routed run: approximate p50, p90, p99 with rank error about 1 / accuracy."""
    lat = timed_latencies(latencies, RU.ROUTED)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy("run_id").agg(_count("acks"), q.alias("q"))
            .select("run_id", "acks", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")))


def power_of_two_bucket(v):
    """-1 for negatives, 0 for 0, k >= 1 when 2^(k-1) <= v < 2^k (k = bit length of v)."""
    return (F.when(v < 0, F.lit(-1)).when(v == 0, F.lit(0))
            .otherwise(F.length(F.bin(v))).cast("int"))


def latency_histogram(latencies: DataFrame) -> DataFrame:
    lat = timed_latencies(latencies, RU.ROUTED)
    return (lat.groupBy("run_id", power_of_two_bucket(F.col("latency_ms")).alias("bucket"))
            .agg(_count("acks")))


def latency_per_minute(latencies: DataFrame) -> DataFrame:
    lat = timed_latencies(latencies, RU.ROUTED)
    minute = F.timestamp_millis(F.col("sink_ms") - F.pmod("sink_ms", F.lit(60000)))
    return (lat.groupBy("run_id", minute.alias("window_start"))
            .agg(_count("acks"), F.avg("latency_ms").alias("mean_ms"),
                 F.max("latency_ms").alias("max_ms")))


def slowest_deliveries(latencies: DataFrame, top: int = 10) -> DataFrame:
    """Per routed run the ``top`` records with the highest latency.

    A literal row-number limit lets Catalyst keep only the top rows of each
    run in every map task before the shuffle (window group limit), so a huge
    run sends at most ``top`` rows per task.
    """
    lat = timed_latencies(latencies, RU.ROUTED)
    w = Window.partitionBy("run_id").orderBy(F.col("latency_ms").desc(), F.col("seq"),
                                             F.col("incarnation"))
    return (lat.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("run_id", F.col("rank").cast("int"), "seq", "incarnation", "latency_ms"))


def latency_by_config(latencies: DataFrame) -> DataFrame:
    """Per (statesize, parallelism) over valid routed runs: runs, acks, p50, p99."""
    lat = timed_latencies(latencies, RU.ROUTED).filter("valid").withColumn(
        "statesize", F.col("statesize_resolved"))
    keys = ["statesize", "parallelism"]
    basic = lat.groupBy(*keys).agg(F.countDistinct("run_id").alias("runs"), _count("acks"))
    pct = nearest_rank(lat, keys, "latency_ms", {"p50_ms": 50, "p99_ms": 99})
    return basic.join(pct, keys).select("statesize", "parallelism", "runs", "acks",
                                        "p50_ms", "p99_ms")


def latency_vs_state_fit(latencies: DataFrame) -> DataFrame:
    """Least-squares line of each valid routed run's mean latency against its capacity."""
    lat = timed_latencies(latencies, RU.ROUTED).filter("valid")
    points = lat.groupBy("run_id").agg(
        F.first(F.aggregate("capacities", F.lit(0).cast("bigint"), lambda a, c: a + c))
        .cast("double").alias("x"),
        F.avg("latency_ms").alias("y"))
    fit = points.agg(
        _count("points"), F.countDistinct("x").alias("xs"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"))
    two = F.col("xs") >= 2
    return fit.select("points", F.when(two, F.col("slope")).alias("slope"),
                      F.when(two, F.col("intercept")).alias("intercept"),
                      F.when(two, F.col("r2")).alias("r2"))


def run_report(runs: DataFrame, emissions: DataFrame, acks: DataFrame,
               latencies: DataFrame) -> DataFrame:
    """One result row per run: settings, validity, events, restarts, acks and latency."""
    em = emissions.groupBy("run_id").agg(
        F.countDistinct("seq").alias("events"),
        F.countDistinct("incarnation").alias("incarnations"))
    ak = acks.groupBy("run_id").agg(F.countDistinct("seq").alias("acked"))
    lat = timed_latencies(latencies, *RU.WITH_SINK)
    times = nearest_rank(lat, ["run_id"], "latency_ms", {"p50_ms": 50}, {"max_ms": "max"})
    out = (runs.select("run_id", "job", "valid").join(em, "run_id", "left")
           .join(ak, "run_id", "left").join(times, "run_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "job", "valid",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("incarnations", zero).alias("incarnations"),
        F.when(F.col("job") == RU.KEYED, zero).otherwise(F.coalesce("acked", zero)).alias("acked"),
        "p50_ms", "max_ms")


def encode_records(latencies: DataFrame) -> DataFrame:
    """The sink's records for acks with a sink clock: topic and ``seq,latency`` bytes."""
    lat = timed_latencies(latencies, *RU.WITH_SINK)
    return lat.select("run_id", "seq", "incarnation", F.col("publish_topic").alias("topic"),
                      R.record_bytes(R.record_text(F.col("seq"), F.col("latency_ms"))).alias("value"))
