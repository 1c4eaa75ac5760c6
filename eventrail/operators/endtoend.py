"""Events followed from their first emission through the sink to a consumer.

The logs of a run name the same events, so they are read as one tagged union of narrow
rows and grouped once. That takes one shuffle, whatever the number of logs; a run that
holds much of the log is spread by its event numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrail.functions import ledger as L
from eventrail.operators import firstseen as FS
from eventrail.operators import runs as RU

EMITTED, ACKED, READ, DUMPED = "emitted", "acked", "read", "dumped"
UNKNOWN_RUN = "unknown run"
NEVER_EMITTED = "event never emitted"


def _tagged(log: DataFrame, kind: str, **columns: Column | str) -> DataFrame:
    return log.select("run_id", "seq", F.lit(kind).alias("kind"),
                      *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def _union(logs: Sequence[DataFrame]) -> DataFrame:
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log, allowMissingColumns=True)
    return out


def _any(kind: str) -> Column:
    return F.coalesce(F.bool_or(F.col("kind") == kind), F.lit(False))


def followed_events(runs: DataFrame, emissions: DataFrame, acks: DataFrame, consumer: DataFrame,
                    dump: DataFrame) -> DataFrame:
    """One row for each (run_id, seq) in any of the logs.

    Columns: run_id, seq, emitted, acked, read, first_ms (the event's first-seen time),
    sink_ms and read_ms (the smallest ones). ``run_id`` may be unknown to ``runs``.
    """
    order = FS.order_key(F.col("run_rank"), F.col("incarnation"))
    logs = _union([_tagged(emissions, EMITTED, at_ms="clock_ms", incarnation="incarnation"),
                   _tagged(acks, ACKED, at_ms="sink_ms"), _tagged(consumer, READ, at_ms="read_ms")])
    scopes = FS.ranked_runs(runs).select("run_id", "scope", "run_rank")
    logs = logs.join(scopes, "run_id", "left").withColumns({
        "scope": F.coalesce("scope", L.scope_of_run(F.lit(None), F.col("run_id"))),
        "order": F.when(F.col("kind") == EMITTED, order)}).drop("incarnation", "run_rank")
    entries = FS.scoped_dump(dump).withColumnRenamed("dump_ms", "at_ms").withColumn("kind", F.lit(DUMPED))

    def smallest(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.col("at_ms")))
    per_run = (logs.unionByName(entries, allowMissingColumns=True).repartition(*FS.SCOPE_KEY)
               .groupBy(*FS.SCOPE_KEY, "run_id").agg(
                   _any(EMITTED).alias("emitted"), _any(ACKED).alias("acked"), _any(READ).alias("read"),
                   F.min("order").alias("order"), F.min_by("at_ms", "order").alias("clock_ms"),
                   smallest(ACKED).alias("sink_ms"), smallest(READ).alias("read_ms"),
                   smallest(DUMPED).alias("dump_ms")))
    # A number has one row for each run of its ledger.
    number = Window.partitionBy(*FS.SCOPE_KEY)
    first_ms = F.coalesce(F.max("dump_ms").over(number), F.min_by("clock_ms", "order").over(number))
    return (per_run.withColumn("first_ms", first_ms).filter(F.col("run_id").isNotNull())
            .select("run_id", "seq", "emitted", "acked", "read", "first_ms", "sink_ms", "read_ms"))


def consumed_runs(runs: DataFrame, consumer: DataFrame) -> DataFrame:
    """run_id of the runs with a sink that a consumer has read something of."""
    return (runs.filter(F.col("job").isin(*RU.WITH_SINK)).select("run_id")
            .join(consumer.select("run_id").distinct(), "run_id", "left_semi"))


def end_to_end(followed: DataFrame, consumed: DataFrame) -> DataFrame:
    """The emitted events of ``consumed`` runs, how far each one got and its latency until it was read."""
    status = F.when(F.col("read"), READ).when(F.col("acked"), ACKED).otherwise("lost")
    return (followed.filter("emitted").join(consumed, "run_id", "left_semi")
            .select("run_id", "seq", "first_ms", "sink_ms", "read_ms",
                    (F.col("read_ms") - F.col("first_ms")).alias("total_ms"), status.alias("status")))


def unexplained_reads(followed: DataFrame, runs: DataFrame, consumer: DataFrame) -> DataFrame:
    """Consumer rows of runs or event numbers that don't exist, with the reason."""
    known = runs.select("run_id", F.lit(True).alias("known"))
    orphans = followed.filter(F.col("read") & ~F.col("emitted")).select("run_id", "seq")
    reason = F.when(F.col("known"), NEVER_EMITTED).otherwise(UNKNOWN_RUN)
    return (consumer.distinct().join(orphans, ["run_id", "seq"], "left_semi").join(known, "run_id", "left")
            .select(*consumer.columns, reason.alias("reason")))


def end_to_end_audit(runs: DataFrame, emissions: DataFrame, acks: DataFrame, consumer: DataFrame) -> DataFrame:
    """Per run with a consumer, counts of event numbers by the logs that have them."""
    place = ["kafka_partition", "kafka_offset"]
    logs = _union([_tagged(emissions, EMITTED), _tagged(acks, ACKED),
                   _tagged(consumer, READ, **{c: c for c in [*place, "read_ms"]})])
    logs = logs.join(consumed_runs(runs, consumer), "run_id", "left_semi").repartition("run_id", "seq")
    per_place = logs.groupBy("run_id", "seq", "kind", *place).agg(
        (F.min("read_ms") != F.max("read_ms")).alias("reread"))
    at = F.when(F.col("kind") == READ, F.struct(*place))
    per_event = per_place.groupBy("run_id", "seq").agg(
        _any(EMITTED).alias("emitted"), _any(ACKED).alias("acked"), _any(READ).alias("read"),
        (F.min(at) != F.max(at)).alias("redelivered"), F.bool_or("reread").alias("reread"))

    def count(name: str, condition: Column) -> Column:
        return F.count(F.when(condition, 1)).cast("bigint").alias(name)
    emitted, acked, read = F.col("emitted"), F.col("acked"), F.col("read")
    return per_event.groupBy("run_id").agg(
        count("emitted", emitted), count("acked", emitted & acked), count("read", emitted & read),
        count("unread", emitted & acked & ~read), count("unlogged", emitted & read & ~acked),
        count("redelivered", emitted & F.col("redelivered")), count("reread", emitted & F.col("reread")),
        count("unknown", read & ~emitted))


def missing_events(followed: DataFrame, runs: DataFrame) -> DataFrame:
    """Emitted events of valid routed runs that neither the sink nor a consumer has logged, with their topic."""
    settings = RU.valid_runs_of(runs, RU.ROUTED).select("run_id", F.col("publish_topic").alias("topic"))
    return (followed.filter(F.col("emitted") & ~F.col("acked") & ~F.col("read")).join(settings, "run_id")
            .select("run_id", "seq", "topic", "first_ms"))


def backlog_per_minute(runs: DataFrame, emissions: DataFrame, acks: DataFrame) -> DataFrame:
    """Per routed run and minute: events emitted, delivered, and still inside the job at the minute's end.

    An event is inside from the minute it was emitted in until the one it was delivered in.
    So it adds 1 to the first and takes 1 from the second, and the running sum of these
    changes is the backlog.
    """
    logs = _union([_tagged(emissions, EMITTED, clock_ms="clock_ms", incarnation="incarnation"),
                   _tagged(acks.filter(F.col("sink_ms").isNotNull()), ACKED, sink_ms="sink_ms")])
    routed = runs.filter(F.col("job") == RU.ROUTED).select("run_id")
    events = (logs.join(routed, "run_id", "left_semi").groupBy("run_id", "seq")
              .agg(F.min_by("clock_ms", "incarnation").alias("clock_ms"), F.min("sink_ms").alias("sink_ms"))
              .filter(F.col("clock_ms").isNotNull() & F.col("sink_ms").isNotNull()))

    def minute(ms: str) -> Column:
        return F.floor(F.col(ms) / 60_000)
    waits = F.when(minute("sink_ms") > minute("clock_ms"), 1).otherwise(0)
    changes = events.select("run_id", F.explode(F.array(
        F.struct(minute("clock_ms").alias("minute"), F.lit(1).alias("emitted"), F.lit(0).alias("delivered"),
                 waits.alias("change")),
        F.struct(minute("sink_ms").alias("minute"), F.lit(0).alias("emitted"), F.lit(1).alias("delivered"),
                 (-waits).alias("change")))).alias("c")).select("run_id", "c.*")
    minutes = changes.groupBy("run_id", "minute").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("emitted", "delivered", "change")])
    so_far = Window.partitionBy("run_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return minutes.select("run_id", F.timestamp_seconds(F.col("minute") * 60).alias("minute"), "emitted",
                          "delivered", F.sum("change").over(so_far).alias("in_flight"))
