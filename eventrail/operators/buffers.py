"""Bounded stage buffers as tables.

Each stage of the job keeps, per partition (main job) or per key (keyed
job), the newest N entries it has seen: entries restored from a savepoint
plus the events routed to it, newest meaning highest ``seq`` (ties: an event
before a saved entry, then the higher saved position). The main job's
buffer is padded: while it holds n <= N entries the oldest one fills the
free slots, recorded as ``copies = N - n + 1`` instead of real copies.

Plan. Only a run's newest numbers can be in a buffer. :func:`newest_emissions`
counts numbers per partition and block, finds the lowest block that is still
needed, and leaves out everything below it. What is left is ranked once per
route by its keys alone and cut to the largest capacity among the stages on
that route; each stage's survivors are merged with its saved entries and
ranked again; the kept events get their payloads last. Rankings use
:func:`eventrail.operators.ordered.ranked_desc` with blocks that grow with the
run's parallelism, so a task ranks at most 65,536 keys of one partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrail.functions import routing as RT
from eventrail.operators import runs as RU
from eventrail.operators.ordered import DEFAULT_BITS, ranked_desc, strided_block
from eventrail.sinks.tables import written

# Tie-break value of an event: above any saved position.
EVENT_PRIORITY = 1 << 40
ALL_STAGES = (1, 2, 3, 4, 5)
STATE_COLUMNS = ["run_id", "stage", "part", "seq", "payload", "copies"]


@dataclass(frozen=True)
class Route:
    """Where a route sends an event, and which stages read through it."""
    part: Column
    stages: tuple[int, ...]


def routed_routes() -> list[Route]:
    seq, p = F.col("seq"), F.col("parallelism")
    return [Route(RT.modulo_part(seq, p), (1, 2, 5)), Route(RT.block_part(seq, p), RT.BLOCK_STAGES)]


def keyed_routes() -> list[Route]:
    return [Route(F.col("instance"), ALL_STAGES)]


def _capacity(stage) -> Column:
    s = stage if isinstance(stage, Column) else F.lit(stage)
    return F.element_at(F.col("capacities"), s.cast("int"))


def placed_numbers(numbers: DataFrame, settings: DataFrame, routes: Sequence[Route],
            stages: Sequence[int], bits: int = DEFAULT_BITS) -> DataFrame:
    """``numbers`` once per route, with route, part, stages, top, capacities and block.

    stages are the route's stages, top is the largest capacity among them. A
    block holds ``2 ** bits`` numbers of each partition.
    """
    options = []
    for i, route in enumerate(routes):
        used = [s for s in route.stages if s in stages]
        if used:
            top = F.array_max(F.array(*[_capacity(s) for s in used]))
            options.append(F.struct(F.lit(i).alias("route"), route.part.alias("part"),
                                    F.array(*[F.lit(s) for s in used]).alias("stages"),
                                    top.alias("top")))
    return (numbers.join(settings.select("run_id", "parallelism", "capacities"), "run_id")
            .withColumns({"block": strided_block(F.col("seq"), F.col("parallelism"), bits),
                          "r": F.explode(F.array(*options))})
            .select("*", "r.*").drop("r").filter(F.col("top") > 0))


def lowest_needed_blocks(numbers: DataFrame, settings: DataFrame, routes: Sequence[Route],
                         stages: Sequence[int] = ALL_STAGES, restarts: DataFrame | None = None,
                         bits: int = DEFAULT_BITS) -> DataFrame:
    """Per run the lowest block with numbers that its buffers can hold: run_id, from_block.

    ``numbers`` has one row per run_id and seq. With ``restarts`` (run_id,
    restart, resume_at) the answer is per restart: it counts the numbers whose
    first incarnation (``born``) is below the restart, in the whole blocks
    below resume_at, and has no row where there are none.
    """
    scope = [] if restarts is None else ["restart"]
    partition = ["run_id", *scope, "route", "part"]
    placed = placed_numbers(numbers, settings, routes, stages, bits)
    if restarts is None:
        counts = placed.groupBy(*partition, "top", "block").agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = (placed.groupBy("run_id", "parallelism", "born", "route", "part", "top", "block")
                  .agg(F.count(F.lit(1)).alias("n")).join(restarts, "run_id")
                  .filter(F.col("born") < F.col("restart"))
                  .filter(F.col("block") < strided_block(F.col("resume_at"), F.col("parallelism"),
                                                         bits))
                  .groupBy(*partition, "top", "block").agg(F.sum("n").alias("n")))
    newer = (Window.partitionBy(*partition).orderBy(F.col("block").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    return (counts.withColumn("newer", F.coalesce(F.sum("n").over(newer), F.lit(0)))
            .filter(F.col("newer") < F.col("top"))
            .groupBy("run_id", *scope).agg(F.min("block").alias("from_block")))


def newest_emissions(emissions: DataFrame, settings: DataFrame, routes: Sequence[Route],
                     stages: Sequence[int] = ALL_STAGES, bits: int = DEFAULT_BITS) -> DataFrame:
    """The emissions of the runs in ``settings``, without numbers too old for any buffer.

    The counting pass reads no payload. Its result, one row per run, is
    written, so that Spark knows its size when it joins the log with it.
    """
    mine = emissions.join(settings.select("run_id"), "run_id", "left_semi")
    numbers = latest_events(mine).select("run_id", "seq", "instance")
    needed = written(lowest_needed_blocks(numbers, settings, routes, stages, bits=bits)
                     .join(settings.select("run_id", "parallelism"), "run_id"), "needed-blocks")
    block = strided_block(F.col("seq"), F.col("parallelism"), bits)
    return (emissions.join(needed, "run_id").filter(block >= F.col("from_block"))
            .select(*emissions.columns))


def newest_entries(placed: DataFrame, settings: DataFrame, saved: DataFrame,
                   stages: Sequence[int] = ALL_STAGES, scope: Sequence[str] = ()) -> DataFrame:
    """The entries that the buffers of :func:`stage_buffers` keep, events without their payload.

    ``placed`` has the events as :func:`placed_numbers` returns them; for each buffer it must
    hold the newest ones, older ones may be missing.
    """
    sc = list(scope)
    first = (ranked_desc(placed, ["run_id", *sc, "route", "part"], block="block")
             .filter(F.col("rank") <= F.col("top")))
    ev_stage = (first.withColumn("stage", F.explode("stages"))
                .withColumn("cap", _capacity(F.col("stage")))
                .filter((F.col("cap") > 0) & (F.col("rank") <= F.col("cap")))
                .select("run_id", *sc, "stage", "part", "seq", "cap",
                        F.lit(None).cast("string").alias("saved_payload"),
                        F.lit(True).alias("is_event"),
                        F.lit(EVENT_PRIORITY).cast("bigint").alias("prio"),
                        F.col("incarnation").cast("int")))
    sv = (saved.filter(F.col("stage").isin(*stages))
          .join(settings.select("run_id", "capacities"), "run_id")
          .withColumn("cap", _capacity(F.col("stage"))).filter(F.col("cap") > 0)
          .select("run_id", *sc, F.col("stage").cast("int"), F.col("slot").alias("part"), "seq",
                  "cap", F.col("payload").alias("saved_payload"), F.lit(False).alias("is_event"),
                  F.col("prio").cast("bigint"), F.col("incarnation").cast("int")))
    cand = ev_stage.unionByName(sv)
    ranked = ranked_desc(cand, ["run_id", *sc, "stage", "part"], tiebreak="prio")
    return ranked.filter(F.col("rank") <= F.col("cap"))


def stage_buffers(settings: DataFrame, events: DataFrame, saved: DataFrame,
                  routes: Sequence[Route], padded: bool, stages: Sequence[int] = ALL_STAGES,
                  scope: Sequence[str] = ()) -> DataFrame:
    """Retained entries of every (run, [scope], stage, part).

    ``settings``: one row per run with run_id, parallelism and capacities.
    ``events``: run_id, [scope], seq, payload, instance, incarnation; one row per number.
    ``saved``: run_id, [scope], stage, slot, seq, payload, prio, incarnation: entries
    already in a buffer (savepoint rows have ``prio = pos`` and no incarnation;
    entries kept by an earlier run keep theirs).
    Returns run_id, [scope], stage, part, seq, payload, copies, prio, incarnation, cap.
    """
    sc = list(scope)
    placed = placed_numbers(events.select("run_id", *sc, "seq", "instance", "incarnation"), settings,
                            routes, stages)
    kept = newest_entries(placed, settings, saved, stages, sc)
    if padded:
        copies = F.when((F.col("n") <= F.col("cap")) & (F.col("rank") == F.col("n")),
                        F.col("cap") - F.col("n") + 1).otherwise(F.lit(1))
    else:
        copies = F.lit(1)
    payload = F.when(F.col("is_event"), F.col("payload")).otherwise(F.col("saved_payload"))
    return (kept.join(events.select("run_id", *sc, "seq", "payload"), ["run_id", *sc, "seq"], "left")
            .select("run_id", *sc, F.col("stage").cast("int"), F.col("part").cast("int"), "seq",
                    payload.alias("payload"), copies.cast("bigint").alias("copies"), "prio",
                    "incarnation", "cap"))


def distinct_saved(savepoints: DataFrame) -> DataFrame:
    """Savepoint rows once each (rows equal in run, stage, slot, pos are copies), as buffer entries."""
    return (savepoints.dropDuplicates(["run_id", "stage", "slot", "pos"])
            .withColumns({"prio": F.col("pos").cast("bigint"),
                          "incarnation": F.lit(None).cast("int")}))


def latest_events(emissions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per (run_id, [scope], seq): incarnation, instance and payload of the latest incarnation.

    The columns are aggregated apart, so a caller that needs no payload reads none.
    """
    return emissions.groupBy("run_id", *scope, "seq").agg(
        F.max("incarnation").alias("incarnation"),
        *[F.max_by(c, "incarnation").alias(c) for c in ("instance", "payload")])


def routed_stage_state(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame,
                       stages: Sequence[int] = ALL_STAGES) -> DataFrame:
    """Every stage's partition buffers after all events of each valid routed run."""
    settings = RU.valid_runs_of(runs, RU.ROUTED)
    events = latest_events(newest_emissions(emissions, settings, routed_routes(), stages))
    return stage_buffers(settings, events, distinct_saved(savepoints), routed_routes(),
                         padded=True, stages=stages).select(*STATE_COLUMNS)


def keyed_stage_state(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame,
                      stages: Sequence[int] = ALL_STAGES) -> DataFrame:
    """Every stage's per-key buffers after all events of each valid keyed run."""
    settings = RU.valid_runs_of(runs, RU.KEYED)
    events = latest_events(newest_emissions(emissions, settings, keyed_routes(), stages))
    out = stage_buffers(settings, events, distinct_saved(savepoints), keyed_routes(),
                        padded=False, stages=stages)
    return out.select("run_id", "stage", F.col("part").alias("key"), "seq", "payload")


def partition_buffer(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame) -> DataFrame:
    """Stage 1 of the main job: per partition the padded buffer of recent payloads."""
    return routed_stage_state(runs, emissions, savepoints, stages=(1,)).select(
        "run_id", "part", "seq", "payload", "copies")


def keyed_buffer(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame) -> DataFrame:
    """Stage 1 of the keyed job: per key the last N payloads."""
    return keyed_stage_state(runs, emissions, savepoints, stages=(1,)).select(
        "run_id", "key", "seq", "payload")


def buffer_restore(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame) -> DataFrame:
    """Buffers of restored runs: savepoint contents continued with the run's events."""
    restored = runs.filter(F.col("start_offset").isNotNull())
    routed = routed_stage_state(restored, emissions, savepoints).select(
        "run_id", "stage", F.col("part").alias("slot"), "seq", "payload", "copies")
    keyed = keyed_stage_state(restored, emissions, savepoints).select(
        "run_id", "stage", F.col("key").alias("slot"), "seq", "payload",
        F.lit(1).cast("bigint").alias("copies"))
    return routed.unionByName(keyed)


def buffer_snapshot(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame,
                    as_of) -> DataFrame:
    """The main job's stage buffers as they stood at ``as_of`` (a timestamp column or value)."""
    cutoff = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    seen = emissions.filter(F.col("logged_at") <= cutoff)
    return routed_stage_state(runs, seen, savepoints)


def restart_state_history(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame,
                          bits: int = DEFAULT_BITS) -> DataFrame:
    """For each restart of a valid routed run, the buffers rebuilt from events before it.

    Restart k resumes at c, its lowest emitted number; its state is built from
    the savepoint plus, per number below c, the latest emission of an
    incarnation below k. Of those only the blocks that can hold the newest
    entries below c are copied for the restart.
    """
    settings = RU.valid_runs_of(runs, RU.ROUTED)
    em = emissions.join(settings.select("run_id"), "run_id", "left_semi")
    starts = em.groupBy("run_id", "incarnation").agg(F.min("seq").alias("resume_at"))
    lowest = starts.groupBy("run_id").agg(F.min("incarnation").alias("low"))
    restarts = written(starts.join(lowest, "run_id").filter(F.col("incarnation") > F.col("low"))
                       .select("run_id", F.col("incarnation").alias("restart"), "resume_at"),
                       "restarts")
    numbers = em.groupBy("run_id", "seq").agg(F.min("incarnation").alias("born"))
    needed = lowest_needed_blocks(numbers, settings, routed_routes(), restarts=restarts, bits=bits)
    end = strided_block(F.col("resume_at"), F.col("parallelism"), bits)
    spans = written(restarts.join(settings.select("run_id", "parallelism"), "run_id")
                    .join(needed, ["run_id", "restart"], "left")
                    .withColumn("from_block", F.coalesce("from_block", end)), "restart-blocks")
    before = (em.join(spans, "run_id")
              .filter((F.col("incarnation") < F.col("restart")) & (F.col("seq") < F.col("resume_at")))
              .filter(strided_block(F.col("seq"), F.col("parallelism"), bits) >= F.col("from_block")))
    saved = distinct_saved(savepoints).join(restarts.select("run_id", "restart"), "run_id")
    out = stage_buffers(settings, latest_events(before, ["restart"]), saved, routed_routes(),
                        padded=True, scope=["restart"])
    return out.select("run_id", F.col("restart").cast("int").alias("incarnation"), "stage", "part",
                      "seq", "payload", "copies")


def buffer_state_size(stage_state: DataFrame) -> DataFrame:
    """Per run and stage: partitions holding entries, occupied slots, payload characters."""
    chars = F.col("copies") * F.coalesce(F.char_length("payload"), F.lit(0))
    return stage_state.groupBy("run_id", "stage").agg(
        F.countDistinct("part").cast("int").alias("partitions"),
        F.sum("copies").cast("bigint").alias("slots"),
        F.sum(chars).cast("bigint").alias("chars"))


def savepoint_check(runs: DataFrame, savepoints: DataFrame) -> DataFrame:
    """Per saved buffer: entries, repeats, position holes, entries past the restore point, capacity."""
    g = savepoints.groupBy("run_id", "stage", "slot", "pos").agg(
        F.count(F.lit(1)).alias("copies"), F.first("seq").alias("seq"))
    settings = RU.resolve_runs(runs).select("run_id", "start_offset", "valid", "capacities",
                                            F.lit(True).alias("_known"))
    g = g.join(settings, "run_id", "left")
    per = g.groupBy("run_id", "stage", "slot").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        (F.max("pos") + 1 - F.count(F.lit(1))).cast("bigint").alias("pos_holes"),
        F.count(F.when(F.col("seq") >= F.coalesce("start_offset", F.lit(0)), 1)).cast("bigint")
        .alias("above_offset_raw"),
        F.first("start_offset").alias("start_offset"),
        F.first("valid").alias("valid"), F.first("capacities").alias("capacities"),
        F.first("_known").alias("_known"))
    cap = F.element_at(F.col("capacities"), F.col("stage"))
    over = F.when(F.col("_known") & F.col("valid") & F.col("stage").between(1, 5),
                  F.col("entries") > cap)
    return per.select(
        "run_id", "stage", "slot", "entries", "repeats", "pos_holes",
        F.when(F.col("start_offset").isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.col("above_offset_raw")).alias("above_offset"),
        over.alias("over_capacity"), F.col("_known").isNull().alias("unknown_run"))


def redistribute_saved(saved: DataFrame, parallelism: Column) -> DataFrame:
    """Saved entries of each (run, stage) re-split over ``parallelism`` partitions.

    When a job restarts with another parallelism, the saved lists of all old
    partitions are concatenated in (slot, pos) order and cut into contiguous,
    even chunks, the first ``m mod P`` partitions taking one entry more -- the
    way per-instance list state is redistributed on rescaling. Entries are
    ordered within their old partition only; counts per partition say how many
    come before it. ``slot`` becomes the new partition.
    """
    per_stage = Window.partitionBy("run_id", "stage")
    slots = (saved.groupBy("run_id", "stage", "slot").agg(F.count(F.lit(1)).alias("_n"))
             .withColumns({"_before": F.sum("_n").over(per_stage.orderBy("slot")) - F.col("_n"),
                           "_m": F.sum("_n").over(per_stage)}).drop("_n"))
    in_slot = Window.partitionBy("run_id", "stage", "slot").orderBy("pos")
    d = (saved.withColumn("_i", F.row_number().over(in_slot) - 1)
         .join(slots, ["run_id", "stage", "slot"])
         .withColumns({"_i": F.col("_i") + F.col("_before"), "_p": parallelism.cast("bigint")}))
    q = F.call_function("div", F.col("_m"), F.col("_p"))
    r = F.pmod(F.col("_m"), F.col("_p"))
    boundary = r * (q + 1)
    part = F.when(F.col("_i") < boundary, F.call_function("div", F.col("_i"), q + 1)).otherwise(
        r + F.call_function("div", F.col("_i") - boundary, F.greatest(q, F.lit(1))))
    return d.withColumn("slot", part.cast("int")).drop("_i", "_m", "_p", "_before")


def buffer_restore_rescaled(runs: DataFrame, emissions: DataFrame, savepoints: DataFrame,
                            new_parallelism: Column) -> DataFrame:
    """Buffers of restored routed runs restarted at ``new_parallelism`` partitions.

    Saved entries are redistributed (:func:`redistribute_saved`); the run's
    events are routed with the new parallelism; each buffer keeps its newest
    entries as usual. ``new_parallelism`` is a column over the run settings.
    """
    restored = RU.valid_runs_of(runs.filter(F.col("start_offset").isNotNull()), RU.ROUTED)
    settings = restored.withColumn("parallelism", new_parallelism.cast("int"))
    saved = distinct_saved(savepoints).join(settings.select("run_id", "parallelism"), "run_id")
    saved = redistribute_saved(saved, F.col("parallelism")).drop("parallelism")
    events = latest_events(newest_emissions(emissions, settings, routed_routes()))
    out = stage_buffers(settings, events, saved, routed_routes(), padded=True)
    return out.join(settings.select("run_id", "parallelism"), "run_id").select(
        "run_id", "parallelism", *STATE_COLUMNS[1:])
