"""Stage buffers as stateful streaming operators.

Everything that a job reacts to enters as rows of one stream, told apart by
``kind``: events, entries of savepoints and, where runs are submitted while the
stream runs, their settings. So no restart is needed to take in another run.

- :func:`eventrail.streaming.settings.with_settings` attaches a run's settings to its
  rows. Rows that come before the settings wait in state.
- :class:`OwnerProcessor` notes which instance of a keyed run emitted each number
  last. If a later incarnation emits it from another instance, the number belongs to
  another key, and the old one gets a notice.
- :class:`BufferProcessor` keeps one bounded buffer for each stage and slot (a routed
  run's partition or a keyed run's key) in a list-state variable ``stage1`` ..
  ``stage5``. Entries are ordered by ``seq`` and a tie-break (events before saved
  entries, then higher saved position), so arrival order and batch boundaries do not
  change the state. A later incarnation of a number replaces its entry.

A buffer that lost an entry has to take back the highest one it had dropped. So the
buffers of keyed runs keep some spare entries, and remember the highest entry that they
ever dropped. Above that one a buffer is complete. New events fill a short buffer up
again; one that is read while short is completed from the log
(:meth:`eventrail.streaming.jobs.BufferStream.state`).

The padding of routed buffers needs no state: while a buffer holds fewer entries than
its capacity it has never dropped one, so its oldest entry carries
``capacity - len + 1`` copies.

State lives in the query's checkpoint (RocksDB) and is read back with Spark's
``statestore`` data source; see :func:`read_state_variable`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventrail.operators import runs as RU
from eventrail.operators.buffers import ALL_STAGES, EVENT_PRIORITY
from eventrail.streaming.settings import BLOCK, plain_rows, stateful

ENTRY = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("prio", T.LongType()),
    T.StructField("incarnation", T.IntegerType()),
    T.StructField("dropped", T.BooleanType()),
])
ENTRY_COLUMNS = [f.name for f in ENTRY.fields]

# What a row is: an event to buffer, one that a later incarnation has replaced, an entry of a
# savepoint, or the notice that a number left this key.
EVENT, REPLACED, SAVED, LEFT = "event", "replaced", "saved", "left"

ROWS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("incarnation", T.IntegerType()),
    T.StructField("instance", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("clock_ms", T.LongType()),
    T.StructField("logged_us", T.LongType()),
    T.StructField("stage", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
])
SETTINGS = T.StructType([
    T.StructField("wanted", T.BooleanType()),
    T.StructField("keyed", T.BooleanType()),
    T.StructField("parallelism", T.IntegerType()),
    *[T.StructField(f"cap{s}", T.LongType()) for s in ALL_STAGES],
])
OUTPUT = T.StructType(ROWS.fields + SETTINGS.fields)

# Spare entries of a buffer that can lose some.
SPARE_ENTRIES = 256
_NEVER = np.iinfo(np.int32).min


def as_rows(frame: DataFrame, kind: str, **columns: Column) -> DataFrame:
    """``frame`` in the columns of ``ROWS``; those that it lacks are null."""
    given = {"kind": F.lit(kind), **{c: F.col(c) for c in frame.columns}, **columns}
    return frame.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in ROWS.fields])


def setting_columns(runs: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """run_id and the columns of ``SETTINGS``; valid runs of ``jobs`` are wanted."""
    wanted = F.col("valid") & F.col("job").isin(*jobs)
    return RU.resolve_runs(runs).select(
        "run_id", F.coalesce(wanted, F.lit(False)).alias("wanted"), (F.col("job") == RU.KEYED).alias("keyed"),
        "parallelism", *[F.when(wanted, F.element_at("capacities", s)).cast("long").alias(f"cap{s}")
                         for s in ALL_STAGES])


def merge_entries(held: pd.DataFrame, new: pd.DataFrame, room: int) -> pd.DataFrame:
    """The newest ``room`` entries of both, then the highest one ever dropped, marked so.

    Events are unique per ``seq``: the higher incarnation wins. Saved
    entries (``prio`` below the event priority) are kept as they are.
    """
    frames = [f for f in (held, new) if not f.empty]
    if not frames or room <= 0:
        return held.iloc[0:0]
    both = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    gone = both["dropped"].astype(bool)
    floor = both[gone]
    both = both[~gone]
    if len(floor):
        seq, prio = floor["seq"].iloc[0], floor["prio"].iloc[0]
        both = both[(both["seq"] > seq) | ((both["seq"] == seq) & (both["prio"] > prio))]
    events = both[both["prio"] >= EVENT_PRIORITY]
    saved = both[both["prio"] < EVENT_PRIORITY].drop_duplicates(["seq", "prio"])
    events = (events.sort_values(["seq", "incarnation"], na_position="first")
              .drop_duplicates(["seq"], keep="last"))
    merged = pd.concat([f for f in (events, saved) if len(f)] or [events], ignore_index=True)
    merged = merged.sort_values(["seq", "prio"], ascending=False, kind="mergesort")
    if len(merged) > room:
        floor = merged.iloc[room:room + 1].assign(payload=None, dropped=True)
    return pd.concat([merged.head(room), floor], ignore_index=True) if len(floor) else merged


def without_left(entries: pd.DataFrame, left: dict[int, int]) -> pd.DataFrame:
    """``entries`` but for events of numbers that left with at least the entry's incarnation."""
    if not left or entries.empty:
        return entries
    until = entries["seq"].map(left)
    gone = ((entries["prio"] >= EVENT_PRIORITY) & ~entries["dropped"].astype(bool) & until.notna()
            & (entries["incarnation"].astype("float") <= until))
    return entries[~gone]


class BufferProcessor(StatefulProcessor):
    """Bounded buffers of several stages for one slot of a run; forwards all its rows.

    Rows have the columns of ``ROWS`` and ``SETTINGS``.
    """

    def __init__(self, stages: Sequence[int], spare: int = SPARE_ENTRIES):
        self.stages = list(stages)
        self.spare = spare

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.buffers = {s: handle.getListState(f"stage{s}", ENTRY) for s in self.stages}

    def _held(self, stage: int) -> pd.DataFrame:
        state = self.buffers[stage]
        return pd.DataFrame(list(state.get()) if state.exists() else [], columns=ENTRY_COLUMNS)

    @staticmethod
    def _entries(batch: pd.DataFrame, stage: int) -> pd.DataFrame:
        """The rows of ``batch`` that enter the buffer of ``stage``."""
        saved = batch["kind"] == SAVED
        rows = batch[(batch["kind"] == EVENT) | (saved & (batch["stage"] == stage))]
        return pd.DataFrame({"seq": rows["seq"].astype("int64"), "payload": rows["payload"],
                             "prio": rows["pos"].where(rows["kind"] == SAVED, EVENT_PRIORITY).astype("int64"),
                             "incarnation": rows["incarnation"], "dropped": False})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # One chunk at a time, so that a hot key needs no more memory than a chunk and its buffers.
        held: dict[int, pd.DataFrame] = {}
        # A notice may overtake the event that it is about, if both are of this micro-batch.
        left: dict[int, int] = {}
        for batch in rows:
            notices = batch[batch["kind"] == LEFT]
            for seq, incarnation in zip(notices["seq"], notices["incarnation"]):
                left[seq] = max(incarnation, left.get(seq, incarnation))
            for stage in self.stages:
                room = int(batch[f"cap{stage}"].iloc[0]) if len(batch) else 0
                if room > 0:
                    room += self.spare if batch["keyed"].iloc[0] else 0
                    before = held[stage] if stage in held else self._held(stage)
                    held[stage] = merge_entries(without_left(before, left),
                                                without_left(self._entries(batch, stage), left), room)
            yield batch[OUTPUT.names]
        for stage, entries in held.items():
            if entries.empty:
                self.buffers[stage].clear()
            else:
                self.buffers[stage].put(plain_rows(entries, ENTRY))

    def close(self) -> None:
        pass


class OwnerProcessor(StatefulProcessor):
    """For a block of a run's numbers, the incarnation and instance that emitted each one last.

    Forwards all rows. Events that a later incarnation has replaced are marked
    so, and if a number of a keyed run changes its instance, the old one gets a notice.
    """

    STATE = T.StructType([T.StructField("incarnations", T.BinaryType()),
                          T.StructField("instances", T.BinaryType())])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.owners = handle.getValueState("owners", self.STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if self.owners.exists():
            incarnations, instances = (np.frombuffer(bytes(x), np.int32).copy() for x in self.owners.get())
        else:
            incarnations, instances = np.full(BLOCK, _NEVER, np.int32), np.zeros(BLOCK, np.int32)
        for batch in rows:
            batch = batch[OUTPUT.names].reset_index(drop=True)
            events = np.flatnonzero((batch["kind"] == EVENT) & batch["keyed"].astype(bool))
            if not len(events):
                yield batch
                continue
            number = batch["seq"].to_numpy(np.int64)[events] % BLOCK
            by = batch["incarnation"].to_numpy(np.float64)[events].astype(np.int32)
            instance = batch["instance"].to_numpy(np.float64)[events].astype(np.int32)
            order = np.lexsort((by, number))
            last = order[np.append(number[order][1:] != number[order][:-1], True)]
            n, incarnation = number[last], by[last]
            newer = incarnation > incarnations[n]
            moved = newer & (incarnations[n] != _NEVER) & (instances[n] != instance[last])
            notices = batch.iloc[events[last[moved]]].assign(
                kind=LEFT, payload=None, incarnation=incarnations[n[moved]], instance=instances[n[moved]])
            incarnations[n[newer]], instances[n[newer]] = incarnation[newer], instance[last[newer]]
            # Of equal rows, which are copies, one goes on as the event.
            current = np.zeros(len(events), bool)
            current[last] = incarnation == incarnations[n]
            batch.loc[events[~current], "kind"] = REPLACED
            yield batch
            if len(notices):
                yield notices
        self.owners.update((incarnations.tobytes(), instances.tobytes()))

    def close(self) -> None:
        pass


def with_owners(rows: DataFrame) -> DataFrame:
    """``rows`` passed through :class:`OwnerProcessor`."""
    return stateful(rows, {"run": F.col("run_id"), "block": F.floor(F.col("seq") / BLOCK)},
                    OwnerProcessor(), OUTPUT)


def buffered(rows: DataFrame, part: Column, stages: Sequence[int], spare: int = SPARE_ENTRIES) -> DataFrame:
    """``rows`` forwarded through the buffers of ``stages``.

    Events of routed runs go to ``part``, those of keyed runs to their instance, saved
    entries to their slot.
    """
    slot = (F.when(F.col("kind") == SAVED, F.col("slot")).when(F.col("keyed"), F.col("instance"))
            .otherwise(part).cast("int"))
    return stateful(rows, {"run": F.col("run_id"), "part": slot}, BufferProcessor(stages, spare), OUTPUT)


def read_state_variable(spark: SparkSession, checkpoint: str, name: str,
                        operators: Sequence[int] = (0, 1, 2, 3, 4),
                        batch_id: int | None = None) -> DataFrame:
    """The rows of state variable ``name`` in a query's checkpoint, whichever operator holds it.

    ``batch_id`` reads the state as committed by that micro-batch; by default the latest.
    """
    last = None
    for op in operators:
        try:
            reader = (spark.read.format("statestore").option("path", checkpoint)
                      .option("operatorId", op).option("stateVarName", name))
            if batch_id is not None:
                reader = reader.option("batchId", batch_id)
            df = reader.load()
            df.schema  # resolves the variable; raises when this operator lacks it
            return df
        except Exception as exc:
            last = exc
    raise RuntimeError(f"state variable {name} not found in {checkpoint}") from last
