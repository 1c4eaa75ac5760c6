"""First-seen times in keyed state, so that a micro-batch reads only the times it needs.

:class:`FirstSeenProcessor` holds, for a block of numbers of one ledger, their first-seen
times and which emissions and acks it has seen. It stamps each emission and each ack once.
Acks that overtake their event wait in state; none depends on a clock or on a later ack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventrail.functions import ledger as L
from eventrail.operators import runs as RU
from eventrail.streaming.settings import BLOCK, plain_rows, stateful, with_settings

# A row is an emission, an ack of one, or a new entry of the ledger.
EMITTED, ACKED, ENTERED = "emitted", "acked", "entered"

ROWS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("incarnation", T.IntegerType()),
    T.StructField("at_ms", T.LongType()),
])
SETTINGS = T.StructType([
    T.StructField("wanted", T.BooleanType()),
    T.StructField("scope", T.StringType()),
    T.StructField("started_us", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("topic", T.StringType()),
])
TIMED = T.StructType(ROWS.fields + SETTINGS.fields)
STAMPED = T.StructType(TIMED.fields + [T.StructField("first_ms", T.LongType())])
_UNSET = np.iinfo(np.int64).min


def timed_rows(log: DataFrame, kind: str, at_ms: str) -> DataFrame:
    """An emission or ack log in the columns of ``ROWS``."""
    return log.select("run_id", F.lit(kind).alias("kind"), "seq", "incarnation", F.col(at_ms).alias("at_ms"))


def setting_columns(runs: DataFrame) -> DataFrame:
    """run_id and the columns of ``SETTINGS``; every run counts for its ledger."""
    return RU.resolve_runs(runs).select(
        "run_id", F.lit(True).alias("wanted"), L.scope_of_run(F.col("ledger"), F.col("run_id")).alias("scope"),
        F.unix_micros("started_at").alias("started_us"), "job", "valid", F.col("publish_topic").alias("topic"))


class FirstSeenProcessor(StatefulProcessor):
    """Stamps the emissions and acks of a block of numbers of one ledger, each once.

    A number's time is that of its first emission by start of the run, run and
    incarnation within the micro-batch that brings it first, and never changes. With
    ``complete`` the ledger holds all times from the start, and acks don't wait.
    """

    SEEN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("run_id", T.LongType()),
                         T.StructField("incarnation", T.IntegerType()), T.StructField("numbers", T.BinaryType())])

    def __init__(self, complete: bool = False):
        self.complete = complete

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.times = handle.getValueState("times", T.StructType([T.StructField("first_ms", T.BinaryType())]))
        self.seen = handle.getListState("seen", self.SEEN)
        self.waiting = handle.getListState("waiting", TIMED)

    def _times(self) -> np.ndarray:
        if not self.times.exists():
            return np.full(BLOCK, _UNSET, np.int64)
        return np.frombuffer(bytes(self.times.get()[0]), np.int64).copy()

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        times = self._times()
        times[initialState["seq"].to_numpy(np.int64) % BLOCK] = initialState["first_ms"].to_numpy(np.int64)
        self.times.update((times.tobytes(),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = self._times()
        seen = {(kind, run, incarnation): np.unpackbits(np.frombuffer(bytes(numbers), np.uint8)).astype(bool)
                for kind, run, incarnation, numbers in (self.seen.get() if self.seen.exists() else [])}
        # Without payloads and copies, what is kept here is bounded by the block and its runs.
        new = []
        for batch in rows:
            for source, group in batch.groupby(["kind", "run_id", "incarnation"], sort=False):
                group = group.drop_duplicates("seq")
                number = group["seq"].to_numpy(np.int64) % BLOCK
                known = seen.setdefault((source[0], int(source[1]), int(source[2])), np.zeros(BLOCK, bool))
                new.append(group.loc[~known[number], TIMED.names])
                known[number] = True
        new = pd.concat(new, ignore_index=True)
        emitted, acked = new[new["kind"] == EMITTED], new[new["kind"] == ACKED]

        first = (emitted.sort_values(["seq", "started_us", "run_id", "incarnation"], na_position="last")
                 .drop_duplicates("seq"))
        number = first["seq"].to_numpy(np.int64) % BLOCK
        unset = times[number] == _UNSET
        first, number = first[unset], number[unset]
        times[number] = first["at_ms"].to_numpy(np.int64)
        if len(first):
            yield first.assign(kind=ENTERED, first_ms=first["at_ms"])
        if len(emitted):
            yield emitted.assign(first_ms=times[emitted["seq"].to_numpy(np.int64) % BLOCK])

        if self.waiting.exists():
            old = pd.DataFrame([tuple(r) for r in self.waiting.get()], columns=TIMED.names)
            acked = pd.concat([old, acked], ignore_index=True) if len(acked) else old
        if len(acked):
            at = times[acked["seq"].to_numpy(np.int64) % BLOCK]
            ready = (at != _UNSET) | self.complete
            if ready.any():
                known = pd.Series(at[ready], index=acked.index[ready]).astype("Int64")
                yield acked[ready].assign(first_ms=known.mask(known == _UNSET))
            if ready.all():
                self.waiting.clear()
            else:
                self.waiting.put(plain_rows(acked[~ready], TIMED))
        self.times.update((times.tobytes(),))
        self.seen.put([(*source, np.packbits(numbers).tobytes()) for source, numbers in seen.items()])

    def close(self) -> None:
        pass


def _block() -> dict[str, Column]:
    return {"ledger": F.col("scope"), "block": F.floor(F.col("seq") / BLOCK)}


def stamped(rows: DataFrame, runs: DataFrame, known: DataFrame, complete: bool = False) -> DataFrame:
    """The rows of :func:`timed_rows` with first_ms, and a row for each new ledger entry.

    ``runs`` is a table or a stream; ``known`` (scope, seq, first_ms) the ledger as it is at the start.
    """
    timed = with_settings(rows, setting_columns(runs)).select(*TIMED.names)
    initial = known.select("scope", "seq", "first_ms").withColumns(_block())
    return stateful(timed, _block(), FirstSeenProcessor(complete), STAMPED, initial)
