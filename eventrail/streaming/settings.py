"""Attaching run settings to the rows of a stream, also to those of runs that are submitted later."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

SUBMITTED = "submitted"
# A run's settings are kept this many times, so that as many tasks can attach them to its rows.
SETTING_COPIES = 16
# Consecutive numbers of a run that the stateful operators keep together.
BLOCK = 4_096
WAITING_CHUNK = 10_000


def plain_rows(frame: pd.DataFrame, schema: T.StructType) -> list[tuple]:
    """The rows of ``frame`` with Python values, as state variables take them."""
    kinds = {T.LongType(): int, T.IntegerType(): int, T.BooleanType(): bool}
    columns = []
    for field in schema.fields:
        values, plain = frame[field.name], kinds.get(field.dataType, str)
        columns.append([None if missing else plain(v) for v, missing in zip(values, values.isna())])
    return list(zip(*columns))


def stateful(rows: DataFrame, by: dict[str, Column], processor: StatefulProcessor,
             output: T.StructType, initial: DataFrame | None = None) -> DataFrame:
    """``rows`` through ``processor``, grouped by the columns in ``by``; ``initial`` has those already."""
    return rows.withColumns(by).groupBy(*by).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output, outputMode="Append", timeMode="None",
        initialState=None if initial is None else initial.groupBy(*by))


class SettingsProcessor(StatefulProcessor):
    """Attaches a run's settings to its rows; rows wait in state until the settings have come."""

    def __init__(self, rows: T.StructType, settings: T.StructType):
        self.row_schema, self.setting_schema = rows, settings

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.settings = handle.getValueState("settings", self.setting_schema)
        self.waiting = handle.getListState("waiting", self.row_schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        settings = tuple(self.settings.get()) if self.settings.exists() else None
        names = self.row_schema.names
        for batch in rows:
            submitted = batch[batch["kind"] == SUBMITTED]
            if settings is None and len(submitted):
                settings = plain_rows(submitted.head(1), self.setting_schema)[0]
                self.settings.update(settings)
            mine = batch.loc[batch["kind"] != SUBMITTED, names]
            if settings is not None:
                yield from self._attached(mine, settings)
            elif len(mine):
                self.waiting.appendList(plain_rows(mine, self.row_schema))
        if settings is not None and self.waiting.exists():
            chunk = []
            for row in self.waiting.get():
                chunk.append(tuple(row))
                if len(chunk) == WAITING_CHUNK:
                    yield from self._attached(pd.DataFrame(chunk, columns=names), settings)
                    chunk = []
            yield from self._attached(pd.DataFrame(chunk, columns=names), settings)
            self.waiting.clear()

    def _attached(self, rows: pd.DataFrame, settings: tuple) -> Iterator[pd.DataFrame]:
        values = dict(zip(self.setting_schema.names, settings))
        if len(rows) and values["wanted"]:
            yield rows.assign(**values)

    def close(self) -> None:
        pass


def with_settings(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``settings``, which is a table or a stream with one row for each run.

    ``rows`` have run_id, kind and seq. Those of runs that are not ``wanted`` are left out.
    """
    if not settings.isStreaming:
        return rows.join(settings.filter("wanted"), "run_id")
    own = T.StructType([f for f in settings.schema.fields if f.name != "run_id"])
    copies = settings.withColumns({
        "kind": F.lit(SUBMITTED),
        "copy": F.explode(F.sequence(F.lit(0), F.lit(SETTING_COPIES - 1)))})
    copy = F.pmod(F.floor(F.col("seq") / BLOCK), F.lit(SETTING_COPIES)).cast("int")
    both = rows.withColumn("copy", copy).unionByName(copies, allowMissingColumns=True)
    return stateful(both, {"run": F.col("run_id"), "copy": F.col("copy")},
                    SettingsProcessor(rows.schema, own), T.StructType(rows.schema.fields + own.fields))
