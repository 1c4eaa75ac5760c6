"""Reading the run-log tables of one data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrail.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of ``root`` (a folder holding ``<name>.parquet``)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class RunLogs:
    """Lazy accessors for the tables of one folder; each read is a fresh scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def runs(self) -> DataFrame:
        return self._read("bench_runs")

    @property
    def emissions(self) -> DataFrame:
        return self._read("emissions")

    @property
    def acks(self) -> DataFrame:
        return self._read("sink_acks")

    @property
    def ledger_dump(self) -> DataFrame:
        return self._read("ledger_dump")

    @property
    def savepoints(self) -> DataFrame:
        return self._read("savepoints")

    @property
    def consumed(self) -> DataFrame:
        return self._read("consumed_records")

    @property
    def consumer_log(self) -> DataFrame:
        return self._read("consumer_log")

    @property
    def events(self) -> DataFrame:
        return self._read("events")
