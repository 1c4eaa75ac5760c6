"""First-seen ledger jobs: stamping, audits of shared ledgers, the typed ledger.

Jobs that write tables take an optional output folder; by default they write
below the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.operators import firstseen as FS
from eventrail.operators import ledger as LG
from eventrail.session import scratch_path
from eventrail.sinks import tables as TB
from eventrail.tables import RunLogs


def first_seen_time(spark: SparkSession, root: str) -> DataFrame:
    """Every emission of a run with a sink, stamped with its event's first-seen time."""
    t = RunLogs(spark, root)
    return FS.first_seen_time(t.emissions, t.runs, t.ledger_dump)


def first_write_not_earliest(spark: SparkSession, root: str) -> DataFrame:
    """Events whose first-seen time is later than one of the run's own clock readings."""
    t = RunLogs(spark, root)
    return LG.first_write_not_earliest(t.runs, t.emissions, t.ledger_dump)


def first_seen_inherited(spark: SparkSession, root: str) -> DataFrame:
    """Events whose first-seen time came from an earlier run or the old dump."""
    t = RunLogs(spark, root)
    return LG.first_seen_inherited(t.runs, t.emissions, t.ledger_dump)


def ledger_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger namespace: sharing runs, dump entries, malformed rows, new entries."""
    t = RunLogs(spark, root)
    return LG.ledger_usage(t.runs, t.emissions, t.ledger_dump)


def load_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the store dump into the typed ledger table and a quarantine of bad rows.

    Writes ``<out>/ledger`` and ``<out>/quarantine`` and returns the ledger table.
    """
    out = out or scratch_path(spark, "load-ledger")
    clean, bad = LG.parse_dump(RunLogs(spark, root).ledger_dump)
    TB.append_new(spark, clean, f"{out}/ledger", ["ledger", "seq"])
    TB.append_new(spark, bad, f"{out}/quarantine", ["ledger", "offset_key"])
    return TB.read_back(spark, f"{out}/ledger")


def ledger_upsert(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Insert-only merge of the runs' first-seen times into the ledger table.

    Existing entries win; each new (ledger, seq) gets its first write. A
    rerun with the same logs adds nothing. Returns the table after the merge.
    """
    path = ledger_path or f"{scratch_path(spark, 'ledger-upsert')}/ledger"
    t = RunLogs(spark, root)
    candidates = LG.ledger_candidates(t.runs, t.emissions, t.ledger_dump)
    TB.append_new(spark, candidates, path, LG.LEDGER_KEY)
    return TB.read_back(spark, path).select(
        "ledger", "seq", "first_ms", "source", F.col("run_id").cast("bigint"))


def ledger_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Numbers whose runs disagree by over five minutes on when a shared ledger first saw them."""
    t = RunLogs(spark, root)
    return LG.ledger_conflicts(t.runs, t.emissions)
