"""Ingesting the raw logs: schema applied, repeats dropped, invalid rows quarantined.

Each loader returns ``(clean, quarantine)``; the quarantine keeps the row and
a ``reason``. Writers put the clean emission table in one folder per run
(``partitionBy("run_id")``) and only add rows whose key it lacks, so rerunning
on the same input adds nothing and gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.operators import events as E
from eventrail.operators import runs as RU

UNKNOWN_RUN = "unknown run"
NEGATIVE_SEQ = "negative seq"
NEGATIVE_INCARNATION = "negative incarnation"
BAD_INSTANCE = "instance out of range"
NO_EMISSION = "no matching emission"

EMISSION_COLUMNS = ["run_id", "seq", "incarnation", "instance", "payload", "clock_ms", "logged_at"]
ACK_COLUMNS = ["run_id", "seq", "incarnation", "sink_ms", "kafka_partition", "kafka_offset"]


def validate_emissions(emissions: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct emissions split into valid rows and rejected rows with a reason."""
    r = runs.select("run_id", "job", "parallelism", F.lit(True).alias("_known"))
    d = E.distinct_emissions(emissions).join(r, "run_id", "left")
    keyed = F.col("job") == RU.KEYED
    instance_ok = F.when(keyed, (F.col("instance") >= 0) & (F.col("instance") < F.col("parallelism"))
                         ).otherwise(F.col("instance") == 0)
    reason = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_RUN))
              .when(F.col("seq") < 0, F.lit(NEGATIVE_SEQ))
              .when(F.col("incarnation") < 0, F.lit(NEGATIVE_INCARNATION))
              .when(~F.coalesce(instance_ok, F.lit(False)), F.lit(BAD_INSTANCE)))
    d = d.withColumn("reason", reason)
    clean = d.filter(F.col("reason").isNull()).select(*EMISSION_COLUMNS)
    bad = d.filter(F.col("reason").isNotNull()).select(*EMISSION_COLUMNS, "reason")
    return clean, bad


def validate_acks(acks: DataFrame, emissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct acks split into those matching an emission and the unmatched rest."""
    keys = emissions.select(*E.EMISSION_KEY).distinct().withColumn("_em", F.lit(True))
    d = E.distinct_acks(acks).join(keys, E.EMISSION_KEY, "left")
    clean = d.filter(F.col("_em").isNotNull()).select(*ACK_COLUMNS)
    bad = d.filter(F.col("_em").isNull()).select(*ACK_COLUMNS).withColumn(
        "reason", F.lit(NO_EMISSION))
    return clean, bad
