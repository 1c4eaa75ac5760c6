"""Exact partition placement for the job's routes.

``repartitionById`` places a row in the partition whose number is the given
INT column, unlike ``repartition(P, col)``, which hashes the value and can
put several route values in one partition. The key route is a hash
exchange: every row of a key lands in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.functions import routing as RT
from eventrail.operators import events as E
from eventrail.operators import runs as RU


def place_by_part(df: DataFrame, partitions: int, part: str = "part") -> DataFrame:
    """Rows moved so that row ``r`` sits in physical partition ``r[part]``."""
    return df.repartitionById(partitions, part)


def _routed_emissions(runs: DataFrame, emissions: DataFrame) -> DataFrame:
    routed = runs.filter(F.col("job") == RU.ROUTED).select("run_id", "parallelism")
    d = E.distinct_emissions(emissions.select("run_id", "seq", "incarnation")
                             .join(routed.select("run_id"), "run_id", "left_semi"))
    return d.join(routed, "run_id")


def max_parallelism(runs: DataFrame, job: str) -> int:
    """Largest P among runs of ``job``: the number of partitions a placement needs."""
    row = runs.filter(F.col("job") == job).agg(F.max("parallelism")).first()
    return int(row[0] or 1)


def route_modulo(runs: DataFrame, emissions: DataFrame) -> DataFrame:
    """Each routed emission placed in partition ``seq mod P``."""
    d = _routed_emissions(runs, emissions).withColumn(
        "part", RT.modulo_part(F.col("seq"), F.col("parallelism")))
    return place_by_part(d.select("run_id", "seq", "incarnation", "part"),
                         max_parallelism(runs, RU.ROUTED))


def route_block(runs: DataFrame, emissions: DataFrame) -> DataFrame:
    """Each routed emission placed in partition ``floor(seq / P) mod P``."""
    d = _routed_emissions(runs, emissions).withColumn(
        "part", RT.block_part(F.col("seq"), F.col("parallelism")))
    return place_by_part(d.select("run_id", "seq", "incarnation", "part"),
                         max_parallelism(runs, RU.ROUTED))


def route_by_key(runs: DataFrame, emissions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Keyed runs' emissions hash-routed by (run, key); per key its rows and partitions."""
    keyed = runs.filter(F.col("job") == RU.KEYED).select("run_id")
    d = E.distinct_emissions(emissions.select("run_id", "seq", "incarnation", "instance")
                             .join(keyed, "run_id", "left_semi"))
    d = d.withColumn("key", F.col("instance"))
    routed = d.repartition(partitions, "run_id", "key") if partitions else d.repartition("run_id", "key")
    placed = routed.withColumn("pid", F.spark_partition_id())
    per_key = placed.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("pid").cast("int").alias("partitions"))
    totals = per_key.groupBy("run_id").agg(F.sum("rows").alias("total"))
    return per_key.join(totals, "run_id").select(
        "run_id", "key", "rows", "partitions",
        (F.col("rows") / F.col("total")).cast("double").alias("share"))
