"""Worked examples of the job's rules: routes, budget split, record text, buffers, replays."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrail.functions import config as C
from eventrail.functions import records as R
from eventrail.functions import routing as RT
from eventrail.operators import buffers as B
from eventrail.operators import firstseen as FS


def test_routes_with_three_partitions(spark):
    df = spark.range(10).select(F.col("id").alias("seq"), F.lit(3).alias("p"))
    rows = df.select("seq", RT.modulo_part(F.col("seq"), F.col("p")).alias("m"),
                     RT.block_part(F.col("seq"), F.col("p")).alias("b")).collect()
    got = sorted((r.seq, r.m, r.b) for r in rows)
    assert [g[1] for g in got] == [0, 1, 2, 0, 1, 2, 0, 1, 2, 0]
    assert [g[2] for g in got] == [0, 0, 0, 1, 1, 1, 2, 2, 2, 0]


def test_routes_of_negative_numbers_stay_in_range(spark):
    df = spark.createDataFrame([(-1,), (-3,), (-4,)], "seq long").withColumn("p", F.lit(3))
    rows = df.select("seq", RT.modulo_part(F.col("seq"), F.col("p")).alias("m"),
                     RT.block_part(F.col("seq"), F.col("p")).alias("b")).collect()
    got = {r.seq: (r.m, r.b) for r in rows}
    assert got == {-1: (2, 2), -3: (0, 2), -4: (2, 1)}


@pytest.mark.parametrize("ratio,statesize,units", [
    ("20", 0, 0), ("20", 4, 0), ("20", 5, 1), ("20", 7, 1), ("20", 100, 20), ("29", 100, 28)])
def test_budget_split_truncates_in_doubles(spark, ratio, statesize, units):
    df = spark.createDataFrame([(",".join([ratio] * 5), statesize)], "r string, s long")
    row = df.select(C.stage_units(C.ratio_items(F.col("r")), F.col("s")).alias("u")).first()
    assert row.u == [units] * 5
    assert [u * 1024 for u in row.u] == [units * 1024] * 5


@pytest.mark.parametrize("latency_ms,text", [
    (0, "7,0.0"), (1, "7,1.0E-6"), (250, "7,2.5E-4"), (999, "7,9.99E-4"), (1000, "7,0.001"),
    (1500, "7,0.0015"), (60000, "7,0.06"), (-5, "7,-5.0E-6")])
def test_record_text_is_java_double_text(spark, latency_ms, text):
    df = spark.createDataFrame([(7, latency_ms)], "seq long, ms long")
    assert df.select(R.record_text(F.col("seq"), F.col("ms"))).first()[0] == text


def test_record_text_of_unknown_time_is_null(spark):
    df = spark.createDataFrame([(7, None)], "seq long, ms long")
    assert df.select(R.record_text(F.col("seq"), F.col("ms"))).first()[0] is None


SETTINGS = T.StructType([T.StructField("run_id", T.LongType()),
                         T.StructField("parallelism", T.IntegerType()),
                         T.StructField("capacities", T.ArrayType(T.LongType()))])


def _buffer(spark, capacity, restored, incoming, padded):
    """Contents (oldest first, copies expanded) of a one-partition stage-1 buffer."""
    settings = spark.createDataFrame([(1, 1, [capacity, 0, 0, 0, 0])], SETTINGS)
    events = spark.createDataFrame(
        [(1, 100 + i, p, 0, 0) for i, p in enumerate(incoming)],
        "run_id long, seq long, payload string, instance int, incarnation int")
    saved = spark.createDataFrame(
        [(1, 1, 0, i, p, i, None) for i, p in enumerate(restored)],
        "run_id long, stage int, slot int, seq long, payload string, prio long, incarnation int")
    routes = [B.Route(F.lit(0), (1,))]
    out = B.stage_buffers(settings, events, saved, routes, padded=padded, stages=(1,)).collect()
    out = sorted(out, key=lambda r: r.seq)
    return " ".join(" ".join([r.payload] * r.copies) for r in out) or "-"


@pytest.mark.parametrize("capacity,restored,incoming,partition,keyed", [
    (3, "", "", "-", "-"),
    (3, "", "a", "a a a", "a"),
    (3, "", "a b", "a a b", "a b"),
    (3, "", "a b c", "a b c", "a b c"),
    (3, "", "a b c d", "b c d", "b c d"),
    (0, "", "a b", "-", "-"),
    (3, "a b c", "d", "b c d", "b c d"),
    # Restoring to another capacity keeps every saved entry the buffer has room for.
    (3, "a b", "c", "a b c", "a b c"),
    (3, "a", "b", "a a b", "a b"),
    (3, "a b c d", "e", "c d e", "c d e"),
])
def test_buffers_follow_the_list_rules(spark, capacity, restored, incoming, partition, keyed):
    r, i = restored.split(), incoming.split()
    assert _buffer(spark, capacity, r, i, padded=True) == partition
    assert _buffer(spark, capacity, r, i, padded=False) == keyed


def test_replayed_event_keeps_its_first_time(spark):
    # A checkpoint after seq 0 saves position 1; the job fails after seq 2 and restarts,
    # its clock set back. The replays of 1 and 2 keep their first times.
    runs = spark.createDataFrame([(1, "routed", None, None)],
                                 "run_id long, job string, ledger string, started_at timestamp")
    em = spark.createDataFrame([(1, 0, 1, 1000), (1, 1, 1, 1010), (1, 2, 1, 1020),
                                (1, 1, 2, 5000), (1, 2, 2, 900), (1, 3, 1, 910)],
                               "run_id long, seq long, incarnation int, clock_ms long")
    dump = spark.createDataFrame([], "ledger string, offset_key string, first_value string")
    got = {(r.seq, r.incarnation): r.first_ms
           for r in FS.first_seen_time(em, runs, dump).collect()}
    assert got == {(0, 1): 1000, (1, 1): 1010, (2, 1): 1020, (1, 2): 1010, (2, 2): 1020,
                   (3, 1): 910}
