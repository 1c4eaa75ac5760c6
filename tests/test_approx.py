"""Approximate and open-ended reports checked against exact brute-force answers."""

import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from eventrail.operators import events as E
from eventrail.plans import delivery as PD
from eventrail.plans import emissions as PE
from eventrail.streaming import jobs as SJ
from eventrail.tables import RunLogs


def test_approximate_percentiles_are_within_one_percent_of_rank(spark, sf001):
    exact = defaultdict(list)
    lat = PD._latencies(RunLogs(spark, sf001))
    for r in lat.filter(F.col("sink_ms").isNotNull() & (F.col("job") == "routed")).collect():
        exact[r.run_id].append(r.latency_ms)
    got = PD.latency_quantiles_approx(spark, sf001).collect()
    assert {r.run_id for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r.run_id])
        n = len(values)
        assert r.acks == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            # A tied value occupies the ranks below..upto; one of them must be close.
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            target = q * n
            nearest = min(max(target, below + 1), upto)
            assert v in values and abs(nearest - target) <= 0.01 * n + 1


def test_approximate_distinct_counts_stay_in_bounds(spark, sf001):
    exact = {r.run_id: r.n for r in RunLogs(spark, sf001).emissions.groupBy("run_id")
             .agg(F.countDistinct("seq").alias("n")).collect()}
    got = {r.run_id: r.approx_events for r in PE.distinct_events_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for run, n in exact.items():
        assert abs(got[run] - n) <= max(1, 0.05 * n)


def test_throughput_stream_counts_every_minute_when_nothing_is_late(spark, sf001):
    import os

    import pyarrow.parquet as pq
    t = RunLogs(spark, sf001)
    folder = tempfile.mkdtemp(prefix="throughput-")
    src = f"{folder}/src"
    os.makedirs(src)
    # In clock order no row is behind the watermark, so nothing may be dropped.
    data = pq.read_table(f"{sf001}/emissions.parquet").sort_by("clock_ms")
    n = data.num_rows
    for i in range(4):
        path = f"{src}/part-{i}.parquet"
        pq.write_table(data.slice(n * i // 4, n * (i + 1) // 4 - n * i // 4), path)
        os.utime(path, (1000 + i, 1000 + i))
    counts = SJ.throughput_per_minute(SJ.file_stream(spark, src, SJ.S.EMISSIONS))
    q = (counts.writeStream.format("parquet").outputMode("append")
         .option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ckpt")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(r.run_id, r.window_start): r.events for r in spark.read.parquet(f"{folder}/out").collect()}
    d = E.distinct_emissions(t.emissions)
    minute = F.timestamp_millis(F.col("clock_ms") - F.pmod("clock_ms", F.lit(60000)))
    want = {(r.run_id, r.m): r.n for r in d.groupBy("run_id", minute.alias("m"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    # Append mode emits a minute once the watermark passes its end; the last
    # minutes stay open, and every minute emitted must be complete.
    assert got and all(want[k] == v for k, v in got.items())
    assert len(got) >= len(want) // 2
