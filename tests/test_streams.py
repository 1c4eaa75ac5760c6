"""Streaming jobs restarted midway end with the same results as the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventrail import schemas as S
from eventrail.operators import buffers as B
from eventrail.operators import firstseen as FS
from eventrail.operators import latency as LA
from eventrail.operators import runs as RU
from eventrail.plans import jobs as J
from eventrail.sinks.tables import ensure_folder
from eventrail.streaming import jobs as SJ
from eventrail.tables import RunLogs


def _stage(root, table, folder, chunks=3):
    """Copy a log into ``chunks`` files; returns the folder and a function releasing them."""
    data = pq.read_table(f"{root}/{table}.parquet")
    src = f"{folder}/{table}"
    os.makedirs(src)
    n = data.num_rows
    bounds = [n * i // chunks for i in range(chunks + 1)]

    def release(lo, hi):
        for i in range(lo, hi):
            path = f"{src}/part-{i:03d}.parquet"
            pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
            os.utime(path, (1000 + i, 1000 + i))
    return src, release


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_late_runs_with_savepoints_end_like_the_batch_jobs(spark, sf001):
    """Events, acks and savepoints of all runs come first, the runs' settings last."""
    t = RunLogs(spark, sf001)
    folder = tempfile.mkdtemp(prefix="live-runs-")
    logs = {name: _stage(sf001, name, folder, 2)
            for name in ("bench_runs", "emissions", "sink_acks", "savepoints")}
    job = SJ.LiveRuns(spark, logs["bench_runs"][0], t.ledger_dump, logs["emissions"][0], logs["sink_acks"][0],
                      logs["savepoints"][0], f"{folder}/job")
    for name in ("emissions", "sink_acks", "savepoints"):
        logs[name][1](0, 2)
    logs["bench_runs"][1](0, 1)
    job.start()
    served = {r.run_id for r in job.stage_state().select("run_id").distinct().collect()}
    logs["bench_runs"][1](1, 2)
    job.start()

    routed = B.routed_stage_state(t.runs, t.emissions, t.savepoints)
    keyed = B.keyed_stage_state(t.runs, t.emissions, t.savepoints).withColumnRenamed("key", "part")
    both = routed.unionByName(keyed.withColumn("copies", F.lit(1).cast("bigint")))
    assert served < {r.run_id for r in both.select("run_id").distinct().collect()}
    assert _rows(job.stage_state(), B.STATE_COLUMNS) == _rows(both, B.STATE_COLUMNS)

    # First writes may differ from the batch result only in their time.
    cols = ["run_id", "seq", "incarnation", "topic"]
    records = _rows(job.records(), cols)
    assert records == _rows(J.routed_job(spark, sf001), cols)
    published = spark.read.parquet(f"{folder}/job/published")
    assert published.count() >= len(records)
    assert {bytes(r.value) for r in published.select("value").collect()} == {
        r.value.encode() for r in job.records().select("value").collect()}
    assert _rows(job.rejected(), ["run_id", "reason"]) == _rows(RU.quarantined_runs(t.runs), ["run_id", "reason"])


def _emissions(spark, path, rows):
    frame = spark.createDataFrame([(1, seq, inc, instance, f"{seq}/{inc}", 0, None)
                                   for seq, inc, instance in rows], S.EMISSIONS)
    frame.coalesce(1).write.mode("append").parquet(path)


def test_numbers_that_move_to_another_key_leave_gaps_that_are_filled(spark):
    """A buffer of 1,024 entries loses 30 numbers: from spare entries, or from the log without any."""
    folder = tempfile.mkdtemp(prefix="moved-numbers-")
    runs = spark.createDataFrame([(1, "keyed", None, None, 1, "100,0,0,0,0", 2, None, None, None, None)],
                                 S.BENCH_RUNS)
    source = f"{folder}/emissions"
    jobs = [SJ.BufferStream(spark, runs, source, folder=f"{folder}/job{spare}", jobs=("keyed",), stages=(1,),
                            spare=spare) for spare in (0, 100)]
    _emissions(spark, source, [(seq, 0, seq % 2) for seq in range(2_400)])
    for job in jobs:
        job.start()
    _emissions(spark, source, [(seq, 1, 1) for seq in range(2_300, 2_360)])
    columns = ["run_id", "stage", "key", "seq", "payload"]
    saved = spark.createDataFrame([], S.SAVEPOINTS)
    expected = _rows(B.keyed_stage_state(runs, spark.read.parquet(source), saved, (1,)), columns)
    assert len(expected) == 2 * 1_024
    for job in jobs:
        job.start()
        assert _rows(job.state().withColumnRenamed("part", "key"), columns) == expected


def test_first_seen_times_never_change_and_copies_are_stamped_once(spark, sf001):
    t = RunLogs(spark, sf001)
    folder = tempfile.mkdtemp(prefix="first-seen-")
    src, release = _stage(sf001, "emissions", folder)
    dump = FS.scoped_dump(t.ledger_dump).withColumnRenamed("dump_ms", "first_ms")
    job = SJ.FirstSeenStream(spark, t.runs, dump, src, folder=f"{folder}/job")
    cols = ["run_id", "seq", "incarnation", "first_ms"]
    release(0, 1)
    job.start()
    before = _rows(job.stamped(), cols)
    release(0, 3)
    job.start()
    after = _rows(job.stamped(), cols)
    assert set(before) < set(after)
    keys = [r[:3] for r in after]
    assert set(keys) == {r[:3] for r in _rows(FS.first_seen_time(t.emissions, t.runs, t.ledger_dump), cols)}
    assert len(keys) == len(set(keys))
    ledger = job.ledger()
    assert ledger.count() == ledger.select("scope", "seq").distinct().count()


def test_acks_wait_for_their_event_without_a_later_ack(spark):
    folder = tempfile.mkdtemp(prefix="early-acks-")
    runs = spark.createDataFrame([(1, "routed", None, None, 1, None, 2, None, None, None, None)], S.BENCH_RUNS)
    known = spark.createDataFrame([], "scope string, seq bigint, first_ms bigint")
    acks, emissions = f"{folder}/acks", f"{folder}/emissions"
    spark.createDataFrame([(1, 7, 0, 500, 0, 0), (1, 8, 0, None, 0, 1)], S.SINK_ACKS).write.parquet(acks)
    ensure_folder(spark, emissions)
    job = SJ.FirstSeenStream(spark, runs, known, emissions, acks, f"{folder}/job")
    job.start()
    spark.createDataFrame([(1, seq, 0, 0, None, 100, None) for seq in (7, 8, 9)], S.EMISSIONS).write.mode(
        "append").parquet(emissions)
    job.start()
    assert _rows(job.latencies(), ["seq", "first_ms", "latency_ms"]) == [(7, 100, 400), (8, 100, None)]


def test_latency_stream_with_a_restart_equals_batch_latency(spark, sf001):
    t = RunLogs(spark, sf001)
    folder = tempfile.mkdtemp(prefix="latency-stream-")
    src, release = _stage(sf001, "sink_acks", folder)
    scoped = FS.scoped_emissions(t.emissions, t.runs)
    ledger = FS.attach_first_seen(scoped.select("scope", "seq").distinct(), scoped, t.ledger_dump)
    job = SJ.FirstSeenStream(spark, t.runs, ledger, acks=src, folder=f"{folder}/job")
    release(0, 2)
    job.start()
    release(2, 3)
    job.start()
    cols = ["run_id", "seq", "incarnation", "first_ms", "latency_ms"]
    assert _rows(job.latencies(), cols) == _rows(
        LA.event_latency(t.runs, t.emissions, t.acks, t.ledger_dump), cols)


def test_sequence_stream_resumes_at_the_saved_position(spark):
    import time
    from eventrail.sources.generators import sequence_stream
    folder = tempfile.mkdtemp(prefix="sequence-stream-")

    def run_until(batch_id):
        q = (sequence_stream(spark, rows_per_batch=25, width=4).writeStream.format("parquet")
             .option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ckpt")
             .trigger(processingTime="100 milliseconds").start())
        while q.lastProgress is None or q.lastProgress["batchId"] < batch_id:
            time.sleep(0.1)
        q.stop()

    run_until(1)
    first = spark.read.parquet(f"{folder}/out").count()
    run_until(4)
    rows = spark.read.parquet(f"{folder}/out").collect()
    seqs = sorted(r.seq for r in rows)
    assert len(seqs) > first
    assert seqs == list(range(len(seqs)))
    assert all(r.payload == "\u0000" * 4 for r in rows)
