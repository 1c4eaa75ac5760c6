"""Restartable jobs: incremental reruns, idempotent writes, quarantines and placement."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventrail.operators import buffers as B
from eventrail.plans import buffers as PB
from eventrail.plans import jobs as J
from eventrail.plans import ledger as PL
from eventrail.plans import routing as PR
from eventrail.plans import sources as PS
from eventrail.tables import RunLogs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return RunLogs(spark, sf001)


def test_incremental_rerun_equals_one_run(spark, logs):
    t = logs
    cut = PB.log_midpoint(t.emissions)
    cut_ms = cut // 1000
    job = J.RoutedJob(spark, tempfile.mkdtemp(prefix="routed-incremental-"))
    job.run(t.runs, t.emissions.filter(F.unix_micros("logged_at") <= cut),
            t.acks.filter(F.col("sink_ms") <= cut_ms), t.ledger_dump, t.savepoints)
    first_records = _rows(job.records(), J.RECORD_KEY)
    job.run(t.runs, t.emissions, t.acks, t.ledger_dump, t.savepoints)
    whole = J.routed_job(spark, t.root)
    cols = J.RECORD_COLUMNS
    got, want = job.records(), whole
    # Same records, none written twice; the first run's records were kept.
    assert _rows(got, J.RECORD_KEY) == _rows(want, J.RECORD_KEY)
    assert got.count() == got.dropDuplicates(J.RECORD_KEY).count()
    assert set(first_records) <= set(_rows(got, J.RECORD_KEY))
    # Latencies agree wherever no emission of the number logged after the cut
    # precedes, in start order, every one logged before it (first write wins).
    em = t.emissions.join(t.runs.select("run_id", "started_at"), "run_id")
    early = em.filter(F.unix_micros("logged_at") <= cut).select("run_id", "seq").distinct()
    stable = got.join(early, ["run_id", "seq"], "left_anti").select(*cols)
    assert _rows(stable, cols) == _rows(want.join(early, ["run_id", "seq"], "left_anti"), cols)
    # The buffers after both runs equal one run over the whole log.
    state_cols = B.STATE_COLUMNS
    assert _rows(job.stage_state(), state_cols) == _rows(
        B.routed_stage_state(t.runs, t.emissions, t.savepoints), state_cols)


def test_rerun_without_new_rows_adds_nothing(spark, logs):
    t = logs
    job = J.RoutedJob(spark, tempfile.mkdtemp(prefix="routed-rerun-"))
    job.run(t.runs, t.emissions, t.acks, t.ledger_dump, t.savepoints)
    before = _rows(job.records(), J.RECORD_COLUMNS)
    job.run(t.runs, t.emissions, t.acks, t.ledger_dump, t.savepoints)
    assert _rows(job.records(), J.RECORD_COLUMNS) == before


def test_keyed_job_in_two_runs_equals_one(spark, logs):
    t = logs
    cut = PB.log_midpoint(t.emissions)
    job = J.KeyedJob(spark, tempfile.mkdtemp(prefix="keyed-incremental-"))
    job.run(t.runs, t.emissions.filter(F.unix_micros("logged_at") <= cut), t.savepoints)
    job.run(t.runs, t.emissions, t.savepoints)
    cols = ["run_id", "stage", "key", "seq", "payload"]
    assert _rows(job.stage_state(), cols) == _rows(
        B.keyed_stage_state(t.runs, t.emissions, t.savepoints), cols)


def test_late_acks_tied_rows_and_later_runs_are_not_lost(spark, logs):
    t = logs
    restored = t.runs.filter(F.col("start_offset").isNotNull() & F.col("ledger").isNull()
                             ).select("run_id")
    later = t.runs.join(restored, "run_id", "left_semi")
    # The first load lacks restored runs, the acks of odd runs, and half of the rows that
    # share the load's last microsecond.
    cut = PB.log_midpoint(t.emissions)
    em = t.emissions.withColumn("logged_at", F.when(
        F.unix_micros("logged_at").between(cut - 10**9, cut), F.timestamp_micros(F.lit(cut)))
        .otherwise(F.col("logged_at")))
    first = em.filter((F.unix_micros("logged_at") < cut)
                      | ((F.unix_micros("logged_at") == cut) & (F.col("seq") % 2 == 0)))
    for job, whole, args in ((J.RoutedJob, J.RoutedJob, True), (J.KeyedJob, J.KeyedJob, False)):
        twice = job(spark, tempfile.mkdtemp(prefix="late-"))
        once = whole(spark, tempfile.mkdtemp(prefix="whole-"))
        extra = (t.acks.filter("run_id % 2 = 0"), t.ledger_dump) if args else ()
        twice.run(t.runs.join(restored, "run_id", "left_anti"), first, *extra, t.savepoints)
        extra = (t.acks, t.ledger_dump) if args else ()
        twice.run(t.runs, em, *extra, t.savepoints)
        once.run(t.runs, em, *extra, t.savepoints)
        assert later.count() and _rows(twice.stage_state(), twice.stage_state().columns) == _rows(
            once.stage_state(), once.stage_state().columns)
        if args:
            assert _rows(twice.records(), J.RECORD_KEY) == _rows(once.records(), J.RECORD_KEY)


def test_keyed_buffer_refills_when_a_number_moves(spark, logs):
    # Two entries per key: when number 3 moves to key 1, key 0 must get number 1 back.
    one = logs.runs.filter("job = 'keyed'").limit(1)
    runs = one.withColumns({"run_id": F.lit(1).cast("long"), "statesize": F.lit(5).cast("long"),
                            "stateratio": F.lit("20,20,20,20,20"),
                            "start_offset": F.lit(None).cast("long")})
    rows = [(1, s, 0, 0, f"p{s}", s, s) for s in range(1_030)] + [(1, 1_029, 1, 1, "again", 2_000, 2_000)]
    em = spark.createDataFrame(rows, "run_id long, seq long, incarnation int, instance int, "
                                     "payload string, clock_ms long, at long"
                               ).withColumn("logged_at", F.timestamp_millis("at")).drop("at")
    none = logs.savepoints.limit(0)
    twice, once = (J.KeyedJob(spark, tempfile.mkdtemp(prefix="moved-")) for _ in range(2))
    twice.run(runs, em.filter("incarnation = 0"), none)
    twice.run(runs, em, none)
    once.run(runs, em, none)
    got = _rows(twice.stage_state(), ["stage", "key", "seq"])
    assert got == _rows(once.stage_state(), ["stage", "key", "seq"])
    assert [r[2] for r in got if r[:2] == (1, 0)] == list(range(5, 1_029))


def test_settings_and_keys_are_parsed_strictly(spark):
    from eventrail.functions import config as C
    from eventrail.functions import ledger as L
    from eventrail.sinks.record_sinks import class_available
    rows = [("12\n",), ("12",), ("20,20,20,20,20\n",), ("99999999999999999999,1,1,1,1",)]
    text = F.col("x")
    items = C.ratio_items(text)
    size = F.lit(10).cast("long")
    got = spark.createDataFrame(rows, "x string").select(
        L.parsed_key(text).alias("key"),
        C.rejection_reason(size, items, C.stage_units(items, size)).alias("reason")).collect()
    assert [r.key for r in got] == [None, 12, None, None]
    assert [r.reason for r in got[2:]] == [C.NOT_A_NUMBER, C.STAGE_TOO_LARGE]
    assert class_available(spark, "org.apache.spark.sql.SparkSession")
    assert not class_available(spark, "org.example.Missing")


def test_ledger_upsert_is_insert_only_and_idempotent(spark, sf001):
    path = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    first = _rows(PL.ledger_upsert(spark, sf001, path), ["ledger", "seq", "first_ms", "source"])
    again = _rows(PL.ledger_upsert(spark, sf001, path), ["ledger", "seq", "first_ms", "source"])
    assert first == again
    assert len(first) == len({(r[0], r[1]) for r in first})


def test_load_emissions_rerun_gives_the_same_table(spark, odd):
    out = tempfile.mkdtemp(prefix="load-emissions-")
    cols = ["run_id", "seq", "incarnation", "instance", "clock_ms"]
    first = _rows(PS.load_emissions(spark, odd, out), cols)
    assert _rows(PS.load_emissions(spark, odd, out), cols) == first
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_routes_place_rows_in_their_partition(spark, sf001):
    for fn in (PR.route_modulo, PR.route_block):
        df = fn(spark, sf001)
        assert df.filter(F.spark_partition_id() != F.col("part")).count() == 0
    assert {r.partitions for r in PR.route_by_key(spark, sf001).collect()} == {1}


def test_throttled_source_keeps_its_rate(spark):
    from eventrail.sources.generators import sequence_source
    rps, n = 40, 100
    rows = sorted((r.seq, r.created_ms) for r in sequence_source(
        spark, n, rps=rps, work_dir=tempfile.mkdtemp(prefix="seq-")).collect())
    assert [s for s, _ in rows] == list(range(n))
    times = [c for _, c in rows]
    assert times == sorted(times)
    for i, t0 in enumerate(times):
        in_second = sum(1 for t in times[i:] if t < t0 + 1000)
        assert in_second <= rps + 1


def test_tagged_source_gives_each_instance_its_share(spark):
    from eventrail.sources.generators import tagged_source
    rows = tagged_source(spark, 120, 4).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, []).append(r.seq)
    assert sorted(by_key) == [0, 1, 2, 3]
    assert all(len(v) == 30 and v == sorted(v) for v in by_key.values())
    assert sorted(r.seq for r in rows) == list(range(120))
    assert all(len(r.payload) == 1024 for r in rows)
