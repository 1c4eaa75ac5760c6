"""Reports across the logs, on cases worked out by hand."""

import datetime as dt
import tempfile

import duckdb
import pytest

from eventrail import schemas as S
from eventrail.operators import endtoend as EE
from eventrail.operators import ledger as LG
from eventrail.operators import recovery as RC
from eventrail.plans import endtoend
from eventrail.tables import RunLogs

MINUTE = 60_000


def _run(run_id, job="routed", ledger=None, started=0):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=started)
    return run_id, job, None, None, 1, None, 1, 10, ledger, at, None


def _runs(spark, *rows):
    return spark.createDataFrame(rows, S.BENCH_RUNS)


def _emitted(spark, *rows):
    """Rows of run, seq, incarnation and clock."""
    return spark.createDataFrame([(r, s, i, 0, None, ms, None) for r, s, i, ms in rows], S.EMISSIONS)


def _acked(spark, *rows):
    """Rows of run, seq, incarnation and sink clock."""
    return spark.createDataFrame([(r, s, i, ms, 0, k) for k, (r, s, i, ms) in enumerate(rows)], S.SINK_ACKS)


def _sorted(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_restarts_with_clocks_that_go_back(spark):
    emissions = _emitted(spark, (1, 0, 0, 0), (1, 1, 0, 1), (1, 1, 2, 5), (1, 2, 2, 6), (1, 3, 5, 9), (1, 3, 5, 9))
    acks = _acked(spark, (1, 0, 0, 1_000), (1, 1, 0, None),
                  (1, 1, 2, 700), (1, 2, 2, 900),  # the clock went back over the restart
                  (1, 3, 5, None))
    out = RC.recovery_report(_runs(spark, _run(1), _run(2)), emissions, acks)
    # Number 1 was acked before, though without a clock; incarnation 5 has no times.
    assert _sorted(out) == [(1, 2, -300, 200, 1), (1, 5, None, None, 0)]


def test_backlog_counts_events_across_minutes_and_ends_at_zero(spark):
    emissions = _emitted(spark, (1, 0, 0, 10), (1, 0, 1, 5 * MINUTE), (1, 1, 0, 20), (1, 2, 0, 3 * MINUTE),
                         (1, 3, 0, 30))
    acks = _acked(spark, (1, 0, 1, 2 * MINUTE), (1, 0, 0, 4 * MINUTE), (1, 1, 0, 50), (1, 2, 0, MINUTE),
                  (1, 3, 0, None))
    out = EE.backlog_per_minute(_runs(spark, _run(1)), emissions, acks)
    got = [(int(r.minute.replace(tzinfo=dt.timezone.utc).timestamp() // 60), r.emitted, r.delivered, r.in_flight)
           for r in out.orderBy("minute").collect()]
    # Event 2 is delivered before it is emitted, event 3 has no sink clock.
    assert got == [(0, 2, 1, 1), (1, 0, 1, 1), (2, 0, 1, 0), (3, 1, 0, 0)]


@pytest.mark.parametrize("threshold, found", [(99, True), (100, False)])
def test_ledger_conflicts_at_the_exact_threshold_with_ties(spark, threshold, found):
    runs = _runs(spark, _run(3, ledger="a"), _run(1, ledger="a"), _run(2, ledger="a", started=40), _run(4, ledger="A"))
    emissions = _emitted(spark, (3, 7, 0, 0), (1, 7, 0, 0), (2, 7, 0, 100), (2, 7, 1, 9_000), (4, 7, 0, 5_000))
    start = 1_704_067_200_000
    emissions = emissions.withColumn("clock_ms", emissions.clock_ms + start)
    out = _sorted(LG.ledger_conflicts(runs, emissions, threshold))
    assert out == ([("a", 7, 3, start, start + 100, 1, 2, 100, 60)] if found else [])


def test_reads_of_unknown_runs_and_events_are_told_apart(spark):
    runs, emissions = _runs(spark, _run(1, "smoke")), _emitted(spark, (1, 0, 0, 5), (1, 1, 0, 6), (1, 2, 0, 7))
    acks = _acked(spark, (1, 1, 0, None))
    consumer = spark.createDataFrame([(1, 0, 0, 0, 9), (1, 0, 0, 0, 8), (1, 5, 0, 1, 9), (9, 0, 0, 2, 9)],
                                     S.CONSUMER_LOG)
    dump = spark.createDataFrame([], S.LEDGER_DUMP)
    followed = EE.followed_events(runs, emissions, acks, consumer, dump)
    out = EE.end_to_end(followed, EE.consumed_runs(runs, consumer))
    assert _sorted(out) == [(1, 0, 5, None, 8, 3, "read"), (1, 1, 6, None, None, None, "acked"),
                            (1, 2, 7, None, None, None, "lost")]
    bad = EE.unexplained_reads(followed, runs, consumer).select("run_id", "seq", "reason")
    assert _sorted(bad) == [(1, 5, EE.NEVER_EMITTED), (9, 0, EE.UNKNOWN_RUN)]


def test_redelivery_after_a_failed_publish_sends_the_same_records(spark, sf001, monkeypatch):
    out = tempfile.mkdtemp(prefix="redeliver-")

    def fail(*args):
        raise ConnectionError("broker away")
    with monkeypatch.context() as broken:
        broken.setattr(endtoend.RS, "publish", fail)
        with pytest.raises(ConnectionError):
            endtoend.redeliver_missing(spark, sf001, out)
    made = _sorted(spark.read.parquet(f"{out}/records").select("run_id", "seq", "sink_ms"))
    for _ in range(2):
        records = endtoend.redeliver_missing(spark, sf001, out)
        assert made and _sorted(records.select("run_id", "seq", "sink_ms")) == made
        published = [bytes(r.value).decode() for r in spark.read.parquet(f"{out}/published").collect()]
        assert sorted(published) == sorted(r.value for r in records.collect())
    expected = duckdb.sql(f"""
        SELECT DISTINCT run_id, seq FROM '{sf001}/emissions.parquet' JOIN '{sf001}/bench_runs.parquet' USING (run_id)
        WHERE job = 'routed' AND (run_id, seq) NOT IN (SELECT (run_id, seq) FROM '{sf001}/sink_acks.parquet')
        AND (run_id, seq) NOT IN (SELECT (run_id, seq) FROM '{sf001}/consumer_log.parquet')""").fetchall()
    valid = {r.run_id for r in endtoend.EE.RU.valid_runs_of(RunLogs(spark, sf001).runs, "routed").collect()}
    assert [r[:2] for r in made] == sorted((r for r in expected if r[0] in valid), key=repr)
