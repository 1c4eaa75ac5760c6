"""Hourly loads: changes of the stage buffers, worked out by hand and loaded in parts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from eventrail import schemas as S
from eventrail.operators import buffers as B
from eventrail.operators import loads as LD
from eventrail.plans import loads
from eventrail.tables import RunLogs
from tests.compare import diff
from tests.registry import reference_queries

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_a_number_that_moves_to_another_key_lets_an_older_one_back(spark):
    """One keyed run whose first stage holds 1,024 entries a key; the other stages hold none."""
    runs = spark.createDataFrame(
        [(1, "keyed", None, None, 100, "1,0,0,0,0", 2, 10, None, START, None)], S.BENCH_RUNS)

    def emitted(seq, incarnation, instance, hour):
        return 1, seq, incarnation, instance, None, 0, START + dt.timedelta(hours=hour, minutes=5)

    rows = [emitted(seq, 0, 1, 0) for seq in range(1025)]
    rows += [emitted(5, 1, 2, 3), emitted(5, 1, 2, 3)]  # leaves key 1, so 0 comes back
    rows += [emitted(5, 0, 1, 4)]                       # a late copy of the older incarnation
    rows += [emitted(2000, 1, 1, 5)]                    # pushes 0 out again
    changes = LD.entry_changes(runs, spark.createDataFrame(rows, S.EMISSIONS),
                               spark.createDataFrame([], S.SAVEPOINTS)).cache()
    report = {(r.load_hour.astimezone(dt.timezone.utc) - START).seconds // 3600:
              (r.stage, r.added, r.removed, r.held) for r in LD.load_report(changes).collect()}
    assert report == {0: (1, 1024, 0, 1024), 3: (1, 2, 1, 1025), 5: (1, 1, 1, 1025)}
    third = changes.filter(LD.hour_of(changes.load_hour) == START + dt.timedelta(hours=3))
    assert {(r.slot, r.seq, r.held) for r in third.collect()} == {
        (1, 5, False), (1, 0, True), (2, 5, True)}


def test_loads_in_parts_equal_one_load_and_end_in_the_stage_state(spark, sf001):
    t = RunLogs(spark, sf001)
    logged = t.emissions.select(LD.hour_of(F.col("logged_at"))).distinct()
    hours = sorted(r[0] for r in logged.collect())
    parts = tempfile.mkdtemp(prefix="eventrail-loads-")
    loads.hourly_state_load(spark, sf001, parts, int(hours[len(hours) // 2].timestamp()) * 1_000_000)
    _, sql = reference_queries()["hourly_state_load"]
    for _ in range(2):  # the rest of the hours, then a call without news
        assert diff(loads.hourly_state_load(spark, sf001, parts), sf001, sql) is None

    routed = B.routed_stage_state(t.runs, t.emissions, t.savepoints).select("run_id", "stage", "part", "seq")
    keyed = B.keyed_stage_state(t.runs, t.emissions, t.savepoints).select("run_id", "stage", "key", "seq")
    held = LD.state_after(loads.saved_changes(spark, parts))
    assert sorted(held.collect()) == sorted(routed.union(keyed).collect())
