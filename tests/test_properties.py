"""Block-wise ordered helpers and buffers equal plain Python models on random inputs.

Small block widths (``bits=2``) spread values over many blocks, so the
cross-block paths run as often as the in-block ones.
"""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from eventrail.operators import buffers as B
from eventrail.operators import ordered as O
from eventrail.operators.stats import nearest_rank
from eventrail.tables import RunLogs
from tests.compare import data_root, diff
from tests.registry import reference_queries

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
points = st.lists(st.tuples(st.integers(0, 2), st.integers(-40, 40)), max_size=40)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g int, pos long")


@SLOW
@given(left=points, right=points, inclusive=st.booleans())
def test_next_point_is_the_nearest_later_point(spark, left, right, inclusive):
    got = {(r.g, r.pos): r.next for r in
           O.next_point(_frame(spark, left), _frame(spark, right), ["g"], inclusive=inclusive,
                        bits=2).collect()}
    want = {}
    for g, p in set(left):
        after = [q for h, q in right if h == g and (q >= p if inclusive else q > p)]
        want[(g, p)] = min(after) if after else None
    assert got == want


@SLOW
@given(values=points)
def test_islands_and_holes(spark, values):
    df = _frame(spark, values)
    by_group = defaultdict(set)
    for g, p in values:
        by_group[g].add(p)
    want_islands, want_holes = set(), set()
    for g, s in by_group.items():
        ordered = sorted(s)
        start = ordered[0]
        for a, b in zip(ordered, ordered[1:] + [None]):
            if b is None or b != a + 1:
                want_islands.add((g, start, a))
                if b is not None:
                    want_holes.add((g, a + 1, b - 1))
                    start = b
    got_islands = {(r.g, r.start, r.end) for r in O.islands(df, ["g"], bits=2).collect()}
    got_holes = {(r.g, r.start, r.end) for r in O.holes(df, ["g"], bits=2).collect()}
    assert got_islands == want_islands
    assert got_holes == want_holes


@SLOW
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30), st.integers(-5, 5)),
                     max_size=40),
       strict=st.booleans())
def test_prefix_max_and_sum(spark, rows, strict):
    df = spark.createDataFrame(rows, "g int, t long, v long")
    got_max = {(r.g, r.t): r.m for r in O.prefix_agg(df, ["g"], "t", "v", "m", how="max",
                                                     strict=strict, bits=2).collect()}
    got_sum = {(r.g, r.t): r.s for r in O.prefix_agg(df, ["g"], "t", "v", "s", how="sum",
                                                     strict=strict, bits=2).collect()}
    for g, t, _ in rows:
        before = [v for h, u, v in rows if h == g and (u < t if strict else u <= t)]
        assert got_max[(g, t)] == (max(before) if before else None)
        assert got_sum[(g, t)] == sum(before)


@SLOW
@given(values=st.lists(st.integers(-20, 60), max_size=50))
def test_nearest_rank_percentiles(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "g int, v long")
    got = {r.g: (r.p50, r.p99) for r in
           nearest_rank(df, ["g"], "v", {"p50": 50, "p99": 99}).collect()}
    if not values:
        assert got == {}
        return
    ordered = sorted(values)
    n = len(ordered)

    def rank(pct):
        return next(ordered[i] for i in range(n) if (i + 1) * 100 >= pct * n)
    assert got == {1: (rank(50), rank(99))}


SETTINGS = T.StructType([T.StructField("run_id", T.LongType()),
                         T.StructField("parallelism", T.IntegerType()),
                         T.StructField("capacities", T.ArrayType(T.LongType()))])


@SLOW
@given(seqs=st.sets(st.integers(0, 200), max_size=40),
       saved=st.lists(st.integers(0, 200), max_size=6),
       p=st.integers(1, 3), caps=st.lists(st.integers(0, 6), min_size=5, max_size=5))
def test_routed_buffers_equal_a_list_model(spark, seqs, saved, p, caps):
    settings = spark.createDataFrame([(1, p, caps)], SETTINGS)
    events = spark.createDataFrame([(1, s, f"e{s}", 0, 0) for s in seqs],
                                   "run_id long, seq long, payload string, instance int, incarnation int")
    sv = spark.createDataFrame([(1, 1, 0, s, f"s{i}", i, None) for i, s in enumerate(saved)],
                               "run_id long, stage int, slot int, seq long, payload string, "
                               "prio long, incarnation int")
    got = defaultdict(list)
    for r in B.stage_buffers(settings, events, sv, B.routed_routes(), padded=True).collect():
        got[(r.stage, r.part)].append((r.seq, r.payload, r.copies))
    want = {}
    for stage in range(1, 6):
        cap = caps[stage - 1]
        parts = defaultdict(list)
        for s in seqs:
            part = s % p if stage not in (3, 4) else (s // p) % p
            parts[part].append((s, 1, 0, f"e{s}"))
        if stage == 1:
            for i, s in enumerate(saved):
                parts[0].append((s, 0, i, f"s{i}"))
        for part, entries in parts.items():
            if cap == 0 or not entries:
                continue
            entries.sort(reverse=True)
            kept = entries[:cap]
            n = len(entries)
            rows = []
            for k, (s, _, _, payload) in enumerate(kept):
                copies = cap - n + 1 if (n <= cap and k == n - 1) else 1
                rows.append((s, payload, copies))
            want[(stage, part)] = sorted(rows)
    assert {k: sorted(v) for k, v in got.items()} == want


@SLOW
@given(steps=st.sets(st.integers(0, 60), min_size=1, max_size=30),
       p=st.integers(1, 3), cap=st.integers(1, 8), bits=st.sampled_from([0, 16]))
def test_buffers_over_many_number_blocks(spark, steps, p, cap, bits):
    # Numbers far apart land in different blocks, so offsets cross blocks.
    seqs = sorted(s * 70_001 for s in steps)
    settings = spark.createDataFrame([(1, p, [cap] * 5, "routed")],
                                     T.StructType(SETTINGS.fields + [T.StructField("job", T.StringType())]))
    emissions = spark.createDataFrame([(1, s, 0, 0, f"e{s}") for s in seqs],
                                      "run_id long, seq long, incarnation int, instance int, payload string")
    # One number a block, so that most of the log is left out before the ranking.
    events = B.latest_events(B.newest_emissions(emissions, settings, B.routed_routes(), bits=bits))
    saved = spark.createDataFrame([], "run_id long, stage int, slot int, seq long, payload string, "
                                      "prio long, incarnation int")
    got = sorted((r.stage, r.part, r.seq, r.copies) for r in
                 B.stage_buffers(settings, events, saved, B.routed_routes(), padded=True).collect())
    want = []
    for stage in range(1, 6):
        parts = defaultdict(list)
        for s in seqs:
            parts[s % p if stage not in (3, 4) else (s // p) % p].append(s)
        for part, entries in parts.items():
            kept = sorted(entries, reverse=True)[:cap]
            n = len(entries)
            for k, s in enumerate(kept):
                want.append((stage, part, s, cap - n + 1 if (n <= cap and k == n - 1) else 1))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restart_history_from_small_blocks(spark, folder):
    # Blocks of two numbers a partition leave out most of what came before a restart.
    t = RunLogs(spark, data_root(folder))
    _, sql = reference_queries()["restart_state_history"]
    got = B.restart_state_history(t.runs, t.emissions, t.savepoints, bits=1)
    assert diff(got, data_root(folder), sql) is None


@SLOW
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.integers(-60, 60), st.integers(-5, 5)),
                     max_size=40),
       how=st.sampled_from(["sum", "max", "min"]), strict=st.booleans())
def test_two_level_prefix_equals_the_plain_model(spark, rows, how, strict):
    df = spark.createDataFrame(rows, "g int, t long, v long")
    got = {(r.g, r.t): r.s for r in O.prefix_agg(df, ["g"], "t", "v", "s", how=how,
                                                 strict=strict, bits=2, levels=2).collect()}
    for g, t, _ in rows:
        vals = [v for h, u, v in rows if h == g and (u < t if strict else u <= t)]
        if how == "sum":
            want = sum(vals)
        else:
            want = (max(vals) if how == "max" else min(vals)) if vals else None
        assert got[(g, t)] == want
