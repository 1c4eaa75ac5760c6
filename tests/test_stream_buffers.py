"""Streaming buffers without a stream."""

import pandas as pd

from eventrail.streaming.buffers import LEFT, OUTPUT, BufferProcessor


class ListState:
    def __init__(self):
        self.rows = []

    def exists(self):
        return bool(self.rows)

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = rows

    def clear(self):
        self.rows = []


def _rows(**columns):
    rows = pd.DataFrame(columns)
    return rows.reindex(columns=OUTPUT.names).assign(
        kind=rows.get("kind", "event"), keyed=True, cap1=3)


def test_chunks_of_a_key_are_forwarded_one_by_one():
    rows = _rows(seq=[5, 1, 9, 3, 9, 7, 2, 8], payload=list("abcdefgh"), incarnation=[0, 0, 0, 0, 1, 1, 1, 1])
    taken = []

    def chunks():
        for at in range(0, 8, 2):
            taken.append(at)
            yield rows[at:at + 2].reset_index(drop=True)

    buffers = BufferProcessor([1], spare=0)
    buffers.buffers = {1: ListState()}
    forwarded = []
    for k, chunk in enumerate(buffers.handleInputRows(("key",), chunks(), None)):
        assert len(taken) == k + 1
        forwarded += chunk["seq"].tolist()
    assert forwarded == rows["seq"].tolist()
    assert [(r[0], r[1]) for r in buffers.buffers[1].rows if not r[-1]] == [(9, "e"), (8, "h"), (7, "f")]


def _state_after(batches, spare):
    buffers = BufferProcessor([1], spare=spare)
    buffers.buffers = {1: ListState()}
    for rows in batches:
        list(buffers.handleInputRows(("key",), iter([rows]), None))
    return [(r[0], r[-1]) for r in buffers.buffers[1].rows]


def test_a_buffer_takes_back_dropped_entries_while_it_has_spare_ones():
    events = _rows(seq=[1, 2, 3, 4, 5], payload="x", incarnation=0)
    gone = _rows(seq=[5], incarnation=[0], kind=[LEFT])
    # 1 was dropped; 2 was spare and moves up when 5 leaves.
    assert _state_after([events, gone], spare=1) == [(4, False), (3, False), (2, False), (1, True)]
    # Without spare entries the buffer is short, and knows it: 2 was dropped.
    assert _state_after([events, gone], spare=0) == [(4, False), (3, False), (2, True)]


def test_a_notice_leaves_later_incarnations_and_entries_below_the_dropped_one_out():
    back = _rows(seq=[5], payload=["new"], incarnation=[2])
    gone = _rows(seq=[5], incarnation=[1], kind=[LEFT])
    assert _state_after([back, gone], spare=0) == [(5, False)]
    events = _rows(seq=[1, 2, 3, 4, 5], payload="x", incarnation=0)
    late = _rows(seq=[1], payload=["x"], incarnation=[0])
    assert (2, True) in _state_after([events, gone, late], spare=0)
    assert (1, False) not in _state_after([events, gone, late], spare=0)
