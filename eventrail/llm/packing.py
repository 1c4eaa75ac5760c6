"""Packing documents into token sequences of one capacity by bin completion.

Pieces are dealt into even groups of a bounded size, and each group is packed
by itself, which costs at most about one sequence per group. Within a group
the best-fit packing is the first solution. If it uses more sequences than
the total length requires, a depth-first search completes one sequence at a
time around the largest piece left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.llm.tokens import encoder
from eventrail.sinks.tables import written

CAPACITY = 2048
PIECES_PER_GROUP = 8_192
SEARCH_STEPS = 200_000

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end_id: int = 0) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text), each at most ``capacity`` tokens long.

    A document's ids end with ``end_id``; null and empty texts are that id
    alone. Documents beyond the capacity are cut into full pieces, of which
    the first takes the remainder.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        import pyarrow as pa

        enc = encoder(tokenizer_file)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = enc.encode(text.as_py()) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                out += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, PIECE_COLUMNS))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that still has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        k = bisect_left(room, (length, 0))
        if k < len(room):
            left, b = room.pop(k)
            bins[b].append(length)
        else:
            left, b = capacity, len(bins)
            bins.append([length])
        if left > length:
            insort(room, (left - length, b))
    return bins


def _fillings(room: int, left: Counter, sizes: list[int], waste: int,
              steps: Iterator[int]) -> Iterator[list[int]]:
    """Ways to fill ``room`` from the lengths in ``left`` that waste at most ``waste``.

    Longer lengths come first, so the first way is the best-fit one. A way is
    dominated, and left out, if a remaining length would still fit, or if one
    remaining length could take the place of two of its own.
    """
    def unused(size: int, taken: list[int]) -> bool:
        return left[size] > taken.count(size)

    open_nodes = [(len(sizes) - 1, room, [])]
    while open_nodes and next(steps, None) is not None:
        k, free, taken = open_nodes.pop()
        k = min(k, bisect_left(sizes, free + 1) - 1)
        while k >= 0 and not unused(sizes[k], taken):
            k -= 1
        if k >= 0:
            open_nodes.append((k - 1, free, taken))
            open_nodes.append((k, free - sizes[k], [*taken, sizes[k]]))
        elif free <= waste:
            fits = any(unused(s, taken) for s in sizes[:bisect_left(sizes, free + 1)])
            pair = any(unused(a + b, taken) for i, a in enumerate(taken) for b in taken[i + 1:])
            if not fits and not pair:
                yield taken


def _pack_within(lengths: list[int], capacity: int, limit: int,
                 steps: Iterator[int]) -> list[list[int]] | None:
    """A packing into ``limit`` sequences at most, or None if the search finds none."""
    left, remaining = Counter(lengths), len(lengths)
    sizes = sorted(left)
    spare = limit * capacity - sum(lengths)  # room that may still be wasted
    levels: list[tuple[int, Iterator[list[int]]]] = []
    bins: list[list[int]] = []
    while remaining:
        if len(levels) == len(bins):
            largest = next(s for s in reversed(sizes) if left[s])
            left[largest] -= 1
            remaining -= 1
            levels.append((largest, _fillings(capacity - largest, left, sizes, spare, steps)))
        largest, ways = levels[-1]
        taken = next(ways, None)
        if taken is not None:
            bins.append([largest, *taken])
            left.subtract(taken)
            remaining -= len(taken)
            spare -= capacity - largest - sum(taken)
            continue
        levels.pop()
        left[largest] += 1
        remaining += 1
        if not bins or next(steps, None) is None:
            return None
        largest, *taken = bins.pop()
        left.update(taken)
        remaining += len(taken)
        spare += capacity - largest - sum(taken)
    return bins


def complete_bins(lengths: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """As few sequences as the search finds; never more than best fit needs.

    The incumbent is the best-fit packing. While it is above the lower bound,
    the search looks for one sequence less, filling sequences around the
    largest length left and giving up a branch once its waste exceeds what
    one sequence less allows. It looks at ``steps`` nodes at most.
    """
    best = best_fit(lengths, capacity)
    least = max(-(-sum(lengths) // capacity), sum(2 * x > capacity for x in lengths))
    nodes = iter(range(steps))
    while len(best) > least:
        better = _pack_within(lengths, capacity, len(best) - 1, nodes)
        if better is None:
            break
        best = better
    return best


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: the sequence of each and its place there.

    Pieces are first written, then dealt evenly into as many groups as their
    number asks for; repeated rows are packed as often as they occur.
    """
    pieces = written(pieces, "token-pieces")
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def pack(key, table):
        import numpy as np
        import pyarrow as pa

        table = table.drop_columns("pack_group")
        lengths = table["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        # Where the rows of each length begin in that order.
        unused = dict(zip(*(x.tolist() for x in np.unique(lengths[order], return_index=True))))
        rows, sequence, offset = [], [], []
        for b, content in enumerate(complete_bins(lengths.tolist(), capacity)):
            at = 0
            for length in content:
                rows.append(unused[length])
                unused[length] += 1
                sequence.append((key[0].as_py() << 32) + b)
                offset.append(at)
                at += length
        return (table.take(pa.array(order[rows]))
                .append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups))
    return (pieces.withColumn("pack_group", dealt).groupBy("pack_group")
            .applyInArrow(pack, PIECE_COLUMNS + ", sequence_id long, offset long"))
