"""Benchmark passages inside documents.

Texts are compared as words: runs of letters, digits and characters beyond
ASCII, with A-Z as a-z. Every run of ``WINDOW_WORDS`` words of a benchmark
item is a window, and one Aho-Corasick automaton scans each document once.

An automaton over whole windows would spell each word of the benchmark 13
times. It holds short pieces instead, placed so that every window contains one;
where a piece occurs, the windows around it are looked up and compared word by
word. That takes some 40 bytes of memory for each byte of benchmark text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrail.llm.common import besides, quoted
from eventrail.llm.words import original_offsets, split_words
from eventrail.sinks.tables import written

WINDOW_WORDS = 13
# Benchmark text that one automaton takes, as each worker holds it. More of it takes further passes.
AUTOMATON_BYTES = 16 << 20
# Windows that are looked up at once in a document.
LOOKUP_ROWS = 1 << 16


class PassageFinder:
    """All windows of the items (id, text), and an automaton that says where to look for them.

    Each word of the items is spelled as two letters, one from either half of
    the alphabet, so that matches begin and end with words, and no state of
    the automaton has many ways to go on. Items of fewer words than a window
    are one window; items without words have none.
    """

    def __init__(self, items: list[tuple[int, str]], window_words: int = WINDOW_WORDS):
        import ahocorasick

        self._window = window_words
        self._piece = window_words // 3 + 1
        texts = [split_words(text) for _, text in items]
        known = dict.fromkeys(word for words in texts for word in words)
        half = isqrt(len(known)) + 1
        self._letters = {word: chr(1 + n // half) + chr(1 + half + n % half) for n, word in enumerate(known)}

        whole: dict[str, set[int]] = {}  # items shorter than a window
        pieces: set[str] = set()
        long_texts, owners = [], []
        for (item_id, _), words in zip(items, texts):
            spelled = self._spell(words)
            if len(words) >= window_words:
                long_texts.append(_numbers(spelled))
                owners.append(item_id)
                # Any window holds the piece at one of the places that are this far apart.
                for at in range(0, len(words) - self._piece + 1, self._slack + 1):
                    pieces.add(spelled[2 * at:2 * (at + self._piece)])
            elif words:
                whole.setdefault(spelled, set()).add(item_id)
        self._automaton = ahocorasick.Automaton()
        for pattern in whole.keys() | pieces:
            self._automaton.add_word(
                pattern, (len(pattern) // 2, whole.get(pattern, set()) - {None}, pattern in whole, pattern in pieces))
        self._empty = not (whole or pieces)
        if not self._empty:
            self._automaton.make_automaton()
        self._index(long_texts, owners)

    @property
    def _slack(self) -> int:
        return self._window - self._piece

    def _spell(self, words: list[bytes]) -> str:
        letters = self._letters
        return "".join([letters.get(word, "\0\0") for word in words])

    def _index(self, texts: list[np.ndarray], owners: list[int]) -> None:
        """Sort all windows by a hash that no two different ones share."""
        self._words = np.concatenate([*texts, np.zeros(0, np.uint64)])
        first = np.cumsum([0, *map(len, texts)])
        places = np.concatenate([np.arange(a, b - self._window + 1) for a, b in zip(first, first[1:])]
                                + [np.zeros(0, np.int64)])
        item = np.repeat(np.arange(len(texts)), [len(t) - self._window + 1 for t in texts])
        self._owners = owners
        self._factor = np.uint64(0x9E3779B97F4A7C15)
        while True:
            hashes = self._hashed(self._words)[places] if len(places) else np.zeros(0, np.uint64)
            order = np.argsort(hashes, kind="stable")
            self._hashes, self._places, self._items = hashes[order], places[order], item[order]
            same = np.flatnonzero(self._hashes[1:] == self._hashes[:-1])
            if all(np.array_equal(self._words[self._places[same] + k], self._words[self._places[same + 1] + k])
                   for k in range(self._window)):
                return
            self._factor += np.uint64(2)

    def _hashed(self, numbers: np.ndarray) -> np.ndarray:
        """The hash of the window that starts at each word."""
        n = len(numbers) - self._window + 1
        out = np.zeros(n, np.uint64)
        for k in range(self._window):
            out = (out ^ (out >> np.uint64(29))) * self._factor + numbers[k:k + n]
        return out

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged ranges of word numbers that windows cover, and the items they come from."""
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        if self._empty:
            return ranges, items
        spelled = self._spell(words)
        near: list[int] = []
        for last, (n, ids, is_whole, is_piece) in self._automaton.iter(spelled):
            start = (last + 1) // 2 - n
            if is_whole:
                ranges.append((start, start + n))
                items |= ids
            if is_piece:
                near.append(start)
        if near and len(words) >= self._window:
            numbers = _numbers(spelled)
            maybe = np.zeros(len(words) + self._slack, bool)
            for k in range(self._slack + 1):  # the piece may stand anywhere in the window
                maybe[np.array(near) + k] = True
            maybe = maybe[self._slack:][:len(words) - self._window + 1]
            starts = np.flatnonzero(maybe)
            hashes = self._hashed(numbers)
            for at in range(0, len(starts), LOOKUP_ROWS):
                some = starts[at:at + LOOKUP_ROWS]
                found = np.searchsorted(self._hashes, hashes[some])
                inside = found < len(self._hashes)
                some, found = some[inside], found[inside]
                equal = np.ones(len(some), bool)
                for k in range(self._window):
                    equal &= self._words[self._places[found] + k] == numbers[some + k]
                ranges += [(a, a + self._window) for a in some[equal].tolist()]
                for low in np.unique(found[equal]):
                    high = np.searchsorted(self._hashes, self._hashes[low], "right")
                    items.update(self._owners[i] for i in np.unique(self._items[low:high]))
        return _merged(ranges), items - {None}


def _numbers(spelled: str) -> np.ndarray:
    """One number for each word of a text spelled in pairs of letters."""
    pairs = np.frombuffer(spelled.encode("utf-32-le"), np.uint32).reshape(-1, 2).astype(np.uint64)
    return (pairs[:, 0] << np.uint64(32)) | pairs[:, 1]


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, str]]]:
    """The items (id, text) in blocks of ``limit`` bytes of text, or of one longer item."""
    block: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(row.text) > limit:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
    T.StructField("word_ranges", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())))])


def find_passages(docs: DataFrame, benchmark: DataFrame,
                  window_words: int = WINDOW_WORDS, block_bytes: int = AUTOMATON_BYTES,
                  keep_text: bool = False) -> DataFrame:
    """``docs`` with a column ``found``, and without text unless ``keep_text``.

    found holds n_words, n_hit (words inside any pattern that occurs), the
    sorted item_ids, and the merged stretches as word numbers (word_ranges)
    and as code point offsets in the text (spans). Null and empty texts have
    no words; null items have no patterns. A benchmark beyond ``block_bytes``
    is scanned block by block, each pass adding to what the last one found. A
    column named found is replaced.
    """
    others = besides(docs, "text", "found")
    spark = docs.sparkSession
    rows = docs.select("text", *quoted(others))
    first = True
    blocks = _blocks(benchmark, block_bytes)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast(block)
        with_text = keep_text or following is not None
        columns = (["text"] if with_text else []) + others
        schema = T.StructType([rows.schema[c] for c in columns] + [T.StructField("found", FOUND)])

        def search(batches, shared=shared, columns=columns, first=first, kind=schema):
            import pyarrow as pa
            from pyspark.sql.pandas.types import to_arrow_type

            finder = PassageFinder(shared.value, window_words)
            for batch in batches:
                earlier = [None] * batch.num_rows if first else batch.column("found").to_pylist()
                found = []
                for text, old in zip(batch.column("text"), earlier):
                    text = text.as_py()
                    words = split_words(text)
                    ranges, items = finder.find(words)
                    if old:
                        ranges = _merged(ranges + [tuple(r) for r in old["word_ranges"]])
                        items |= set(old["item_ids"])
                    found.append({
                        "n_words": len(words),
                        "n_hit": sum(b - a for a, b in ranges), "item_ids": sorted(items),
                        "word_ranges": ranges, "spans": original_offsets(text or "", ranges)})
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array(found, to_arrow_type(FOUND))],
                    names=[*columns, "found"])

        rows = rows.mapInArrow(search, schema)
        if following is not None:
            rows = written(rows, "passages")
        block, first = following, False
    return rows


def is_contaminated(found="found"):
    """True where passages cover at least a twentieth of the words."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (20 * hit >= words)
