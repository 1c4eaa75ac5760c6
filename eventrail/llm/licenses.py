"""License notices inside documents, found by MinHash and verified shingle by shingle.

A document is cut into windows that overlap by half. Windows and templates
are compared by the minima of their five-word shingles under ``BANDS`` hash
functions, each a band of one row. Templates are grouped by length, so that a
window is at most four times as long as the template it may hold: a window
with four fifths of a template's shingles then has a similarity of at least
0.19, and all bands miss it with a probability of 0.81 ** 64, about one in a
million. Retrieved pairs are checked on the words themselves.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.llm.common import besides, quoted
from eventrail.llm.license_texts import LICENSE_TEXTS
from eventrail.llm.words import original_offsets, split_words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 64
# Shingles hashed at once; long documents are scanned in such parts.
PART = 8_192

MATCHES = "array<struct<license: string, start: bigint, end: bigint, containment: double>>"


class TemplateIndex:
    """Templates (name, text) by length class, with their minima under each hash function."""

    def __init__(self, templates: list[tuple[str, str]]):
        import numpy as np

        rng = np.random.default_rng(11)
        self._factors = rng.integers(1, 1 << 62, (BANDS, 1), dtype=np.uint64) * np.uint64(2) + \
            np.uint64(1)
        self._ids: dict[bytes, int] = {}
        self.templates: dict[int, list[tuple[str, set[bytes]]]] = {}
        minima: dict[int, list] = {}
        marks = []
        for name, text in templates:
            words = split_words(text)
            if len(words) < SHINGLE_WORDS:
                raise ValueError(f"a template needs {SHINGLE_WORDS} words: {text!r}")
            shingles = {b" ".join(words[i:i + SHINGLE_WORDS])
                        for i in range(len(words) - SHINGLE_WORDS + 1)}
            level = (len(shingles) - 1).bit_length()
            self.templates.setdefault(level, []).append((name, shingles))
            each = self._shingles(words)
            minima.setdefault(level, []).append((each * self._factors).min(axis=1))
            marks.append(each[(each * self._factors).argmin(axis=1)])
        self._minima = {level: np.stack(m, axis=1) for level, m in minima.items()}
        # The shingles behind the minima: texts without any of them share no band.
        self._marks = np.unique(np.concatenate(marks))
        self.longest = 2 << max(minima)

    def _shingles(self, words: list[bytes]):
        """A hash of each shingle; its products with the factors are the hash functions."""
        import zlib

        import numpy as np

        each = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
        n = len(words) - SHINGLE_WORDS + 1
        shingles = np.zeros(n, np.uint64)
        for k in range(SHINGLE_WORDS):
            shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + each[k:k + n]
            shingles ^= shingles >> np.uint64(29)
        return shingles

    def candidates(self, words: list[bytes]) -> set[tuple[int, int, int]]:
        """(level, template, first shingle) of the windows that share a band with a template."""
        import numpy as np

        found: set[tuple[int, int, int]] = set()
        shingles = self._shingles(words)
        if not np.isin(shingles, self._marks).any():
            return found
        blocks, level = shingles * self._factors, 0
        while level <= max(self._minima):
            if level in self._minima:
                # Two neighbouring blocks are a window; the last block also stands alone.
                windows = np.minimum(blocks, np.append(blocks[:, 1:], blocks[:, -1:], axis=1))
                for t, minimum in enumerate(self._minima[level].T):
                    hit = (windows == minimum[:, None]).any(axis=0)
                    found |= {(level, t, int(i) << level) for i in np.flatnonzero(hit)}
            if blocks.shape[1] % 2:
                blocks = np.append(blocks, blocks[:, -1:], axis=1)
            blocks = np.minimum(blocks[:, ::2], blocks[:, 1::2])
            level += 1
        return found

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(name, first word, end, containment) of each template's occurrences, in order.

        Of overlapping ones, the one with most of its template's shingles is
        reported, then the most complete, then the longest. So a notice with a
        changed name is not taken for a shorter license that it contains.
        """
        matches: set[tuple[int, int, str, float, int]] = set()
        for at in range(0, max(1, len(words) - SHINGLE_WORDS + 1), PART):
            part = words[at:at + PART + self.longest + SHINGLE_WORDS - 1]
            if len(part) < SHINGLE_WORDS:
                break
            for level, t, first in self.candidates(part):
                name, shingles = self.templates[level][t]
                last = min(first + (2 << level), len(part) - SHINGLE_WORDS + 1)
                here = [(i, s) for i in range(first, last)
                        if (s := b" ".join(part[i:i + SHINGLE_WORDS])) in shingles]
                shared = len({s for _, s in here})
                share = shared / len(shingles)
                if share >= MIN_CONTAINMENT:
                    matches.add((at + here[0][0], at + here[-1][0] + SHINGLE_WORDS, name, share,
                                 shared))
        chosen: list[tuple[int, int, str, float]] = []
        for start, end, name, share, _ in sorted(
                matches, key=lambda m: (-m[4], -m[3], m[0] - m[1], m)):
            k = bisect_left(chosen, (start, end))
            if not (k and chosen[k - 1][1] > start or k < len(chosen) and chosen[k][0] < end):
                chosen.insert(k, (start, end, name, share))
        return [(name, start, end, share) for start, end, name, share in chosen]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """``docs`` with ``matches`` instead of its text column.

    matches lists the license notices of the whole text in order, with their
    offsets in code points (ends exclusive) and the share of the template's
    shingles found. It is empty for null, empty and short texts, and replaces a
    column of that name. ``templates``
    go to every task, so they should be a curated list, not a corpus.
    """
    others = besides(docs, "text", "matches")
    schema = docs.select(*quoted(others), F.lit(None).cast(MATCHES).alias("matches")).schema

    def search(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        index = TemplateIndex(templates)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = index.find(split_words(text))
                spans = original_offsets(text, [(a, b) for _, a, b, _ in found])
                rows.append([{"license": name, "start": a, "end": b, "containment": share}
                             for (name, _, _, share), (a, b) in zip(found, spans)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others),
                 pa.array(rows, to_arrow_type(schema["matches"].dataType))],
                names=[*others, "matches"])

    return docs.select("text", *quoted(others)).mapInArrow(search, schema)
