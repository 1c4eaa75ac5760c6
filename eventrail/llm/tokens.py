"""Encoding texts with a tokenizer file, word by word through a cache."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# The byte-level split pattern never puts a space anywhere but at a token's
# start, and a line's end before a visible character is a token of its own. So
# a text can be cut before either, if a visible character follows. The
# characters are listed, as libraries differ on white space.
_PIECE = re.compile("\n?[!-~À-ɏ]")
_CUT = re.compile(" (?=[!-~À-ɏ])|(?=\n[!-~À-ɏ])")
# Marks after a word that are encoded apart from it.
_MARKS = ".,!?;:$%&*#\n"

CACHE_ENTRIES = 1_000_000
ENCODED_TOGETHER = 500


class CachedEncoder:
    """Ids of a byte-level BPE tokenizer as little-endian 32-bit bytes.

    Equal to encoding each whole text at once. Texts repeat their words, and
    a cached word costs a small part of an encoded one. The caches are
    emptied when they hold ``CACHE_ENTRIES`` pieces.
    """

    def __init__(self, path: str):
        import numpy as np
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        space = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][0]
        vocabulary = self._tokenizer.get_vocab()
        self._has_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._has_space[[i for token, i in vocabulary.items() if token[0] == space]] = True
        self._first: dict[str, bytes] = {}  # what texts begin with, and marks
        # Other pieces: a new line's first, or one without the space before it.
        self._after_space: dict[str, bytes] = {}

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> None:
        """Learn words of letters only; each begins with the one token that holds its space."""
        import numpy as np

        groups = [words[k:k + ENCODED_TOGETHER] for k in range(0, len(words), ENCODED_TOGETHER)]
        for group, ids in zip(groups, self._encode_each([" " + " ".join(g) for g in groups])):
            starts = np.flatnonzero(self._has_space[np.frombuffer(ids, dtype=np.uint32)])
            ends = [*(4 * starts).tolist(), len(ids)]
            self._after_space.update(zip(group, [ids[a:b] for a, b in zip(ends, ends[1:])]))

    def _learn(self, pieces: set[str]) -> None:
        known = self._after_space
        stems = {x: stem for x in pieces if (stem := x.rstrip(_MARKS)).isalpha()}
        self._encode_words([s for s in set(stems.values()) if s not in known])
        marks = list({x[len(s):] for x, s in stems.items()}.difference(self._first))
        self._first.update(zip(marks, self._encode_each(marks)))
        known.update([(x, known[s] + self._first[x[len(s):]]) for x, s in stems.items()])
        others = [x for x in pieces if x not in stems]
        known.update(zip(others, self._encode_each(
            [x if x[0] == "\n" else " " + x for x in others])))

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null or empty text."""
        if not text:
            return b""
        known = self._after_space
        first, *rest = text.replace("\n", " \n").split(" ")
        if not all(map(_PIECE.match, set(rest).difference(known))):
            first, *rest = _CUT.split(text)  # some white space belongs together
        if len(self._first) > CACHE_ENTRIES // 4:
            self._first.clear()
        if first not in self._first:
            self._first[first], = self._encode_each([first])
        out = [self._first[first]]
        for k in range(0, len(rest), CACHE_ENTRIES // 4):
            block = rest[k:k + CACHE_ENTRIES // 4]
            missing = set(block).difference(known)
            if len(known) + 2 * len(missing) > CACHE_ENTRIES:
                known.clear()
                missing = set(block)
            if missing:
                self._learn(missing)
            out += map(known.__getitem__, block)
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    return CachedEncoder(path)
