"""Words as runs of letters, digits and characters beyond ASCII, with A-Z as a-z."""

from __future__ import annotations

import re

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Maps bytes to themselves, A-Z to a-z, and all that ends a word to a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else
              b + 32 if chr(b).isupper() else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def original_offsets(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Code point offsets in ``text`` of ranges of its words."""
    if not ranges:
        return []
    starts, ends = zip(*(m.span() for m in _WORD.finditer(text)))
    return [(starts[a], ends[b - 1]) for a, b in ranges]
