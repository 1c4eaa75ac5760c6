"""Keyed circles: replacements that differ wherever the originals differ, without a table.

All texts of one form (the same kinds of characters in the same places) stand on a circle
whose order only the key tells, and each is replaced by the next one. So no two texts share
a replacement, none keeps its own, and every task finds it by itself, also when a corpus
holds every text of a short form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import lru_cache

ROUNDS = 4


def _mixed(value: int, bits: int, key: bytes, rounds: Sequence[int], back: bool = False) -> int:
    """A keyed permutation of the numbers of ``2 * bits`` bits, and its inverse (a Feistel network)."""
    mask, size = (1 << bits) - 1, (bits + 7) // 8
    left, right = value >> bits, value & mask
    if back:
        left, right = right, left
    for r in rounds:
        noise = hashlib.shake_128(key + bytes([r]) + right.to_bytes(size, "big")).digest(size)
        left, right = right, left ^ (int.from_bytes(noise, "big") & mask)
    return right << bits | left if back else left << bits | right


def next_number(value: int, size: int, key: bytes) -> int:
    """The number after ``value`` on the keyed circle of the numbers below ``size``."""
    bits = max(1, ((size - 1).bit_length() + 1) // 2)

    def place(x: int, back: bool) -> int:
        while True:
            x = _mixed(x, bits, key, range(ROUNDS)[::-1] if back else range(ROUNDS), back)
            if x < size:
                return x
    return place((place(value, False) + 1) % size, True)


@lru_cache(4_096)
def alphabet(char: str) -> str:
    """The characters that may stand for ``char``: digits for a digit, letters of its script and case."""
    if not char.isalnum():
        return char
    start = ord(char) & ~0x1F

    def kind(c: str) -> tuple[bool, ...]:
        return c.isdecimal(), c.isalpha(), c.isupper(), c.islower()
    return "".join(c for c in map(chr, range(start, start + 0x20)) if kind(c) == kind(char))


def next_text(text: str, key: bytes, alphabets: Sequence[str] | None = None,
              form: Callable[[str], object] = len) -> str:
    """The text after ``text`` on the keyed circle of those of its form.

    ``alphabets`` has the characters for each place, by default :func:`alphabet`. Texts
    for which ``form`` gives something else are passed over.
    """
    places = alphabets or [alphabet(c) for c in text]
    value, size = 0, 1
    for char, letters in zip(text, places):
        value, size = value * len(letters) + letters.index(char), size * len(letters)
    own_form = form(text)
    key = hashlib.blake2b("\0".join(places).encode("utf-8", "surrogatepass"), key=key[:64], digest_size=16).digest()
    while size > 1:
        value = next_number(value, size, key)
        rest, chars = value, []
        for letters in reversed(places):
            rest, at = divmod(rest, len(letters))
            chars.append(letters[at])
        new = "".join(reversed(chars))
        if form(new) == own_form:
            return new
    return text
