"""Small made-up documents with odd rows, shared by the corpus tests."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, fp string, "
          "found string, score string, key string, matches string")


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ne", "ti", "ro", "su", "le"]) for _ in range(3))
                    for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows and ids, near copies."""
    base = prose(1, 400)
    texts = [(1, base), (2, base), (2, base), (3, base.replace("ba", "ba", 1) + " end"),
             (4, prose(2)), (4, prose(3)), (None, prose(4)), (None, prose(4)), (5, None), (6, ""),
             (7, " \n\t "), (8, "123 !!"), (9, prose(5, 30_000)), (None, None), (10, "one")]
    # The last columns have names that operators use for their results.
    rows = [(i, t, "en", f"s{(i or 0) % 2}", len(t or ""), "x", "x", "x", "x", "x") for i, t in texts]
    return [*rows, (None,) * 10]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA)
