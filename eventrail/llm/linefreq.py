"""Quality rules on repetition, within a document and across the documents of a host.

Everything here is DataFrame functions. Within a row, arrays of words and
lines are bound to lambda variables, so that each is computed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrail.sinks.tables import written

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# A line is common on a host if more than MIN_LINE_DOCUMENTS documents there
# have it. Lines under LONG_LINE_WORDS words recur by chance on a large host, so
# more than LINE_SHARE of all documents there must have them too. A document is
# depleted if fewer than MIN_LEFT_PERCENT of its words are left.
MIN_LINE_DOCUMENTS = 20
LONG_LINE_WORDS = 8
LINE_SHARE = 0.02
MIN_LEFT_PERCENT = 20


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more.

    Windows are compared by 64-bit hashes. Most texts repeat none, which a
    count of the distinct ones tells; only the others are sorted.
    """
    def covered(hashes: Column) -> Column:
        # Hashes with their places, sorted: equal neighbours are repeats.
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(p: Column) -> Column:
            repeats = F.filter(p, lambda x, k: (
                x.h.eqNullSafe(F.get(p, k - 1).h) | x.h.eqNullSafe(F.get(p, k + 1).h)))
            return F.array_sort(F.transform(repeats, lambda x: x.i))

        return bound(bound(placed, places), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(
                F.lit(window), F.coalesce(F.get(at, k + 1) - i, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(covered(hashes))

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    return bound(words, lambda w: F.when(F.size(w) <= window, F.lit(0).cast("long"))
                 .otherwise(bound(hashed(w), counted)))


def normalised_line(line: Column) -> Column:
    """Lower case, digits as 0, white space runs as one space, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), r"\s+", " "))


def repetition_measures(text: Column) -> Column:
    """A struct of a text's counts; zeros for null and empty texts.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in five-word windows found twice or more).
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        bound(words_of(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).alias("n_repeat_words"))).alias("words"),
        F.length(F.regexp_replace(whole, WORD_GAP, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"))


def _lines(text: Column, host: Column) -> Column:
    """A document's lines that have a word: hash of host and line, words, first of its kind."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = F.array_sort(F.transform(lines, lambda x: F.struct(
        F.xxhash64(host, normalised_line(x)).alias("line"), F.size(words_of(x)).alias("words"))))
    return bound(hashed, lambda h: F.transform(h, lambda x, i: F.struct(
        x.line.alias("line"), x.words.alias("words"),
        (~x.line.eqNullSafe(F.get(h, i - 1).line)).alias("first"))))


def quality(docs: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS, share: float = LINE_SHARE,
            min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """Repetition counts and verdicts for ``docs`` (doc_id, text, host).

    Returns doc_id, the counts of :func:`repetition_measures`, and:

    base_failed: fewer than ten words, or over a fifth of them repeated.
    n_common_words: words in lines that too many documents of the host have.
    kept: not base_failed, and of its words at least ``min_left_percent`` in a
    hundred are left without the common lines.

    Lines are compared by 64-bit hashes of their normalised form. Rows without
    a host belong to one host of their own; null texts are empty; repeated
    rows count as often as they occur.
    """
    base = written(docs.select(
        "doc_id", F.xxhash64("host").alias("host"), F.monotonically_increasing_id().alias("row"),
        repetition_measures(F.col("text")).alias("m"),
        _lines(F.col("text"), F.col("host")).alias("lines")), "quality-lines")
    lines = base.select("row", "host", F.explode("lines").alias("x")).select("row", "host", "x.*")
    hosts = written(base.groupBy("host").agg(F.count(F.lit(1)).alias("documents")),
                    "quality-hosts")
    common = written(
        lines.groupBy("line").agg(F.count_if("first").alias("n"), F.first("host").alias("host"),
                                  F.max("words").alias("words"))
        .where(F.col("n") > min_documents).join(hosts, "host")
        .where((F.col("words") >= LONG_LINE_WORDS) | (F.col("n") > share * F.col("documents")))
        .select("line"), "quality-common-lines")
    removed = written(lines.select("row", "line", "words").join(common, "line")
                      .groupBy("row").agg(F.sum("words").alias("n_common_words")),
                      "quality-removed")
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    left = F.col("n_words") - F.col("n_common_words")
    return (base.select("doc_id", "row", "m.words.*", "m.word_chars", "m.n_symbols",
                        "m.n_dup_lines")
            .join(removed, "row", "left").drop("row")
            .fillna(0, ["n_common_words"])
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
            .withColumn("kept", ~F.col("base_failed")
                        & (100 * left >= min_left_percent * F.col("n_words"))))
