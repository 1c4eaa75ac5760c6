"""Lines that many documents share, as a keep bitmap for each document.

Boilerplate lines are found by hashes of their normalised form. The hashes are
dealt to tasks by range and sorted by document and position, so that a task
streams over them and counts a line once in a document. A range ends between two
documents if need be: a line that a third of all documents have is spread over
many tasks. The result is small: bits for the lines of a document that loses
some, which are applied where the text is.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrail.llm.common import ASCII_SPACE, ascii_lower
from eventrail.llm.linefreq import bound
from eventrail.sinks.tables import written

MIN_DOCUMENTS = 10
WORD_BITS = 64
# At most this many lines can each make up more than a part in HOT_LINES of all.
HOT_LINES = 1_000

_LINE = ["a", "b"]
_DOCUMENT = ["doc_id", "version"]


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z as a-z."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def _version() -> Column:
    return F.xxhash64("text").alias("version")


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Which lines to keep of ``docs`` (doc_id, text), for documents that lose some.

    Lines whose key ``min_documents`` or more documents have are dropped
    everywhere; with ``keep_first`` the first one, in the order of doc_id and
    position, stays. Lines without a key, being white space alone, stay.

    Returns doc_id, version (a hash of the text) and keep, an array of (word,
    bits) in ascending order: bit k of a word is 1 if line 64 * word + k stays.
    Words without a dropped line are left out. Rows equal in doc_id and text are
    one document; rows with equal ids but other texts are documents of their own.
    """
    keys = docs.select("doc_id", _version(), F.posexplode(lines_of(F.col("text"))).alias("line", "text"))
    keys = keys.withColumn("text", line_key(F.col("text"))).where(F.col("text") != "")
    lines = written(keys.select(F.xxhash64("text").alias("a"), F.xxhash64(F.lit("b"), "text").alias("b"),
                                *_DOCUMENT, "line"), "dedup-lines")
    streamed = (lines.repartitionByRange(*_LINE, *_DOCUMENT)
                .sortWithinPartitions(*_LINE, *_DOCUMENT, "line"))
    in_document = Window.partitionBy(*_LINE, *_DOCUMENT).orderBy("line")
    firsts = streamed.withColumn("nth", F.row_number().over(in_document)).where(F.col("nth") == 1)
    common = written(firsts.groupBy(*_LINE).agg(
        F.count(F.lit(1)).alias("documents"), F.min(F.struct(*_DOCUMENT, "line")).alias("first"))
        .where(F.col("documents") >= min_documents), "dedup-common-lines")

    # Lines so frequent that they would burden one task in a join are few: they go to every task.
    hot = F.col("documents") > lines.count() / HOT_LINES
    met = lines.join(F.broadcast(common.where(hot)), _LINE, "left")
    dropped = (met.where(F.col("documents").isNotNull())
               .unionByName(met.where(F.col("documents").isNull()).drop("documents", "first")
                            .join(common.where(~hot), _LINE)))
    if keep_first:
        dropped = dropped.where(~F.struct(*_DOCUMENT, "line").eqNullSafe(F.col("first")))
    place = F.expr(f"shiftleft(1L, line % {WORD_BITS})")
    words = dropped.groupBy(*_DOCUMENT, F.floor(F.col("line") / WORD_BITS).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(place)).alias("bits"))
    return words.groupBy(*_DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def dropped_lines(keep: Column) -> Column:
    """The line numbers that a keep bitmap drops, ascending; none for a null one."""
    def of_word(w: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda k: F.getbit(w.bits, k) == 0)
        return F.transform(places, lambda k: w.word * WORD_BITS + k)
    return F.coalesce(F.flatten(F.transform(keep, of_word)), F.array().cast("array<int>"))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines numbered in ``dropped``: what lies between them, joined again."""
    def between(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
        return bound(ends, lambda e: F.flatten(F.transform(
            F.slice(e, F.lit(2), F.size(e)),
            lambda end, k: F.slice(lines, F.get(e, k) + 2, end - F.get(e, k) - 1))))
    return F.when(F.size(dropped) == 0, F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(bound(lines_of(text), between), "\n"))


def deduplicate(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, text without the shared lines, n_lines before, and n_dropped.

    Texts move once, to the bitmaps, which are as many as the documents that lose
    lines; the join doesn't depend on their present number.
    """
    bitmaps = keep_bitmaps(docs, min_documents, keep_first)
    left = docs.select("doc_id", "text", _version()).alias("d")
    right = bitmaps.hint("shuffle_hash").alias("m")
    same = (F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))) & (F.col("d.version") == F.col("m.version"))
    found = left.join(right, same, "left").select("d.doc_id", "d.text", dropped_lines(F.col("m.keep")).alias("dropped"))
    return found.select("doc_id", without_lines(F.col("text"), F.col("dropped")).alias("text"),
                        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
                        F.size("dropped").cast("long").alias("n_dropped"))
