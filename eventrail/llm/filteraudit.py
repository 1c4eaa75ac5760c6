"""How text filters overlap: what each removes in every order they could run in.

A document fails a set of filters, its mask. In a given order it is removed by
the first filter of its mask. Orders are ranked as permutations in
lexicographic order, so all orders that start alike have neighbouring ranks:
"these filters pass, then this one removes it" holds on one interval of ranks
for each such start. The documents are counted by mask once; each count is
added where an interval starts and taken off where it ends, and running sums
over the ranks give every order's removals. Work after the first count no
longer depends on the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrail.llm.common import CAPITALS
from eventrail.llm.linefreq import WORD_GAP, bound
from eventrail.sinks.tables import written

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKUP = r"[#$%&*|]"

COUNTS = ["documents", "good", "toxic"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text (null: empty), by the filter's letter.

    A: too few words; B: too few distinct words; C: too many capitals; D: markup signs.
    """
    whole = F.coalesce(text, F.lit(""))
    words = bound(F.array_remove(F.split(whole, WORD_GAP), ""), lambda w: F.struct(
        F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(whole) - F.length(F.regexp_replace(whole, f"[{CAPITALS}]", ""))
    return {"A": words["all"] < MIN_WORDS,
            "B": 100 * words["distinct"] < MIN_DISTINCT_PERCENT * words["all"],
            "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(whole),
            "D": whole.rlike(MARKUP)}


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by what they fail: part, mask and the counts documents, good and toxic.

    ``docs`` has doc_id, text and part; ``labels`` doc_id, quality and toxic.
    Bit k of a mask is the k-th filter; the last filter, E, is failed by every
    document whose text a document with a smaller doc_id has. Of rows with equal
    text and id one counts as the first, the others as its copies. A null id
    comes after all others. Good and toxic documents are those with a label 1.

    Copies share all other filters, so nothing is joined to find them: every
    document is counted as a copy, and then the first one of each text moves to
    the mask without E.
    """
    filters = text_filters(F.col("text"))
    copy = 1 << len(filters)
    whole = F.coalesce("text", F.lit("")).cast("binary")
    narrow = written(docs.select(
        "doc_id", "part", F.unhex(F.sha2(whole, 256)).alias("digest"),
        bound(F.array(*filters.values()), lambda fails: F.aggregate(
            F.transform(fails, lambda f, k: F.when(f, F.lit(1)).otherwise(0) * F.pow(F.lit(2), k).cast("int")),
            F.lit(0), lambda total, bit: total + bit)).alias("mask")), "filter-masks")
    known = labels.groupBy("doc_id").agg(F.count_if(F.col("quality") == 1).alias("good"),
                                         F.count_if(F.col("toxic") == 1).alias("toxic"))
    marked = narrow.join(known, "doc_id", "left").select(
        "doc_id", "digest", "part", "mask", F.coalesce(F.col("good") > 0, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") > 0, F.lit(False)).alias("toxic"))
    marked = written(marked, "filter-labels")

    def counted(rows: DataFrame, mask: Column, sign: int) -> DataFrame:
        return rows.groupBy("part", mask.alias("mask")).agg(
            (sign * F.count(F.lit(1))).alias("documents"), (sign * F.count_if("good")).alias("good"),
            (sign * F.count_if("toxic")).alias("toxic"))

    firsts = written(marked.groupBy("digest").agg(F.min(F.struct(
        F.isnull("doc_id").alias("without_id"), "doc_id", "part", "mask", "good", "toxic")).alias("x"))
        .select("x.part", "x.mask", "x.good", "x.toxic"), "filter-firsts")
    return (counted(marked, F.col("mask") + copy, 1)
            .unionByName(counted(firsts, F.col("mask") + copy, -1))
            .unionByName(counted(firsts, F.col("mask"), 1))
            .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS]))


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, first, after): the ranks first <= r < after of orders that remove mask at step.

    An order's rank counts, for each place, the unused filters that would come
    earlier there, weighted by the orders of the places behind it.
    """
    out = []
    for step in range(1, filters + 1):
        behind = factorial(filters - step)
        for start in permutations(range(filters), step):
            rank = sum(factorial(filters - 1 - place) * sum(other < f for other in set(range(filters)) - set(start[:place]))
                       for place, f in enumerate(start))
            passed = sum(1 << f for f in start[:-1])
            out += [(mask, step, rank, rank + behind) for mask in range(1, 1 << filters)
                    if mask >> start[-1] & 1 and not mask & passed]
    return out


def audit_orders(spark: SparkSession, masks: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every filter removes in every order, from :func:`failure_masks`.

    One row for each part, order of the filters and step, zeros included: part,
    filter_order, step, and as document counts of the part kept (after the
    step), removed (by it), redundant (fail its filter but went earlier),
    unique_fails (fail only its filter), good_lost and toxic_lost (removed by it
    with that label), and shapley (its filter's removals summed over all orders).
    The orders are enumerated, so this is for a handful of filters.
    """
    n = len(filters)
    changes = spark.createDataFrame(
        [(mask, step, rank, sign) for mask, step, first, after in removal_intervals(n)
         for rank, sign in ((first, 1), (after, -1)) if rank < factorial(n)],
        "mask int, step int, rank int, sign int")
    steps = spark.createDataFrame(
        [(rank, "".join(filters[f] for f in order), place + 1, 1 << f)
         for rank, order in enumerate(permutations(range(n))) for place, f in enumerate(order)],
        "rank int, filter_order string, step int, bit int")
    masks = written(masks, "filter-mask-counts")
    differences = (masks.join(F.broadcast(changes), "mask").groupBy("part", "step", "rank")
                   .agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS]))
    fails = F.col("mask").bitwiseAND(F.col("bit")) > 0
    bits = spark.range(n).select(F.expr("shiftleft(1, cast(id as int))").alias("bit"))
    totals = masks.join(F.broadcast(bits)).groupBy("part", "bit").agg(
        F.sum("documents").alias("total"),
        F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("documents")).otherwise(0)).alias("unique_fails"))
    grid = totals.join(F.broadcast(steps), "bit").join(differences, ["part", "step", "rank"], "left")
    over_ranks = Window.partitionBy("part", "step").orderBy("rank")
    removed = grid.withColumns({c: F.coalesce(F.sum(c).over(over_ranks), F.lit(0)) for c in COUNTS})
    over_steps = Window.partitionBy("part", "rank").orderBy("step")
    return removed.select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("documents").over(over_steps)).alias("kept"),
        F.col("documents").alias("removed"),
        (F.col("failing") - F.col("documents")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "bit")).alias("shapley"))
