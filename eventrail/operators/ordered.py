"""Order-dependent primitives that stay parallel when one group is huge.

A window partitioned by run sorts the whole run in one task; with one run
holding a large share of the log that task would hold it all. These helpers
split each group into blocks of the ordering value (``value >> bits``),
work inside a block with an ordinary window (a block holds at most
``2**bits`` distinct values), and carry information between blocks through a
table with one row per non-empty block, which is orders of magnitude smaller
than the rows themselves.

- :func:`next_point`: for each point, the nearest point of another set at or
  after it (gaps, islands, previous offsets).
- :func:`prefix_agg`: running sum or max along the order (ranks, cumulative
  counts, "largest value logged earlier").
- :func:`ranked_desc`: rank of each row from the newest within its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BITS = 16
DEFAULT_LEVELS = 1
_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


def _block(col: Column, bits: int) -> Column:
    return F.shiftright(col, bits)


def next_point(left: DataFrame, right: DataFrame, group_cols: Sequence[str],
               pos: str = "pos", inclusive: bool = True, bits: int = DEFAULT_BITS) -> DataFrame:
    """Distinct ``left`` points (group, pos) with ``next``: the smallest right point >= pos.

    With ``inclusive=False`` the right point must be strictly greater. ``next``
    is null when no such point exists in the group.
    """
    g = list(group_cols)
    lk, rk = 0, (1 if inclusive else -1)
    u = (left.select(*g, F.col(pos).alias("_p")).distinct().withColumn("_k", F.lit(lk))
         .unionByName(right.select(*g, F.col(pos).alias("_p")).distinct()
                      .withColumn("_k", F.lit(rk))))
    u = u.withColumn("_b", _block(F.col("_p"), bits))
    # Descending order: the rows before a point are the points after it.
    block = Window.partitionBy(*g, "_b")
    w_local = (block.orderBy(F.col("_p").desc(), F.col("_k").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    right_pos = F.when(F.col("_k") != lk, F.col("_p"))
    local = u.withColumns({"_local": F.min(right_pos).over(w_local),
                           "_bmin": F.min(right_pos).over(block)})
    blocks = local.groupBy(*g, "_b").agg(F.min("_bmin").alias("_bmin"))
    # One row per non-empty block: the nearest right point in a later block.
    w_blocks = (Window.partitionBy(*g).orderBy(F.col("_b").desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_after", F.min("_bmin").over(w_blocks)).drop("_bmin")
    out = local.filter(F.col("_k") == lk).drop("_bmin").join(blocks, [*g, "_b"], "left")
    return out.select(*g, F.col("_p").alias(pos),
                      F.coalesce("_local", "_after").alias("next"))


def previous_point(points: DataFrame, group_cols: Sequence[str], pos: str = "pos",
                   bits: int = DEFAULT_BITS) -> DataFrame:
    """Distinct points with ``prev``: the largest other point of the set below it."""
    g = list(group_cols)
    neg = points.select(*g, (-F.col(pos)).alias(pos))
    nxt = next_point(neg, neg, g, pos, inclusive=False, bits=bits)
    return nxt.select(*g, (-F.col(pos)).alias(pos), (-F.col("next")).alias("prev"))


def islands(points: DataFrame, group_cols: Sequence[str], pos: str = "pos",
            bits: int = DEFAULT_BITS) -> DataFrame:
    """Maximal ranges of consecutive integers in a set: (group, start, end)."""
    g = list(group_cols)
    v = points.select(*g, pos).distinct()
    starts = v.join(v.select(*g, (F.col(pos) + 1).alias(pos)), [*g, pos], "left_anti")
    ends = v.join(v.select(*g, (F.col(pos) - 1).alias(pos)), [*g, pos], "left_anti")
    pairs = next_point(starts, ends, g, pos, inclusive=True, bits=bits)
    return pairs.select(*g, F.col(pos).alias("start"), F.col("next").alias("end"))


def holes(points: DataFrame, group_cols: Sequence[str], pos: str = "pos",
          bits: int = DEFAULT_BITS) -> DataFrame:
    """Maximal ranges strictly between min and max holding no point: (group, start, end)."""
    g = list(group_cols)
    v = points.select(*g, pos).distinct()
    starts = v.join(v.select(*g, (F.col(pos) + 1).alias(pos)), [*g, pos], "left_anti")
    ends = v.join(v.select(*g, (F.col(pos) - 1).alias(pos)), [*g, pos], "left_anti")
    after = next_point(ends, starts, g, pos, inclusive=False, bits=bits)
    return (after.filter(F.col("next").isNotNull())
            .select(*g, (F.col(pos) + 1).alias("start"), (F.col("next") - 1).alias("end")))


def prefix_agg(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str,
               out_col: str, how: str = "sum", strict: bool = False,
               bits: int = DEFAULT_BITS, block: str | None = None,
               levels: int = DEFAULT_LEVELS) -> DataFrame:
    """``df`` plus ``out_col``: sum, max or min of ``value_col`` over rows earlier in order.

    ``order_col`` must be a long. Rows with an equal order value are all
    included (``strict=False``) or all excluded (``strict=True``). Null when
    nothing precedes, for ``max`` and ``min``; 0 for ``sum``. ``block`` names
    a column already holding ``order_col >> bits`` (for inputs partitioned by
    it).

    The per-block totals are combined by a plain window over one row per
    block; with ``levels=2`` they are combined with this function one level up
    (blocks of blocks), so the plain window sees one row per
    ``2 ** (2 * bits)`` values of a group.
    """
    g = list(group_cols)
    agg = _AGGREGATES[how]
    if levels <= 0:
        w = (Window.partitionBy(*g).orderBy(F.col(order_col))
             .rangeBetween(Window.unboundedPreceding, -1 if strict else 0))
        out = agg(F.col(value_col)).over(w)
        if how == "sum":
            out = F.coalesce(out, F.lit(0))
        return df.withColumn(out_col, out)
    # Working columns carry the level, so nested calls never clash.
    b, local, bval, before = (f"_pb{levels}", f"_pl{levels}", f"_pv{levels}", f"_pa{levels}")
    d = (df.withColumnRenamed(block, b) if block
         else df.withColumn(b, _block(F.col(order_col), bits)))
    in_block = Window.partitionBy(*g, b)
    w_local = in_block.orderBy(F.col(order_col)).rangeBetween(
        Window.unboundedPreceding, -1 if strict else 0)
    d = d.withColumns({local: agg(F.col(value_col)).over(w_local),
                       bval: agg(F.col(value_col)).over(in_block)})
    # Every row of a block carries the block's total; keep one copy.
    blocks = d.groupBy(*g, b).agg(F.max(bval).alias(bval))
    blocks = prefix_agg(blocks, g, b, bval, before, how=how, strict=True,
                        bits=bits, levels=levels - 1).drop(bval)
    d = d.drop(bval).join(blocks, [*g, b], "left")
    if how == "sum":
        val = F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0))
    elif how == "max":
        val = F.greatest(local, before)
    else:
        val = F.least(local, before)
    d = d.withColumn(out_col, val).drop(local, before)
    return d.withColumnRenamed(b, block) if block else d.drop(b)


def strided_block(seq: Column, stride: Column, bits: int = DEFAULT_BITS) -> Column:
    """Blocks of ``2**bits * stride`` numbers: about ``2**bits`` per partition of a run
    whose numbers are spread over ``stride`` partitions. Non-decreasing in ``seq``."""
    return F.call_function("div", seq, F.lit(1 << bits) * F.greatest(stride.cast("bigint"), F.lit(1)))


def ranked_desc(df: DataFrame, group_cols: Sequence[str], seq: str = "seq",
                tiebreak: str | None = None, bits: int = DEFAULT_BITS,
                block: str | None = None) -> DataFrame:
    """``df`` plus ``rank`` (1 = highest ``seq``, ties by higher ``tiebreak``) and ``n``.

    ``n`` is the number of rows of the group. Ranks are exact and distinct
    within a group. ``block`` names a column that is a non-decreasing function
    of ``seq`` (default ``seq >> bits``).
    """
    g = list(group_cols)
    order = [F.col(seq).desc()] + ([F.col(tiebreak).desc()] if tiebreak else [])
    d = (df.withColumnRenamed(block, "_b") if block
         else df.withColumn("_b", _block(F.col(seq), bits)))
    # Counted before the shuffle, so that a block sends one row a task; a window would sort all its rows.
    blocks = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    d = d.withColumn("_lrank", F.row_number().over(Window.partitionBy(*g, "_b").orderBy(*order)))
    # One row per non-empty block: rows in higher blocks come first.
    w_blocks = (Window.partitionBy(*g).orderBy(F.col("_b").desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumns({
        "_above": F.coalesce(F.sum("_bn").over(w_blocks), F.lit(0)),
        "n": F.sum("_bn").over(Window.partitionBy(*g)),
    }).drop("_bn")
    return (d.join(blocks, [*g, "_b"], "left")
            .withColumn("rank", (F.col("_above") + F.col("_lrank")).cast("bigint"))
            .drop("_b", "_lrank", "_above"))
