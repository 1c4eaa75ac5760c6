"""Exact nearest-rank percentiles and other per-group statistics.

Nearest rank: the q-th percentile of n values is the smallest value v with at
least q * n values <= v. Values are first counted per (group, value), a map-
side combined aggregation, and the cumulative count runs over that histogram
with :func:`prefix_agg`, so a group with billions of values costs one row per
distinct value and no task holds a whole group. Percent levels are integers,
so the test ``cum * 100 >= pct * n`` is exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.operators.ordered import prefix_agg


def nearest_rank(values: DataFrame, group_cols: Sequence[str], value_col: str,
                 percents: Mapping[str, int], also: Mapping[str, str] | None = None) -> DataFrame:
    """Per group: one column per entry of ``percents`` (name -> integer percent).

    ``also`` adds columns from the same histogram: name -> ``rows`` (nulls
    included), ``min``, ``max`` or ``mean``. Groups with null values only are
    left out.
    """
    g = list(group_cols)
    value = F.col(value_col)
    hist = values.groupBy(*g, value_col).agg(F.count(value_col).alias("_c"),
                                             F.count(F.lit(1)).alias("_rows"))
    totals = hist.groupBy(*g).agg(F.sum("_c").alias("_n")).filter(F.col("_n") > 0)
    hist = prefix_agg(hist, g, value_col, "_c", "_cum", how="sum").join(totals, g)
    cols = [F.min(F.when(F.col("_cum") * 100 >= F.lit(pct) * F.col("_n"), value)).alias(name)
            for name, pct in percents.items()]
    measures = {"rows": F.sum("_rows"), "min": F.min(value), "max": F.max(value),
                "mean": F.sum(value * F.col("_c")) / F.sum("_c")}
    cols += [measures[how].alias(name) for name, how in (also or {}).items()]
    return hist.groupBy(*g).agg(*cols)
