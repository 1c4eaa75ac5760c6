"""Partition numbers of the job's two routes.

``modulo`` sends event ``seq`` to ``seq mod P`` (before stages 1, 2 and 5);
``block`` sends it to ``floor(seq / P) mod P`` (before stages 3 and 4), so
runs of P consecutive numbers share a partition and any P*P consecutive
numbers meet every (modulo, block) pair once. Both use the non-negative
remainder so negative numbers still land in 0 .. P-1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stages routed by the block route; the others use the modulo route.
BLOCK_STAGES = (3, 4)


def _positive(parallelism: Column) -> Column:
    """P as a long, or null when it is not positive (such a run has no partitions)."""
    p = parallelism.cast("bigint")
    return F.when(p > 0, p)


def modulo_part(seq: Column, parallelism: Column) -> Column:
    return F.pmod(seq, _positive(parallelism)).cast("int")


def floor_div(seq: Column, parallelism: Column) -> Column:
    """Floor division of a long by a positive divisor, in integer arithmetic."""
    p = _positive(parallelism)
    return F.call_function("div", seq - F.pmod(seq, p), p)


def block_part(seq: Column, parallelism: Column) -> Column:
    return F.pmod(floor_div(seq, parallelism), _positive(parallelism)).cast("int")


def stage_part(stage: Column, seq: Column, parallelism: Column) -> Column:
    """The partition an event occupies at ``stage`` (1 to 5)."""
    return F.when(stage.isin(*BLOCK_STAGES), block_part(seq, parallelism)).otherwise(
        modulo_part(seq, parallelism))
