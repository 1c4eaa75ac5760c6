"""Run settings: defaults, the state-budget split and validity checks.

The job splits its state budget across five stages: stage ``i`` gets
``(long) (ratio_i / 100.0 * statesize)`` units of 1,024 entries, computed in
double precision and truncated toward zero, so 29 % of 100 gives 28 units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the job's options and its fixed sizes.
DEFAULT_TOPIC = "test"
DEFAULT_RATIOS = "20,20,20,20,20"
STAGES = 5
ENTRIES_PER_UNIT = 1024

# A decimal number as the ratio list may hold it: optional sign, digits with
# an optional fraction (or a bare fraction).
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Rejection reasons, in the order the checks run.
NEGATIVE_STATESIZE = "negative statesize"
FEWER_THAN_FIVE = "fewer than five ratios"
NOT_A_NUMBER = "ratio not a number"
NEGATIVE_STAGE = "negative stage size"
STAGE_TOO_LARGE = "stage size too large"


def resolved_topic(topic: Column, job: Column) -> Column:
    """The topic a run publishes to: as typed, ``test`` when unset; keyed runs have none."""
    return F.when(job == F.lit("keyed"), F.lit(None).cast("string")).otherwise(
        F.coalesce(topic, F.lit(DEFAULT_TOPIC)))


def publish_topic(topic: Column) -> Column:
    """The topic a sink writes to: as typed, ``test`` when unset."""
    return F.coalesce(topic, F.lit(DEFAULT_TOPIC))


def resolved_statesize(statesize: Column) -> Column:
    return F.coalesce(statesize, F.lit(0).cast("bigint"))


def ratio_items(stateratio: Column) -> Column:
    """The ratio list split on commas, each item trimmed of surrounding spaces."""
    items = F.split(F.coalesce(stateratio, F.lit(DEFAULT_RATIOS)), ",", -1)
    return F.transform(items, lambda s: F.trim(s))


def stage_units(items: Column, statesize: Column) -> Column:
    """Units per stage (array of five), or nulls where an item is not a number."""
    def units(i: int) -> Column:
        item = F.try_element_at(items, F.lit(i))
        ratio = F.when(item.rlike(DECIMAL_NUMBER), item.try_cast("double"))
        return F.when(ratio.isNotNull(),
                      (ratio / F.lit(100.0) * statesize.cast("double")).try_cast("bigint"))
    return F.array(*[units(i) for i in range(1, STAGES + 1)])


def rejection_reason(statesize: Column, items: Column, units: Column) -> Column:
    """The first failing check, or null for a valid run."""
    first_five = F.slice(items, 1, STAGES)
    non_number = F.exists(first_five, lambda s: ~s.rlike(DECIMAL_NUMBER))
    negative = F.exists(units, lambda u: u < 0)
    return (F.when(statesize < 0, F.lit(NEGATIVE_STATESIZE))
            .when(F.size(items) < STAGES, F.lit(FEWER_THAN_FIVE))
            .when(non_number, F.lit(NOT_A_NUMBER))
            .when(negative, F.lit(NEGATIVE_STAGE))
            .when(F.exists(capacities(units), lambda c: c.isNull()), F.lit(STAGE_TOO_LARGE)))


def capacities(units: Column) -> Column:
    """Entries per stage: units times 1,024; null beyond 64 bits."""
    return F.transform(units, lambda u: F.try_multiply(u, F.lit(ENTRIES_PER_UNIT)))
