"""Canonical keys and values of the first-seen store.

A key is canonical when it is the decimal text of a non-negative 64-bit
integer: ASCII digits only, no sign, spaces or leading zero except ``0``
itself. A value is canonical when it is 1 to 19 ASCII digits. Anything else
(padded or signed keys, bookkeeping keys, empty, ``null``, exponent forms)
never matches an event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANONICAL_KEY = r"^(0|[1-9][0-9]{0,18})\z"
CANONICAL_VALUE = r"^[0-9]{1,19}\z"


def parsed_key(offset_key: Column) -> Column:
    """The event number a key names, or null when the key is not canonical."""
    return F.when(offset_key.rlike(CANONICAL_KEY), offset_key.try_cast("bigint"))


def parsed_value(first_value: Column) -> Column:
    """The epoch ms a value holds, or null when it is not canonical."""
    return F.when(first_value.rlike(CANONICAL_VALUE), first_value.try_cast("bigint"))


def scope_of_run(ledger: Column, run_id: Column) -> Column:
    """The namespace a run's first-seen times live in.

    Runs naming a ledger share it; a run without one keeps its own private
    scope. The two prefixes keep the forms apart.
    """
    return F.when(ledger.isNotNull(), F.concat(F.lit("ledger:"), ledger)).otherwise(
        F.concat(F.lit("run:"), run_id.cast("string")))


def scope_of_ledger(ledger: Column) -> Column:
    return F.concat(F.lit("ledger:"), ledger)
