"""The sink's record text and its parsing.

A record's value is ``"<seq>,<latency>"`` where latency is the delivery delay
in milliseconds divided by 1,000,000 and printed as Java prints a double:
shortest round-trip digits, plain with at least one fractional digit when
0.001 <= |x| < 10^7, otherwise ``d.dddE<n>`` (``0.0``, ``2.5E-4``, ``0.0015``).
Spark's cast of a double to a string prints exactly that, inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The job's latency unit: milliseconds divided by this constant.
LATENCY_DIVISOR = 1_000_000

# A well-formed record value: optional minus and digits, one comma, then a
# number with optional minus, digits, a dot, digits and an optional exponent.
RECORD_VALUE = r"^(-?[0-9]+),(-?[0-9]+\.[0-9]+(E-?[0-9]+)?)\z"


def scaled_latency(latency_ms: Column) -> Column:
    """Latency in the job's unit, a double; null stays null."""
    return latency_ms.cast("double") / F.lit(float(LATENCY_DIVISOR))


def java_double_text(x: Column) -> Column:
    return x.cast("string")


def record_text(seq: Column, latency_ms: Column) -> Column:
    """``seq,latency`` as the sink writes it."""
    return F.concat(seq.cast("string"), F.lit(","), java_double_text(scaled_latency(latency_ms)))


def record_bytes(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def latency_ms_from_scaled(latency: Column) -> Column:
    """Back from the job's unit to whole milliseconds, rounding half away from zero; null beyond 64 bits."""
    return F.round(latency * F.lit(float(LATENCY_DIVISOR)), 0).try_cast("bigint")
