"""The job's fixed payload: 1,024 NUL characters carried by every event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_WIDTH = 1024
NUL = "\u0000"


def nul_payload(width: int = PAYLOAD_WIDTH) -> Column:
    return F.repeat(F.lit(NUL), width)


def code_points(text: Column) -> Column:
    """Length in Unicode code points; a null text counts 0."""
    return F.coalesce(F.char_length(text), F.lit(0)).cast("bigint")
