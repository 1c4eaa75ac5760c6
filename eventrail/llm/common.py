"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def besides(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` other than ``names``, which a result is about to take."""
    return [c for c in df.columns if c.lower() not in names]


def quoted(names: list[str]) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def set_aside(docs: DataFrame) -> DataFrame:
    """(text, others): all columns but text in one struct, so that no result can clash with them."""
    return docs.select("text", F.struct(*quoted(besides(docs, "text"))).alias("others"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of :func:`set_aside` with the columns of ``docs``, in their order."""
    return rows.select(*[F.col("text").alias(c) if c.lower() == "text" else
                         F.col("others")[c].alias(c) for c in docs.columns])


def text_key(*columns: Column) -> Column:
    """A 128-bit key of the columns' content: equal content, equal key.

    Results that depend on a row's content alone can be joined back by it,
    so that repeated or missing ids do no harm.
    """
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("b"), *columns).alias("b"))


# The white space and capitals that ASCII has; other characters are left alone.
ASCII_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z as a-z; the quick way for texts of ASCII alone."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower()))
