"""Secrets in texts, and credentials whose parts stand apart.

Some strings are secrets by their form alone: a value assigned to a password
or token, an access key id, a long hexadecimal string. Others only matter
together: a user name is harmless, and so is a random-looking string, but
close to each other they are a credential. Such weak parts are joined by
their intervals with the parts around them and reported only if a
complementary part lies within ``SCOPE`` characters.

All steps are DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrail.sinks.tables import written

# Characters between the starts of two parts of one credential.
SCOPE = 300


class Kind(NamedTuple):
    """A pattern; its role in a credential; whether it counts without other parts.

    A match counts if ``group`` has at least ``length`` characters.
    """

    name: str
    role: str
    strong: bool
    pattern: str
    group: int = 0
    length: int = 1


# Order matters: spans that start together are listed in it.
KINDS = (
    Kind("assign", "secret", True,
         r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
         r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Kind("access", "identifier", True, r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", "secret", True, r"[0-9a-f]{24,}", 0, 24),
    Kind("user", "identifier", False,
         r"\b(?i:client_?id|key_?id|account|username|user|login)[\"']?\x20*[:=]\x20*[\"']?"
         r"([A-Za-z0-9@._-]+)", 1, 3),
    Kind("random", "secret", False,
         r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
         r"[A-Za-z0-9+/_-]{20,}+={0,2}", 0, 20),
    Kind("endpoint", "endpoint", False,
         r"\b(?:https?|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]+"),
)


def _matches(text: Column, order: int, kind: Kind) -> Column:
    """Matches of one kind in order: the gap before each, its length, and whether it counts.

    Splitting at the pattern gives the text between matches, so offsets are
    sums of lengths.
    """
    value = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, kind.pattern), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, value, F.lit(0)), lambda x: F.length(x)).alias("size"),
        F.transform(F.regexp_extract_all(text, value, F.lit(kind.group)), lambda x: F.length(x))
        .alias("value"))
    rows = F.transform(found, lambda x, i: F.struct(
        F.lit(order).alias("kind"), i.alias("place"), x.gap.alias("gap"), x.size.alias("size"),
        (x.value >= kind.length).alias("counts")))
    # The text after the last match has a gap and no match.
    rows = F.filter(rows, lambda x: x["size"].isNotNull())
    return F.when(text.rlike(kind.pattern), rows)


def credential_parts(rows: DataFrame) -> DataFrame:
    """Strong and weak parts as (row, kind, start, end), from ``rows`` (row, matches)."""
    each = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap").cast("long") + F.col("size")).over(each)
    return (rows.select("row", F.explode("matches").alias("m")).select("row", "m.*")
            .withColumn("end", end).where("counts")
            .select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def complemented(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts that complementary parts lie close to, as (row, kind, start, end).

    An identifier needs a secret whose start is at most ``scope`` characters
    from its own, a secret an identifier, an endpoint both. Parts are joined
    with summaries of cells of ``scope`` characters: of a neighbouring cell
    only the first or last part of a role can decide, so no pairs are made.
    """
    role = F.element_at(F.array(*[F.lit(k.role) for k in KINDS]), F.col("kind") + 1)
    strong = F.element_at(F.array(*[F.lit(k.strong) for k in KINDS]), F.col("kind") + 1)
    cell = F.floor(F.col("start") / scope)
    placed = parts.select("row", "kind", "start", "end", role.alias("role"),
                          strong.alias("strong"), cell.alias("cell"))
    # Weak matches inside a strong part are that part.
    before = (Window.partitionBy("row").orderBy("start", F.desc("strong"))
              .rowsBetween(Window.unboundedPreceding, 0))
    inside = F.coalesce(F.max(F.when(F.col("strong"), F.col("end"))).over(before) >= F.col("end"),
                        F.lit(False))
    placed = written(placed.withColumn("inside", inside).where("strong or not inside")
                     .drop("inside"), "credential-placed")
    bounds = [f(F.when(F.col("role") == r, F.col("start"))).alias(f"{r}_{name}")
              for r in ("identifier", "secret") for name, f in (("first", F.min), ("last", F.max))]
    cells = written(placed.groupBy("row", "cell").agg(*bounds), "credential-cells")

    def close(r: str) -> Column:
        return F.coalesce(F.bool_or(F.least(F.abs(F.col(f"{r}_first") - F.col("start")),
                                            F.abs(F.col(f"{r}_last") - F.col("start"))) <= scope),
                          F.lit(False))

    around = F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1))
    return (placed.where("not strong").withColumn("cell", around).join(cells, ["row", "cell"])
            .groupBy("row", "kind", "start", "end", "role")
            .agg(close("identifier").alias("identifier"), close("secret").alias("secret"))
            .where("(role = 'identifier' or identifier) and (role = 'secret' or secret)")
            .select("row", "kind", "start", "end"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its strong parts and all reported parts.

    Returns doc_id, strong and spans, arrays of (start, kind, end) in that
    order, with kind as a place in :data:`KINDS`, and offsets in code points,
    ends exclusive. Rows without any part, null or empty texts have empty
    arrays; repeated rows each have their own.
    """
    rows = written(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.flatten(F.array_compact(F.array(*[
            _matches(F.col("text"), i, k) for i, k in enumerate(KINDS)]))).alias("matches")),
        "credential-matches")
    parts = written(credential_parts(rows), "credential-parts")
    last_strong = max(i for i, k in enumerate(KINDS) if k.strong)
    spans = (parts.where(F.col("kind") <= last_strong).unionByName(complemented(parts, scope))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end")))
                                 .alias("spans")))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    found = F.coalesce("spans", none)
    return (rows.select("row", "doc_id").join(written(spans, "credential-spans"), "row", "left")
            .select("doc_id", F.filter(found, lambda s: s.kind <= last_strong).alias("strong"),
                    found.alias("spans")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")
