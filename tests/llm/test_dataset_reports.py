"""Filter orders, the dataset manifest and shared lines against plain Python on the same rows."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

from pyspark.sql import functions as F

from eventrail.llm import filteraudit, linededup, manifest
from tests.llm.rows import documents, odd_rows, prose

SPACE = " \t\n\x0b\x0c\r"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_removal_intervals_name_the_first_failing_filter():
    intervals = filteraudit.removal_intervals(4)
    for rank, order in enumerate(permutations(range(4))):
        for mask in range(1, 16):
            wanted = 1 + next(k for k, f in enumerate(order) if mask >> f & 1)
            assert [s for m, s, first, after in intervals if m == mask and first <= rank < after] == [wanted]


def brute_force_orders(rows, labels):
    """(part, order, step) -> the seven counts, by running every order over every document."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, part in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        conditions = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                      100 * len(re.findall("[A-Z]", t)) > 3 * len(t), bool(re.search(r"[#$%&*|]", t)),
                      first[t] < i]
        fails.append((part or "", {f for f, c in zip("ABCDE", conditions) if c}, labels.get(i, (0, 0))))
    out = {}
    for part in {f[0] for f in fails}:
        mine = [f[1:] for f in fails if f[0] == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                shapley[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(f in x[0] for x in mine) - len(gone),
                    sum(x[0] == {f} for x in mine), sum(x[1][0] == 1 for x in gone), sum(x[1][1] == 1 for x in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_filter_orders(spark):
    texts = [None, "", prose(1, 250), prose(1, 250), prose(2, 10), prose(2, 10), "same " * 300, "LOUD " * 210,
             prose(3, 220) + " 5 % | #", prose(4, 30_000), "Word " + prose(5, 199), prose(5, 199), "*", "*", ""]
    rows = [(i * 7 % 15, t, [None, "en", "", "de"][i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 15, 2)} | {3: (None, 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").fillna("", ["part"])
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filteraudit.audit_orders(spark, filteraudit.failure_masks(docs, marks), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == brute_force_orders(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_filter_orders_of_odd_and_no_rows(spark):
    for rows, parts in ((None, 2), ([], 0)):
        docs = documents(spark, rows).withColumn("part", F.coalesce("lang", F.lit("")))
        marks = spark.createDataFrame([(1, 1, 1), (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
        found = filteraudit.audit_orders(spark, filteraudit.failure_masks(docs, marks), "ABCDE")
        assert found.count() == parts * 600


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tops_and_siblings(nodes):
    """The top of ``nodes``, and for each of them what a proof needs, level by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i // 8 * 8:i // 8 * 8 + 8]
            beside[k].append((run[:i % 8], run[i % 8 + 1:]))
        nodes = [hashed(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], beside


def test_manifest(spark):
    sizes = {None: 9, "": 1, "a": 65, "b": 8, "ä": 2, "z": 513}
    rows = [(i * 37 - 50, lang, hashed(f"{lang} {i}")) for lang, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, group string, leaf string").withColumn("path2", F.lit("x"))
    built = manifest.build(frame)
    got = {r.leaf: r for r in built.select("*", manifest.folded(F.col("leaf"), F.col("path")).alias("top"),
                                           manifest.folded(F.lit("changed"), F.col("path")).alias("other"),
                                           manifest.proof(F.col("path")).alias("proof")).collect()}
    assert len(got) == len(rows)
    trees = {g: tops_and_siblings([r[2] for r in rows if r[1] == g]) for g in sizes}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    root, above = tops_and_siblings([trees[g][0] for g in groups])
    for g in sizes:
        for (_, _, leaf), beside in zip([r for r in rows if r[1] == g], trees[g][1]):
            path = beside + above[groups.index(g)]
            r = got[leaf]
            assert (r.group, r.subroot, r.root, r.top, r.path2) == (g, trees[g][0], root, root, "x")
            assert r.proof == hashed(*[x for left, right in path for x in left + right])
            assert r.other != root


def test_manifest_of_odd_and_no_rows(spark):
    docs = documents(spark)
    leaf = manifest.field_digest(*[F.col(c) for c in docs.columns])
    frame = docs.withColumn("leaf", leaf).withColumnRenamed("lang", "group")
    got = manifest.build(frame).withColumn("top", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(odd_rows()) and {r.top for r in got} == {got[0].root}
    by_null = next(r for r in got if r.text is None and r.n_chars is None)
    assert by_null.leaf == hashed("-" * len(docs.columns))
    assert manifest.build(frame.where("false")).count() == 0
    alone = manifest.build(frame.where("doc_id = 9")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == []


def test_field_digest_counts_bytes(spark):
    row = spark.createDataFrame([(12, "é", None, "")], "a long, b string, c string, d string")
    assert row.select(manifest.field_digest(*[F.col(c) for c in "abcd"])).first()[0] == hashed("2:12", "2:é", "-", "0:")


def brute_force_lines(rows, least, keep_first=False):
    lines = {i: (text or "").split("\n") for i, text in rows}
    holders = defaultdict(list)
    for i in sorted(lines):
        for k, line in enumerate(lines[i]):
            holders[lowered(line.strip(SPACE))].append((i, k))
    dropped = {place for key, places in holders.items() if key and len({i for i, _ in places}) >= least
               for place in places[keep_first:]}
    return {i: ("\n".join(x for k, x in enumerate(lines[i]) if (i, k) not in dropped), len(lines[i]),
                sum((i, k) in dropped for k in range(len(lines[i])))) for i in lines}


def test_shared_lines(spark):
    rows = [(i, "\n".join([f"\t Read More{' ' * (i % 3)}", f"own line {i}", "", " \x0b", "ÄRGER" if i % 2 else "ärger",
                           *(["twice", "Twice"] if i < 4 else []), "\x85kept"]))
            for i in range(12)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "READ MORE"), (54, "read more\n"), (55, "ÄRGER"),
             (56, "\n".join(f"row {k}" if k % 3 else "read more" for k in range(5_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for least, keep_first in ((5, False), (4, True), (10, False), (1, False)):
        got = {r.doc_id: tuple(r[1:]) for r in linededup.deduplicate(docs, least, keep_first).collect()}
        assert got == brute_force_lines(rows, least, keep_first), (least, keep_first)


def test_shared_lines_of_odd_and_no_rows(spark):
    got = linededup.deduplicate(documents(spark), 2).collect()
    assert len(got) == len(odd_rows())
    assert {r.n_dropped for r in got if r.doc_id in (1, 2)} == {1}
    assert all(r.n_dropped == 0 for r in got if r.doc_id not in (1, 2, None))
    assert linededup.deduplicate(documents(spark, [])).count() == 0


def test_hashes_of_lines_are_counted_without_another_shuffle(spark):
    lines = spark.range(100).selectExpr("id a", "id b", "id doc_id", "id version", "id line")
    from pyspark.sql import Window
    ranged = lines.repartitionByRange("a", "b", "doc_id", "version")
    first = ranged.withColumn("nth", F.row_number().over(
        Window.partitionBy("a", "b", "doc_id", "version").orderBy("line")))
    assert first._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
