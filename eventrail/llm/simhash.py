"""Near-duplicate groups of documents by SimHash fingerprint.

Two 64-bit fingerprints that differ in at most three bits agree on at least
one of four 16-bit blocks, and on at least one quarter of the remaining 48
bits. So each distinct fingerprint goes to 16 buckets of 28 bits, and any
linked pair meets in one of them. Within buckets, distances are computed
bit-sliced: one bit plane holds the same bit of many fingerprints, and one
machine word updates 64 distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrail.llm.common import besides, quoted, text_key
from eventrail.sinks.tables import written

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Buckets with more fingerprints are cut into parts, which meet pair by pair.
BUCKET_PART = 2_048
# Shingles whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    Words end at ASCII white space and A-Z count as a-z. A text of fewer words
    than a shingle is one shingle. A bit is set if it is set in over half of
    the shingles' XXH64 values.
    """
    import numpy as np
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        part = words[at:min(n, at + COUNTED_AT_ONCE) + shingle_words - 1]
        columns = [part[k:] for k in range(shingle_words)] if n > 1 else [[b" ".join(part)]]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in zip(*columns)])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, more columns) without text, with its fingerprint ``fp`` (long)."""
    others = besides(docs, "text", "fp")
    schema = docs.select(*quoted(others), F.lit(0).cast("long").alias("fp")).schema

    def compute(batches):
        import pyarrow as pa

        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            signed = pa.array([x - (1 << 64) if x >> 63 else x for x in fps], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), signed],
                                             names=[*others, "fp"])

    return docs.select("text", *quoted(others)).mapInArrow(compute, schema)


def _bucket_keys(fp: Column) -> Column:
    """The 16 bucket keys of a fingerprint: table number, a block, a quarter of the rest."""
    keys = []
    for block in range(4):
        head = F.shiftrightunsigned(fp, 16 * block).bitwiseAND(0xFFFF)
        # The other 48 bits: those above the block moved down onto those below.
        low = fp.bitwiseAND((1 << 16 * block) - 1)
        high = F.shiftrightunsigned(fp, 16 * block + 16) if block < 3 else F.lit(0).cast("long")
        rest = F.shiftleft(high, 16 * block).bitwiseOR(low)
        for part in range(4):
            tail = F.shiftrightunsigned(rest, 12 * part).bitwiseAND(0xFFF)
            keys.append(F.shiftleft(F.lit(4 * block + part).cast("long"), 28)
                        .bitwiseOR(F.shiftleft(head, 12)).bitwiseOR(tail))
    return F.array(*keys)


def bit_planes(fps):
    """Plane p holds bit p of all fingerprints, 64 of them to a word; a zero word ends each."""
    import numpy as np

    n = len(fps)
    bits = np.unpackbits(np.ascontiguousarray(fps).view(np.uint8).reshape(n, 8), axis=1)
    padded = np.zeros((64, (n // 64 + 2) * 64), dtype=np.uint8)
    padded[:, :n] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _within(planes, lag: int, wanted, radius: int):
    """Which of the ``wanted`` lanes i have fingerprints i and i + lag at most ``radius`` apart.

    Two counter planes count differences up to three and a third marks lanes
    beyond the radius. The comparison ends as soon as no wanted lane is left.
    """
    import numpy as np

    words, bits = divmod(lag, 64)
    here = planes[:, :planes.shape[1] - words - 1]
    there = planes[:, words:-1]
    if bits:
        there = (there >> np.uint64(bits)) | (planes[:, words + 1:] << np.uint64(64 - bits))
    lanes = np.zeros(here.shape[1] * 64, dtype=np.uint8)
    lanes[:len(wanted)] = wanted
    alive = np.packbits(lanes, bitorder="little").view(np.uint64)
    ones, twos = np.zeros_like(alive), np.zeros_like(alive)
    for k, differ in enumerate(here ^ there):
        carry = ones & differ
        ones ^= differ
        over = twos & carry
        twos ^= carry
        alive &= ~over
        if radius < 3:
            alive &= ~(twos & ones) if radius == 2 else ~twos if radius == 1 else ~(twos | ones)
        if k % 8 == 7 and not alive.any():
            break
    return np.unpackbits(alive.view(np.uint8), bitorder="little")[:len(wanted)].astype(bool)


def linked_labels(buckets, fps, radius: int = MAX_DISTANCE):
    """Label fingerprints so that those linked within a bucket have one label.

    ``buckets`` holds equal values next to each other. A label is the index of
    the first fingerprint of its component. Pairs that already share a label
    are not compared again, so large groups of alike fingerprints cost few
    comparisons.
    """
    import numpy as np

    label = np.arange(len(fps))
    at = label.copy()
    planes, lag = bit_planes(fps), 0
    while len(at) > lag + 1:
        lag += 1
        if lag & (lag - 1) == 0 and lag > 1:  # only buckets longer than the lag go on
            _, inverse, size = np.unique(buckets[at], return_inverse=True, return_counts=True)
            keep = size[inverse] > lag
            if not keep.all():
                at = at[keep]
                planes = bit_planes(fps[at])
                if len(at) <= lag:
                    break
        first, second = at[:-lag], at[lag:]
        wanted = (buckets[first] == buckets[second]) & (label[first] != label[second])
        if not wanted.any():
            continue
        hit = _within(planes, lag, wanted, radius)
        a, b = first[hit], second[hit]
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]
    return label


def _links(radius: int):
    def compare(batches):
        """Rows sorted by bucket; a bucket that a batch cuts is carried to the next."""
        import numpy as np
        import pyarrow as pa

        def linked(buckets, fps):
            label = linked_labels(buckets, fps, radius)
            other = np.flatnonzero(label != np.arange(len(fps)))
            a, b = fps[other].view(np.int64), fps[label[other]].view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["u", "v"])

        buckets, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = np.append(buckets, batch.column("bucket").to_numpy())
            fps = np.append(fps, batch.column("fp").to_numpy().view(np.uint64))
            cut = int(np.flatnonzero(buckets == buckets[-1])[0])
            if cut:
                yield linked(buckets[:cut], fps[:cut])
                buckets, fps = buckets[cut:], fps[cut:]
        if len(fps):
            yield linked(buckets, fps)
    return compare


def fingerprint_links(distinct: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (u, v), u > v, that connect all fingerprints within ``radius`` of each other.

    ``distinct`` has one row per fingerprint ``fp``. Not every pair is
    returned, but any two linked fingerprints are connected. Buckets of one
    fingerprint are dropped. A bucket of many is cut into parts by hash, and
    each pair of parts is compared as a bucket of its own, so no task has to
    hold a whole one.
    """
    if not 0 <= radius <= MAX_DISTANCE:
        raise ValueError(f"buckets find links up to {MAX_DISTANCE} bits, not {radius}")
    keyed = distinct.select("fp", F.explode(_bucket_keys(F.col("fp"))).alias("key"))
    shared = written(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
                     .where("size > 1"), "simhash-buckets")
    parts = F.ceil(F.col("size") / BUCKET_PART).cast("int")
    part = F.pmod(F.xxhash64("fp"), parts).cast("int")
    met = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))
    rows = (keyed.join(shared, "key").select("fp", "key", F.explode(met).alias("met"))
            .select("fp", F.xxhash64("key", "met.low", "met.high").alias("bucket")))
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "fp")
            .mapInArrow(_links(radius), "u long, v long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the least node of each component of ``links`` (u, v), for all but roots.

    Rounds of alternating stars: each node passes its least neighbour to its
    larger neighbours, then to its smaller ones. Groups are only reduced to
    their minimum, never collected, and each round is written, so a lost
    executor costs one round at most. It ends when a round changes nothing.
    """
    def state(edges: DataFrame) -> tuple:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).head()
        return tuple(row)

    edges = written(links, "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "links-least")
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = written(large, "links-large")
        least = written(large.groupBy("u").agg(F.min("v").alias("m")), "links-least")
        small = (large.join(least, "u").where("v > m").select(F.col("v").alias("u"),
                                                              F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = written(small, "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    radius: int = MAX_DISTANCE) -> DataFrame:
    """Each row's fingerprint ``fp`` and component: the documents reachable over links.

    ``docs`` has doc_id, text and possibly more columns, which are kept unless
    the result has their names; text is dropped. component_id is the smallest
    doc_id of the component, null if it has none, and component_fp its least
    fingerprint, which tells components without ids apart. Null and empty texts
    share fingerprint 0. Repeated rows are links at distance 0.
    """
    docs = docs.select(*quoted(besides(docs, "component_id", "component_fp")))
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                       "fingerprints-distinct")
    roots = connected(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fp")
    rooted = written(distinct.join(roots, "fp", "left")
                     .select("fp", "first_id", F.coalesce("root", "fp").alias("root")),
                     "fingerprints-rooted")
    ids = written(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")),
                  "components")
    classes = written(rooted.join(ids, "root").select(
        "fp", "component_id", F.col("root").alias("component_fp")), "fingerprint-classes")
    return marked.join(classes, "fp")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    Rows without an id come last, and ties are broken by a hash of the row. Of
    equal rows one stays.
    """
    key = text_key(*quoted(docs.columns))
    groups = near_duplicates(docs.select("doc_id", "text", key.alias("key")), shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = written(groups.groupBy("component_fp").agg(F.min(order).alias("first"))
                    .select("first.key.*"), "group-firsts")
    rows = docs.select(F.struct(*quoted(docs.columns)).alias("row"), key.alias("key")).select("row", "key.*")
    one = F.row_number().over(Window.partitionBy("a", "b").orderBy("a", "b"))
    # A merge join leaves the rows placed and sorted by key, so that they move once only.
    return (rows.join(first.hint("merge"), ["a", "b"], "left_semi").withColumn("one", one).where("one = 1")
            .select("row.*"))


def fingerprint_hex(fp: Column) -> Column:
    """16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")
