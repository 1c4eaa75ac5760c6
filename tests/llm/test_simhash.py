import numpy as np
import xxhash

from eventrail.llm import simhash
from tests.llm.rows import documents, odd_rows


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, radius):
    label = list(range(len(fps)))
    for a in range(len(fps)):
        for b in range(a):
            if (int(fps[a]) ^ int(fps[b])).bit_count() <= radius and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_bit_sliced_labels_equal_pairwise_distances():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    fps = np.array([int(c) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 5))))
                    for c in np.repeat(centres, 15)], dtype=np.uint64)
    for radius in range(4):
        got = simhash.linked_labels(np.zeros(len(fps), np.int64), fps, radius)
        assert got.tolist() == components(fps, radius)


def test_links_connect_large_buckets_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_PART", 16)
    rng = np.random.default_rng(5)
    fps = np.unique([0x0F0F << 40 ^ sum(1 << int(b) for b in set(rng.integers(0, 64, 2)))
                     for _ in range(150)]).astype(np.uint64)
    frame = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    found = simhash.connected(simhash.fingerprint_links(frame)).collect()
    wanted = components(fps, 3)
    roots = {int(x): int(x) for x in fps.view(np.int64)} | {r.node: r.root for r in found}
    got = [roots[int(x)] for x in fps.view(np.int64)]
    assert len(set(zip(got, wanted))) == len(set(got)) == len(set(wanted))


def test_groups_of_odd_rows(spark):
    rows = odd_rows()
    got = simhash.near_duplicates(documents(spark)).collect()
    fps = [plain_fingerprint(r[1]) for r in rows]
    label = components(fps, 3)
    least = {x: min((r[0] for r, y in zip(rows, label) if x == y and r[0] is not None), default=None)
             for x in label}
    wanted = sorted(((r[0], f, least[x]) for r, f, x in zip(rows, fps, label)), key=str)
    assert sorted(((r.doc_id, r.fp % (1 << 64), r.component_id) for r in got), key=str) == wanted

    kept = simhash.first_of_each_group(documents(spark))
    assert kept.columns == documents(spark).columns
    assert sorted((plain_fingerprint(r.text) for r in kept.collect())) == sorted(
        fps[x] for x in set(label))
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_texts_move_once_when_copies_are_dropped(spark):
    plan = simhash.first_of_each_group(documents(spark))._jdf.queryExecution().executedPlan().toString()
    moved = plan.split("Window ")[1].split("\n")
    assert sum("Exchange" in line for line in moved) == 2  # the rows, and the keys of those that stay
