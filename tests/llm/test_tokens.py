import random
import zlib

import numpy as np
import pytest

from eventrail.llm import packing, tokenfile, tokens
from eventrail.llm.queries import tokenizer_file
from tests.llm.rows import documents, odd_rows


@pytest.fixture(scope="module")
def whole():
    """Ids of a whole text, straight from the tokenizer, with the end id."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_cached_encoding_equals_whole_texts(whole, monkeypatch):
    rng = random.Random(1)
    marks = ["a", "b", "é", "Ω", " ", "  ", "\n", "'s", "'", "1", ".", "!", "\t", "\xa0", "日", "-"]
    texts = ["", " ", "a ", "x <|endoftext|> y", "a.\n\nB c"] + [
        "".join(rng.choices(marks, k=rng.randint(0, 30))) for _ in range(3000)]
    for entries in (1_000_000, 60):
        monkeypatch.setattr(tokens, "CACHE_ENTRIES", entries)
        encoder = tokens.CachedEncoder(tokenizer_file())
        for text in texts:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(text)[:-1]


def test_token_files_round_trip(spark, tmp_path, whole):
    path = tokenfile.write_tokens(documents(spark), tokenizer_file(), str(tmp_path / "tokens"))
    got = sorted(tokenfile.token_checksums(spark, path).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted(
        (str(r[0]), len(whole(r[1])), checksum(whole(r[1]))) for r in odd_rows())
    one = tokenfile.read_tokens(spark, path).where("doc_id = 10").collect()
    assert [r.ids for r in one] == [whole("one")]
    empty = tokenfile.write_tokens(documents(spark, []), tokenizer_file(), str(tmp_path / "none"))
    assert tokenfile.token_checksums(spark, empty).count() == 0


def test_starts_follow_the_number_of_a_file(spark, tmp_path):
    """Files of many tasks, of which one wrote two."""
    rows = {"part-99999-x-c000": [(1, 0, 2), (2, 2, 1)], "part-99999-x-c001": [(3, 3, 4)],
            "part-100000-x-c000": [(4, 0, 3)]}
    for name, documents_ in rows.items():
        frame = spark.createDataFrame([(i, start, n, [7] * n) for i, start, n in documents_], tokenfile.FILE_COLUMNS)
        frame.coalesce(1).write.orc(str(tmp_path / name))
        written = next((tmp_path / name).glob("*.orc"))
        (tmp_path / "all").mkdir(exist_ok=True)
        (tmp_path / "all" / f"{name}.orc").write_bytes(written.read_bytes())
    got = tokenfile.token_checksums(spark, str(tmp_path / "all")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(1, 0, 2), (2, 2, 1), (3, 3, 4), (4, 7, 3)]


def test_packing_keeps_every_piece(spark, whole):
    got = packing.pack_pieces(packing.token_pieces(documents(spark), tokenizer_file(), 64), 64)
    rows = got.collect()
    wanted = []
    for r in odd_rows():
        ids = whole(r[1])
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        wanted += [(str(r[0]), k, a, b - a, checksum(ids[a:b]))
                   for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), *r[1:5]) for r in rows) == sorted(wanted)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    nothing = packing.token_pieces(documents(spark, []), tokenizer_file())
    assert packing.pack_pieces(nothing).count() == 0


def test_bin_completion_saves_a_sequence_over_best_fit():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # 6+4, 5+5, 4+3+3
    assert len(packing.complete_bins(lengths, 10)) == 3
    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 20]
    found = packing.complete_bins(lengths, 100)
    assert sorted(sum(found, [])) == sorted(lengths) and len(found) == 2
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randint(1, 50) for _ in range(40)]
        found = packing.complete_bins(lengths, 50, 2_000)
        assert sorted(sum(found, [])) == sorted(lengths)
        assert max(map(sum, found)) <= 50 and len(found) <= len(packing.best_fit(lengths, 50))


def fewest(lengths, capacity):
    """The fewest sequences, by trying every place for every length."""
    best = len(lengths)

    def place(rest, room):
        nonlocal best
        if len(room) >= best:
            return
        if not rest:
            best = len(room)
            return
        for k in {r: k for k, r in enumerate(room) if r >= rest[0]}.values():
            place(rest[1:], [*room[:k], room[k] - rest[0], *room[k + 1:]])
        place(rest[1:], [*room, capacity - rest[0]])
    place(sorted(lengths, reverse=True), [])
    return best


def test_small_lists_take_as_few_sequences_as_possible():
    assert len(packing.complete_bins([10, 10, 10, 8, 6, 6, 4, 3, 3], 20)) == 3
    rng = random.Random(3)
    for _ in range(400):
        lengths = [rng.randint(1, 14) for _ in range(rng.randint(1, 10))]
        assert len(packing.complete_bins(lengths, 20)) == fewest(lengths, 20), lengths
