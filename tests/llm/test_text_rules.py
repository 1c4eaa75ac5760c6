"""Repetition rules and secrets against plain Python on the same rows."""

import re
from collections import Counter

from eventrail.llm import credentials, linefreq
from tests.llm.rows import documents, odd_rows, prose


def with_texts(texts, hosts=None):
    return [(i, t, "en", hosts[i] if hosts else "s", 0, *"xxxxx") for i, t in enumerate(texts)]


def test_repetition_counts(spark):
    texts = [r[1] for r in odd_rows()] + [
        "a b c d e a b c d e", "a a a a a a a", "x\nx\n \n\ny\nx", "# $ a|b\x0b<c>", "a b c d e",
        "\x85 \xa0 a", " ".join("abcde" * 3 + "fgh")]
    rows = with_texts(texts)
    got = linefreq.quality(documents(spark, rows).withColumnRenamed("source", "host")).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1
                    for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text))), text[:50]
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert len(got) == len(texts)


def test_documents_of_common_lines_are_rejected(spark):
    notice = prose(99, 40)
    texts = [f"{notice}\n{prose(k, 5)}" for k in range(8)] + [
        f"{notice.upper()}\n{prose(50, 60)}"] + [prose(100 + k, 40) for k in range(5)]
    hosts = ["hot"] * len(texts)
    texts.append(f"{notice}\n{prose(70, 5)}")
    hosts.append("other")  # the line is rare on this host
    frame = documents(spark, with_texts(texts, hosts)).withColumnRenamed("source", "host")
    got = {r.doc_id: r for r in linefreq.quality(frame, min_documents=5).collect()}
    assert [k for k in got if not got[k].kept] == [k for k in got if k < 8]
    assert got[8].n_common_words == 40 and got[14].n_common_words == 0


def test_long_lines_are_common_on_a_host_of_any_size(spark):
    notice = prose(99, 40)
    texts = [f"{notice}\nread more here\n{prose(k, 5)}" for k in range(30)] + [
        prose(100 + k, 12) for k in range(2_000)]
    frame = documents(spark, with_texts(texts)).withColumnRenamed("source", "host")
    got = {r.doc_id: r for r in linefreq.quality(frame).collect()}
    assert {got[k].n_common_words for k in range(30)} == {40}
    assert [k for k in sorted(got) if not got[k].kept] == list(range(30))


def test_secrets_and_linked_parts(spark):
    # All credentials here are made up for the test.
    key, random_part = "AKIA" + "Q7" * 10, "Zx9" * 8
    texts = ["secret=token:abcdefgh", "Password: 'hunter22' é token=abc", "ab12" * 7, key, None, "",
             f"user = someone {random_part}", f"user = someone {'. ' * 400}{random_part}",
             f"https://db.example.com/x account: ops1 then {random_part}",
             "https://db.example.com/x alone", f"𝔘 api_key={'0f' * 16}"]
    got = {r.doc_id: r for r in credentials.find_secrets(documents(spark, with_texts(texts)))
           .collect()}
    kinds = credentials.KINDS
    for i, text in enumerate(texts):
        wanted = sorted((m.start(), k, m.end()) for k, kind in enumerate(kinds) if kind.strong
                        for m in re.finditer(kind.pattern, text or "")
                        if len(m[kind.group]) >= kind.length)
        assert [tuple(s) for s in got[i].strong] == wanted
    names = {i: [kinds[s.kind].name for s in got[i].spans] for i in got}
    assert names[6] == ["user", "random"] and names[7] == [] and names[9] == []
    assert names[8] == ["endpoint", "user", "random"]
    assert credentials.find_secrets(documents(spark, [])).count() == 0
