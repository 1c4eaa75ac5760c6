"""Benchmark passages, license notices and page text."""

import random
import re

from eventrail.llm import contamination, licenses, pagetext
from eventrail.llm.license_texts import LICENSE_TEXTS
from tests.llm.rows import documents, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_passages_equal_a_search_for_every_window(spark):
    item, short = prose(1, 30), "Élan vital, NOW"
    items = [(7, item), (8, short), (8, short), (9, None), (10, "..."), (None, prose(2, 13))]
    texts = [item.upper(), f"{prose(3)} {short.replace(' ', '--')}!", prose(2, 13), None, "", "...",
             " ".join(item.split()[5:17]), f"{prose(4)}\n{' '.join(item.split()[5:20])}, {prose(5)}"]
    rows = [(i, t, *"ab", 0, *"xxxxx") for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    low = lambda s: re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    for block in (1 << 20, 50):  # in one pass, and in several
        found = contamination.find_passages(documents(spark, rows), benchmark, block_bytes=block,
                                            keep_text=True).collect()
        for r in found:
            words, hit, ids = low(r.text), set(), set()
            for item_id, text in items:
                pattern = low(text)
                n = min(13, len(pattern))
                for a in range(len(pattern) - n + 1 if n else 0):
                    for k in range(len(words) - n + 1):
                        if words[k:k + n] == pattern[a:a + n]:
                            hit.update(range(k, k + n))
                            ids.add(item_id)
            assert (r.found.n_words, r.found.n_hit) == (len(words), len(hit))
            assert r.found.item_ids == sorted(ids - {None})
            assert sum(len(low(r.text[a:b])) for a, b in r.found.spans) == len(hit)
        assert len(found) == len(texts)
    none = benchmark.limit(0)
    assert contamination.find_passages(documents(spark, rows), none).where("found.n_hit > 0").count() == 0


def test_windows_of_few_words_that_repeat():
    """Texts of two words meet many windows at once, also across items and at both ends."""
    draw = random.Random(5)
    for window in (1, 2, 3, 4, 7, 13):
        for _ in range(60):
            items = [(i, " ".join(draw.choices("ab", k=draw.randrange(24)))) for i in range(4)]
            words = [w.encode() for w in draw.choices("abc", (6, 6, 1), k=draw.randrange(60))]
            hit, ids = set(), set()
            for item_id, text in items:
                pattern = text.encode().split()
                n = min(window, len(pattern))
                for a in range(len(pattern) - n + 1 if n else 0):
                    for k in range(len(words) - n + 1):
                        if words[k:k + n] == pattern[a:a + n]:
                            hit.update(range(k, k + n))
                            ids.add(item_id)
            ranges, found = contamination.PassageFinder(items, window).find(words)
            assert found == ids and {k for a, b in ranges for k in range(a, b)} == hit
            assert sum(b - a for a, b in ranges) == len(hit)


def test_license_notices_are_found_whole_and_placed(spark):
    texts = [f"{prose(k, 50 + 7 * k)}\n{text}\n{prose(90 + k, 40)}"
             for k, (_, text) in enumerate(LICENSE_TEXTS)]
    texts += [prose(200, 20_000) + " " + LICENSE_TEXTS[2][1], None, "", "MIT", prose(201)]
    rows = [(i, t, *"ab", 0, *"xxxxx") for i, t in enumerate(texts)]
    got = {r.doc_id: r.matches for r in licenses.find_licenses(documents(spark, rows)).collect()}
    for k, (name, text) in enumerate(LICENSE_TEXTS):
        assert {m.license for m in got[k]} == {name}
        start = texts[k].index(text)
        assert min(m.start for m in got[k]) == start
        assert max(m.end for m in got[k]) >= start + 0.9 * len(text) - 2
    n = len(LICENSE_TEXTS)
    assert [m.license for m in got[n]] == ["MIT"] and not any(got[k] for k in range(n + 1, n + 5))


def test_similar_licenses_are_told_apart():
    index = licenses.TemplateIndex(LICENSE_TEXTS)

    def named(text):
        return [m[0] for m in index.find(licenses.split_words(f"{prose(1)} {text} {prose(2)}"))]

    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU "
           "{}General Public License as published by the Free Software Foundation; either version {} of the "
           "License, or (at your option) any later version.")
    for name, words in {"GPL-2.0": ("program", "", "2"), "GPL-3.0": ("program", "", "3"),
                        "AGPL-3.0": ("program", "Affero ", "3"), "LGPL-2.1": ("library", "Lesser ", "2.1"),
                        "LGPL-3.0": ("library", "Lesser ", "3")}.items():
        assert named(gnu.format(*words)) == [name]
    whole = {name: text for name, text in LICENSE_TEXTS if name.startswith("BSD-") and "DISCLAIMED" in text}
    assert named(whole["BSD-2-Clause"]) == ["BSD-2-Clause"]
    assert named(whole["BSD-3-Clause"].replace("the copyright holder nor", "Example Ltd. nor")) == ["BSD-3-Clause"]


def test_article_in_a_page_with_a_sidebar():
    body, beside = prose(1, 40), prose(2, 40)
    page = (f"<body class='has-sidebar'><div class='with-comments'><article class='post comments-open'><p>{body}"
            f"</p><p>Of.</p></article></div><div class='widget sidebar'>{beside}</div></body>")
    assert pagetext.main_text([page]) == [f"{body}\n\nOf."]


def test_main_text_of_pages(spark):
    body = prose(1, 40)
    page = f"""<html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <nav><a href="/">Home</a></nav><div class="ad">{prose(2, 9)}</div><article><h1>A &amp; B</h1>
      <p>{body}<br>more\n  text<p>Of.</p><div class="comments"><p>{prose(3, 30)}</p></div></article>
      <form><p>{prose(4, 20)}</p></form><footer>&copy; x</footer>"""
    # The second page ends inside a tag.
    rows = [(1, page, "old"), (1, page, "old"), (2, "<article><p>a < b</p><p cl", None),
            (3, None, "x"), (None, "", "x"), (4, "<p>" * 20_000, "x")]
    got = pagetext.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    texts = sorted((str(r.page_id), r.text) for r in got.collect())
    whole = f"A & B\n\n{body} more text\n\nOf."
    assert texts == [("1", whole), ("1", whole), ("2", "a < b"), ("3", ""), ("4", ""), ("None", "")]


def test_link_density_decides_inside_an_article():
    body = "Water rose over the old bridge until the morning came and it fell again. " * 3
    lists = "<ul><li><a href='/t'>Tweet</a></li><li><a href='/s'>Share</a></li></ul><p><a href='/n'>Next post</a></p>"
    page = f"<article><p>{body}</p>{lists}</article><footer>Example Press</footer>"
    assert pagetext.main_text([page]) == [body.strip()]
    # The same blocks without links are text.
    plain = page.replace("<a ", "<i ").replace("</a>", "</i>")
    assert pagetext.main_text([plain]) == [f"{body.strip()}\n\nTweet\n\nShare\n\nNext post"]


def test_an_apostrophe_in_a_tag_opens_no_quote():
    page = "<article><p data-by=O'Neill>The bridge won't open today.</p><p title='a > b'>It's shut.</p></article>"
    assert pagetext.main_text([page]) == ["The bridge won't open today.\n\nIt's shut."]


def test_pages_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "page_id long, html string")
    assert pagetext.extract_text(rows).collect() == []


def test_long_comments_and_notices_stay_out():
    long = "I crossed the bridge on foot and the water was high. " * 8
    page = (f"<div class='notice'>{long}</div><div class='notice'>OK</div><article><h1>Flood</h1><p>{long}</p></article>"
            f"<div class='comments'><p>{long}</p><p>Reply</p><p>{long}</p></div><footer>{long}</footer>")
    assert pagetext.main_text([page]) == [f"Flood\n\n{long.strip()}"]
