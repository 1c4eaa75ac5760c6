"""The main text of web pages, by classifying flat blocks of text.

A page is cut into blocks where block-level tags begin or end. Each block is
described by its number of words and its link density (the share of words in
links), by those of its neighbours, and by the kind of element it lies in. A
decision tree trained on a small table of labelled blocks decides which
blocks are main text.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.llm.common import besides, quoted
from eventrail.llm.labelled_pages import LABELLED_PAGES

# Comments, elements without readable text, tags (name and attributes), declarations.
# A quote in a tag opens a value only after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|iframe|svg|object)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_SPACE = re.compile(r"\s+")

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose place matters for the text inside.
CONTAINERS = frozenset("article aside blockquote body details dialog div dl fieldset figure footer form "
                       "header main menu nav ol section table ul".split())
SURROUNDINGS = frozenset("aside dialog footer header menu nav".split())
# Names in class, id or role of something beside the main text. A name may have
# several of these words, and words for a part of a page, but no others: has-sidebar
# and comments-open say something about the page or article that has them.
_BESIDE_WORD = (r"(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banners?|cookies?|consent|"
                r"notices?|alerts?|popups?|modal|sidebars?|menus?|nav(?:bar|igation)?|breadcrumbs?|footers?|"
                r"comments?|disqus|repl(?:y|ies)|share|social|related|newsletter|subscribe|login|search|"
                r"contentinfo|complementary)")
_PART_WORD = (r"(?:area|articles?|bar|block|box|buttons?|container|form|icons?|items?|links?|lists?|main|posts?|"
              r"primary|secondary|section|site|slot|stories|thread|top|unit|widgets?|wrap(?:per)?|\d+)")
_NAMED = re.compile(rf"(?:{_PART_WORD}[-_]+)*{_BESIDE_WORD}(?:[-_]+(?:{_BESIDE_WORD}|{_PART_WORD}))*",
                    re.IGNORECASE)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.IGNORECASE)

BESIDE, UNKNOWN, MAIN = -1, 0, 1


def _named_beside(attributes: str) -> bool:
    """Whether a whole class name, id or role names something beside the main text."""
    return any(_NAMED.fullmatch(name) for m in _NAMES.finditer(attributes)
               for name in (m[1] or m[2] or m[3] or "").split())


def _place(tag: str, attributes: str, around: int, in_form: bool) -> int:
    """Where the text of a container lies, given where the container itself lies."""
    if attributes and (_HIDDEN.search(attributes) or tag not in ("article", "body", "main")
                       and _named_beside(attributes)):
        return BESIDE
    if tag in ("article", "main"):
        return MAIN if around != BESIDE or in_form else BESIDE
    if tag == "form" or tag in SURROUNDINGS and not (tag == "header" and around == MAIN):
        return BESIDE
    return around


def text_blocks(page: str | None) -> list[tuple[str, int, int, int]]:
    """(text, words, words in links, place) of each block that has text, in page order."""
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, int, bool]] = []
    in_link = False

    def end_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            links = min(len(html.unescape(" ".join(linked)).split()), text.count(" ") + 1)
            blocks.append((text, text.count(" ") + 1, links, open_[-1][1] if open_ else UNKNOWN))
        parts.clear()
        linked.clear()

    page, at = page or "", 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            if in_link:
                linked.append(parts[-1])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing = bool(m[2])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = False
        if tag not in CONTAINERS:
            continue
        if not closing:
            place, form = (open_[-1][1], open_[-1][2]) if open_ else (UNKNOWN, False)
            inside = _place(tag, m[4], place, form)
            # A form around a whole page says nothing about an article in it.
            open_.append((tag, inside, tag == "form" or form and inside != MAIN))
        elif any(x[0] == tag for x in open_):
            while open_.pop()[0] != tag:
                pass
    parts.append(page[at:])
    end_block()
    return blocks


def features(blocks: list[tuple[str, int, int, int]]):
    """Per block: words and link density of the previous, this and the next block, and its place."""
    import numpy as np

    own = np.array([(words, links / words) for _, words, links, _ in blocks], dtype=float)
    padded = np.concatenate([np.zeros((1, 2)), own.reshape(-1, 2), np.zeros((1, 2))])
    place = np.array([b[3] for b in blocks], dtype=float).reshape(-1, 1)
    return np.concatenate([padded[:-2], padded[1:-1], padded[2:], place], axis=1)


def grow_tree(x, y, depth: int = 6):
    """A decision tree by Gini impurity: (feature, threshold, lower, upper) or a leaf's class."""
    import numpy as np

    share = y.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (share * (1 - share) * len(y) - 1e-9, None, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[:-1] + values[1:]) / 2:
            low = x[:, f] <= cut
            impurity = sum(s.mean() * (1 - s.mean()) * len(s) for s in (y[low], y[~low]))
            if impurity < best[0]:
                best = (impurity, f, cut)
    _, f, cut = best
    if f is None:
        return bool(share >= 0.5)
    low = x[:, f] <= cut
    return f, float(cut), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def classify(tree, x):
    """The tree's class for each row of ``x``."""
    import numpy as np

    if isinstance(tree, bool):
        return np.full(len(x), tree)
    f, cut, lower, upper = tree
    low = x[:, f] <= cut
    out = np.empty(len(x), dtype=bool)
    out[low], out[~low] = classify(lower, x[low]), classify(upper, x[~low])
    return out


def train_tree(labelled: list[list[tuple[str, bool]]]):
    """Learn from labelled pages, each a list of (markup of one block, is main text)."""
    import numpy as np

    x, y = [], []
    for rows in labelled:
        blocks = text_blocks("".join(markup for markup, _ in rows))
        if len(blocks) != len(rows):
            raise ValueError("each labelled row must hold one block of text")
        x.append(features(blocks))
        y += [main for _, main in rows]
    return grow_tree(np.concatenate(x), np.array(y))


@lru_cache(maxsize=1)
def default_tree():
    return train_tree(LABELLED_PAGES)


def main_text(pages: list[str | None], tree=None) -> list[str]:
    """The main text of each page: its blocks in order, an empty line between them."""
    import numpy as np

    blocks = [text_blocks(page) for page in pages]
    if not any(blocks):
        return [""] * len(pages)
    found = classify(tree or default_tree(), np.concatenate([features(b) for b in blocks]))
    out, at = [], 0
    for page in blocks:
        out.append("\n\n".join(b[0] for b, main in zip(page, found[at:at + len(page)]) if main))
        at += len(page)
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` instead of its html column; empty for null or without main text.

    A column named text is replaced; all others stay, as do repeated rows.
    """
    others = besides(pages, "html", "text")
    schema = pages.select(*quoted(others), F.lit("").alias("text")).schema

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = main_text(part.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(texts, pa.string())],
                    names=[*others, "text"])

    return pages.select("html", *quoted(others)).mapInArrow(extract, schema)
