"""Personal data in texts replaced by keyed look-alikes.

Found entities are reduced to a canonical form, so that one person, number or
address is one entity however it is written. Each entity of the corpus gets
one surrogate, derived from a secret key, of the same type, script, gender
and form. In the text, it takes the punctuation and case of what it replaces.

Numbers, addresses and secrets stand on keyed circles (:mod:`eventrail.llm.circles`), which
keep them apart by themselves. Names have no fixed form, so theirs are made up and checked
against each other and against the names of the corpus; one that collides is drawn again.
Made-up names are so many that few do. Each task therefore works the first draws out for
itself, and only texts with a later one are joined with their surrogates.
"""

from __future__ import annotations

import hmac
import re
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrail.llm.circles import next_number, next_text
from eventrail.llm.common import quoted, text_key
from eventrail.llm.names import GIVEN_ENDINGS, GIVEN_NAMES, PARTICLES, SYLLABLES, TITLES
from eventrail.sinks.tables import written

_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,24}")
_IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])")
# A run of digits with the marks that phone, card and id numbers are written with.
_NUMBER = re.compile(r"(?<![\w.+(-])[+(]?\d(?:[ ./()-]{0,3}\d){6,}(?![\w-])")
# Four numbers of a phone number with a country code look the same.
_IPV4 = re.compile(r"\d(?<![\w.]\d)(?<!\+\d \d)(?<!\+\d\d \d)(?<!\+\d\d\d \d)\d{0,2}(?:\.\d{1,3}){3}"
                   r"(?!\w|\.\d)")
_PHONE = re.compile(r"\+\d[\d ./()-]*|\(\d+\)[\d ./-]*|0\d[\d ./()-]*|\d{2,4}(?:[ ./-]\d{2,4}){2,}"
                    r"|\d{3}[ .-]\d{4}|1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}")
_DATE = re.compile(r"\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}[./-]\d{1,2}[./-]\d{1,2}(?: \d{2})?")
_SOCIAL = re.compile(r"\d{3}-\d{2}-\d{4}")
# Where a run of digits may hold two numbers.
_CUT = re.compile(r"(?<=\d)(?![./]\d)[ ./()-]+?(?=[(]?\d)")
_SECRET = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                     r"([A-Za-z0-9+/_.=-]{6,})")
_BLOCKS = [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0x400, 0x530)]
_OTHERS = [c for c in map(chr, _BLOCKS) if c.isalpha()]
_UPPER = f"[A-Z{''.join(filter(str.isupper, _OTHERS))}]"
_LETTER = f"[A-Za-z{''.join(_OTHERS)}]"


def _capital(upper: str, letter: str) -> str:
    """Two letters or more, also O'Neill and Jean-Luc, without the 's of a possessive."""
    return rf"{upper}(?:{letter}+|(?=['-]{letter}))(?:['-](?!s\b){letter}+)*"


def _between(upper: str) -> str:
    """Initials and small words inside a name."""
    return rf"(?:(?:{upper}\.?|{'|'.join(PARTICLES)}) ){{0,4}}"


_CAPITAL = _capital(_UPPER, _LETTER)
# Only a title may end in a full stop; after other words it ends the sentence.
_STOP = "|".join(rf"(?<=\b{title})\." for title in TITLES)
_NAMES = re.compile(rf"{_CAPITAL}(?:(?:{_STOP})? {_between(_UPPER)}{_CAPITAL})+")
_CAPITALISED = re.compile(rf"(?<!\w){_CAPITAL}")
_GENDER = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names}
_LISTED = {name.casefold(): gender for name, gender in _GENDER.items()}

# What a text must have to hold any entity, for Spark; others are passed on unread.
_JAVA = r"\p{Lu}", r"\p{L}"
TRIGGER = rf"@|\d[ ./()-]{{0,3}}\d|[:=]|{_capital(*_JAVA)}\.? {_between(_JAVA[0])}{_capital(*_JAVA)}"
TITLED = rf"(?:{'|'.join(TITLES)})\.? {_JAVA[0]}"

# Every task knows the gathered given names that have at least this share of the names after
# titles. They are at most 100,000, whatever the size of the corpus; texts are joined with the rest.
GATHERED_SHARE = 1e-5

Entity = tuple[int, int, str, str]


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "latin"


def _in_lower_case(word: str, text: str) -> bool:
    """Whether a text also has the word as an ordinary one."""
    lower = word.lower()
    return lower in text and re.search(rf"\b{re.escape(lower)}\b", text) is not None


def _after_titles(words: list[str]) -> tuple[list[str], str]:
    """The words after the titles that a name begins with, and the gender these tell."""
    gender = ""
    while words and words[0] in TITLES:
        gender, words = gender or TITLES[words[0]], words[1:]
    return words, gender


def titled_given_names(text: str) -> Iterator[tuple[str, str, bool]]:
    """(name, gender or "", also an ordinary word here) of each given name after a title."""
    for m in _NAMES.finditer(text):
        words = _CAPITALISED.findall(m[0])
        while words and words[0] not in TITLES:
            words = words[1:]
        words, gender = _after_titles(words)
        if len(words) > 1:
            yield words[0].casefold(), gender, _in_lower_case(words[0], text)


def _unlisted_words(text: str, given: dict[str, str]) -> set[str]:
    """The words of possible names in a text, in lower case, that are neither listed nor in ``given``."""
    words = {w for m in _NAMES.finditer(text) for w in _CAPITALISED.findall(m[0]) if w not in TITLES}
    return {key for key in map(str.casefold, words) if key not in _LISTED and key not in given}


def _name_parts(text: str, given: Mapping[str, str]) -> Iterator[Entity]:
    """All parts of names after a title or a given name, and where they recur alone."""
    known: dict[str, str] = {}

    def is_given(word: str) -> bool:
        key = word.casefold()
        return key in _LISTED or key in given and not _in_lower_case(word, text)

    for m in _NAMES.finditer(text):
        words = _CAPITALISED.findall(m[0])
        while words and words[0] not in TITLES and not is_given(words[0]):
            words = words[1:]
        titled = bool(words) and words[0] in TITLES
        words, gender = _after_titles(words)
        if len(words) < 2 - titled:
            continue
        for k, word in enumerate(words):
            key = word.casefold()
            if word in TITLES:
                continue
            if k < len(words) - 1 and (key in _LISTED or key in given or k == 0 and gender):
                known[key] = f"given-{_LISTED.get(key, given.get(key, gender))}"
            else:
                known.setdefault(key, "surname")
    if known:
        for m in _CAPITALISED.finditer(text):
            if kind := known.get(m[0].casefold()):
                yield m.start(), m.end(), kind, m[0].casefold()


def _number_form(run: str) -> str | None:
    """What a run of digits and marks is as a whole: a number to replace, a date, or neither."""
    if _DATE.fullmatch(run):
        return "date"
    n_digits = sum(map(str.isdigit, run))
    if n_digits >= 12 or n_digits >= 7 and _PHONE.fullmatch(run) or _SOCIAL.fullmatch(run):
        return "number"
    return None


def _numbers(text: str, start: int, end: int) -> Iterator[Entity]:
    """The numbers in a run of digits: the run itself, or else its longest parts that have a form.

    Parts are not cut at a point or slash between digits, as in prices.
    """
    groups = [start, *(m.end() for m in _CUT.finditer(text, start, end))]
    ends = [*(m.start() for m in _CUT.finditer(text, start, end)), end]
    first = 0
    while first < len(groups):
        for last in range(len(ends) - 1, first - 1, -1):
            part = text[groups[first]:ends[last]]
            if form := _number_form(part):
                if form == "number":
                    yield groups[first], ends[last], "number", re.sub(r"\D", "", part)
                first = last
                break
        first += 1


def find_entities(text: str | None, given: Mapping[str, str] | None = None) -> list[Entity]:
    """(start, end, kind, canonical form) of the personal data in a text, without overlaps.

    ``given`` has further given names in lower case, with their gender.
    """
    text = text or ""
    found: list[Entity] = []
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    if ":" in text or "=" in text:
        found += [(*m.span(1), "secret", m[1]) for m in _SECRET.finditer(text) if any(map(str.isalnum, m[1]))]
    found += [(*m.span(), "iban", m[0].replace(" ", "")) for m in _IBAN.finditer(text)]
    found += [(*m.span(), "ipv6", m[0].lower()) for m in _IPV6.finditer(text)]
    addresses = [(*m.span(), "ipv4", m[0]) for m in _IPV4.finditer(text)
                 if max(map(int, m[0].split("."))) < 256]
    found += addresses
    # An address ends the run of digits before it.
    rest = _IPV4.sub(lambda m: "\n" * len(m[0]), text) if addresses else text
    for m in _NUMBER.finditer(rest):
        found += _numbers(rest, *m.span())
    found += _name_parts(text, given or {})
    out: list[Entity] = []
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if not out or entity[0] >= out[-1][1]:
            out.append(entity)
    return out


def _choices(secret: bytes, *what: object) -> Callable[[int], int]:
    """Keyed draws: each call gives a number below its argument."""
    state = hmac.digest(secret, "\0".join(map(str, what)).encode("utf-8", "replace"), "sha256")

    def draw(below: int) -> int:
        nonlocal state
        state = hmac.digest(secret, state, "sha256")
        return int.from_bytes(state[:8], "big") % below
    return draw


def _is_card(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    if len(digits) < 13:
        return False
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_hex(text: str) -> bool:
    return re.fullmatch(r"[0-9a-f]+", text) is not None


def is_name(kind: str) -> bool:
    return kind == "surname" or kind.startswith("given-")


@lru_cache(100_000)
def surrogate(kind: str, key: str, secret: bytes, attempt: int = 0) -> str:
    """The surrogate of an entity in its canonical form; names have one for each ``attempt``."""
    circle = hmac.digest(secret, kind.encode(), "sha256")
    if is_name(kind):
        script, gender = _script(key), kind[6:] if kind != "surname" else ""
        if kind != "surname" and key in _LISTED:
            # A keyed circle of names: each stands for the one before it.
            names = sorted((n.casefold() for n in GIVEN_NAMES[script, gender]),
                           key=lambda n: hmac.digest(secret, n.encode(), "sha256"))
            return names[(names.index(key) + 1) % len(names)]
        draw = _choices(secret, kind, key, attempt)
        syllables = ["".join(part[draw(len(part))] for part in SYLLABLES[script]) for _ in range(2 + attempt // 2)]
        first, vowels, _ = SYLLABLES[script]
        ending = GIVEN_ENDINGS.get((script, gender)) or first[draw(len(first))] + vowels[draw(len(vowels))]
        return "".join(syllables) + ending
    if kind == "email":
        name, _, domain = key.rpartition("@")
        host, _, top = domain.rpartition(".")
        return f"{next_text(name, circle)}@{next_text(host, circle)}.{top}"
    if kind == "ipv4":
        number = int.from_bytes(bytes(map(int, key.split("."))), "big")
        return ".".join(map(str, next_number(number, 1 << 32, circle).to_bytes(4, "big")))
    if kind == "ipv6":
        return next_text(key, circle, [c if c == ":" else "0123456789abcdef" for c in key])
    if kind == "iban":
        return key[:2] + next_text(key[2:], circle)
    if kind == "number":
        # Any digit may mean a region or a type, but a leading zero stays one.
        first = "0" if key[0] == "0" else "123456789"
        return next_text(key, circle, [first, *["0123456789"] * (len(key) - 1)], _is_card)
    return next_text(key, circle, ["0123456789abcdef"] * len(key) if _is_hex(key) else None, _is_hex)


def _dressed(original: str, kind: str, new: str) -> str:
    """``new`` with the punctuation and case of the original."""
    if kind in ("number", "iban"):
        rest = iter(new)
        return "".join(next(rest) if c.isalnum() else c for c in original)
    if kind.startswith("given-") or kind == "surname":
        return new.upper() if original.isupper() else new.title()
    if kind == "email" and original.isupper():
        return new.upper()
    return new


def replace_entities(text: str, secret: bytes, later: dict[tuple[str, str], str] | None = None,
                     given: Mapping[str, str] | None = None) -> str:
    """``text`` with each entity's surrogate in its place: that in ``later``, or its first one."""
    out, at = [], 0
    for start, end, kind, key in find_entities(text, given):
        new = (later or {}).get((kind, key)) or surrogate(kind, key, secret)
        out += [text[at:start], _dressed(text[start:end], kind, new)]
        at = end
    return "".join(out) + text[at:]


def gathered_given_names(texts: DataFrame) -> tuple[dict[str, str], DataFrame]:
    """Given names that follow a title anywhere in ``texts`` (text), with their gender.

    The frequent ones (``GATHERED_SHARE``) are a dictionary, the others a table (name, gender).
    Words that most of these texts also have in lower case are left out, as in
    'Miss The Train'. Of both genders, the more frequent one counts.
    """
    def titled(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [r for t in batch.column("text") for r in set(titled_given_names(t.as_py()))]
            names, genders, ordinary = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(genders, pa.string()),
                 pa.array(ordinary, pa.bool_())], names=["name", "gender", "ordinary"])

    f, m = (F.count_if(F.col("gender") == g) for g in "fm")
    found = written(texts.where(F.col("text").rlike(TITLED)).select("text")
             .mapInArrow(titled, "name string, gender string, ordinary boolean")
             .groupBy("name").agg(
                 F.when(f + m == 0, "").when(f >= m, "f").otherwise("m").alias("gender"),
                 F.count(F.lit(1)).alias("n"),
                 (2 * F.count_if("ordinary") < F.count(F.lit(1))).alias("is_name")), "given-names")
    least = (found.agg(F.sum("n")).first()[0] or 0) * GATHERED_SHARE
    names = found.where("is_name")
    return ({r.name: r.gender for r in names.where(F.col("n") >= least).collect()},
            names.where(F.col("n") < least).select("name", "gender"))


def corpus_given_names(texts: DataFrame) -> dict[str, str]:
    """The frequent ones of :func:`gathered_given_names`."""
    return gathered_given_names(texts)[0]


def rare_names_by_text(texts: DataFrame, given: dict[str, str], rare: DataFrame) -> DataFrame:
    """(key, rare) of the ``texts`` (text, key) with names of ``rare``: these, with their gender."""
    def words(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [(i, word) for i, t in enumerate(batch.column("text"))
                    for word in _unlisted_words(t.as_py(), given)]
            at, found = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(at, pa.int64())), pa.array(found, pa.string())],
                names=["key", "name"])

    return (texts.mapInArrow(words, "key struct<a: long, b: long>, name string").join(rare, "name").distinct()
            .groupBy("key").agg(F.collect_list(F.struct("name", "gender")).alias("rare")))


def _with_rare(given: dict[str, str], rare: list[dict[str, str]] | None) -> Mapping[str, str]:
    return ChainMap({r["name"]: r["gender"] for r in rare}, given) if rare else given


def later_surrogates(names: DataFrame, secret: bytes) -> DataFrame:
    """(kind, entity, surrogate) of the names that can't have their first surrogate.

    A surrogate that is itself a name of the corpus, or already taken, is refused; of
    several names that drew the same one, the first in order keeps it. The others draw
    again, from longer names each time. Listed given names have a circle of their own.
    """
    def draw(attempt: int):
        def run(batches):
            import pyarrow as pa

            for batch in batches:
                kinds, keys = (batch.column(c).to_pylist() for c in ("kind", "entity"))
                drawn = [surrogate(k, e, secret, attempt) for k, e in zip(kinds, keys)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("kind"), batch.column("entity"), pa.array(drawn, pa.string())],
                    names=["kind", "entity", "surrogate"])
        return run

    columns = "kind string, entity string, surrogate string"
    originals = names.select("kind", F.col("entity").alias("surrogate"))
    waiting = names.where(~(F.col("kind").startswith("given-") & F.col("entity").isin(*_LISTED)))
    taken, rounds = originals, []
    while not waiting.isEmpty():
        drawn = written(waiting.mapInArrow(draw(len(rounds)), columns), "names-drawn")
        kept = written(drawn.join(taken, ["kind", "surrogate"], "left_anti")
                       .groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
                       .select("kind", "entity", "surrogate"), "names-kept")
        rounds.append(kept)
        taken = taken.union(kept.select("kind", "surrogate"))
        waiting = written(waiting.join(kept, ["kind", "entity"], "left_anti"), "names-waiting")
    later = names.sparkSession.createDataFrame([], columns)
    for kept in rounds[1:]:
        later = later.union(kept)
    return later


def pseudonymise(docs: DataFrame, secret: bytes) -> DataFrame:
    """``docs`` with surrogates for the personal data in its text column.

    The same entity has the same surrogate in every document, and different
    entities have different ones. Null and empty texts, and texts without
    personal data, stay as they are; so do all other columns, whatever their names, and
    the number of rows. Texts are matched with surrogates by content, so repeated rows and
    missing ids do no harm. Values without a letter or digit, such as a line to fill in
    after "Password:", are no personal data.
    """
    may_hold = F.coalesce(F.col("text").rlike(TRIGGER), F.lit(False))
    key = text_key(F.col("text"))
    given, infrequent = gathered_given_names(docs)
    texts = docs.where(may_hold).select("text", key.alias("key"))
    rare = None if infrequent.isEmpty() else written(rare_names_by_text(texts, given, infrequent), "rare-names")

    def with_rare(rows: DataFrame) -> DataFrame:
        if rare is None:
            return rows.withColumn("rare", F.lit(None).cast("array<struct<name: string, gender: string>>"))
        return rows.join(rare, "key", "left")

    def names(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [(i, *name) for i, (t, others) in enumerate(zip(batch.column("text"), batch.column("rare")))
                    for name in dict.fromkeys((k, e) for *_, k, e in find_entities(
                        t.as_py(), _with_rare(given, others.as_py())) if is_name(k))]
            at, kinds, keys = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(at, pa.int64())), pa.array(kinds, pa.string()),
                 pa.array(keys, pa.string())], names=["key", "kind", "entity"])

    held = written(with_rare(texts).mapInArrow(
        names, "key struct<a: long, b: long>, kind string, entity string"), "names")
    later = later_surrogates(written(held.select("kind", "entity").distinct(), "distinct-names"), secret)
    by_text = written(held.distinct().join(later, ["kind", "entity"]).groupBy("key").agg(
        F.collect_list(F.struct("kind", "entity", "surrogate")).alias("later")), "later-surrogates")

    columns = docs.columns

    def rewrite(batches):
        import pyarrow as pa

        for batch in batches:
            row = dict(zip(columns, batch.column("row").flatten()))
            row["text"] = pa.array([
                replace_entities(text.as_py(), secret,
                                 {(r["kind"], r["entity"]): r["surrogate"] for r in later.as_py() or ()},
                                 _with_rare(given, others.as_py()))
                for text, later, others in zip(row["text"], batch.column("later"), batch.column("rare"))],
                pa.string())
            yield pa.RecordBatch.from_arrays(list(row.values()), names=columns)

    found = with_rare(docs.where(may_hold).select(F.struct(*quoted(columns)).alias("row"), key.alias("key"))
                      .join(by_text, "key", "left")).select("row", "later", "rare")
    return docs.where(~may_hold).union(found.mapInArrow(rewrite, docs.schema))
