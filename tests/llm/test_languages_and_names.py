"""Language identification, surrogates, and the whole pipeline."""

import os
import re

from pyspark.sql import functions as F

import corpus_pipeline
from eventrail.llm import circles, langid, surrogates
from eventrail.llm.common import read_corpus
from eventrail.llm.queries import document_languages
from tests.llm.rows import documents, odd_rows


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in read_corpus(spark, folder, "documents").collect()}
    held = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert len(held) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) > 0.95


def test_sample_takes_the_first_of_each_language_by_hash(spark):
    rows = [(i, f"text number {i}", "en" if i % 9 else "fr", "s", 0, *"xxxxx") for i in range(900)]
    frame = documents(spark, rows)
    everything = [(r.lang, r.text) for r in langid.training_sample(frame, 900).collect()]
    some = [(r.lang, r.text) for r in langid.training_sample(frame, 40).collect()]
    assert len(everything) == 900
    assert some == everything[:40] + [x for x in everything if x[0] == "fr"][:40]


def test_languages_of_odd_rows(spark):
    network = langid.train([b"the house and the river " * 9, "où est la forêt déjà ".encode() * 9] * 40,
                           ["en", "fr"] * 40)
    got = langid.identify(documents(spark), network, keep_text=True).collect()
    assert len(got) == len(odd_rows())
    for r in got:
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or ""))
        assert 0 <= r.score <= 1
    assert langid.fit(documents(spark, [])) is None
    assert {r.lang_pred for r in langid.identify(documents(spark), None).collect()} == {"und"}


def test_pipeline_keeps_documents_when_none_is_labelled(spark):
    docs = documents(spark, [(*r[:2], None, *r[3:]) for r in odd_rows()])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(
        r[1] for r in odd_rows() if re.search(r"[^\W\d_]", r[1] or ""))


def test_surrogates_are_consistent_and_distinct(spark):
    # People, numbers and addresses here are made up for the test.
    texts = ["Mrs. Maria Keller (maria.k@example.com, +1 (017) 555-7713) called. Keller left.",
             "MARIA KELLER wrote from 10.20.30.40 about card 4111 1111 1111 1111",
             "Ask John Keller or maria.k@example.com", "Анна Петрова, 2024-05-06", "No names here.",
             None, "", *[f"Mail u{k}@example.com or call 555-{k:04d}" for k in range(300)]]
    rows = [(i, t, *"ab", 0, *"xxxxx") for i, t in enumerate(texts)] * 2
    frame = surrogates.pseudonymise(documents(spark, rows), b"key")
    got = {r.doc_id: r.text for r in frame.collect()}
    assert frame.columns == documents(spark).columns and frame.count() == len(rows)
    assert [got[k] for k in (4, 5, 6)] == [texts[4], None, ""]
    for word in ("Maria", "Keller", "555-7713", "10.20.30.40", "4111", "Петрова", "maria.k"):
        assert not any(word.casefold() in (got[k] or "").casefold() for k in range(4))
    given, family = re.match(r"Mrs\. (\w+) (\w+) \(", got[0]).groups()
    assert got[0].endswith(f"called. {family} left.") and got[1].startswith(f"{given} {family}".upper())
    assert f" {family} or " in got[2] and "2024-05-06" in got[3]
    assert surrogates._GENDER[given] == "f" and re.match(r"[А-Яа-я]+ [А-Яа-я]+,", got[3])
    card = re.search(r"card ([\d ]+)$", got[1])[1]
    assert re.fullmatch(r"\d{4}( \d{4}){3}", card)
    digits = card.replace(" ", "")
    assert surrogates._is_card(digits)
    assert len({got[k].split()[1] for k in range(7, 307)}) == 300
    assert len({got[k].split()[-1] for k in range(7, 307)}) == 300


def test_short_addresses_and_numbers_beside_others_are_found():
    # Addresses and numbers here are made up for the test.
    def found(text):
        return [text[start:end] for start, end, *_ in surrogates.find_entities(text)]

    assert found("Ping 10.0.0.1, 8.8.8.8 or 192.0.2.1.") == ["10.0.0.1", "8.8.8.8", "192.0.2.1"]
    assert found("10.0.0.1 555-1234, not 1.2.3.4.5") == ["10.0.0.1", "555-1234"]
    assert found("Call 555-1234. 2 people") == ["555-1234"]
    assert found("1-800-555-0199 or +49 30.12.34.56") == ["1-800-555-0199", "+49 30.12.34.56"]
    assert found("On 2024-05-06 12:30 it was 3.50 12.99 5.00") == []


def test_every_part_of_a_name_is_replaced(spark):
    # People here are made up for the test.
    texts = ["Herr Juan Carlos García Márquez came. Márquez's dog too.", "Yesterday Xaver Fischer left.",
             "Herr Xaver Huber. The bridge is open, and the river too.", "Johann van Beethoven, John F. Kennedy",
             "Miss The Train, and the bus", "The River rose"]
    frame = documents(spark, [(i, t, *"ab", 0, *"xxxxx") for i, t in enumerate(texts)])
    assert surrogates.corpus_given_names(frame) == {"juan": "m", "xaver": "m"}
    got = {r.doc_id: r.text for r in surrogates.pseudonymise(frame, b"key").collect()}
    left = set(re.findall(r"\w+", " ".join(got.values())))
    assert not left & {"Juan", "Carlos", "García", "Márquez", "Xaver", "Fischer", "Huber", "Beethoven",
                       "Kennedy"}
    assert got[2].endswith(". The bridge is open, and the river too.") and got[5] == texts[5]
    assert got[1].split()[1] == got[2].split()[1]


def test_rare_given_names_are_replaced_also_without_a_title(spark, monkeypatch):
    # People here are made up for the test.
    texts = ["Herr Xaver Huber came.", "Yesterday Xaver Fischer left.", "Dr. Quenna Vale and Ms Quenna Vale",
             "Then Quenna Vale spoke.", "Then Quenna Vale spoke.", "The river rose"]
    frame = documents(spark, [(i, t, *"ab", 0, *"xxxxx") for i, t in enumerate(texts)])
    frequent = sorted((r.doc_id, r.text) for r in surrogates.pseudonymise(frame, b"key").collect())
    monkeypatch.setattr(surrogates, "GATHERED_SHARE", 2)
    assert surrogates.corpus_given_names(frame) == {}
    rare = sorted((r.doc_id, r.text) for r in surrogates.pseudonymise(frame, b"key").collect())
    assert rare == frequent and len(rare) == len(texts)
    assert not {"Xaver", "Fischer", "Quenna", "Vale"} & set(re.findall(r"\w+", " ".join(t for _, t in rare)))


def test_unlisted_given_names_have_different_surrogates(spark):
    # People here are made up for the test.
    people = [(title, f"X{a}{b}{c}{end}") for title, end in (("Frau", "e"), ("Herr", "k"))
              for a in "aeiouy" for b in ("bel", "dor", "fin", "gul", "ras") for c in "aeiou"]
    frame = documents(spark, [(i, f"{t} {n} Keller", *"ab", 0, *"xxxxx")
                              for i, (t, n) in enumerate([*people, ("Frau", "Hannah")])])
    got = {r.doc_id: r.text.split() for r in surrogates.pseudonymise(frame, b"key").collect()}
    assert len({(t, given) for t, given, _ in got.values()}) == len(people) + 1 == 301
    for title, given, _ in got.values():
        listed = surrogates._GENDER.get(given)
        assert listed == surrogates.TITLES[title] if listed else given.endswith(
            "na" if title == "Frau" else "do")


def test_texts_of_a_form_never_share_a_replacement():
    for size in (1, 2, 3, 10, 26, 1_000):
        circle = [circles.next_number(i, size, b"key") for i in range(size)]
        assert sorted(circle) == list(range(size)) and (size == 1 or all(i != x for i, x in enumerate(circle)))
    # All social security numbers of one area, and a short secret in every spelling; made up for the test.
    numbers = [f"5550{i:03d}" for i in range(1_000)]
    assert len({surrogates.surrogate("number", n, b"key") for n in numbers}) == 1_000
    for spellings in (["=====" + c for c in "abcdefghijklmnopqrstuvwxyz"], [f"{i:02x}-___" for i in range(256)]):
        new = [surrogates.surrogate("secret", s, b"key") for s in spellings]
        assert len(set(new)) == len(spellings) and all(a != b for a, b in zip(new, spellings))
    assert re.fullmatch(r"[а-џ.]+@[a-z]+\.ru", surrogates.surrogate("email", "иван.петров@почта.ru".replace(
        "почта", "mail"), b"key"))


def test_values_to_fill_in_and_names_in_all_latin_letters(spark):
    # People and passwords here are made up for the test.
    texts = ["Password: ________", "token = ======", "Mr Jan Dvořák and Herr Łukasz Nowak", "Frau Şule Yıldız",
             "secret=a_____", "Mr Đặng Văn Lâm"]
    docs = documents(spark, [(i, t, *"ab", 0, *"xxxxx") for i, t in enumerate(texts)])
    docs = docs.withColumns({"key": F.lit(1), "later": F.lit("x"), "row": F.lit(2.5)})
    out = surrogates.pseudonymise(docs, b"key")
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and [got[0], got[1]] == texts[:2] and got[4] != texts[4]
    words = set(re.findall(r"\w+", " ".join(got.values())))
    assert not words & {"Jan", "Dvořák", "Łukasz", "Nowak", "Şule", "Yıldız", "Đặng", "Văn", "Lâm"}


def test_pipeline_stages_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for rows in (odd_rows(), []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, docs, folder)
            if name != "packing":
                assert after.columns == docs.columns and after.count() <= docs.count()
                docs = after
        if rows:
            assert {r.doc_id for r in docs.collect()} >= {1, 4, 9, 10}
        assert (after.count() > 0) == bool(rows)


def test_pipeline_runs_over_a_folder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 100
