"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder), where docs is what the previous stage
kept and folder holds the source tables. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.llm import contamination, langid, packing, simhash, surrogates
from eventrail.llm.common import read_corpus, restored, set_aside
from eventrail.llm.queries import DEMONSTRATION_KEY, tokenizer_file
from eventrail.sinks.tables import written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter.

    If no document is labelled, there is nothing to learn languages from; these rules still hold.
    """
    network = langid.fit(docs.select("doc_id", "text", "lang"))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = langid.identify(set_aside(docs), network, keep_text=True)
    return restored(found.where(F.col("lang_pred") != langid.UNDETERMINED), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.first_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    found = contamination.find_passages(set_aside(docs), read_corpus(spark, folder, "benchmark"),
                                        keep_text=True)
    return restored(found.where(~contamination.is_contaminated()), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data; n_chars follows the new text."""
    safe = surrogates.pseudonymise(docs, DEMONSTRATION_KEY)
    return safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as sequences of one length."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("known language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read by the next."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
