"""The corpus operators over the tables of a data folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.llm import (contamination, credentials, filteraudit, langid, licenses, linededup, linefreq,
                           manifest, packing, pagetext, simhash, surrogates, tokenfile)
from eventrail.llm.common import ascii_lower, read_corpus
from eventrail.session import scratch_path

# Surrogates can be linked to originals by whoever has the key: give an own one for real data.
DEMONSTRATION_KEY = b"eventrail demonstration"


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data_surrogates(spark: SparkSession, folder: str,
                             secret: bytes = DEMONSTRATION_KEY) -> DataFrame:
    """Every document with keyed surrogates in place of personal data."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return surrogates.pseudonymise(docs, secret)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, with its length in code points."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    return pagetext.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def linked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the plain ones, and all spans."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")

    def count(kind: str) -> Column:
        place = [k.name for k in credentials.KINDS].index(kind)
        return F.size(F.filter("strong", lambda s: s.kind == place)).cast("long").alias(f"n_{kind}")

    return credentials.find_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(credentials.span_text(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        credentials.span_text(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: the licenses named, and where each notice stands."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    named = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.license)))
    return licenses.find_licenses(docs).select("doc_id", named.alias("licenses"), "matches")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", simhash.fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to ORC files; read back each one's place and checksum."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    path = tokenfile.write_tokens(docs, tokenizer_file(tokenizer_dir), scratch_path(spark, "tokens"))
    return tokenfile.token_checksums(spark, path)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' token pieces packed into sequences of 2,048 tokens."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file(tokenizer_dir)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a fifth of them is held out from training."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = langid.held_out(F.col("doc_id"))
    network = langid.fit(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = langid.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark passages, and whether it is contaminated."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_corpus(spark, folder, "benchmark"))
    ids = F.sort_array(F.transform("found.item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"), "found.spans")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it is kept; a source is a host."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("host"))
    return linefreq.quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_common_words")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, by language."""
    docs = read_corpus(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    masks = filteraudit.failure_masks(docs, read_corpus(spark, folder, "labels"))
    return filteraudit.audit_orders(spark, masks, "ABCDE")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, and its check of a copy in which a third were altered.

    The altered copy has the capitals A-Z of some documents in lower case.
    """
    docs = read_corpus(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return manifest.field_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", F.col("lang").alias("group"), leaf(F.col("text")).alias("leaf"),
                         F.when(altered, leaf(ascii_lower(F.col("text")))).alias("altered_leaf"))
    return (manifest.build(leaves)
            .withColumn("folded_root", manifest.folded(F.coalesce("altered_leaf", "leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", manifest.proof(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share: counts and a digest."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return linededup.deduplicate(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
