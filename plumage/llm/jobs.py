"""The corpus operators applied to the tables of a dataset folder.

Each job is ``fn(spark, folder) -> DataFrame`` and covers its whole table.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm import (byte_bpe, capture_index, language_codes, main_text, metric_join, ngram_join, packing,
                         quality_votes, rule_ensemble, token_files, url_templates)
from plumage.llm.tables import written
from plumage.llm.text_stats import STATS, with_text_stats

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SITE_RULES = (url_templates.Rule("block", "net/"), url_templates.Rule("allow", "example.net/en/"),
              url_templates.Rule("block", "example.com/de/"), url_templates.Rule("allow", "org/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and read all records back through the capture index."""
    pages = _table(spark, folder, "pages")
    entries = capture_index.write_archives(capture_index.mark_revisits(pages))
    keys = pages.select(capture_index.capture_key().alias("key"))
    found = capture_index.find_captures(capture_index.build_index(entries), keys)
    return capture_index.read_captures(found, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by the site rules, else by its host's path templates."""
    return url_templates.judge_urls(_table(spark, folder, "pages"),
                                    url_templates.looks_like_junk(F.col("html")), SITE_RULES)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-duplicate embeddings of one label and keep the first of each component."""
    return metric_join.link_vectors(_table(spark, folder, "embeddings"))


def token_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    directory = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))
    return token_files.read_token_files(directory, with_ids=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in fixed-size training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them and return digests of both."""
    ranks = tokenizer_file(BYTE_RANKS)
    return byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks), ranks)


def document_stats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text statistics of every document, written once for repeated use."""
    return written(with_text_stats(docs.select("doc_id", "text")).select("row.doc_id", *STATS), "text-stats")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the voted quality rules keep it."""
    scored = quality_votes.score_quality(document_stats(_table(spark, folder, "documents")))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 90% of their 3-word n-grams, directly or by a chain."""
    return ngram_join.group_similar(_table(spark, folder, "documents"), words=3, percent=90)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: one third by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a rule ensemble learned from labels that are not held out."""
    stats = document_stats(_table(spark, folder, "documents"))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = rule_ensemble.fit_rules(stats.join(labels.where(~is_held_out(F.col("doc_id"))), "doc_id"))
    score = model.score()
    return stats.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                        (score >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from those whose language is known and not held out (a fifth)."""
    docs = _table(spark, folder, "documents")
    # A row without an id is never learned from.
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    found = language_codes.identify_languages(docs, language_codes.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
