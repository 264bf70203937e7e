"""From raw documents to packed training sequences.

Each stage is ``fn(spark, docs, folder) -> DataFrame`` over all that the one
before it kept.  Every stage but the last returns the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.jobs import WORD_TOKENIZER, tokenizer_file
from plumage.llm.ngram_join import group_similar, may_be_among
from plumage.llm.packing import pack_documents
from plumage.llm.quality_votes import score_quality
from plumage.llm.rule_ensemble import fit_rules
from plumage.llm.tables import passing_tables, written
from plumage.llm.text_stats import STATS, with_text_stats


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the voted quality rules keep."""
    return score_quality(written(with_text_stats(docs), "stage-stats")).where("kept").select("row.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier learned from the quality labels scores at 0.5 or more."""
    stats = written(with_text_stats(docs), "stage-stats")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select(
        F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = fit_rules(stats.select(F.col("row.doc_id").alias("id"), *STATS).join(labels, "id"))
    return stats.where(model.score() >= 0.5).select("row.*")


def _without_copies(rows: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """``rows`` but those that are not the first of their group; only rows that may go are shuffled."""
    copies = written(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key)), "copies")
    may_go = may_be_among(F.col(key).cast("long"), copies)
    return rows.where(~may_go).unionByName(rows.where(may_go).join(copies, key, "left_anti"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its 5-word n-grams.

    Rows that repeat both ``doc_id`` and text are one document.  Rows without a
    ``doc_id``, or with one that other texts have too, are documents of their own.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return _without_copies(docs, "doc_id", group_similar(docs)).select(*docs.columns)
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id IS NULL"))
    # Numbered in the order of their ids, so that the lowest id of a group stays here too.
    rows = written(rows.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).select(
        F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered-documents")
    return _without_copies(rows, "number", group_similar(rows.select(F.col("number").alias("doc_id"), "row.text"))).select(
        "row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again.

    What a stage wrote on its way is removed once its result is there.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        with passing_tables():
            docs = written(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
