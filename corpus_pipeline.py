"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables.  It returns documents with the same columns; the last one
returns packed pieces with their token ids.  ``run`` writes what each stage
returns to the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import line_dedup, ngram_join, packing, quality_classifier, substring_dedup
from encore.llm.storage import stored
from encore.sources.tables import read_table


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their new text, and its length where they have one."""
    texts = changed.withColumn("text", F.col("kept_text"))
    if "n_chars" in columns:
        texts = texts.withColumn("n_chars", F.length("text").cast("long"))
    return texts.select(columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_documents(docs, model)
    return scored.where(F.col("score") >= quality_classifier.ACCEPTED_SCORE).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long line that many documents share in one of them only."""
    return _with_text(line_dedup.dedup_lines(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = ngram_join.near_duplicate_groups(docs, size=5, percent=80)
    copies = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of fifty words or more that an earlier document has."""
    return _with_text(substring_dedup.remove_repeated_passages(docs, spacing=True), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into windows with like ones."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
