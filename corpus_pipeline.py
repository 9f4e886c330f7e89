"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet and read
again as the next stage's ``docs``, so a lost executor never repeats an earlier
stage. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.importance_resampling import resample
from tidemark.llm.near_duplicates import near_duplicate_classes
from tidemark.llm.packing import pack_texts
from tidemark.llm.repeated_passages import without_repeats
from tidemark.llm.secrets import without_secrets
from tidemark.tables import read_table, staged


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, matching the text again."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good; the others and empty ones go."""
    return docs.join(resample(docs, read_table(spark, sf_dir, "labels")), "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, once even if its row is there repeatedly."""
    firsts = near_duplicate_classes(docs).where("class_id = doc_id").select("doc_id")
    return docs.join(staged(firsts), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with passages that an earlier one has too cut from its text."""
    return _measured(without_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with secrets replaced by a mark."""
    return _measured(without_secrets(docs, repository=F.concat_ws("/", "source", "lang")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_shared_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
