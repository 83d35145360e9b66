"""From raw documents to packed training sequences.

Each stage takes what the one before has kept, is written as Parquet and read
again. Rows keep the columns of ``documents`` up to the last stage, which
returns token pieces with their place in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import line_dedup, ngram_join, packing, pii, quality_classifier
from eventide.llm.arrow import free_name
from eventide.llm.jobs import MIN_QUALITY
from eventide.llm.vocabulary import tokenizer_path
from eventide.session import run_folder
from eventide.sources.tables import read_table


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with the length of the new text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    labels = read_table(spark, data_dir, "labels")
    score = free_name("score", docs.columns)
    return quality_classifier.score_quality(docs, docs, labels, score).where(F.col(score) >= MIN_QUALITY).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that three or more documents share, except in one of them."""
    return with_length(line_dedup.drop_shared_lines(docs), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = ngram_join.link_documents(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return with_length(pii.mask(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; their results stay in a fresh folder of the shared storage."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
