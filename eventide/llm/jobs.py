"""One entry point per corpus job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the tables ``documents``, ``labels`` and ``embeddings`` as
``<name>.parquet``. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    bpe,
    fill_in_middle,
    html_text,
    line_dedup,
    ngram_join,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    toxicity,
    vector_dedup,
)
from eventide.llm.labels import held_out
from eventide.llm.vocabulary import tokenizer_path
from eventide.sources.tables import read_table

#: Documents with a lower quality score are not worth training on.
MIN_QUALITY = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by rules learned from the labelled ones."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    scored = quality_classifier.score_quality(docs.select("doc_id", "text"), docs, labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents of every document, by runs of three words."""
    return ngram_join.link_documents(read_table(spark, data_dir, "documents"), size=3, percent=90)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those with a known form."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["known"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(known, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: the place and a checksum of every piece."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), path)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because others have them too, and a digest of what is left."""
    left = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal embeddings of every embedding."""
    return vector_dedup.link_vectors(read_table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoded = bpe.encode_and_decode(read_table(spark, data_dir, "documents"), path)
    digests = (F.sha2(c, 256).alias(f"{c}_sha256") for c in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document, and whether rules on them and on its host's lines keep it."""
    return quality_rules.judge_texts(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a network trained on the labelled ones."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the new and of the restored text."""
    rows = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    digests = {"output_sha256": F.col("text"), "restored_sha256": fill_in_middle.restored()}
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *(F.sha2(c, 256).alias(n) for n, c in digests.items()))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return html_text.extract_text(spark, read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
