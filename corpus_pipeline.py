"""From raw documents to token ids: a corpus for training language models, in stages.

Each stage takes (spark, documents so far, tables folder) and returns a
DataFrame, which is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm import bpe, decontaminate, line_dedup, quality_model, shingle_join
from pixelfold.llm.rows import keeping_columns, labelled_sample
from pixelfold.session import fresh_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects.

    Null and empty texts are scored like others, and repeated rows get the same score.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train(labelled_sample(docs.select("doc_id", "text"), labels))
    return keeping_columns(docs, lambda d: quality_model.score(d, model).where("score >= 0.5"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share; ``n_chars``, where given, follows the text.

    Null texts stay null. Rows equal in doc_id and text count as one document.
    """
    kept = keeping_columns(docs, lambda d: line_dedup.drop_repeated_lines(d, min_docs=10))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; repeated rows stay once, texts without words all stay."""
    return shingle_join.one_per_group(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items; null and empty texts hold none."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests that later readers can check; null texts have no ids."""
    return bpe.checked_round_trip(docs).select("doc_id", "lang", "source", "n_tokens", "ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
