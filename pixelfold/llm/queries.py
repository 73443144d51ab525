"""Corpus jobs over the tables of a data folder: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelfold.llm import bpe, decontaminate, fertility, licences, line_dedup, periodic_runs, quality_model, shingle_join, source_mix, span_dedup, token_alignment, token_files, toxicity
from pixelfold.llm.rows import labelled_sample
from pixelfold.session import fresh_dir, read_table


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def _text_digest(column: str) -> Column:
    return F.sha2(F.coalesce(F.col(column), F.lit("")).cast("binary"), 256)


def drop_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: line counts and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, base_dir), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", _text_digest("text").alias("kept_sha256"))


def write_and_read_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token id files, read them back, and return each document's place and checksum."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, base_dir), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_and_decode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode them again, with digests of both."""
    return bpe.checked_round_trip(_documents(spark, base_dir)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def drop_repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages of 20 words and more that occur earlier in the corpus."""
    kept = span_dedup.drop_repeated_spans(_documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", _text_digest("text").alias("kept_sha256"))


def score_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    docs = _documents(spark, base_dir)
    model = quality_model.train(labelled_sample(docs, labels.where(~held_out)))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: chained probabilities of three kinds of abuse and of any, and the verdict."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("score"))
    docs = _documents(spark, base_dir)
    chain = toxicity.train(labelled_sample(docs, labels), ("score",), kinds=3)
    scored = toxicity.score(docs, chain)
    return scored.select("doc_id", "kind_1", "kind_2", "kind_3", "score", (F.col("score") >= chain.cut).cast("int").alias("toxic"))


def check_tokeniser_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics of every document, and whether a public vocabulary fits it as usual for its language."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    # Measured once, without the texts: for the bands, and for the verdicts.
    folder = fresh_dir(spark, "tokeniser-fit")
    fertility.measure(docs).drop("text").write.parquet(folder)
    checked = fertility.apply_rules(spark.read.parquet(folder), "lang")
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *fertility.MEASURES)


def scan_document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named in every document, with the licence sentences found."""
    return licences.scan_licences(_documents(spark, base_dir)).select("doc_id", "licences", "licence_sentences")


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    found = decontaminate.find_benchmark_items(_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "item_id", "score")


def link_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % or more common four-word shingles."""
    return shingle_join.similar_documents(_documents(spark, base_dir), size=4, percent=85).select("doc_id", "n_shingles", "component_id")


def align_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document, and how widespread its links are in the corpus."""
    aligned = token_alignment.align_tokens(_documents(spark, base_dir))
    digest = F.when(F.col("n_a") > 0, _text_digest("groups")).otherwise("").alias("groups_sha256")
    rated = token_alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mix_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half as much text again as the corpus holds, with sources weighted 3, 1, 2 in turn: how many words to take of each document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(2), F.lit(3), F.lit(1)), rank % 3 + 1).alias("weight"))
    mixed = source_mix.mix_sources(docs, weights, percent=150, limit=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many stretches repeat themselves, the longest one, and digests of all of them and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"), shortest=12)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        _text_digest("text").alias("collapsed_sha256"),
    )
