"""Predefined jobs, each applying one operator to the full tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.corpus import read_corpus, resolve_tokenizer_path
from tapehouse.llm.decontamination import find_overlaps, flag_contaminated
from tapehouse.llm.licences import scan_licences
from tapehouse.llm.line_dedup import dedup_lines
from tapehouse.llm.near_duplicates import cluster_near_duplicates
from tapehouse.llm.packing import tokenize_and_chunk, pack_chunks
from tapehouse.llm.quality import evaluate_quality, learn_quality_rules
from tapehouse.llm.repeats import remove_duplicate_substrings
from tapehouse.llm.token_counts import count_tokens
from tapehouse.llm.toxicity import score_toxicity, train_toxicity_model

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and report statistics per document."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines removed."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text")).drop(
        "removed_lines"
    )


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, in which the first document is kept."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document as a comma-separated list."""
    docs = read_corpus(spark, data_dir)
    flags = flag_contaminated(
        docs, find_overlaps(docs, read_corpus(spark, data_dir, "benchmark"))
    )
    return flags.withColumn("item_ids", F.array_join("item_ids", ","))


def run_toxicity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels, then score every document."""
    docs = read_corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("terms", " ").alias("terms"),
    )


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each chunk's position and checksum."""
    return build_packing_manifest(read_corpus(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each chunk of ``docs``, with a checksum instead of token ids."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def run_quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and evaluate every document against them."""
    docs = read_corpus(spark, data_dir)
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    )


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licences matching all or part of each document as a comma-separated list."""
    matches = scan_licences(read_corpus(spark, data_dir))
    return matches.withColumn("licences", F.array_join("licences", ","))


def run_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the sequence length."""
    counts = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
