"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
Its result is written to Parquet and read back, so no stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.corpus import read_corpus
from tapehouse.llm.decontamination import find_overlaps
from tapehouse.llm.frames import materialise
from tapehouse.llm.jobs import build_packing_manifest
from tapehouse.llm.line_dedup import dedup_lines
from tapehouse.llm.near_duplicates import cluster_near_duplicates
from tapehouse.llm.quality import filter_by_quality, learn_quality_rules
from tapehouse.operators.keyed import first_per_key
from tapehouse.runtime import new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, such as null and empty texts.

    Each row is evaluated independently, regardless of its ``doc_id``.
    """
    rules = learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    return filter_by_quality(docs.select(*COLUMNS), rules)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents left blank as a result.

    Null text becomes empty and ``n_chars`` is recomputed. Rows with a null id keep all their lines.
    """
    return (
        dedup_lines(docs.select(*COLUMNS))
        .filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ``doc_id``.

    Null and empty texts form a single cluster. Rows with a null id are dropped.
    """
    kept_ids = materialise(
        cluster_near_duplicates(docs).filter("kept").select("doc_id")
    )
    kept_docs = docs.select(*COLUMNS).join(kept_ids, "doc_id", "left_semi")
    return first_per_key(kept_docs, ["doc_id"], [F.md5("text"), *COLUMNS[2:]])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every row whose ``doc_id`` matches a document containing a benchmark item.

    Null and empty texts are kept. Rows with a null id cannot be checked, so they are dropped.
    """
    overlaps = find_overlaps(docs, read_corpus(spark, data_dir, "benchmark"))
    contaminated_ids = materialise(overlaps.select("doc_id").distinct())
    return (
        docs.select(*COLUMNS)
        .dropna(subset="doc_id")
        .join(contaminated_ids, "doc_id", "left_anti")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into sequences. Null text yields only the end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing manifest.

    Each stage writes to a new directory named after it, under ``output_dir`` or, by default, the
    session's shared scratch directory. Every stage ignores columns outside the ``documents`` schema
    and returns an empty result for empty input.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
