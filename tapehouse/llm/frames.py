"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.keyed import LookupTable
from tapehouse.runtime import materialize, get_checkpoint_dir
from tapehouse.sources.folder import Folder, ScopedFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tuned for hash data, which does not repeat and where a single value may fill a whole page.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(1 << 25),
}


def clean_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a cleaned, non-null ``text`` column."""
    return docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` to the rows with a non-null ``doc_id``."""
    return select_texts(docs.filter(F.isnotnull("doc_id")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark clean up its shuffle files."""
    with _with_shuffle_cleanup(df) as scoped_df:
        return materialize(scoped_df)


def materialise_lookup(df: DataFrame, *keys: str) -> LookupTable:
    """Materialise a lookup table with one row per key, for joins on skewed keys."""
    with _with_shuffle_cleanup(df) as scoped_df:
        return LookupTable(scoped_df, keys)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` in the shared checkpoint directory and delete it on exit.

    Call ``materialise`` on any derived DataFrame that must outlive the ``with`` block.
    """
    spark = df.sparkSession
    temp_dir = ScopedFolder(Folder(spark, get_checkpoint_dir(spark)))
    try:
        with _with_shuffle_cleanup(df) as scoped_df:
            scoped_df.write.options(**_PLAIN_PARQUET_OPTIONS).parquet(
                (temp_dir / "rows").path
            )
        yield (temp_dir / "rows").read_parquet(df.schema)
    finally:
        temp_dir.remove()


@contextmanager
def _with_shuffle_cleanup(df: DataFrame) -> Iterator[DataFrame]:
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        # Spark reads this setting at DataFrame creation, so create a new DataFrame.
        yield df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def cache_per_worker(
    spark: SparkSession, factory: Callable, *args: Any
) -> Callable[[], Any]:
    """Return a getter for use in tasks that evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. The result lives as
    long as the worker holds that broadcast, so a cache can be reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_examples`` labelled ids.

    The ids with the lowest hashes are selected, so the sample does not depend on partitioning.
    Null ids and labels are dropped, and an id with conflicting labels is treated as positive.
    """
    sampled_labels = (
        labels.select(
            F.col("doc_id").cast("long"),
            F.col(label_col).cast("boolean").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return select_texts(docs).join(F.broadcast(materialize(sampled_labels)), "doc_id")
