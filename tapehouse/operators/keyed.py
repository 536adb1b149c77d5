"""Skew-tolerant top-N selection, deduplication and joins by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.runtime import materialize, materialize_with_metrics

BROADCAST_BYTES_KEY = "spark.tapehouse.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
_MAX_HOT_KEYS = 10_000
# Fraction of rows sampled to detect hot keys. Affects only the join strategy, not the result.
_KEY_SAMPLE_FRACTION = 0.01


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, ranked from 1 in ``rank_col``.

    Spark pushes the ``row_number`` limit into each task before the shuffle, so no task receives
    all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (write order by default)."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


class LookupTable:
    """A materialized table with one or a few rows per key, for joining to large DataFrames.

    The table is broadcast if its measured size is within the broadcast threshold. Otherwise, only
    its entries for the other side's hot keys are broadcast, provided they fit. The remaining rows,
    where no key accounts for much more than 0.01% of the total, use a shuffle join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        string_sizes = [
            f"nvl(octet_length(`{name}`), 0)"
            for name, dtype in table.dtypes
            if dtype == "string"
        ]
        row_bytes = " + ".join(
            [str(_BYTES_PER_FIELD * len(table.columns)), *string_sizes]
        )
        metrics = F.count("*"), F.expr(f"sum({row_bytes})")
        self.table, (self.row_count, size_bytes) = materialize_with_metrics(
            table, *metrics
        )
        threshold = table.sparkSession.conf.get(
            BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
        self.is_small = (size_bytes or 0) <= int(threshold)

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small, for direct joins to unskewed data."""
        return F.broadcast(self.table) if self.is_small else self.table

    @property
    def gathered(self) -> DataFrame:
        """The table, coalesced to one partition if it is small so aggregations avoid a shuffle."""
        return self.table.coalesce(1) if self.is_small else self.table

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``df``; ``how`` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return df.join(self.hinted, self.keys, how)
        sample = df.select(*self.keys).sample(_KEY_SAMPLE_FRACTION, seed=0)
        key_counts = sample.groupBy(*self.keys).agg(F.count("*").alias("_rows"))
        hot_keys = F.broadcast(
            materialize(key_counts.orderBy(F.desc("_rows")).limit(_MAX_HOT_KEYS))
        )
        hot_lookup = LookupTable(
            self.table.join(hot_keys, self.keys, "left_semi"), self.keys
        ).hinted
        hot_joined = df.join(hot_keys, self.keys, "left_semi").join(
            hot_lookup, self.keys, how
        )
        cold_joined = df.join(hot_keys, self.keys, "left_anti").join(
            self.table, self.keys, how
        )
        return hot_joined.unionByName(cold_joined)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the table (left semi join)."""
        return self.attach(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table (left anti join)."""
        return self.attach(df, "left_anti") if self.row_count else df

    def prefilter(self, df: DataFrame, condition: Column) -> DataFrame:
        """Filter ``df`` before a shuffle if the table can be broadcast; otherwise return it as is.

        A row is dropped if its key is not in the table or the joined row fails ``condition``.
        The table must have one row per key.
        """
        return (
            self.attach(df).filter(condition).select(*df.columns)
            if self.is_small
            else df
        )
