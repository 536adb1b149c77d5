"""Predict the direction of the next best-bid move from order book features."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions.measures import (
    all_positive,
    all_valid_prices,
    total_book_volume,
    as_double,
)
from tapehouse.functions.times import seconds, storage_time_literal
from tapehouse.operators.ordering import with_bounded_window
from tapehouse.runtime import materialize
from tapehouse.schema import (
    ASK_VOLUMES,
    BID_VOLUMES,
    DEFAULT_ZONE,
    INSTRUMENT_KEY,
    TICK,
    TIME_ORDER,
)
from tapehouse.sources.folder import Folder

# All features are dimensionless and in [-1, 1], so one model works for all instruments.
FEATURES = (
    "imbalance",
    "deep_imbalance",
    "trade_side",
    "last_move",
    "past_imbalance",
    "past_moves",
)

_LOOKBACK_TICKS = 4
_HORIZON_SECONDS = 60
_MODEL_FILE = "model.json"


def compute_book_features(ticks: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each tick with a valid top of book, without look-ahead.

    The label ``moved_up`` indicates whether the next valid tick, at ``next_time``, has a higher
    bid. It is null if the bid is unchanged or that tick is more than a minute later.
    """
    bid = as_double("bid_price_1")
    ask = as_double("ask_price_1")
    is_valid_quote = all_positive(
        "bid_price_1", "ask_price_1", "bid_volume_1", "ask_volume_1"
    ) & (bid < ask)
    trade_side = F.when(
        all_valid_prices("last_price"),
        F.signum(as_double("last_price") - (bid + ask) / 2),
    )
    books = ticks.filter(is_valid_quote).select(
        "row_id",
        *TICK.key,
        bid.alias("bid"),
        _book_imbalance(slice(0, 1)).alias("imbalance"),
        _book_imbalance(slice(1, None)).alias("deep_imbalance"),
        trade_side.alias("trade_side"),
    )

    def add_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rowsBetween(-_LOOKBACK_TICKS, -1)
        features = df.select(
            "*",
            F.signum(F.col("bid") - F.lag("bid").over(window)).alias("last_move"),
            F.lead("bid").over(window).alias("next_bid"),
            F.lead("datetime").over(window).alias("next_time"),
            F.avg("imbalance").over(lookback_window).alias("past_imbalance"),
        )
        return features.withColumn(
            "past_moves", F.avg("last_move").over(lookback_window)
        )

    examples = with_bounded_window(
        books,
        INSTRUMENT_KEY,
        TIME_ORDER,
        add_window_features,
        before=_LOOKBACK_TICKS + 1,
        after=1,
    ).fillna(0.0, list(FEATURES))
    within_horizon = F.col("next_time") <= F.col("datetime") + seconds(_HORIZON_SECONDS)
    label = F.when(within_horizon & F.expr("next_bid != bid"), F.expr("next_bid > bid"))
    return examples.select(
        "row_id", *TICK.key, *FEATURES, "next_time", label.alias("moved_up")
    )


@dataclass(frozen=True)
class NextMoveModel:
    """A logistic regression on ``FEATURES``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> NextMoveModel:
        """Fit the model on the output of ``compute_book_features``.

        If either class is missing from the training data, the model always predicts 0.5.
        """
        labelled = examples.filter("moved_up IS NOT NULL")
        if not labelled.selectExpr("min(moved_up) != max(moved_up)").first()[0]:
            return cls(0.0, {})
        training = labelled.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("moved_up").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
        return cls(model.intercept, dict(zip(FEATURES, model.coefficients.tolist())))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NextMoveModel:
        return cls(**json.loads(Folder(spark, folder).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, folder).write_text(
            _MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    def p_up(self) -> Column:
        """Return the probability of an upward move for rows from ``compute_book_features``."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def train_and_score(
    ticks: DataFrame, split_time: datetime, model_folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Train on labels known before ``split_time``, save the model, and score moves from then on."""
    spark = ticks.sparkSession
    cutoff = storage_time_literal(split_time, zone)
    examples = materialize(compute_book_features(ticks).filter("moved_up IS NOT NULL"))
    NextMoveModel.fit(examples.filter(F.col("next_time") < cutoff)).save(
        spark, model_folder
    )
    p_up = NextMoveModel.load(spark, model_folder).p_up()
    holdout = examples.filter(F.col("datetime") >= cutoff)
    return holdout.select("row_id", *TICK.key, "moved_up", p_up.alias("p_up"))


def _book_imbalance(levels: slice) -> Column:
    bids = total_book_volume(BID_VOLUMES[levels])
    asks = total_book_volume(ASK_VOLUMES[levels])
    return F.try_divide(bids - asks, bids + asks)
