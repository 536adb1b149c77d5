"""Evaluate the trained models on held-out ticks."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tapehouse import TICK
from tapehouse.models import bad_ticks, next_move
from tapehouse.plans.data_checks import score_bad_ticks
from tapehouse.plans.expected import supporting_sql
from tapehouse.plans.studies import predict_next_move
from tapehouse.sources.inputs import InputTables
from tests.builders import at, row, make_stored_df, values
from tests.compare import assert_same_rows, run_sql

LATER_BID_MOVES_SQL = supporting_sql("later_bid_moves")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_quote(minute: float, price: float, **overrides: object) -> dict:
    book = {
        "bid_price_1": price,
        "ask_price_1": price + 1,
        "bid_volume_1": 5,
        "ask_volume_1": 5,
    }
    return row(minute, price=price, local_time=at(minute + 0.001), **book) | overrides


def test_next_move_beats_volume_ratio_baseline_on_holdout(spark, sample_dir):
    ratio = F.try_divide("bid_volume_1", "ask_volume_1").alias("ratio")
    ratios = InputTables(spark, sample_dir).ticks().select("row_id", ratio)
    scored = predict_next_move(spark, sample_dir).join(ratios, "row_id").toPandas()
    assert len(scored) > 1_000
    baseline_auc = compute_roc_auc(scored.ratio, scored.moved_up)
    assert compute_roc_auc(scored.p_up, scored.moved_up) > baseline_auc


def test_next_move_scores_exactly_the_holdout_moves(crowded, awkward_dir):
    scored = predict_next_move(crowded, awkward_dir).toArrow()
    assert_same_rows(scored.drop(["p_up"]), run_sql(LATER_BID_MOVES_SQL, awkward_dir))
    assert scored.num_rows and all(0 < p_up < 1 for p_up in scored["p_up"].to_pylist())


def test_features_have_no_lookahead_bias(spark, crowded, awkward_dir):
    up_to_cutoff = F.col("datetime") <= F.lit(datetime(2024, 11, 1).isoformat()).cast(
        "timestamp_ntz"
    )
    with_future = next_move.compute_book_features(
        InputTables(crowded, awkward_dir).ticks()
    ).where(up_to_cutoff)
    without_future = next_move.compute_book_features(
        InputTables(spark, awkward_dir).ticks().where(up_to_cutoff)
    )
    columns = ("row_id", *next_move.FEATURES)
    assert values(with_future, *columns) == values(without_future, *columns)


def test_single_class_training_predicts_equal_probabilities(spark, tmp_path):
    # The first down move is observed exactly at the split, so it must be excluded from training.
    ticks = make_stored_df(
        spark,
        TICK,
        [make_quote(n, price) for n, price in enumerate((1, 2, 3, 2, 3, 1))],
    )
    scored = next_move.train_and_score(ticks, at(3), str(tmp_path))
    assert values(scored, "row_id", "moved_up", "p_up") == [
        (3, True, 0.5),
        (4, False, 0.5),
    ]


def test_injected_anomalies_outscore_all_valid_holdout_ticks(spark):
    rng = random.Random(5)

    def generate_day(first_minute: int) -> list[dict]:
        stable_prices = 1_000 + np.cumsum([rng.choice((-0.5, 0.5)) for _ in range(500)])
        volatile_prices = 1_000 + np.cumsum([rng.gauss(0, 15) for _ in range(500)])
        return [
            make_quote(first_minute + n, price) for n, price in enumerate(stable_prices)
        ] + [
            make_quote(
                first_minute + n,
                price,
                symbol="WILD",
                ask_price_1=(price + 9) * (n % 2),
            )
            for n, price in enumerate(volatile_prices)
        ]

    training = generate_day(0)
    holdout = generate_day(1_440)
    # Inject synthetic anomalies. The first two would be normal for the volatile instrument.
    anomalies = {
        50: ("price_jump", make_quote(1_490, holdout[50]["price"] + 20)),
        150: ("one_sided", {"ask_price_1": 0.0}),
        250: ("delay", {"local_time": at(0)}),
        350: ("negative_size", {"bid_volume_1": -5}),
        450: ("no_price", {"price": math.nan}),
    }
    for row_id, (_, overrides) in anomalies.items():
        holdout[row_id] |= overrides
    profiles = bad_ticks.fit_instrument_profiles(
        bad_ticks.compute_tick_signals(make_stored_df(spark, TICK, training))
    )
    scored = bad_ticks.score(
        bad_ticks.compute_tick_signals(make_stored_df(spark, TICK, holdout)), profiles
    )
    top_scored = scored.orderBy(F.desc("score")).limit(len(anomalies))
    assert values(top_scored, "row_id", "reason") == [
        (n, reason) for n, (reason, _) in anomalies.items()
    ]


def test_every_tick_has_finite_score_and_unique_rank(crowded, awkward_dir):
    ranks, scores = zip(
        *values(score_bad_ticks(crowded, awkward_dir), "rank_no", "score")
    )
    assert list(ranks) == list(
        range(1, run_sql("FROM ticks", awkward_dir).num_rows + 1)
    )
    assert all(map(math.isfinite, scores)) and list(scores) == sorted(
        scores, reverse=True
    )
