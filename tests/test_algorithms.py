"""Test operators that parallelize sequential or pairwise work against reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest

from tapehouse import BAR, TICK
from tapehouse.operators.bar_studies import compute_emas
from tapehouse.operators.components import connected_components
from tapehouse.operators.peers import correlated_peers
from tapehouse.operators.renames import group_renamed_series
from tapehouse.operators.thinning import thin_ticks
from tapehouse.operators.time_joins import range_join
from tapehouse.plans.expected import expected_sql
from tapehouse.sources.inputs import InputTables
from tests.builders import row, make_stored_df, values
from tests.compare import assert_same_rows, run_sql

MINUTES_PER_DAY = 24 * 60


def test_thinning_matches_sequential_scan_of_each_series(any_session):
    rng = random.Random(3)
    random_walk = list(accumulate(rng.choice((-0.25, 0, 0.25)) for _ in range(300)))
    ticks = [
        *(row(n / 20, symbol="steady", price=1000.0) for n in range(300)),
        *(row(n / 3, symbol="slow", price=-1000.0) for n in range(100)),
        *(row(0, symbol="one instant", price=1000 + offset) for offset in random_walk),
        *(
            row(n // 3 / 12, symbol="wandering", price=1000 + offset)
            for n, offset in enumerate(random_walk)
        ),
        *(row(n / 200, symbol="dense and calm", price=1000.0) for n in range(900)),
        row(symbol="lone"),
    ]
    expected, anchor = [], None
    for row_id, tick in enumerate(ticks):
        if (
            anchor is None
            or tick["symbol"] != anchor["symbol"]
            or tick["datetime"] - anchor["datetime"] >= timedelta(seconds=60)
            or 1000 * abs(tick["price"] - anchor["price"]) >= abs(anchor["price"])
        ):
            anchor = tick
            expected.append([row_id, 0])
        expected[-1][1] += 1

    unpriced_ticks = [
        row(1, symbol="steady", price=price) for price in (None, 0.0, math.nan)
    ]
    thinned_df = thin_ticks(make_stored_df(any_session, TICK, ticks + unpriced_ticks))
    assert thinned_df.columns == ["row_id", *TICK.columns, "stands_for"]
    assert values(thinned_df, "row_id", "stands_for") == list(map(tuple, expected))


def test_emas_propagate_extreme_close_across_blocks(spark):
    closes = [2.0**120] + [2.0**-100 * (1 + i % 7) for i in range(9_000)]
    bars_df = make_stored_df(
        spark, BAR, [row(minute, price=close) for minute, close in enumerate(closes)]
    )
    ema_rows = compute_emas(bars_df, spans=(2, 26, 200)).orderBy("datetime").collect()
    for span in (2, 26, 200):
        expected = accumulate(
            closes, lambda ema, close, n=span: ema + (close - ema) * 2 / (n + 1)
        )
        actual = [bar[f"ema_{span}"] for bar in ema_rows]
        assert actual == pytest.approx(list(expected), rel=1e-10, abs=0)


def test_range_join_numbers_over_a_million_rows_without_gaps(spark):
    timestamp_template = (
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL '1' SECOND * {}"
    )
    series_df = spark.range(1_200_000).selectExpr(
        "string(id < 0) AS name",
        "id AS row_id",
        timestamp_template.format("(id DIV 2) AS datetime"),
    )
    requests_df = spark.range(1).selectExpr(
        "string(id < 0) AS name",
        "id AS request_id",
        timestamp_template.format("5 AS range_start"),
        timestamp_template.format("590000 AS range_end"),
    )
    joined_df = range_join(series_df, requests_df, ["name"])
    count, is_consecutive = joined_df.selectExpr(
        "count(*)", "every(seq_no = row_id - 9)"
    ).first()
    assert count == 1_179_992 and is_consecutive


def test_peers_are_independent_of_block_and_batch_size(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    peers_df = correlated_peers(InputTables(session, awkward_dir).bars(), block_size=4)
    assert_same_rows(
        peers_df.toArrow(), run_sql(expected_sql("correlated_peers"), awkward_dir)
    )


def test_peers_exclude_pairs_with_constant_returns_on_common_days(spark):
    closes = {
        "partly constant": [2.0**day for day in range(25)] + [3.0, 9.0, 4.0],
        "short": [10.0 + day % 3 for day in range(25)],
        "long": [20.0 + day % 5 for day in range(28)],
    }
    bars = [
        row(day * MINUTES_PER_DAY, symbol=symbol, price=close, bar_interval="d")
        for symbol, history in closes.items()
        for day, close in enumerate(history)
    ]
    peers_df = correlated_peers(make_stored_df(spark, BAR, bars)).filter(
        "symbol = 'partly constant'"
    )
    pair_closes = closes["partly constant"], closes["long"]
    returns = (
        [math.log(b / a) for a, b in pairwise(history)] for history in pair_closes
    )
    expected = pytest.approx(statistics.correlation(*returns))
    assert values(peers_df, "peer_symbol", "common_days", "correlation") == [
        ("long", 27, expected)
    ]


def test_correlation_is_numerically_stable_for_nearly_constant_returns(spark):
    rng = random.Random(0)
    # Closes double daily with a few parts per million of noise and are exactly representable in float32.
    closes = {
        f"S{i}": [2.0**day * (2**20 + rng.randrange(8)) for day in range(25 + i)]
        for i in range(6)
    }
    bars = [
        row(day * MINUTES_PER_DAY, symbol=symbol, price=close, bar_interval="d")
        for symbol, history in closes.items()
        for day, close in enumerate(history)
    ]
    peers = correlated_peers(
        make_stored_df(spark, BAR, bars), count=5, block_size=4
    ).collect()
    assert len(peers) == 30
    for peer in peers:
        common_closes = (
            closes[symbol][: peer.common_days + 1]
            for symbol in (peer.symbol, peer.peer_symbol)
        )
        returns = (
            [math.log(b / a) for a, b in pairwise(history)] for history in common_closes
        )
        assert peer.correlation == pytest.approx(
            statistics.correlation(*returns), abs=1e-8
        )


def test_renamed_series_are_independent_of_block_size(spark, awkward_dir):
    groups_df = group_renamed_series(
        InputTables(spark, awkward_dir).bars(), block_size=2
    )
    assert_same_rows(
        groups_df.toArrow(), run_sql(expected_sql("find_renamed_series"), awkward_dir)
    )


def test_rename_detection_counts_distinct_days_and_links_near_duplicates(spark):
    def make_bar(symbol: str, day: int, price: float = 1.0) -> dict:
        prices = dict.fromkeys(BAR.measures, price)
        return row(day * MINUTES_PER_DAY, symbol=symbol, bar_interval="d", **prices)

    two_day_bars = [
        make_bar(symbol, day, price)
        for symbol in "XY"
        for day in (0, 1)
        for price in (5.0, 6.0)
    ]
    near_duplicates = [
        make_bar(f"C{n:02}", day) for n in range(30) for day in range(20) if day != n
    ]
    groups_df = group_renamed_series(
        make_stored_df(spark, BAR, two_day_bars + near_duplicates), block_size=8
    )
    assert values(groups_df.drop("exchange")) == [
        *((f"C{n:02}", "C00", 30, 29) for n in range(30)),
        ("X", "X", 1, 0),
        ("Y", "Y", 1, 0),
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(300)),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    members: dict[int, list[int]] = {}
    for node, component in values(components_df, "node", "component"):
        members.setdefault(component, []).append(node)
    assert list(members.values()) == [list(range(300)), [*range(500, 600), 999], [700]]
