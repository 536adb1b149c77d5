"""Property-based test that the store matches an in-memory model after any operation sequence."""

from __future__ import annotations

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from tapehouse import TICK, MarketStore
from tests.builders import at, feed, row, values

symbol_strategy = st.sampled_from(["A", "B/1"])
record_strategy = st.tuples(
    symbol_strategy, st.integers(0, 5), st.sampled_from([None, 1.0, 2.0])
)
operation_strategy = st.one_of(
    st.tuples(
        st.sampled_from(["save", "stream"]),
        st.lists(record_strategy, min_size=1, max_size=5),
    ),
    st.tuples(st.sampled_from(["delete", "compact"]), symbol_strategy),
)


class ReferenceStore:
    def __init__(self) -> None:
        self.prices: dict[str, dict[int, float | None]] = {}
        self.counts: dict[str, int] = {}

    def priced(self, symbol: str) -> int:
        return sum(price is not None for price in self.prices.get(symbol, {}).values())

    def save(self, batch: list[tuple]) -> None:
        for symbol, minute, price in batch:
            self.prices.setdefault(symbol, {}).setdefault(minute, price)
        for symbol in {record[0] for record in batch}:
            series_exists = symbol in self.counts
            self.counts[symbol] = (
                self.priced(symbol) if series_exists else len(self.prices[symbol])
            )

    def delete(self, symbol: str) -> int:
        non_null_count = self.priced(symbol)
        self.prices.pop(symbol, None)
        self.counts.pop(symbol, None)
        return non_null_count


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(steps=st.lists(operation_strategy, min_size=3, max_size=5))
@example(
    steps=[
        ("stream", [("A", 1, None), ("A", 2, 1.0), ("B/1", 1, 1.0)]),
        ("stream", [("A", 3, 1.0), ("B/1", 1, 2.0), ("B/1", 2, None), ("B/1", 3, 2.0)]),
        ("stream", [("A", 0, 1.0), ("B/1", 1, 2.0)]),
    ]
)
def test_store_matches_reference_model(spark, tmp_path_factory, steps):
    ticks = MarketStore(spark, str(tmp_path_factory.mktemp("store"))).ticks
    model = ReferenceStore()
    for operation, argument in steps:
        if operation == "delete":
            assert ticks.delete(argument, "EAST") == model.delete(argument)
        elif operation == "compact":
            ticks.compact()
        else:
            batch = [
                row(minute, symbol=symbol, price=price)
                for symbol, minute, price in argument
            ]
            ticks.save(feed(spark, TICK, batch), stream=operation == "stream")
            model.save(argument)

    expected = sorted(model.prices.items())
    assert values(ticks.rows(), "symbol", "datetime", "last_price") == [
        (symbol, at(minute), prices[minute])
        for symbol, prices in expected
        for minute in sorted(prices)
    ]
    assert values(ticks.overview().drop("exchange")) == [
        (symbol, model.counts[symbol], at(min(prices)), at(max(prices)))
        for symbol, prices in expected
    ]
