"""Small synthetic input tables for tests, far dirtier than real data.

They include symbols that are invalid as directory names, one skewed series and one hot key,
every kind of non-finite measure, timestamps on and next to every boundary, and a calendar with
overlapping, empty and reversed sessions.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tapehouse.schema import BAR, BAR_MEASURES, BAR_PRICES, TICK, DatasetKind
from tapehouse.sources.inputs import SCHEMAS

SYMBOLS = (
    "000001",
    "000001 ",
    "A/B:c=d%2F",
    'O\'X "y",z\\',
    "",
    " ",
    "合约",
    "x" * 300,
    "{a,b}*[c]",
    "__HIVE_DEFAULT_PARTITION__",
    "two\r\nlines\r",
    "#..",
)
FUTURES = ("ab2410", "ab2412", "ab2501", "AB2412", "ab2412\n", "ab24120")
INSTRUMENTS = (
    *((symbol, "EAST") for symbol in SYMBOLS[:7]),
    *((symbol, "WEST") for symbol in SYMBOLS[6:]),
    ("000001", "GONE"),
    ("000001", ""),
)
BUSY = ("BUSY", "EAST")
# New York daylight saving transitions, in both local time and the storage time zone, plus the
# cutoffs of the built-in jobs.
EDGE_CASE_TIMES = (
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 10, 25),
    datetime(2024, 11, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 3, 13, 30),
    datetime(2024, 11, 3, 14, 30),
    datetime(2024, 11, 4),
)
MICROSECOND = timedelta(microseconds=1)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to ``output_dir``."""
    generator = _TableGenerator(seed)
    bars = generator.intraday_bars(500) + generator.daily_bars()
    stored_rows = {
        BAR: generator.numbered(bars),
        TICK: generator.numbered(generator.ticks(900)),
    }
    tables = {
        "bar_feed": generator.feed(
            generator.intraday_bars(200) + generator.sample(bars, 100), BAR
        ),
        "tick_feed": generator.feed(
            generator.ticks(300) + generator.sample(stored_rows[TICK], 60), TICK
        ),
        "load_requests": generator.requests(stored_rows, 150),
        "delete_requests": generator.requests(stored_rows, 14),
        "bar_file_lines": generator.file_lines(bars),
        "trading_sessions": generator.sessions(),
        "exchanges": [
            {"exchange": "EAST", "time_zone": "Asia/Shanghai"},
            {"exchange": "WEST", "time_zone": "America/New_York"},
        ],
    }
    for kind, rows in stored_rows.items():
        tables |= {
            kind.table: rows,
            kind.overview_table: generator.overview(rows, kind),
        }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")


class _TableGenerator(random.Random):
    def sometimes(
        self, probability: float, alternatives: tuple, default: object
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def measure(self, value: float, edge_case_rate: float = 0.08) -> float | None:
        edge_cases = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -value)
        return self.sometimes(edge_case_rate, edge_cases, value)

    def time(self, step_seconds: int) -> datetime:
        steps = 600 // step_seconds
        timestamp = self.choice(EDGE_CASE_TIMES) + timedelta(
            seconds=step_seconds * self.randint(-steps, steps)
        )
        return timestamp + self.sometimes(0.1, (MICROSECOND, -MICROSECOND), timedelta())

    def key(self, step_seconds: int) -> dict:
        symbol, exchange = self.sometimes(0.5, INSTRUMENTS, BUSY)
        timestamp = self.sometimes(0.15, EDGE_CASE_TIMES[2:3], self.time(step_seconds))
        if exchange == "GONE":
            timestamp -= timedelta(days=30)
        return {"symbol": symbol, "exchange": exchange, "datetime": timestamp}

    def numbered(self, rows: list[dict]) -> list[dict]:
        row_ids = self.sample(range(-50, 10 * len(rows)), len(rows))
        return [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids)]

    def ticks(self, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            row = self.key(10) | {
                name: float(self.randint(1, 9)) for name in TICK.measures
            }
            for level in range(1, 6):
                row[f"bid_price_{level}"] = (
                    100 - level + self.sometimes(0.1, (1, 2, 3), 0)
                )
                row[f"ask_price_{level}"] = 100 + level
            price = self.sometimes(
                0.05, (110.0, 111.0, 50.0), 100 + self.randint(0, 2) / 16
            )
            row |= {"last_price": price, "limit_up": 100.125, "limit_down": 100.0}
            row |= {name: self.measure(row[name]) for name in TICK.measures}
            received_at = row["datetime"] + self.randint(-3, 9) * 1_001 * MICROSECOND
            row["local_time"] = self.sometimes(0.2, (None,), received_at)
            rows.append(row | {"name": self.choice((None, "", "名"))})
        return rows + self.sample(rows, count // 10)

    def bar(self, close: float, edge_case_rate: float = 0.08) -> dict:
        prices = dict(zip(BAR_PRICES, (close, close + 1 / 16, close - 1 / 16, close)))
        values = {name: float(self.randint(1, 4)) for name in BAR_MEASURES} | prices
        return {
            name: self.measure(value, edge_case_rate) for name, value in values.items()
        }

    def intraday_bars(self, count: int) -> list[dict]:
        return [
            self.key(self.sometimes(0.1, (20,), 60))
            | self.bar(100 + self.randint(-1, 3) / 16)
            | {
                "bar_interval": self.sometimes(
                    0.15, ("1h", "1h", "1h", "w", "5m", ""), "1m"
                )
            }
            for _ in range(count)
        ]

    def daily_bars(self) -> list[dict]:
        """Generate random series, constant-return series, and series with duplicated date ranges."""
        days = [datetime(2024, 10, 1) + timedelta(days=i) for i in range(36)]
        histories = {
            symbol: [self.bar(self.randint(90, 110), 0.02) for _ in days]
            for symbol in (*FUTURES, *SYMBOLS[:3])
        }
        histories["FLAT"] = [self.bar(7.0, 0) for _ in days]
        histories["DOUBLING"] = [self.bar(2.0**i, 0) for i in range(len(days))]
        histories |= {f"TWIN{i}": histories["ab2410"] for i in range(3)}
        rows = [
            bar
            | {
                "symbol": symbol,
                "datetime": self.sometimes(0.02, (day + MICROSECOND,), day),
            }
            for symbol, history in histories.items()
            for day, bar in zip(days, history)
            if symbol.startswith("TWIN") or self.random() < 0.92
        ]
        shared_bars = [
            self.bar(200 + i, 0) | {"datetime": day} for i, day in enumerate(days)
        ]
        for suffix, start in zip("QBZAMC", (0, 3, 6, 9, 13, 16)):
            rows += [
                bar | {"symbol": f"CHAIN{suffix}"}
                for bar in shared_bars[start : start + 6]
            ]
        rows += [row | self.bar(95.0) for row in self.sample(rows, 15)]
        return [row | {"exchange": "EAST", "bar_interval": "d"} for row in rows]

    def feed(self, rows: list[dict], kind: DatasetKind) -> list[dict]:
        """Generate mixed-series batches; one is large, and a few hold most of the invalid records."""
        records = []
        for row, record_id in zip(rows, self.sample(range(-50, 9_000), len(rows))):
            utc_time = (row["datetime"] - timedelta(hours=8)).replace(tzinfo=UTC)
            record = row | {"datetime": utc_time, "record_id": record_id}
            record["gateway_name"] = self.choice(("GW_A", "GW_B", "GW_C", "", None))
            record["turnover"] = self.sometimes(
                0.3, (1e300, 16777217.0, 0.1), row["turnover"]
            )
            record |= self.sometimes(0.04, tuple({name: None} for name in kind.key), {})
            is_valid = all(
                record[name] not in (None, "", "GONE", "5m") for name in kind.key
            )
            valid_batch_id = self.sometimes(0.3, (20,), self.randint(0, 40))
            record["batch_id"] = (
                valid_batch_id if is_valid else self.choice((3, 17, 33))
            )
            records.append(record)
        return self.sample(records, len(records)) + self.choices(
            records[:9], k=len(records) // 3
        )

    def overview(self, rows: list[dict], kind: DatasetKind) -> list[dict]:
        series_keys = sorted({tuple(row[name] for name in kind.series) for row in rows})
        overview_keys = self.sample(series_keys, len(series_keys) * 2 // 3) + [
            ("ORPHAN", *series_keys[-1][1:])
        ]
        return [
            dict(zip(kind.series, series_key))
            | {"overview_count": self.sometimes(0.2, (None,), self.randint(0, 40))}
            | {"start_time": self.sometimes(0.3, (None,), self.time(60))}
            | {"end_time": self.sometimes(0.3, (None,), self.time(60))}
            for series_key in overview_keys
        ]

    def requests(
        self, stored_rows: dict[DatasetKind, list[dict]], count: int
    ) -> list[dict]:
        requests = []
        for request_id in self.sample(range(1_000), count):
            kind = self.choice((BAR, TICK))
            row, utc_offset = self.choice(stored_rows[kind]), self.choice(
                (None, 480, 0, -300, 345)
            )
            shift = timedelta(minutes=0 if utc_offset is None else utc_offset - 480)
            bounds = sorted(
                (row["datetime"], self.time(60)), reverse=self.random() < 0.1
            )
            request = {name: row.get(name, "1m") for name in BAR.series}
            request |= {
                "range_start": bounds[0] + shift,
                "range_end": bounds[1] + shift,
            }
            request |= self.sometimes(0.15, tuple({name: None} for name in request), {})
            request["kind"] = self.sometimes(0.05, ("other",), kind.name)
            requests.append(
                request | {"request_id": request_id, "utc_offset_minutes": utc_offset}
            )
        return requests

    def sessions(self) -> list[dict]:
        sessions = []
        for session_id in self.sample(range(100), 40):
            open_time = self.time(self.choice((20, 60, 60)))
            duration_seconds = self.sometimes(
                0.2, (0, -120, 90_000), 20 * self.randint(1, 20)
            )
            sessions.append(
                {
                    "session_id": session_id,
                    "exchange": self.choice(("EAST", "WEST")),
                    "trading_day": open_time.date()
                    + timedelta(days=self.randint(0, 1)),
                    "open_time": open_time,
                    "close_time": open_time + timedelta(seconds=duration_seconds),
                }
            )
        return sessions

    def file_lines(self, bars: list[dict]) -> list[dict]:
        """Generate lines of CSV history files, some of them deliberately malformed."""
        invalid_timestamps = (
            "2024-02-30 00:00:00",
            "2024-11-04 24:00:00",
            "2024-11-04 09:00:60",
            "2024-1-4",
        )
        numbers = ("", "1e3", "-2.5E-2", "+7", "1e39", "1e999")
        invalid_numbers = (
            "N/A",
            "1.",
            ".5",
            " 1",
            "NaN",
            "1d",
            "٣",
            "1,0",
            "2\r\r",
            "3\n",
        )
        lines = ["", "\r", "\r\r", "symbol", ",".join(BAR.columns), "A,EAST"]
        for bar in self.choices(bars, k=250):
            timestamp = self.sometimes(
                0.1, invalid_timestamps, f"{bar['datetime']:%Y-%m-%d %H:%M:%S}"
            )
            values = [
                self.sometimes(0.02, invalid_numbers, self.choice(numbers))
                for _ in BAR_MEASURES
            ]
            fields = (
                bar["symbol"],
                bar["exchange"],
                timestamp,
                bar["bar_interval"],
                *values,
            )
            lines.append(",".join(fields) + self.choice(("", "\r")))
        return [
            {
                "line_id": line_id,
                "file_name": f"history_{line_id // 100}.csv",
                "line": line,
            }
            for line_id, line in enumerate(lines)
        ]
