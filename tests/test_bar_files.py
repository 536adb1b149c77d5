"""Tests for CSV import and export."""

from __future__ import annotations

import csv
from datetime import datetime

from pyspark.sql import functions as F

from tapehouse import BAR
from tapehouse.operators.intake import with_storage_time
from tapehouse.plans.expected import supporting_sql
from tapehouse.sources.bar_files import export_bars, read_export, read_lines
from tapehouse.sources.inputs import InputTables
from tests.builders import values
from tests.compare import assert_same_rows, run_sql


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "long.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 400))
    )
    lines_df = read_lines(session, str(tmp_path))
    assert values(lines_df, "line_id", "line") == [
        (number, str(number)) for number in range(1, 400)
    ]


def test_export_round_trip(spark, awkward_dir, tmp_path):
    export_bars(InputTables(spark, awkward_dir).bars(), str(tmp_path))
    exported_df = read_export(spark, str(tmp_path)).withColumn(
        "datetime", F.to_timestamp("datetime")
    )
    expected = run_sql(supporting_sql("exported_bars"), awkward_dir)
    assert_same_rows(with_storage_time(exported_df).toArrow(), expected)

    for csv_path in (tmp_path / "bars").rglob("*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            bars = list(csv.DictReader(csv_file))
        assert len({tuple(bar[column] for column in BAR.series) for bar in bars}) == 1
        assert bars == sorted(bars, key=lambda bar: bar["datetime"])
