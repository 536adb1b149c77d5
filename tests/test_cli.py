"""End-to-end CLI tests, from store creation to export."""

from __future__ import annotations

from tapehouse import BAR, TICK, MarketStore
from tapehouse.cli import main
from tapehouse.plans.expected import expected_sql
from tapehouse.sources.inputs import InputTables
from tests.builders import at, feed, row, make_stored_df, values
from tests.compare import assert_same_rows, run_sql


def test_nightly_command_updates_store_in_place(spark, store, awkward_dir, tmp_path):
    inputs = InputTables(spark, awkward_dir)
    report_path = str(tmp_path / "report")
    store.ticks.append(inputs.ticks())
    store.ticks.set_overview(inputs.overview(TICK))
    feed_path, deletes_path, exchanges_path = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("tick_feed", "delete_requests", "exchanges")
    )
    options = ["--exchanges", exchanges_path, "--output", report_path]
    main(["nightly", store.root, "ticks", feed_path, deletes_path, *options])
    expected = run_sql(expected_sql("nightly_tick_upkeep"), awkward_dir)
    assert_same_rows(spark.read.parquet(report_path).toArrow(), expected)


def test_commands_cover_series_lifecycle(spark, awkward_dir, tmp_path, capsys):
    def run_cli(command: str, *args: object) -> str:
        main([command, str(tmp_path / "store"), *map(str, args)])
        return capsys.readouterr().out

    feed(spark, BAR, [row(0), row(batch_id=7, symbol="")]).write.parquet(
        str(tmp_path / "feed")
    )
    feed(spark, BAR, [row(1)]).write.parquet(str(tmp_path / "inbox"))
    (tmp_path / "history").mkdir()
    (tmp_path / "history/a.csv").write_text(
        "A,EAST,2024-11-04 09:02:00,1m,1,1,1,1,1,1,1\n"
    )
    exchanges_path = f"{awkward_dir}/exchanges.parquet"
    series_args = ("bars", "A", "EAST", "1m")

    assert "bar_interval,exchange,symbol" in run_cli("open", "--zone", "UTC")
    assert "|7       |symbol" in run_cli("save", "bars", tmp_path / "feed")
    run_cli("record", "bars", tmp_path / "inbox", tmp_path / "progress", "--once")
    assert "imported" in run_cli(
        "import", tmp_path / "history", exchanges_path, tmp_path / "rejected"
    )
    assert "|3           |1          |" in run_cli("compact")
    run_cli("rebuild")
    assert "|3             |2024-11-04 01:00:00" in run_cli("overview", "bars")
    load_output = run_cli(
        "load", *series_args, "--start", "2024-11-04T09:01+08:00", "--end", "2024-11-05"
    )
    assert load_output.count("DB") == 2
    query = "SELECT count(*) AS n FROM bars WHERE symbol = :wanted"
    assert "|3  |" in run_cli("sql", query, "--bind", "wanted", "A")
    assert "2024-11-04T01:02:00.000000+00:00" in run_cli("export", tmp_path / "export")
    assert run_cli("delete", *series_args) == "3\n"
    assert MarketStore(spark, str(tmp_path / "store")).bars.rows().isEmpty()


def test_maintenance_commands_update_store_in_place(spark, store, tmp_path):
    rows = [row(1), row(1), row(2), row(3, symbol="a"), row(0, symbol="IDLE")]
    store.bars.append(make_stored_df(spark, BAR, rows))
    corrections_path = str(tmp_path / "corrections")
    archive_path = str(tmp_path / "archive")
    feed(spark, BAR, [row(3, price=9.0)]).write.parquet(corrections_path)

    main(["dedupe", store.root, "bars"])
    main(["merge-spellings", store.root, "bars"])
    main(["correct", store.root, "bars", corrections_path])
    main(["purge", store.root, "bars", "--cutoff", at(1).isoformat()])
    main(["archive", store.root, "bars", archive_path, "--cutoff", at(2).isoformat()])
    columns = ("symbol", "datetime", "close_price")
    assert values(store.bars.rows(), *columns) == [("A", at(2), 1.0), ("A", at(3), 9.0)]
    assert values(MarketStore(spark, archive_path).bars.rows(), *columns) == [
        ("A", at(1), 1.0)
    ]


def test_live_command_streams_from_input_directory(spark, tmp_path, capsys):
    feed(spark, TICK, [row(2, price=7.25), row(1)]).write.parquet(
        str(tmp_path / "inbox")
    )
    main(
        [
            "live",
            "latest-quotes",
            str(tmp_path / "quotes"),
            str(tmp_path / "inbox"),
            "--once",
        ]
    )
    assert "7.25" in capsys.readouterr().out


def test_job_command_runs_builtin_job(spark, sample_dir, capsys):
    main(["job", "store_inventory", sample_dir])
    assert "largest_series" in capsys.readouterr().out
