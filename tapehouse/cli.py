"""Command-line interface: ``python -m tapehouse COMMAND ...``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators.overviews import flag_unknown_codes
from tapehouse.plans.catalog import JOBS
from tapehouse.runtime import build_session
from tapehouse.schema import KINDS, MEASURE_TYPES, TICK
from tapehouse.sources.bar_files import export_bars
from tapehouse.sources.inputs import exchange_codes, read_table
from tapehouse.store import replicas, transfer, upkeep
from tapehouse.store.market import MarketStore
from tapehouse.store.series import SeriesStore
from tapehouse.streaming import feeds, live_tables

_KINDS_BY_TABLE = {kind.table: kind for kind in KINDS}
_LIVE_TABLES = {
    "latest-quotes": live_tables.LatestQuotes,
    "minute-bars": live_tables.MinuteBars,
    "recording-runs": live_tables.RecordingSessions,
    "feed-health": live_tables.FeedHealth,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--output``, or show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = args.run(build_session(args.master), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _open_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create or open a store, and describe its tables."""
    return MarketStore(spark, args.root, args.zone, args.measure_type).describe()


def _adopt_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Adopt bar and tick directories written by another program, and describe them."""
    store = MarketStore.adopt(
        spark, args.root, zone=args.zone, measure_type=args.measure_type
    )
    return store.describe()


def _save_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a feed, and list the rejected batches."""
    store = _open_series_store(spark, args)
    return store.save_feed(
        _read_feed(store, args), _read_exchange_codes(spark, args)
    ).refusals


def _record_feed(spark: SparkSession, args: Namespace) -> None:
    """Continuously ingest feed files as they arrive in a directory."""
    store = _open_series_store(spark, args)
    stream = feeds.read_feed(spark, store.kind, args.inbox)
    query = feeds.record(
        stream,
        store,
        args.progress,
        _read_exchange_codes(spark, args),
        **_trigger_options(args),
    )
    query.awaitTermination()


def _update_live_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a live table from tick feed files as they arrive in a directory."""
    table = _LIVE_TABLES[args.live_table](spark, args.table_root)
    table.start(
        feeds.read_feed(spark, TICK, args.inbox), **_trigger_options(args)
    ).awaitTermination()
    return table.read()


def _load_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one series over a time range."""
    store = _open_series_store(spark, args, read_only=True)
    return store.load(*args.series, start=args.start, end=args.end)


def _overview(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the series, and flag unknown codes."""
    store = _open_series_store(spark, args, read_only=True)
    return flag_unknown_codes(
        store.overview(), store.kind, _read_exchange_codes(spark, args)
    )


def _delete_series(spark: SparkSession, args: Namespace) -> None:
    """Delete one series, and print how many of its rows had a price."""
    print(_open_series_store(spark, args).delete(*args.series))


def _delete_range(spark: SparkSession, args: Namespace) -> None:
    """Delete a time range from one series, and print the number of deleted rows."""
    print(
        _open_series_store(spark, args).erase(
            *args.series, start=args.start, end=args.end
        )
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the store's tables."""
    return MarketStore(spark, args.root, read_only=True).sql(
        args.statement, dict(args.bind)
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files across the whole store, and report on each series."""
    return upkeep.compact_and_report(MarketStore(spark, args.root))


def _merge_files(spark: SparkSession, args: Namespace) -> None:
    """Merge only runs of adjacent files that are below a row-count threshold."""
    MarketStore(spark, args.root).merge_small_files(args.small_rows)


def _sync_replica(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync a replica with the store, and list the keys that differed."""
    return replicas.sync_roots(
        spark, args.root, args.replica, _KINDS_BY_TABLE[args.table], args.report
    )


def _rebuild_overviews(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the bar and tick overviews from the stored rows."""
    MarketStore(spark, args.root).rebuild_overviews()


def _run_nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a feed, apply delete requests, compact and report. Safe to rerun if interrupted."""
    store = _open_series_store(spark, args)
    delete_requests = read_table(spark, "delete_requests", args.deletes)
    reconciliation = upkeep.nightly_cycle(
        store,
        _read_feed(store, args),
        delete_requests,
        _read_exchange_codes(spark, args),
    )
    return upkeep.with_holdings(
        reconciliation, _open_series_store(spark, args, read_only=True)
    )


def _apply_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update stored rows with values from a corrections feed, and list the rewritten series."""
    store = _open_series_store(spark, args)
    return upkeep.apply_corrections(
        store, _read_feed(store, args), _read_exchange_codes(spark, args)
    )


def _dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate rows, keeping the earliest row for each key."""
    return upkeep.remove_repeated_keys(_open_series_store(spark, args))


def _merge_symbol_variants(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge series whose symbols differ only in case or leading and trailing spaces."""
    return upkeep.merge_spellings(_open_series_store(spark, args))


def _purge_stale_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete series that have had no data since a cutoff."""
    return upkeep.purge_idle(_open_series_store(spark, args), args.cutoff)


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move rows older than a cutoff to an archive store, and list the archived series."""
    live_store = _open_series_store(spark, args)
    archive_store = MarketStore(
        spark, args.archive, live_store.zone, live_store.measure_type
    ).of(live_store.kind)
    transfer.archive_before(live_store, archive_store, args.cutoff)
    return archive_store.overview()


def _import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a directory of historical CSV files into the bar table."""
    exchanges = read_table(spark, "exchanges", args.exchanges)
    store = MarketStore(spark, args.root)
    return transfer.import_files(store.bars, args.folder, exchanges, args.quarantine)


def _export_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the bars as CSV files with a manifest."""
    store = MarketStore(spark, args.root, read_only=True)
    return export_bars(store.bars.rows(), args.folder, store.zone)


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job on a directory of input tables."""
    return JOBS[args.name](spark, args.data_dir)


def _open_series_store(
    spark: SparkSession, args: Namespace, read_only: bool = False
) -> SeriesStore:
    return MarketStore(spark, args.root, read_only=read_only).of(
        _KINDS_BY_TABLE[args.table]
    )


def _read_feed(store: SeriesStore, args: Namespace) -> DataFrame:
    return read_table(store.spark, store.kind.feed_table, args.feed)


def _trigger_options(args: Namespace) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def _read_exchange_codes(spark: SparkSession, args: Namespace) -> list[str] | None:
    return args.exchanges and exchange_codes(
        read_table(spark, "exchanges", args.exchanges)
    )


_TIME_ARGUMENT = {
    "type": datetime.fromisoformat,
    "help": "ISO time; storage time if it has no offset",
}
_ARGUMENTS = {
    "root": {"help": "the store's folder or URI"},
    "table": {"choices": list(_KINDS_BY_TABLE)},
    "archive": {"help": "the archive store's folder or URI"},
    "replica": {"help": "the replica's folder or URI"},
    "report": {"help": "new folder that receives the keys that differed"},
    "small_rows": {"type": int, "help": "a file with fewer rows is small"},
    "live_table": {"choices": list(_LIVE_TABLES)},
    "table_root": {"help": "folder for the live table, its state and its progress"},
    "series": {"nargs": "+", "help": "symbol, exchange and, for bars, interval"},
    "feed": {"help": "Parquet table of records with record_id and batch_id"},
    "deletes": {"help": "Parquet table of delete requests"},
    "exchanges": {"help": "Parquet table of exchange codes and time zones"},
    "inbox": {"help": "folder in which feed files arrive"},
    "progress": {"help": "folder from which the stream restarts"},
    "statement": {"help": "SQL with :name markers"},
    "folder": {"help": "folder of comma-separated files"},
    "quarantine": {"help": "folder that receives the rejected lines"},
    "name": {"choices": sorted(JOBS), "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "folder that holds the tables as NAME.parquet"},
    "--start": {**_TIME_ARGUMENT, "required": True},
    "--end": {**_TIME_ARGUMENT, "required": True},
    "--cutoff": {**_TIME_ARGUMENT, "required": True},
    "--exchanges": {
        "help": "Parquet table of the known exchanges; by default all are accepted"
    },
    "--zone": {"help": "storage zone of a new store"},
    "--measure-type": {
        "choices": list(MEASURE_TYPES),
        "help": "precision of a new store",
    },
    "--bind": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
    "--every": {"default": "1 minute", "help": "time between micro-batches"},
    "--once": {
        "action": "store_true",
        "help": "stop when the inbox has been worked off",
    },
    "--master": {"help": "Spark master, if it is not set by spark-submit"},
    "--output": {"help": "new folder to write the whole result to, as Parquet"},
    "--show": {"type": int, "default": 20, "help": "rows to print without --output"},
}
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], str]
] = {
    "open": (_open_store, "root --zone --measure-type"),
    "adopt": (_adopt_store, "root --zone --measure-type"),
    "save": (_save_feed, "root table feed --exchanges"),
    "record": (_record_feed, "root table inbox progress --exchanges --every --once"),
    "live": (_update_live_table, "live_table table_root inbox --every --once"),
    "load": (_load_series, "root table series --start --end"),
    "overview": (_overview, "root table --exchanges"),
    "delete": (_delete_series, "root table series"),
    "erase": (_delete_range, "root table series --start --end"),
    "sql": (_run_sql, "root statement --bind"),
    "compact": (_compact, "root"),
    "merge-files": (_merge_files, "root small_rows"),
    "sync": (_sync_replica, "root table replica report"),
    "rebuild": (_rebuild_overviews, "root"),
    "nightly": (_run_nightly, "root table feed deletes --exchanges"),
    "correct": (_apply_corrections, "root table feed --exchanges"),
    "dedupe": (_dedupe, "root table"),
    "merge-spellings": (_merge_symbol_variants, "root table"),
    "purge": (_purge_stale_series, "root table --cutoff"),
    "archive": (_archive, "root table archive --cutoff"),
    "import": (_import_csv, "root folder exchanges quarantine"),
    "export": (_export_csv, "root folder"),
    "job": (_run_job, "name data_dir"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tapehouse", description="A market-data store on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in (*arg_names.split(), "--master", "--output", "--show"):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
