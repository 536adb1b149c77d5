"""Query plan properties that affect performance on a cluster but are not visible in results."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from tapehouse import TICK, MarketStore, SeriesStore, minute_number
from tapehouse.functions.times import MINUTE, period_number
from tapehouse.operators.keyed import first_per_key
from tapehouse.operators.ordering import SlicedOrder
from tapehouse.plans import steps
from tapehouse.runtime import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
)
from tapehouse.sources.folder import Folder
from tapehouse.sources.inputs import SCHEMAS, InputTables
from tapehouse.sources.scopes import ScanScope
from tapehouse.sources.tables import rows_per_file, repartition_for_write
from tests.builders import (
    START,
    at,
    list_data_files,
    feed,
    row,
    make_stored_df,
    table,
    values,
)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    """Return a tick store with two series of 500,000 ticks each, at one-second intervals."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ticks_df = session.range(1_000_000).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, 'A', 'B') AS symbol",
        "'EAST' AS exchange",
        "float(1) AS last_price",
        f"TIMESTAMP_NTZ '{START}' + INTERVAL '1' SECOND * (id DIV 2) AS datetime",
    )
    tick_store = MarketStore(session, str(tmp_path_factory.mktemp("history"))).ticks
    tick_store.append(ticks_df.to(TICK.stored_schema()))
    return tick_store


def test_load_prunes_to_one_partition_and_skips_most_rows(long_history):
    loaded_df = long_history.load("A", "EAST", start=at(5_000), end=at(5_001))
    assert {file.split("/")[-3] for file in loaded_df.inputFiles()} == {"symbol=A"}
    assert loaded_df.count() == 61 and count_scanned_rows(loaded_df) < 100_000


def test_sql_filter_on_minute_number_enables_data_skipping(long_history):
    store = MarketStore(
        long_history.spark, long_history.location.removesuffix("/ticks")
    )
    result_df = store.sql(
        "SELECT datetime FROM ticks WHERE symbol = 'A' AND minute_no = :minute",
        {"minute": minute_number(at(5_000))},
    )
    assert result_df.count() == 60 and count_scanned_rows(result_df) < 100_000


@pytest.mark.parametrize(
    ("load", "rows"), [("load_requests", 61), ("load_warmup", 20), ("load_as_of", 1)]
)
def test_request_scans_skip_other_series_and_later_rows(long_history, load, rows):
    request = row(request_id=1, kind="tick", range_start=at(500), range_end=at(501))
    requests_df = table(long_history.spark, [request], SCHEMAS["load_requests"])
    with mock.patch.object(
        long_history, "rows_around", wraps=long_history.rows_around
    ) as spy:
        assert (
            getattr(long_history, load)(requests_df).dropna(subset="datetime").count()
            == rows
        )
    scanned_df = long_history.rows_around(*spy.call_args.args)
    assert {file.split("/")[-3] for file in scanned_df.inputFiles()} == {"symbol=A"}
    assert count_scanned_rows(scanned_df) < 100_000


def test_plain_table_load_pushes_down_series_and_time_filters(spark, awkward_dir):
    requested_df = make_stored_df(spark, TICK, [row(1)])
    df = InputTables(spark, awkward_dir).source(TICK)(
        requested_df, ("datetime", "datetime")
    )
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    filters = scan.metadata().apply("PushedFilters")
    assert all(
        part in filters
        for part in ("(symbol,A)", "(exchange,EAST)", "LessThan(datetime")
    )


def test_batch_with_many_symbols_lists_only_matching_partitions(spark, store):
    for i in range(2_500):
        partition_dir = Path(store.root, f"ticks/exchange=EAST/symbol=S{i}/segment=0")
        partition_dir.mkdir(parents=True)
        (partition_dir / "only-listed.parquet").write_text("-")
    requested_df = make_stored_df(
        spark, TICK, [row(symbol=f"S{i}") for i in range(1_000)]
    )
    listed = {
        file.split("/")[-3]
        for file in store.ticks.rows_around(requested_df).inputFiles()
    }
    assert listed == {f"symbol=S{i}" for i in range(1_000)}


def test_scan_prunes_to_many_segments_without_inlining_them_in_plan(spark, store):
    store.ticks.append(make_stored_df(spark, TICK, [row()]))
    (file,) = list_data_files(f"{store.root}/ticks")
    for i in range(250):
        # The second file is deliberately invalid Parquet, so any scan that opens it fails.
        for segment, content in enumerate([file.read_bytes(), b"-"]):
            partition_dir = Path(
                store.root, f"ticks/exchange=EAST/symbol=S{i}/segment={segment}"
            )
            partition_dir.mkdir(parents=True)
            (partition_dir / "rows.parquet").write_bytes(content)
    requested_df = spark.range(250).selectExpr(
        "'S' || id symbol", "'EAST' exchange", "0L segment"
    )
    scanned_df = store.ticks.rows_around(requested_df)
    assert values(scanned_df, "symbol") == values(requested_df, "symbol")
    assert "EAST/S" not in scanned_df._jdf.queryExecution().optimizedPlan().toString()


def test_file_listing_does_not_launch_one_task_per_series(spark, tmp_path):
    sc = spark.sparkContext
    store = MarketStore(spark.newSession(), str(tmp_path))
    for i in range(300):
        partition_dir = tmp_path / f"ticks/exchange=EAST/symbol=S{i}/segment=0"
        partition_dir.mkdir(parents=True)
        (partition_dir / "only-listed.parquet").write_text("-")
    sc.setJobGroup(store.root, "one listing")
    try:
        assert len(store.ticks.rows().inputFiles()) == 300
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(store.root))
    num_tasks = sum(
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    )
    assert 0 < num_tasks <= sc.defaultParallelism


def test_java_class_lookup_is_cached_across_folders(spark):
    assert Folder(spark, "one")._java("fs.Path") is Folder(spark, "other")._java(
        "fs.Path"
    )


@pytest.mark.parametrize("row_count", [60_000_000, 600_000_000])
def test_rows_per_write_task_stay_bounded_as_row_count_grows(spark, row_count):
    order = SlicedOrder(TICK.series, ("datetime",), row_count)
    num_tasks = repartition_for_write(
        make_stored_df(spark, TICK, [row()]), order
    ).rdd.getNumPartitions()
    assert row_count / num_tasks + rows_per_file(row_count) < 1_000_000


def test_file_summary_finds_first_row_without_sorting(spark, store):
    store.ticks.append(make_stored_df(spark, TICK, [row(2), row(1), row(1)]))
    summary_df = steps._summarize_files(
        store.ticks.rows(["file_name", "row_index"]), ["file_name"]
    )
    assert "Sort" not in summary_df._jdf.queryExecution().executedPlan().toString()
    assert values(summary_df, "first", "rows") == [((at(1), 1), 3)]


def test_single_row_save_triggers_few_spark_jobs(spark, store):
    store.ticks.save(feed(spark, TICK, [row(1)]))
    sc = spark.sparkContext
    sc.setJobGroup(store.root, "one save")
    try:
        store.ticks.save(feed(spark, TICK, [row(2)]))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(store.root)) <= 15


@pytest.mark.parametrize("job", ["compact", "merge", "replace"])
def test_full_series_rewrite_uses_single_overwrite(spark, store, job):
    ticks = store.ticks
    for minute in (1, 2):
        ticks.append(
            make_stored_df(spark, TICK, [row(minute), row(minute, symbol="测")])
        )
    jobs = {
        "compact": ticks.compact,
        "merge": lambda: ticks.merge_small_files(10),
        "replace": lambda: ticks.replace_series(ticks.rows()),
    }
    with mock.patch.object(
        ticks._table, "_overwrite", wraps=ticks._table._overwrite
    ) as spy:
        jobs[job]()
    assert spy.call_count == 1
    assert len(list_data_files(f"{store.root}/ticks")) == 2
    expected = [(symbol, at(minute)) for symbol in "A测" for minute in (1, 2)]
    assert values(ticks.rows(), "symbol", "datetime") == expected


def save_and_get_compared_rows(ticks: SeriesStore, records: list[dict]) -> DataFrame:
    """Save records whose keys already exist and return the stored rows checked for duplicates."""
    with mock.patch.object(ticks, "_contested", wraps=ticks._contested) as spy:
        assert ticks.save(feed(ticks.spark, TICK, records)).isEmpty()
    return ticks._contested(*spy.call_args.args)


def test_save_scans_only_incoming_series_and_time_range(long_history):
    assert (
        count_scanned_rows(
            save_and_get_compared_rows(long_history, [row(3_000, symbol="B")])
        )
        < 50_000
    )


def test_saving_late_tick_does_not_scan_all_later_rows(long_history):
    compared_df = save_and_get_compared_rows(long_history, [row(1), row(8_000)])
    assert compared_df.count() == 2 and count_scanned_rows(compared_df) < 50_000


@pytest.mark.parametrize("count", [300, 25_000])
def test_scan_scope_is_bounded_and_covers_all_requests(spark, count):
    requested_df = spark.range(count).selectExpr(
        "string(id % 3) AS exchange",
        "string(id) AS symbol",
        f"TIMESTAMP_NTZ '{START}' + INTERVAL '1' MINUTE * (id * 500 + hash(id) % 200) AS since",
        "since + INTERVAL '1' MINUTE * pmod(hash(-id), 900) AS until",
    )
    scope = ScanScope.covering(requested_df, TICK.partition_columns, ("since", "until"))
    assert set(scope.partitions) == {(str(i % 3), str(i)) for i in range(count)}
    assert 1 <= len(scope.minutes) <= 16
    ranges_df = requested_df.select(
        period_number("since", MINUTE), period_number("until", MINUTE)
    )
    for since, until in ranges_df.collect():
        assert any(start <= since and until <= end for start, end in scope.minutes)


def test_duplicate_keys_are_dropped_before_shuffle(spark, sample_dir):
    deduplicated_df = first_per_key(InputTables(spark, sample_dir).ticks(), TICK.key)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def run_step(name: str) -> str:
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(
        spark, lambda: run_step("first"), lambda: run_step("second")
    ) == ["first", "second"]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
