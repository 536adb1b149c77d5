"""CSV I/O for bars: read history files and export series with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.measures import finite_abs
from tapehouse.functions.times import convert_time_zone, from_storage_time
from tapehouse.operators.keyed import LookupTable, first_per_key
from tapehouse.operators.ordering import SlicedOrder, add_global_row_number
from tapehouse.runtime import materialize
from tapehouse.schema import BAR, BAR_MEASURES, BAR_SECONDS, DEFAULT_ZONE, build_schema
from tapehouse.sources.folder import Folder
from tapehouse.sources.layouts import portable_partition_value
from tapehouse.sources.tables import rows_per_file, repartition_for_write

# Validation patterns for history file fields. A measure may also be empty.
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_MEASURE_PATTERN = r"\A([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)?\z"

_EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
# Use standard quoting and no trimming so that any symbol round-trips unchanged.
_EXPORT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TEXT_COLUMNS = tuple(name for name in BAR.columns if name not in BAR_MEASURES)


def read_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read all lines under ``input_path``, assigning ``line_id`` by file name and position."""
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    lines = reader.text(Folder(spark, input_path).pattern).select(
        F.col("_metadata.file_path").alias("file_name"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    numbered_df = add_global_row_number(
        materialize(lines), ("file_name", "file_block_start", "position"), "line_id"
    )
    return numbered_df.select("line_id", "file_name", "line")


def parse_lines(
    lines: DataFrame, exchanges: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Parse history file lines, adding the bar columns and a ``problem`` column (null if valid).

    A line holds the eleven bar columns, unquoted, with the time in its exchange's ``time_zone``.
    ``problem`` is ``skipped`` for a header or an empty line, ``malformed`` if a field cannot be
    parsed, and ``invalid`` for an empty symbol or an unknown exchange or interval.
    """
    line_text = F.regexp_replace("line", r"\r\z", "")
    split_df = lines.withColumn("fields", F.split(line_text, ","))
    fields_df = split_df.selectExpr(
        "*",
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(BAR.columns)),
    )
    with_zone_df = LookupTable(
        exchanges.select("exchange", "time_zone"), ["exchange"]
    ).attach(fields_df, "left")

    raw_time = F.col("datetime")
    local_time = F.when(
        raw_time.rlike(_TIME_PATTERN), raw_time.try_cast("timestamp_ntz")
    )
    is_well_formed = (F.size("fields") == len(BAR.columns)) & local_time.isNotNull()
    for name in BAR_MEASURES:
        is_well_formed &= F.col(name).rlike(_MEASURE_PATTERN)
    has_known_codes = F.isnotnull("time_zone") & F.col("bar_interval").isin(
        *BAR_SECONDS
    )
    problem = (
        F.when(F.expr("fields = array('') OR symbol = 'symbol'"), "skipped")
        .when(~is_well_formed, "malformed")
        .when((F.col("symbol") == "") | ~has_known_codes, "invalid")
    )
    return with_zone_df.select(
        *lines.columns,
        problem.alias("problem"),
        *BAR.series,
        convert_time_zone(local_time, F.col("time_zone"), zone).alias("datetime"),
        *(F.col(name).try_cast("double").alias(name) for name in BAR_MEASURES),
    )


def export_bars(
    bars: DataFrame, export_path: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Deduplicate bars by key and export time-ordered CSV files per series to a new directory.

    The files are written to ``<export_path>/bars``. A manifest, computed by reading them back, is
    written to ``<export_path>/manifest`` and returned.
    """
    export_dir = Folder(bars.sparkSession, export_path)
    order = SlicedOrder.of(bars, BAR.series, ["datetime"], rows_per_file)
    partition_cols = {
        f"by_{name}": portable_partition_value(name) for name in BAR.partition_columns
    }
    (
        repartition_for_write(first_per_key(bars, BAR.key), order)
        .select(*BAR.columns)
        .withColumns(partition_cols | {"datetime": from_storage_time("datetime", zone)})
        .sortWithinPartitions(*partition_cols, "datetime")
        .write.partitionBy(*partition_cols)
        .options(
            **_EXPORT_CSV_OPTIONS, timeZone=zone, timestampFormat=_EXPORT_TIME_FORMAT
        )
        .csv((export_dir / "bars").path)
    )

    exported_df = read_export(
        bars.sparkSession, export_path, dict(bars.dtypes)[BAR.price]
    )
    timestamp = F.col("datetime").cast("timestamp")
    manifest_df = exported_df.groupBy(*BAR.series).agg(
        F.count("*").alias("row_count"),
        F.count(BAR.price).alias("priced_rows"),
        F.min_by("datetime", timestamp).alias("first_stamp"),
        F.max_by("datetime", timestamp).alias("last_stamp"),
        F.sum(finite_abs(BAR.price)).alias("price_sum"),
    )
    manifest_df.write.parquet((export_dir / "manifest").path)
    return (export_dir / "manifest").read_parquet(manifest_df.schema)


def read_export(
    spark: SparkSession, export_path: str, measure_type: str = "float"
) -> DataFrame:
    """Read the bars written by ``export_bars``, leaving ``datetime`` as an unparsed string."""
    column_types = dict.fromkeys(_TEXT_COLUMNS, "string") | dict.fromkeys(
        BAR_MEASURES, measure_type
    )
    reader = spark.read.schema(build_schema(**column_types)).options(
        **_EXPORT_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.csv((Folder(spark, export_path) / "bars").pattern).fillna(
        "", list(BAR.series)
    )
