"""Crash-safe table overwrites.

A Parquet overwrite is not atomic and cannot read from the data it replaces. New data is
therefore fully staged first. If the overwrite from the staged copy is interrupted, it is
replayed before the tables are next used.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tapehouse.sources.folder import Folder, ScopedFolder
from tapehouse.sources.tables import (
    PARQUET_WRITE_OPTIONS,
    SegmentTruncation,
    UnpartitionedTable,
    PartitionedTable,
)

_log = logging.getLogger(__name__)

_STAGED_MARKER = "_STAGED"
_APPLIED_MARKER = "_APPLIED"


class UnfinishedChange(RuntimeError):
    """Raised when an overwrite is incomplete, so a read could miss or duplicate rows."""


class StagedOverwrites:
    """Stages overwrites for named tables and applies them in the order the tables are given."""

    def __init__(
        self,
        staging_dir: Folder,
        tables: Mapping[str, UnpartitionedTable | PartitionedTable | SegmentTruncation],
    ) -> None:
        self._staging = staging_dir
        self._tables = dict(tables)
        self._applying = threading.Lock()

    @contextmanager
    def change(self) -> Iterator[Callable[..., DataFrame]]:
        """Yield ``stage(table_name, df)`` and apply all staged overwrites on successful exit.

        ``stage`` returns the staged DataFrame, from which the next table's data can be derived.
        Extra keyword arguments go to the table's ``overwrite_from`` and may affect only the file
        layout. Call ``settle`` before reading the source data for the change.
        """
        change_dir = ScopedFolder(self._staging)
        options_by_table: dict[str, dict] = {}

        def stage(
            table_name: str, df: DataFrame, **layout_options: int | None
        ) -> DataFrame:
            options_by_table[table_name] = layout_options
            schema = self._tables[table_name].staged_schema
            writer = (
                df.select(*schema.names)
                .to(schema)
                .write.options(**PARQUET_WRITE_OPTIONS)
            )
            writer.parquet((change_dir / table_name).path)
            return (change_dir / table_name).read_parquet(schema)

        try:
            yield stage
        except Exception:
            change_dir.remove()
            raise
        with self._applying:
            change_dir.mark(_STAGED_MARKER)
            self._apply(change_dir, options_by_table)
            change_dir.remove()

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Stage and apply an overwrite of a single table."""
        with self.change() as stage:
            stage(table_name, df)

    def settle(self) -> None:
        """Replay changes that any application fully staged but did not finish applying.

        Every write must call this first, or a later replay would undo the write.
        """
        with self._applying:
            for change_dir in self._unfinished():
                self._apply(change_dir, {})
                change_dir.mark(_APPLIED_MARKER)
                _log.warning(
                    "finished an interrupted rewrite; %s is no longer needed",
                    change_dir.path,
                )

    def require_settled(self) -> None:
        """Raise ``UnfinishedChange`` if any staged change has not been fully applied."""
        with self._applying:
            for change_dir in self._unfinished():
                raise UnfinishedChange(
                    f"the change in {change_dir.path} is not applied in full; try again, or if its "
                    "writer has stopped, open the tables for writing to finish it"
                )

    def _unfinished(self) -> list[Folder]:
        staged_dirs = [
            folder
            for folder in self._staging.children()
            if (folder / _STAGED_MARKER).exists()
        ]
        return [
            folder for folder in staged_dirs if not (folder / _APPLIED_MARKER).exists()
        ]

    def _apply(self, change_dir: Folder, options_by_table: Mapping[str, dict]) -> None:
        for table_name, table in self._tables.items():
            if (change_dir / table_name).exists():
                table.overwrite_from(
                    change_dir / table_name, **options_by_table.get(table_name, {})
                )
