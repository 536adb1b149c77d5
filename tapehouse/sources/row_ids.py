"""Allocation of monotonically increasing row IDs."""

from __future__ import annotations

from contextlib import suppress

from py4j.protocol import Py4JJavaError

from tapehouse.sources.folder import Folder
from tapehouse.sources.tables import PartitionedTable


class RowIdAllocator:
    """Tracks a table's next row ID in a small state file that is updated before rows are written.

    A crash can therefore leave gaps but never reuse an ID. If the state file is unreadable, the
    next ID is recovered by scanning the table.
    """

    def __init__(
        self, state_folder: Folder, name: str, table: PartitionedTable
    ) -> None:
        self._notes = state_folder
        self._name = name
        self._table = table

    def take(self, count: int) -> int:
        """Reserve ``count`` consecutive IDs and return the first."""
        first_id = self._lowest_free()
        self._notes.overwrite_text(self._name, f"{first_id + count}\n")
        return first_id

    def skip_past(self, max_used_id: int | None) -> None:
        """Ensure that all future IDs are greater than ``max_used_id``."""
        if max_used_id is not None:
            self._notes.overwrite_text(
                self._name, f"{max(self._lowest_free(), max_used_id + 1)}\n"
            )

    def _lowest_free(self) -> int:
        with suppress(Py4JJavaError):
            if (content := self._notes.read_text(self._name)).endswith("\n"):
                return int(content)
        if not self._table.folder.child_names():
            return 0
        return self._table.read().selectExpr("nvl(max(row_id), -1)").first()[0] + 1
