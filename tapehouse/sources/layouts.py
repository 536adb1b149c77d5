"""Directory layouts and partition value encoding for partitioned tables."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.sources.folder import Folder

SEGMENT = "segment"

# Values that cannot be used in a directory name are hashed; the rows keep the original value.
_DIGEST_PREFIX = "__"
DIGEST_PATTERN = f"{_DIGEST_PREFIX}[0-9a-f]{{64}}"
# Values that are safe in a directory name on any file system and in any locale.
_PORTABLE_PATTERN = "(?!__)[ -~]{1,80}"
# The characters that Spark escapes as %XX in directory names, and the values it reads as null.
_ESCAPED_CHAR_PATTERN = r"""[\x01-\x1F"#%\x27*/:=?\\\x7F{\[\]^]"""
ESCAPES = {
    code: f"%{code:02X}"
    for code in range(128)
    if re.match(_ESCAPED_CHAR_PATTERN, chr(code))
}
NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"
_NULL_PARTITION_VALUES = ("", NULL_LABEL)
_MAX_LABEL_BYTES = 255 - len("symbol=")


@dataclass(frozen=True)
class PartitionLayout:
    """A Hive-style partition layout with one directory level for each of ``columns``.

    If ``segmented``, each file has its own numbered subdirectory so that it can be replaced
    independently. An ``adopted`` table was written by an external program that may still read it,
    so its partition values are hashed only when they cannot be used in a directory name.
    """

    columns: Sequence[str]
    segmented: bool = False
    adopted: bool = False

    @classmethod
    def found_in(cls, table_dir: Folder, columns: Sequence[str]) -> PartitionLayout:
        """Infer the layout of ``table_dir``, defaulting to segmented if the table is empty."""
        levels, current_dir = [], table_dir
        while names := [
            name for name in current_dir.child_names() if name[0] not in "._"
        ]:
            if "=" not in names[0]:
                break
            levels.append(names[0].partition("=")[0])
            current_dir /= names[0]
        if not names or levels == [*columns, SEGMENT]:
            return cls(columns, segmented=True)
        if sorted(levels) != sorted(columns):
            raise ValueError(
                f"{table_dir.path} is not partitioned by {', '.join(columns)}"
            )
        return cls(levels, adopted=True)

    @property
    def levels(self) -> tuple[str, ...]:
        return (*self.columns, SEGMENT) if self.segmented else tuple(self.columns)

    def label_column(self, name: str) -> Column:
        """Return the partition value expression for column ``name``."""
        if not self.adopted:
            return portable_partition_value(name)
        escaped_size = F.octet_length(name) + 2 * F.regexp_count(
            name, F.lit(_ESCAPED_CHAR_PATTERN)
        )
        is_invalid = F.col(name).isin(*_NULL_PARTITION_VALUES) | F.col(name).contains(
            "\0"
        )
        return F.when(
            is_invalid | (escaped_size > _MAX_LABEL_BYTES), _digest(name)
        ).otherwise(F.col(name))

    def label(self, value: object) -> object:
        """Return the partition value for ``value``; the scalar equivalent of ``label_column``."""
        if not isinstance(value, str):
            return value
        if self.adopted:
            within_limit = (
                len(_escape_partition_value(value).encode()) <= _MAX_LABEL_BYTES
            )
            is_valid = (
                within_limit
                and value not in _NULL_PARTITION_VALUES
                and "\0" not in value
            )
        else:
            is_valid = re.fullmatch(_PORTABLE_PATTERN, value)
        return (
            value
            if is_valid
            else _DIGEST_PREFIX + hashlib.sha256(value.encode()).hexdigest()
        )


def portable_partition_value(name: str) -> Column:
    """Return column ``name``, hashing values that are not portable in a directory name."""
    return F.when(
        F.col(name).rlike(rf"\A{_PORTABLE_PATTERN}\z"), F.col(name)
    ).otherwise(_digest(name))


def folder_name(column: str, label: object) -> str:
    """Return the ``column=value`` directory name that Spark uses for a partition."""
    return f"{column}={_escape_partition_value(str(label))}"


def normalize_partition_dirs(parent: Folder, depth: int) -> None:
    """Recursively rename partition directories to match Spark's escaping.

    External writers may escape more characters. They treat both forms as the same partition, but
    Spark would create a second directory next to the existing one.
    """
    for name in parent.child_names() if depth else ():
        column, is_partition, label = name.partition("=")
        if is_partition:
            normalized_name = folder_name(column, unquote(label))
            if normalized_name != name:
                (parent / name).rename(parent / normalized_name)
            normalize_partition_dirs(parent / normalized_name, depth - 1)


def _escape_partition_value(value: str) -> str:
    return value.translate(ESCAPES)


def _digest(name: str) -> Column:
    return F.concat(F.lit(_DIGEST_PREFIX), F.sha2(name, 256))
