"""Settings that are immutable once a directory is initialized, because its data depends on them."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from tapehouse.sources.folder import Folder

SETTINGS_FILE = "settings.json"


def load_or_init_settings(
    folder: Folder, defaults: Mapping[str, Any], **requested: Any
) -> dict[str, Any]:
    """Load the settings stored in ``folder``, creating the settings file first if it is missing.

    A requested value of ``None`` accepts the stored value, or the default on creation. Any other
    value must match the stored one.
    """
    explicit_settings = {
        name: value for name, value in requested.items() if value is not None
    }
    if not (folder / SETTINGS_FILE).exists():
        folder.write_text(
            SETTINGS_FILE, json.dumps({**defaults, **explicit_settings}, indent=2)
        )
    stored_settings = json.loads(folder.read_text(SETTINGS_FILE))
    for name, value in explicit_settings.items():
        if value != (stored_value := stored_settings.get(name)):
            raise ValueError(
                f"{folder.path} was created with {name} {stored_value}, not {value}"
            )
    return stored_settings
