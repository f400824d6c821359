"""Named profiles: TOML files that configure a detection job's sources, sinks and settings.

Strings may contain `${name}` placeholders, which are substituted from the caller's parameters, so passwords
do not have to be stored in a profile.
"""

import tomllib
from collections.abc import Mapping
from importlib import resources
from pathlib import Path
from string import Template
from typing import Any

_BUILT_IN_PROFILES_DIR = resources.files("surgewatch") / "profiles"


def built_in_profiles() -> list[str]:
    """Return the names of the profiles bundled with the library."""
    return sorted(
        file.name.removesuffix(".toml")
        for file in _BUILT_IN_PROFILES_DIR.iterdir()
        if file.name.endswith(".toml")
    )


def load_profile(name: str, parameters: Mapping[str, str]) -> dict[str, Any]:
    """Load a profile by built-in name or `.toml` path and substitute its placeholders."""
    if not name.endswith(".toml") and name not in built_in_profiles():
        raise ValueError(
            f"unknown profile {name!r}; the built-in ones are {', '.join(built_in_profiles())}"
        )
    file = (
        Path(name)
        if name.endswith(".toml")
        else _BUILT_IN_PROFILES_DIR / f"{name}.toml"
    )
    try:
        return _substitute_parameters(
            tomllib.loads(file.read_text(encoding="utf-8")), parameters
        )
    except KeyError as missing_key:
        raise ValueError(
            f"profile {name!r} needs the parameter {missing_key}"
        ) from None


def _substitute_parameters(value: Any, parameters: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {
            key: _substitute_parameters(item, parameters) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_parameters(item, parameters) for item in value]
    return Template(value).substitute(parameters) if isinstance(value, str) else value
