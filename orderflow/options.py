"""Command-line options derived from the signatures of settings classes and plans.

A parameter ``window_duration`` becomes ``--window-duration``. Its help text comes from the line
``window_duration: ...`` in the docstring of the class that declares it.
"""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Callable, Mapping
from typing import Any, get_args, get_origin, get_type_hints

# Fallback environment variables, checked after a setting's uppercase name.
_OTHER_VARIABLES = {
    "database_url": "POSTGRES_URL",
    "database_user": "POSTGRES_USER",
    "database_password": "POSTGRES_PASSWORD",
}
_HELP_LINE = re.compile(r"^\s*([a-z_]+): (.+)$", re.MULTILINE)


def add_options(
    parser: argparse.ArgumentParser,
    target: Callable,
    environment: Mapping[str, str],
    skip: int = 0,
) -> list[str]:
    """Add an option for each parameter of ``target`` after the first ``skip``, and return their names.

    An omitted option falls back to the environment, then to the parameter's default.
    """
    type_hints = get_type_hints(target)
    docs = "\n".join(
        owner.__doc__ or "" for owner in reversed(getattr(target, "__mro__", [target]))
    )
    help_by_name = dict(_HELP_LINE.findall(docs))
    parameters = list(inspect.signature(target).parameters.values())[skip:]
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        help_suffix = (
            f" (default: {default})" if isinstance(default, (str, int, float)) else ""
        )
        env_value = environment.get(name.upper()) or environment.get(
            _OTHER_VARIABLES.get(name, "")
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_get_converter(type_hints[name]),
            default=env_value or argparse.SUPPRESS,
            required=default is parameter.empty and not env_value,
            help=help_by_name.get(name, "") + help_suffix,
        )
    return [parameter.name for parameter in parameters]


def _get_converter(annotation: Any) -> Callable[[str], Any]:
    if get_origin(annotation) is Mapping:
        return json_object
    if type(None) not in get_args(annotation):
        return boolean if annotation is bool else annotation
    convert = _get_converter(get_args(annotation)[0])

    def optional(text: str) -> Any:
        return None if text.lower() == "none" else convert(text)

    return optional


def boolean(text: str) -> bool:
    """Parse an option value of ``true`` or ``false``, ignoring case."""
    if text.lower() not in ("true", "false"):
        raise ValueError(text)
    return text.lower() == "true"


def json_object(text: str) -> dict[str, str]:
    """Parse a JSON object of connector options, converting values to the strings that Spark expects."""
    parsed = json.loads(text)
    if not isinstance(parsed, dict):
        raise ValueError(text)
    return {
        key: value if isinstance(value, str) else json.dumps(value)
        for key, value in parsed.items()
    }
