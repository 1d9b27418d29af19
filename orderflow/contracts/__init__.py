"""Event contracts.

One JSON Schema document per event type is the single source of truth for both the producer's
strict validation and the reader's lenient Spark schema.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_READER_TYPES = {
    "string": StringType(),
    "integer": IntegerType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
}
_ANNOTATIONS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "examples",
    "default",
}
_OBJECT_KEYWORDS = {"type", "properties", "required", "additionalProperties"}
_FIELD_KEYWORDS = {
    "string": {"type", "enum", "minLength"},
    "integer": {"type", "enum", "minimum"},
    "number": {"type", "enum", "minimum"},
    "boolean": {"type", "enum"},
}


class UnsupportedContract(ValueError):
    """Raised when a schema has an unsupported constraint that would otherwise be silently ignored."""


@dataclass(frozen=True)
class Field:
    """A top-level field and its constraints."""

    name: str
    json_type: str
    required: bool
    min_length: int | None = None
    minimum: float | None = None
    allowed: tuple | None = None


@dataclass(frozen=True)
class Contract:
    """Schema for a flat JSON object with scalar fields."""

    fields: tuple[Field, ...]
    allows_extra_keys: bool

    @classmethod
    def from_json_schema(cls, schema: Mapping[str, Any]) -> Contract:
        _reject_unsupported_keywords(schema, _OBJECT_KEYWORDS, "the contract")
        properties = schema.get("properties", {})
        required = set(schema.get("required", ()))
        allows_extra_keys = schema.get("additionalProperties", True)
        if schema.get("type") != "object" or not properties:
            raise UnsupportedContract(
                "a contract must describe an object with properties"
            )
        if not isinstance(allows_extra_keys, bool):
            raise UnsupportedContract("additionalProperties must be true or false")
        if undeclared := required - set(properties):
            raise UnsupportedContract(
                f"required but not declared: {sorted(undeclared)}"
            )
        return cls(
            tuple(
                _parse_field(name, spec, name in required)
                for name, spec in properties.items()
            ),
            allows_extra_keys,
        )

    @classmethod
    def load(cls, path: str | Path) -> Contract:
        return cls.from_json_schema(json.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def reader_schema(self) -> StructType:
        """The Spark schema for consumers. All fields are nullable and no constraints are enforced."""
        return StructType(
            [
                StructField(field.name, _READER_TYPES[field.json_type])
                for field in self.fields
            ]
        )


def _parse_field(name: str, spec: Mapping[str, Any], required: bool) -> Field:
    json_type = spec.get("type")
    if not isinstance(json_type, str) or json_type not in _FIELD_KEYWORDS:
        raise UnsupportedContract(
            f"field {name!r} needs one of the types {sorted(_FIELD_KEYWORDS)}"
        )
    _reject_unsupported_keywords(spec, _FIELD_KEYWORDS[json_type], f"field {name!r}")
    allowed = tuple(spec["enum"]) if "enum" in spec else None
    return Field(
        name, json_type, required, spec.get("minLength"), spec.get("minimum"), allowed
    )


def _reject_unsupported_keywords(
    schema: Mapping[str, Any], supported: set[str], where: str
) -> None:
    if unsupported := set(schema) - supported - _ANNOTATIONS:
        raise UnsupportedContract(
            f"{where} uses unsupported keywords: {sorted(unsupported)}"
        )


def _load_bundled_contract(file_name: str) -> Contract:
    text = resources.files(__name__).joinpath(file_name).read_text(encoding="utf-8")
    return Contract.from_json_schema(json.loads(text))


ORDER = _load_bundled_contract("order.schema.json")
PAYMENT = _load_bundled_contract("payment.schema.json")
BY_TOPIC = {"orders": ORDER, "payments": PAYMENT}


@dataclass(frozen=True, kw_only=True)
class ContractSettings:
    """Contract settings.

    order_schema_path: JSON Schema document for orders; overrides the bundled schema.
    payment_schema_path: JSON Schema document for payments; overrides the bundled schema.
    """

    order_schema_path: str | None = None
    payment_schema_path: str | None = None

    def order_contract(self) -> Contract:
        return (
            Contract.load(self.order_schema_path) if self.order_schema_path else ORDER
        )

    def payment_contract(self) -> Contract:
        return (
            Contract.load(self.payment_schema_path)
            if self.payment_schema_path
            else PAYMENT
        )
