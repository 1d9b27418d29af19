"""Strict data contract validation, expressed as column predicates."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.contracts import Contract, Field
from orderflow.functions import json_text
from orderflow.operators.projection import with_column_once

# In priority order, from most basic to most specific. The first violated rule is the rejection reason.
RULES = (
    "kind",
    "json",
    "object",
    "required",
    "extra",
    "type",
    "min_length",
    "minimum",
    "enum",
)

_VALUE_TYPES = {
    "string": "string",
    "integer": "double",
    "number": "double",
    "boolean": "boolean",
}


class _Check(NamedTuple):
    """A cheap predicate for part of a contract, and the more expensive violations array used if it fails."""

    holds: Column
    violations: Column


def validate(df: DataFrame, payload: Column, contract: Contract) -> DataFrame:
    """Validate JSON text against a contract, parsing it once.

    Adds ``violations``, an array of (field_name, rule_name) that is empty for a valid payload,
    and ``members``, the payload's top-level fields (null unless it is an object).
    """
    return _with_violations(df, payload, _violations(contract))


def validate_by_kind(
    df: DataFrame, payload: Column, kind: Column, contracts: Mapping[str, Contract]
) -> DataFrame:
    """Like :func:`validate`, with one contract per record kind. Unknown kinds violate the ``kind`` rule."""
    violations_by_kind = [
        F.when(kind == name, _violations(contract))
        for name, contract in contracts.items()
    ]
    return _with_violations(
        df, payload, F.coalesce(*violations_by_kind, _violation_array("kind"))
    )


def is_valid() -> Column:
    """Return whether a validated row has no violations."""
    return F.size("violations") == 0


def rejection_reason() -> Column:
    """Return the highest-priority rule that a validated row violates, or null if it is valid."""
    return F.when(
        ~is_valid(),
        F.get(F.array_intersect(F.lit(list(RULES)), "violations.rule_name"), 0),
    )


def payload_field_text(name: str) -> Column:
    """Extract a top-level field of a validated payload as a string."""
    return F.try_variant_get(F.col("members")[name], "$", "string")


def _with_violations(df: DataFrame, payload: Column, violations: Column) -> DataFrame:
    parsed_df = df.withColumn("_document", json_text.parse_strictly(payload))
    parsed_df = parsed_df.withColumn(
        "members", json_text.object_entries(F.col("_document"))
    )
    return with_column_once(parsed_df, "violations", violations).drop("_document")


def _violations(contract: Contract) -> Column:
    """Build the violations array, short-circuiting on cheap predicates since most payloads are valid."""
    entries = F.col("members")
    checks = [_check_field(entries[field.name], field) for field in contract.fields]
    if not contract.allows_extra_keys:
        checks.append(_check_keys(entries, contract))
    return (
        F.when(
            reduce(
                operator.and_, [check.holds for check in checks], entries.isNotNull()
            ),
            F.array(),
        )
        .when(entries.isNotNull(), F.concat(*[check.violations for check in checks]))
        .when(json_text.is_json(F.col("_document")), _violation_array("object"))
        .otherwise(_violation_array("json"))
    )


def _check_keys(entries: Column, contract: Contract) -> _Check:
    known_key_count = sum(
        entries[name].isNotNull().cast("int") for name in contract.field_names
    )
    extra_keys = F.array_except(F.map_keys(entries), F.lit(contract.field_names))
    return _Check(
        F.size(entries) == known_key_count,
        F.transform(extra_keys, lambda key: _violation(key, "extra")),
    )


def _check_field(raw_value: Column, field: Field) -> _Check:
    """Validate one field. Constraints are checked only if it is present and has the right type."""
    value = F.try_variant_get(raw_value, "$", _VALUE_TYPES[field.json_type])
    if field.json_type == "integer":
        has_type = json_text.is_whole_number(raw_value)
    else:
        has_type = json_text.has_json_type(raw_value, field.json_type)

    constraints = {}
    if field.min_length is not None:
        constraints["min_length"] = F.length(value) >= field.min_length
    if field.minimum is not None:
        constraints["minimum"] = value >= float(field.minimum)
    if field.allowed is not None:
        constraints["enum"] = value.isin(list(field.allowed))

    empty = F.array()
    failures = [
        F.when(passed, empty).otherwise(_violation_array(rule, field.name))
        for rule, passed in constraints.items()
    ]
    violations = (
        F.when(
            raw_value.isNull(),
            _violation_array("required", field.name) if field.required else empty,
        )
        .when(~has_type, _violation_array("type", field.name))
        .otherwise(F.concat(*failures) if failures else empty)
    )
    is_valid_value = reduce(operator.and_, constraints.values(), has_type)
    return _Check(
        is_valid_value if field.required else raw_value.isNull() | is_valid_value,
        violations,
    )


def _violation_array(rule: str, field_name: str = "") -> Column:
    return F.array(_violation(F.lit(field_name), rule))


def _violation(field_name: Column, rule: str) -> Column:
    return F.struct(field_name.alias("field_name"), F.lit(rule).alias("rule_name"))
