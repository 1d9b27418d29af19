import json

import pytest
from pyspark.sql import functions as F

from orderflow import contracts
from orderflow.contracts import Contract, ContractSettings, UnsupportedContract
from orderflow.operators import validation
from tests.samples import NAN, create_dataframe, order, payment, collect_rows

VALID = []
NOT_JSON = [("", "json")]


def order_with_quantity(literal):
    return order().replace('"quantity": 1', f'"quantity": {literal}')


# Synthetic events, most of them deliberately corrupted, and their expected violations.
VALIDATION_CASES = {
    "sound order": ("order", order(), VALID),
    "at the limits": (
        "order",
        order(order_id="", user=" ", quantity=1, price=0),
        VALID,
    ),
    "whole quantity with a point": ("order", order(quantity=2.0), VALID),
    "huge quantity": ("order", order(quantity=10**45), VALID),
    "quantity with an exponent": ("order", order_with_quantity("1e2"), VALID),
    "whole quantity with many zeros": (
        "order",
        order_with_quantity("1200.000000000000000000"),
        VALID,
    ),
    "quantity beyond 64 bits": ("order", order(quantity=10**25), VALID),
    "zero with a point": (
        "order",
        order_with_quantity("0.00"),
        [("quantity", "minimum")],
    ),
    "tiny fraction": (
        "order",
        order_with_quantity("1.0000000000000000001"),
        [("quantity", "type")],
    ),
    "fraction of a large number": (
        "order",
        order_with_quantity("9007199254740992.5"),
        [("quantity", "type")],
    ),
    "fraction with an exponent": (
        "order",
        order_with_quantity("15e-1"),
        [("quantity", "type")],
    ),
    "escaped key": ("order", order().replace("user", "\\u0075ser"), VALID),
    "null payload": ("order", None, NOT_JSON),
    "empty payload": ("order", "", NOT_JSON),
    "cut off": ("order", order()[:-1], NOT_JSON),
    "single quotes": ("order", order().replace('"', "'"), NOT_JSON),
    "bare NaN": ("order", order(price=NAN), NOT_JSON),
    "text after the object": ("order", order() + " and more", NOT_JSON),
    "two objects": ("order", f"{order()}, {order()}", NOT_JSON),
    "imitated end marker": (
        "order",
        order() + ', {"is_whole": true, "end": true}] and more',
        NOT_JSON,
    ),
    "stray bracket": ("order", order() + "]", NOT_JSON),
    "array": ("order", f"[{order()}]", [("", "object")]),
    "JSON null": ("order", "null", [("", "object")]),
    "key in another case": (
        "order",
        order().replace("user", "User"),
        [("user", "required"), ("User", "extra")],
    ),
    "null field": ("order", order(order_id=None), [("order_id", "type")]),
    "numeric user": ("order", order(user=7), [("user", "type")]),
    "numbers as text": (
        "order",
        order(quantity="2", price="-1"),
        [("quantity", "type"), ("price", "type")],
    ),
    "boolean quantity": ("order", order(quantity=True), [("quantity", "type")]),
    "fraction below the minimum": (
        "order",
        order(quantity=0.5),
        [("quantity", "type")],
    ),
    "below the limits": (
        "order",
        order(item="", quantity=0),
        [("item", "min_length"), ("quantity", "minimum")],
    ),
    "sound payment": ("payment", payment(order_id="", payment_id="", amount=0), VALID),
    "refund": (
        "payment",
        payment(amount=-0.01, status="refunded"),
        [("amount", "minimum"), ("status", "enum")],
    ),
    "padded status": ("payment", payment(status="success "), [("status", "enum")]),
    "numeric status": ("payment", payment(status=1), [("status", "type")]),
    "unknown kind": ("refund", payment(), [("", "kind")]),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        (case, kind, payload) for case, (kind, payload, _) in VALIDATION_CASES.items()
    ]
    events_df = create_dataframe(
        spark, "name string, kind string, payload string", rows
    )
    contracts_by_kind = {"order": contracts.ORDER, "payment": contracts.PAYMENT}
    validated_df = validation.validate_by_kind(
        events_df, F.col("payload"), F.col("kind"), contracts_by_kind
    )
    return {
        case: result
        for case, *result in collect_rows(
            validated_df, "name", "violations", validation.rejection_reason()
        )
    }


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_reports_all_violations_and_highest_priority_rejection_reason(verdicts, case):
    violations, reason = verdicts[case]
    expected = VALIDATION_CASES[case][2]
    assert sorted(violations) == sorted(expected)
    assert reason == (expected[0][1] if expected else None)


def test_loads_validation_rules_from_json_schema(spark, tmp_path):
    json_schema = {
        "type": "object",
        "properties": {
            "code": {"type": "string", "minLength": 2},
            "size": {"type": "integer", "enum": [1, 2]},
            "rush": {"type": "boolean"},
        },
        "required": ["code"],
    }
    (tmp_path / "order.json").write_text(json.dumps(json_schema))
    contract = ContractSettings(
        order_schema_path=str(tmp_path / "order.json")
    ).order_contract()
    events = [
        {"code": "ab", "anything": 1},
        {"code": "🥟", "size": 3, "rush": "yes"},
        {"size": 2, "rush": False},
    ]
    payloads_df = create_dataframe(
        spark, "payload string", [(json.dumps(event),) for event in events]
    )
    assert collect_rows(
        validation.validate(payloads_df, F.col("payload"), contract),
        "violations.rule_name",
    ) == [
        ((),),
        (("min_length", "enum", "type"),),
        (("required",),),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"type": "array"},
        {"oneOf": []},
        {"required": ["undeclared"]},
        {"additionalProperties": {"type": "string"}},
        {"properties": {"code": {"type": "object"}}},
        {"properties": {"code": {"type": ["string", "null"]}}},
        {"properties": {"code": {"type": "string", "pattern": "^a"}}},
    ],
)
def test_rejects_unsupported_schema_rules(change):
    with pytest.raises(UnsupportedContract):
        Contract.from_json_schema(
            {"type": "object", "properties": {"code": {"type": "string"}}, **change}
        )


def test_reader_schema_is_derived_from_contract():
    expected = (
        "struct<order_id:string,user:string,item:string,quantity:int,price:double>"
    )
    assert contracts.ORDER.reader_schema.simpleString() == expected
