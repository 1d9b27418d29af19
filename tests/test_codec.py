import json
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.operators import codec, enrichment
from orderflow.sources.tables import ORDER_SCHEMA, PAYMENT_SCHEMA
from orderflow.sources.topics import RECORD_SCHEMA
from tests.samples import (
    INFINITY,
    at,
    bag_of,
    create_dataframe,
    order,
    payment,
    record,
    collect_rows,
)

DROPPED_ROW = None
VALID_ROW = ("o1", "ann", "tea", 1, 1.0)
NULL_QUANTITY_ROW = ("o1", "ann", "tea", None, 1.0)

# Synthetic payloads, most of them deliberately corrupted, paired with the expected decoded row.
DECODE_CASES = {
    "sound": (order(), VALID_ROW),
    "padded": (f" \n{order()}\t", VALID_ROW),
    "single quotes": (order().replace('"', "'"), VALID_ROW),
    "extra key": (order().replace("{", '{"note": {"order_id": 9}, '), VALID_ROW),
    "empty id": (order(order_id=""), ("", "ann", "tea", 1, 1.0)),
    "numeric id": (order(order_id=7), ("7", "ann", "tea", 1, 1.0)),
    "escapes": (order(user='zoë "z"'), ("o1", 'zoë "z"', "tea", 1, 1.0)),
    "field in another case": (
        order().replace("user", "User"),
        ("o1", None, "tea", 1, 1.0),
    ),
    "quantity as text": (order(quantity="2"), NULL_QUANTITY_ROW),
    "quantity with a point": (order(quantity=2.0), NULL_QUANTITY_ROW),
    "quantity true": (order(quantity=True), NULL_QUANTITY_ROW),
    "quantity beyond 32 bits": (order(quantity=3_000_000_000), NULL_QUANTITY_ROW),
    "quantity as an object": (order(quantity={"price": 9}), NULL_QUANTITY_ROW),
    "quantity as an array": (order(quantity=[1, 2]), NULL_QUANTITY_ROW),
    "price as text": (order(price="1.5"), ("o1", "ann", "tea", 1, None)),
    "price NaN": (order(price="NaN"), ("o1", "ann", "tea", 1, "NaN")),
    "price infinite": (order(price="-Infinity"), ("o1", "ann", "tea", 1, -INFINITY)),
    "out of range": (order(quantity=0, price=-1), ("o1", "ann", "tea", 0, -1.0)),
    "null id": (order(order_id=None), DROPPED_ROW),
    "null value": (None, DROPPED_ROW),
    "empty value": ("", DROPPED_ROW),
    "cut off": (order()[:-1], DROPPED_ROW),
    "text after the object": (order() + " and more", DROPPED_ROW),
    "two objects": (order() + order(), DROPPED_ROW),
    "array": (f"[{order()}]", DROPPED_ROW),
    "scalar": ("7", DROPPED_ROW),
    "not UTF-8": (order().encode().replace(b"ann", b"\xff"), DROPPED_ROW),
}

texts = st.none() | st.text(max_size=8)
doubles = st.none() | st.floats()
timestamps = st.datetimes(
    datetime(1990, 1, 1), datetime(2090, 1, 1), timezones=st.just(timezone.utc)
)
few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def readings(spark):
    records = create_dataframe(
        spark,
        RECORD_SCHEMA,
        [record(value, topic=case) for case, (value, _) in DECODE_CASES.items()],
    )
    return {
        case: tuple(fields)
        for case, *fields, _ in collect_rows(codec.decode_orders(records, ["topic"]))
    }


@pytest.mark.parametrize("case", DECODE_CASES)
def test_lenient_decoding(readings, case):
    assert readings.get(case) == DECODE_CASES[case][1]


@pytest.mark.parametrize(
    ("decode", "event", "money"),
    [(codec.decode_orders, order, "price"), (codec.decode_payments, payment, "amount")],
)
def test_requires_single_json_value_and_parses_only_canonical_non_finite_strings(
    spark, decode, event, money
):
    malformed = [
        f'{event()},"x":1',
        f'{event()},"is_whole":true}} junk',
        f'7,"value":{event()}',
    ]
    malformed += [
        f"{event()},{event()}",
        f"{event()},{{}}] junk",
        f"{event()}]",
        f"7,{event()}",
        f"{event()},7",
    ]
    non_finite = [
        event(**{money: text})
        for text in ("+INF", "-INF", "+Infinity", "Infinity", "-Infinity", "NaN")
    ]
    non_finite += [text.replace('"', "'") for text in non_finite]
    records = create_dataframe(
        spark, RECORD_SCHEMA, [record(value) for value in malformed + non_finite]
    )
    assert (
        collect_rows(decode(records), money)
        == [(None,), (None,), (None,), (INFINITY,), (-INFINITY,), ("NaN",)] * 2
    )


def test_payment_requires_payment_id_but_not_order_id(spark):
    values = [payment(payment_id=None), payment(order_id=None, status="refunded")]
    records = create_dataframe(
        spark, RECORD_SCHEMA, [record(value, seconds=5, arrived=9) for value in values]
    )
    assert collect_rows(codec.decode_payments(records)) == [
        ("p1", None, 1.0, "refunded", at(5))
    ]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.text(),
            texts,
            texts,
            st.none() | st.integers(-(2**31), 2**31 - 1),
            doubles,
            timestamps,
        )
    )
)
def test_orders_round_trip(spark, rows):
    orders = create_dataframe(spark, ORDER_SCHEMA, rows)
    assert bag_of(codec.decode_orders(codec.encode_orders(orders))) == bag_of(orders)


@few_examples
@given(st.lists(st.tuples(st.text(), texts, doubles, texts, timestamps)))
def test_payments_round_trip(spark, rows):
    payments = create_dataframe(spark, PAYMENT_SCHEMA, rows)
    assert bag_of(codec.decode_payments(codec.encode_payments(payments))) == bag_of(
        payments
    )


def test_enriched_record_omits_nulls_and_truncates_timestamp_to_milliseconds(spark):
    orders = create_dataframe(
        spark, ORDER_SCHEMA, [("ö1", "ann", None, 2, 1.5, at(0.123999))]
    )
    payments = create_dataframe(
        spark, PAYMENT_SCHEMA, [("p1", "ö1", 3.0, "failed", at(9))]
    )
    records = enrichment.encode_enriched(enrichment.enrich_orders(orders, payments))
    [(key, value)] = collect_rows(records, "record_key", "record_value")
    assert key == "ö1".encode()
    assert list(json.loads(value).items()) == [
        ("order_id", "ö1"),
        ("user", "ann"),
        ("quantity", 2),
        ("price", 1.5),
        ("payment_id", "p1"),
        ("amount", 3.0),
        ("payment_status", "failed"),
        ("order_time", "2025-04-14T12:00:00.123Z"),
    ]
