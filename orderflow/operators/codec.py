"""Serialisation between topic records and typed rows, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow import contracts
from orderflow.functions.json_text import (
    is_single_json_value,
    lenient_field,
    parse_leniently,
    to_json_bytes,
    utf8_text,
)
from orderflow.operators.projection import with_column_once

POSITION_COLUMNS = ("partition_id", "record_offset")

# A bare `user` resolves to the login name in SQL, so that JSON field maps to a different column name.
_COLUMN_NAMES = {"user": "user_name"}


def column_names(schema: StructType) -> list[str]:
    """Return the column names for the JSON fields of ``schema``."""
    return [_COLUMN_NAMES.get(name, name) for name in schema.names]


def decode(
    records: DataFrame,
    schema: StructType,
    id_field: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Decode records into typed rows, keeping those whose value is a JSON object with a non-null ``id_field``.

    Payloads have no timestamp, so ``event_time`` comes from the record. ``keep`` lists record columns to
    pass through.
    """
    return try_decode(records, schema, id_field, keep).filter("is_kept").drop("is_kept")


def try_decode(
    records: DataFrame,
    schema: StructType,
    id_field: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per record, with an ``is_kept`` flag for whether :func:`decode` keeps it."""
    text = utf8_text(F.col("record_value"))
    payload = F.col("_payload")
    fields = {field.name: lenient_field(payload, text, field) for field in schema}
    return with_column_once(records, "_payload", parse_leniently(text, schema)).select(
        *keep,
        *[
            value.alias(column)
            for value, column in zip(fields.values(), column_names(schema))
        ],
        F.col("record_time").alias("event_time"),
        (is_single_json_value(payload) & fields[id_field].isNotNull()).alias("is_kept"),
    )


def decode_orders(records: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Decode raw records into orders, dropping those without an order id."""
    return decode(records, contracts.ORDER.reader_schema, "order_id", keep)


def decode_payments(records: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Decode raw records into payments, dropping those without a payment id. The order id may be null."""
    return decode(records, contracts.PAYMENT.reader_schema, "payment_id", keep)


def encode(df: DataFrame, schema: StructType, key: str, time: str) -> DataFrame:
    """Encode ``df`` as keyed JSON records. The inverse of :func:`decode`."""
    fields = [
        F.col(column).alias(field)
        for field, column in zip(schema.names, column_names(schema))
    ]
    return df.select(
        F.col(key).cast("binary").alias("record_key"),
        to_json_bytes(*fields).alias("record_value"),
        F.col(time).alias("record_time"),
    )


def encode_orders(orders: DataFrame) -> DataFrame:
    """Encode typed orders as records for the order topic."""
    return encode(
        orders, contracts.ORDER.reader_schema, key="order_id", time="event_time"
    )


def encode_payments(payments: DataFrame) -> DataFrame:
    """Encode typed payments as records for the payment topic, keyed by order id like their orders."""
    return encode(
        payments, contracts.PAYMENT.reader_schema, key="order_id", time="event_time"
    )
