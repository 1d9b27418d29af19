"""Helpers for building small test inputs and collecting results. All events are synthetic."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderflow.sources.tables import SCHEMAS, table_path

NAN = float("nan")
INFINITY = float("inf")
NOON = datetime(2025, 4, 14, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def order(order_id="o1", user="ann", quantity=1, price=1.0, item="tea") -> str:
    return json.dumps(
        {
            "order_id": order_id,
            "user": user,
            "item": item,
            "quantity": quantity,
            "price": price,
        }
    )


def payment(order_id="o1", payment_id="p1", status="success", amount=1.0) -> str:
    return json.dumps(
        {
            "payment_id": payment_id,
            "order_id": order_id,
            "amount": amount,
            "status": status,
        }
    )


def record(
    value, seconds=0, offset=0, arrived=None, partition=0, key=None, topic="orders"
) -> tuple:
    """Build a topic record. String values are UTF-8 encoded, and arrival time defaults to event time."""
    value = value.encode() if isinstance(value, str) else value
    return (
        key,
        value,
        topic,
        partition,
        offset,
        at(seconds),
        0,
        at(seconds if arrived is None else arrived),
    )


def arrow_table(schema: str, rows) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(", "))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_dataframe(spark, schema: str, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder: Path, **tables) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def collect_rows(result, *columns) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and NaN as the string ``NaN`` so that it compares equal."""
    table = (result.select(*columns) if columns else result).toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def bag_of(result, *columns) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(result, *columns))


def multiset(*rows) -> Counter:
    return Counter(rows)


def physical_plan(result) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return "NaN" if value != value else value
