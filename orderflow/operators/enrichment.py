"""Join orders to their subsequent payments, and encode and decode the enriched records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import contracts
from orderflow.operators import codec
from orderflow.operators.interval_join import grid_interval_join, interval_join
from orderflow.operators.skew import (
    KeySkew,
    salted_lookup_join,
    measure_skew,
    salt_join_keys,
)

# The maximum delay between an order and a matching payment, and the allowed lateness (watermark delay).
DEFAULT_JOIN_BOUND = "3 minutes"
DEFAULT_LATENESS = "2 minutes"
# Salt buckets per order id on each side of a streaming join. Join state grows by this factor.
DEFAULT_SALT_BUCKETS = 2

ENRICHED_SCHEMA = (
    contracts.ORDER.reader_schema.add("payment_id", "string")
    .add("amount", "double")
    .add("payment_status", "string")
    .add("order_time", "timestamp")
)
ENRICHED_COLUMNS = codec.column_names(ENRICHED_SCHEMA)


def join_with_payments(
    orders: DataFrame,
    payments: DataFrame,
    bound: str = DEFAULT_JOIN_BOUND,
    lateness: str | None = DEFAULT_LATENESS,
    pieces: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join each order to its payments within the next ``bound``, with ``order_time`` and ``payment_time``.

    Batch inputs are measured for skew, and only their hot keys are salted. A stream cannot know which
    keys will become hot, so it salts every key into ``pieces`` buckets.
    """
    if orders.isStreaming or payments.isStreaming:
        return _grid_join_payments(
            orders, payments, bound, lateness, pieces, "inner"
        ).drop("payment_piece")
    orders, payments = _rename_event_times(orders, payments)
    order_skew = _measure_order_id_skew(orders)
    payment_skew = _measure_order_id_skew(payments)
    join_keys = ["order_id"]
    if order_skew.is_skewed:
        orders, payments = salt_join_keys(
            orders, payments, ["order_id"], order_skew, "order_piece"
        )
        join_keys.append("order_piece")
    if payment_skew.is_skewed:
        payments, orders = salt_join_keys(
            payments, orders, ["order_id"], payment_skew, "payment_piece"
        )
        join_keys.append("payment_piece")
    return interval_join(
        orders, payments, join_keys, "order_time", "payment_time", bound
    )


def enrich_orders(
    orders: DataFrame,
    payments: DataFrame,
    bound: str = DEFAULT_JOIN_BOUND,
    lateness: str | None = DEFAULT_LATENESS,
    pieces: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Return one enriched row per order and payment within ``bound``, regardless of payment status or amount."""
    joined = join_with_payments(orders, payments, bound, lateness, pieces)
    return joined.withColumnRenamed("status", "payment_status").select(
        *ENRICHED_COLUMNS
    )


def find_unpaid_orders_per_salt(
    orders: DataFrame,
    payments: DataFrame,
    bound: str = DEFAULT_JOIN_BOUND,
    lateness: str | None = DEFAULT_LATENESS,
    pieces: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Return each order once per salt bucket (``payment_piece``) with no matching payment within ``bound``.

    A stream emits all of an order's unmatched rows in one micro-batch when its join window expires.
    :func:`filter_unpaid_across_salts` then combines them.
    """
    joined = _grid_join_payments(orders, payments, bound, lateness, pieces, "left")
    unpaid = joined.filter(F.isnull("payment_time")).withColumnRenamed(
        "order_time", "event_time"
    )
    return unpaid.select(*orders.columns, "payment_piece")


def filter_unpaid_across_salts(
    unpaid_per_salt: DataFrame, pieces: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Return the orders in one batch of :func:`find_unpaid_orders_per_salt` that are unpaid in every salt bucket."""
    # A payment's salt depends only on that payment, so orders with the same id and time get the same results.
    order_keys = ["order_id", "event_time"]
    unpaid_keys = (
        unpaid_per_salt.groupBy(*order_keys)
        .agg(F.size(F.collect_set("payment_piece")).alias("pieces"))
        .filter(F.col("pieces") == pieces)
    )
    orders = unpaid_per_salt.filter(F.col("payment_piece") == 0).drop("payment_piece")
    return salted_lookup_join(orders, unpaid_keys, order_keys).select(*orders.columns)


def encode_enriched(enriched: DataFrame) -> DataFrame:
    """Encode enriched rows as JSON records, keyed by order id and timestamped with the order time."""
    return codec.encode(enriched, ENRICHED_SCHEMA, key="order_id", time="order_time")


def decode_enriched(records: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Decode records produced by :func:`encode_enriched`."""
    return codec.decode(records, ENRICHED_SCHEMA, "order_id", keep).drop("event_time")


def _rename_event_times(
    orders: DataFrame, payments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    renamed_orders = orders.withColumnRenamed("event_time", "order_time")
    return renamed_orders, payments.withColumnRenamed("event_time", "payment_time")


def _grid_join_payments(
    orders: DataFrame,
    payments: DataFrame,
    bound: str,
    lateness: str | None,
    pieces: int,
    how: str,
) -> DataFrame:
    join_inputs = _rename_event_times(orders, payments)
    joined = grid_interval_join(
        *join_inputs,
        ["order_id"],
        "order_time",
        "payment_time",
        bound,
        pieces,
        how,
        lateness,
    )
    return joined.withColumnRenamed("right_piece", "payment_piece")


def _measure_order_id_skew(df: DataFrame) -> KeySkew:
    return measure_skew(df.filter(F.isnotnull("order_id")), ["order_id"])
