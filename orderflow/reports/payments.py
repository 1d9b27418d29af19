"""Order and payment reconciliation reports.

The order id join key can be heavily skewed on either side, for example by a stuck order. Each side
is therefore pre-aggregated before joining; where that is not possible, hot keys are salted or split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import money
from orderflow.functions.times import SECOND, micros, seconds_between, utc_date
from orderflow.operators import ordered
from orderflow.operators.components import connected_components
from orderflow.operators.enrichment import DEFAULT_JOIN_BOUND, join_with_payments
from orderflow.operators.interval_join import prune_redundant_events
from orderflow.operators.skew import salted_lookup_join, measure_skew
from orderflow.workspace import materialize

STATUSES = ("success", "failed", "pending")


def first_order_times(orders: DataFrame) -> DataFrame:
    """Return the earliest event time for each order id as ``ordered_at``."""
    return orders.groupBy("order_id").agg(F.min("event_time").alias("ordered_at"))


def settlement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the amount due, amount paid and settlement outcome for each order."""
    due = orders.groupBy("order_id").agg(
        F.min("event_time").alias("ordered_at"),
        money.round_to_cents(F.max(money.finite_or_null(money.order_value()))).alias(
            "amount_due"
        ),
    )
    collected = (
        payments.filter(_is_collected())
        .groupBy("order_id", "payment_id")
        .agg(F.max("amount").alias("amount"))
        .groupBy("order_id")
        .agg(money.total(F.col("amount")).alias("amount_paid"))
    )
    outcome = (
        F.when(F.isnull("amount_due"), "unpriced")
        .when(F.isnull("amount_paid"), "unpaid")
        .when(F.col("amount_paid") == F.col("amount_due"), "settled")
        .when(F.col("amount_paid") < F.col("amount_due"), "underpaid")
        .otherwise("overpaid")
    )
    reconciled = due.join(collected, "order_id", "left").withColumn("outcome", outcome)
    return reconciled.withColumn("amount_paid", F.coalesce("amount_paid", F.lit(0.0)))


def find_unmatched_payments(
    orders: DataFrame, payments: DataFrame, bound: str = DEFAULT_JOIN_BOUND
) -> DataFrame:
    """Return payments not matched by the interval join, with the reason and the nearest order time.

    A payment matches if the latest order at or before it is within ``bound``. A single window pass
    over the union of orders and payments finds that order without generating every pair.
    """
    timeline = payments.select("payment_id", "order_id", "event_time").unionByName(
        orders.select(
            "order_id", "event_time", F.col("event_time").alias("order_time")
        ),
        allowMissingColumns=True,
    )
    with_order_times = ordered.apply_window_functions(
        timeline,
        ["order_id"],
        ["event_time", F.asc_nulls_last("order_time")],
        {
            "latest": ordered.running_max(F.col("order_time")),
            "earliest": ordered.group_min(F.col("order_time")),
        },
    )
    reason = (
        F.when(F.isnull("order_id"), "no_order_id")
        .when(F.isnull("earliest"), "unknown_order")
        .when(F.isnull("latest"), "early")
        .when(
            F.unix_micros("event_time") - F.unix_micros("latest") > micros(bound),
            "late",
        )
    )
    nearest_time = F.when(F.isnotnull("order_id"), F.coalesce("latest", "earliest"))
    return (
        with_order_times.filter(F.isnull("order_time"))
        .select(
            "payment_id",
            "order_id",
            "event_time",
            reason.alias("reason"),
            nearest_time.alias("order_time"),
        )
        .filter(F.isnotnull("reason"))
    )


def amount_mismatches(
    orders: DataFrame, payments: DataFrame, bound: str = DEFAULT_JOIN_BOUND
) -> DataFrame:
    """Return payments within the join bound whose amount differs from the order's quantity times price."""

    def prepare_amounts(
        df: DataFrame, amount: Column, name: str, *keys: str
    ) -> DataFrame:
        priced = df.filter(money.is_finite(amount)).select(
            *keys, money.round_to_cents(amount).alias(name), "event_time"
        )
        return materialize(prune_redundant_events(priced, "event_time", bound), name)

    due = prepare_amounts(orders, money.order_value(), "amount_due", "order_id")
    charged = prepare_amounts(
        payments, F.col("amount"), "amount_charged", "order_id", "payment_id"
    )
    return (
        join_with_payments(due, charged, bound)
        .filter(F.col("amount_due") != F.col("amount_charged"))
        .select("order_id", "payment_id", "amount_due", "amount_charged")
        .distinct()
        .withColumn(
            "difference",
            money.round_to_cents(F.col("amount_charged") - F.col("amount_due")),
        )
    )


def double_charges(payments: DataFrame) -> DataFrame:
    """Return orders successfully charged the same amount under multiple payment ids, with the excess amount."""
    return (
        payments.filter(_is_collected() & (F.col("amount") > 0))
        .groupBy(
            "order_id", money.round_to_cents("amount").alias("amount"), "payment_id"
        )
        .agg(F.min("event_time").alias("charged_at"))
        .groupBy("order_id", "amount")
        .agg(
            F.count("*").alias("charges"),
            F.min(F.struct("charged_at", "payment_id"))["payment_id"].alias(
                "first_payment_id"
            ),
        )
        .filter(F.col("charges") > 1)
        .withColumn(
            "excess", money.round_to_cents(F.col("amount") * (F.col("charges") - 1))
        )
    )


def daily_funnel(
    orders: DataFrame, payments: DataFrame, bound: str = DEFAULT_JOIN_BOUND
) -> DataFrame:
    """Count orders per day at each payment stage: attempted, attempted within ``bound``, paid and recovered."""
    order_times = first_order_times(orders)
    status = F.col("status")
    time = F.col("event_time")
    order_date = utc_date("ordered_at").alias("order_date")
    stage_counts = (
        salted_lookup_join(
            payments.select("order_id", "status", "event_time"),
            order_times,
            ["order_id"],
        )
        .groupBy("order_id", "ordered_at")
        .agg(
            F.bool_or(
                seconds_between("ordered_at", time).between(0, micros(bound) / SECOND)
            ).alias("in_time"),
            F.min(F.when(status == "success", time)).alias("first_success"),
            F.min(F.when(status == "failed", time)).alias("first_failure"),
        )
        .groupBy(order_date)
        .agg(
            F.count("*").alias("attempted"),
            F.count_if("in_time").alias("attempted_in_time"),
            F.count("first_success").alias("paid"),
            F.count_if(F.col("first_failure") < F.col("first_success")).alias(
                "recovered"
            ),
        )
    )
    return (
        order_times.groupBy(order_date)
        .agg(F.count("*").alias("order_count"))
        .join(stage_counts, "order_date", "left")
        .fillna(0)
        .withColumn("paid_rate", F.col("paid") / F.col("order_count"))
    )


def retry_transitions(payments: DataFrame) -> DataFrame:
    """Return the count, share and mean wait of status transitions between consecutive payment attempts.

    An order's last attempt transitions to ``end``.
    """
    valid_payments = payments.filter(
        F.isnotnull("order_id") & F.col("status").isin(*STATUSES)
    )
    attempts = (
        valid_payments.groupBy("order_id", "payment_id")
        .agg(F.min(F.struct("event_time", "status")).alias("first"))
        .select("order_id", "payment_id", "first.*")
    )
    with_next_attempt = ordered.apply_window_functions(
        attempts,
        ["order_id"],
        [F.desc("event_time"), F.desc("payment_id")],
        {"next": ordered.previous_row("event_time", "status")},
        load=measure_skew(valid_payments, ["order_id"]),
    )
    transitions = with_next_attempt.groupBy(
        F.col("status").alias("from_status"),
        F.coalesce("next.status", F.lit("end")).alias("to_status"),
    ).agg(
        F.count("*").alias("transitions"),
        F.avg(seconds_between("event_time", "next.event_time")).alias(
            "mean_wait_seconds"
        ),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return transitions.select(
        "from_status",
        "to_status",
        "transitions",
        share.alias("transition_share"),
        "mean_wait_seconds",
    )


def running_balance(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build each user's daily ledger and running balance from deduplicated orders and payments."""
    value = money.order_value()
    charges = (
        orders.filter(F.isnotnull("user_name") & money.is_finite(value))
        .groupBy("order_id")
        .agg(
            F.min(F.struct("event_time", "user_name", (-value).alias("negated"))).alias(
                "charge"
            )
        )
    )
    credits = (
        payments.filter(_is_collected())
        .groupBy("order_id", "payment_id")
        .agg(
            F.min(F.struct("event_time", (-F.col("amount")).alias("negated"))).alias(
                "credit"
            )
        )
        .groupBy("order_id", utc_date("credit.event_time").alias("ledger_date"))
        .agg(money.money_sum(-F.col("credit.negated")).alias("collected"))
        .join(charges, "order_id")
        .select("charge.user_name", "ledger_date", "collected")
    )
    debits = charges.select(
        "charge.user_name",
        utc_date("charge.event_time").alias("ledger_date"),
        (-F.col("charge.negated")).alias("charged"),
    )
    daily_totals = (
        debits.unionByName(credits, allowMissingColumns=True)
        .groupBy("user_name", "ledger_date")
        .agg(
            *[
                F.coalesce(money.money_sum(F.col(name)), F.lit(0.0)).alias(name)
                for name in ("charged", "collected")
            ]
        )
    )
    running_window = Window.partitionBy("user_name").orderBy("ledger_date")
    return daily_totals.select(
        "user_name",
        "ledger_date",
        money.round_to_cents("charged").alias("charged"),
        money.round_to_cents("collected").alias("collected"),
        money.round_to_cents(
            F.sum(F.col("charged") - F.col("collected")).over(running_window)
        ).alias("balance"),
    )


def settlement_groups(payments: DataFrame) -> DataFrame:
    """Group orders linked by shared payments into connected components.

    Each payment adds edges from its orders to its minimum order id (the hub), not between all pairs.
    """
    order_payments = materialize(
        payments.filter((F.col("order_id") != "") & (F.col("payment_id") != ""))
        .select("order_id", "payment_id")
        .distinct(),
        "covers",
    )
    shared_payments = (
        order_payments.groupBy("payment_id")
        .agg(F.min("order_id").alias("hub"), F.count("*").alias("orders"))
        .filter(F.col("orders") > 1)
    )
    edges = materialize(
        salted_lookup_join(order_payments, shared_payments, ["payment_id"])
        .filter(F.col("order_id") != F.col("hub"))
        .select(F.col("order_id").alias("node"), F.col("hub").alias("neighbour")),
        "spokes",
    )
    # Count each payment only at its hub: add one per order it covers, then subtract one per edge.
    payment_counts = (
        order_payments.select(
            F.col("order_id").alias("node"), F.lit(1).alias("payments")
        )
        .unionByName(edges.select("node", F.lit(-1).alias("payments")))
        .groupBy("node")
        .agg(F.sum("payments").alias("payments"))
    )
    members = materialize(
        connected_components(edges).join(payment_counts, "node"), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_orders"),
        F.sum("payments").alias("group_payments"),
    )
    return salted_lookup_join(members, groups, ["component"]).select(
        F.col("node").alias("order_id"), "group_id", "group_orders", "group_payments"
    )


def _is_collected() -> Column:
    return (
        (F.col("status") == "success")
        & F.isnotnull("order_id")
        & money.is_finite("amount")
    )
