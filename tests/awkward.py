"""Small synthetic test tables with a high proportion of edge cases.

Values are drawn from short lists to produce duplicate IDs, tied timestamps and exact boundary values.
Keys are skewed: one order ID, payment ID, user and producer each account for about a third of their table.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.samples import INFINITY, NAN, at, order, payment, record

DAY = 86_400
USERS = [
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "zoë",
    "zoë",
    "～",
    "🥟",
    "🥟" * 100,
    "x" * 100,
    "x" * 101,
]
ITEMS = [None, "", "tea", "Tea", "soup", "tart", "off the menu"]
STATUSES = [
    "success",
    "success",
    "success",
    "failed",
    "failed",
    "pending",
    "SUCCESS",
    "refunded",
    None,
]
QUANTITIES = [1, 1, 2, 2, 3, 5, 0, -1, None, 2**31 - 1]
PRICES = [1.5, 1.5, 3.0, 4.1, 0.07, 0.0, -2.25, None]
SECONDS = [
    0,
    0.001,
    10,
    19.999,
    20,
    30,
    59.999,
    60,
    90,
    120,
    179.999,
    180,
    180.001,
    300,
    300.001,
    600,
]
# Deliberately corrupted payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    "plain text",
    "null",
    "7",
    "{}",
    f"[{order()}]",
    order()[:-9],
    order() + " and more",
    order().replace('"', "'"),
    order(order_id=7),
    order(quantity=2.0),
    order(quantity="2"),
    order(price="NaN"),
    order().replace("{", '{"note": {"deep": [1]}, '),
    payment(amount="-Infinity"),
    payment().replace("status", "Status"),
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    generator = _RandomDataGenerator(seed)
    return {
        "order_topic": generator.topic("orders", generator.order_text),
        "payment_topic": generator.topic("payments", generator.payment_text),
        "event_outbox": [generator.outbox_row(row_id) for row_id in range(0, 900, 3)],
        "order_archive": generator.with_copies(generator.archived_order),
        "payment_archive": generator.with_copies(generator.archived_payment),
        "order_metrics": [
            generator.revision(row_id) for row_id in generator.sample(range(5_000), 300)
        ],
        "menu_prices": [
            ("tea", 1.5),
            ("soup", 4.1),
            ("tart", 3.0),
            ("never ordered", 9.0),
        ],
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, hot_key, other_keys):
        return hot_key if self.random() < 1 / 3 else self.choice(other_keys)

    def order_id(self):
        return self.mostly("stuck", ["", *(f"o{i}" for i in range(60))])

    def order_fields(self):
        user = self.mostly("canteen-orvulo", USERS)
        return (
            self.order_id(),
            user,
            self.choice(ITEMS),
            self.choice(QUANTITIES),
            self.choice(PRICES),
        )

    def payment_fields(self):
        order_id = self.order_id() if self.random() < 0.95 else None
        order_payment_ids = [f"{order_id}-{i}" for i in range(12)]
        payment_id = self.choice(["", "o1", "o2", "shared", *order_payment_ids])
        return (
            "bulk" if order_id == "stuck" else payment_id,
            order_id,
            self.choice(PRICES),
            self.choice(STATUSES),
        )

    def order_text(self):
        return self.text(
            ("order_id", "user", "item", "quantity", "price"), self.order_fields()
        )

    def payment_text(self):
        return self.text(
            ("payment_id", "order_id", "amount", "status"), self.payment_fields()
        )

    def text(self, names, values):
        if self.random() < 0.15:
            return self.choice(MALFORMED_PAYLOADS)
        fields = self.sample(list(zip(names, values)), len(names))
        return json.dumps(dict(fields), ensure_ascii=self.random() < 0.5)

    def topic(self, name, make_payload):
        rows = []
        for offset in self.sample(
            [*range(150), *range(2**18 - 50, 2**18 + 50), 2**40], 240
        ):
            event_seconds = self.choice([-1_800, -180, 0, 1_500]) + self.choice(SECONDS)
            value = (
                make_payload()
                if self.random() < 0.98
                else order().encode().replace(b"ann", b"\xff")
            )
            key = self.choice(
                [None, b"", b"\xff", self.order_id().encode(), self.order_id().encode()]
            )
            arrival_seconds = event_seconds + self.choice([0, 0, 0, -5, 40, 400])
            rows.append(
                record(
                    value,
                    event_seconds,
                    offset,
                    arrival_seconds,
                    self.mostly(0, [0, 1, 2]),
                    key,
                    name,
                )
            )
        return rows

    def outbox_row(self, row_id):
        event_type = self.choice(["order"] * 10 + ["payment"] * 10 + ["refund"])
        payload = self.order_text() if event_type == "order" else self.payment_text()
        return (
            row_id,
            self.mostly(0, range(80)),
            event_type,
            payload,
            at(self.choice(SECONDS)),
        )

    def with_copies(self, make_row):
        rows = [make_row() for _ in range(300)]
        return rows + self.choices(rows, k=40)

    def archive_time(self):
        return at(
            self.choice([-42, -42, -42, -41.5, -35.5, -8, -2]) * DAY
            + self.choice(SECONDS)
        )

    def spoiled(self, amount):
        return (
            amount if self.random() < 0.95 else self.choice([NAN, INFINITY, -INFINITY])
        )

    def archived_order(self):
        *fields, price = self.order_fields()
        return *fields, self.spoiled(price), self.archive_time()

    def archived_payment(self):
        payment_id, order_id, amount, status = self.payment_fields()
        return payment_id, order_id, self.spoiled(amount), status, self.archive_time()

    def revision(self, row_id):
        start = at(
            self.mostly(-47, [-47.5, -46.5, -42, -41.5]) * DAY
            + self.choice([0, 0, 60, -60])
        )
        user = self.mostly("canteen-orvulo", USERS[1:-1])
        revenue = Decimal(self.choice(["0.00", "1.50", "3.00", "-2.25", "99999999.99"]))
        written_at = self.choice(
            [None, start, start + timedelta(seconds=10), start + timedelta(days=2)]
        )
        return (
            row_id,
            start,
            start + timedelta(minutes=1),
            user,
            self.randint(1, 3),
            revenue,
            written_at,
        )
