"""A small synthetic shop dataset with a high density of edge cases.

Timestamps fall on and around the rule thresholds and often tie. The log is skewed toward one
customer and one order. Orders are reassigned between customers, change timestamps, and are deleted
and reinserted. All names, addresses, card numbers and malformed messages are synthetic.
"""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

from keeplake.functions.times import DAY, EPOCH, HOUR, MICROSECOND, MINUTE, SECOND
from keeplake.schemas import CUSTOMERS, ORDERS, Entity
from keeplake.timeline import LOG_END, LOG_START
from tests.support import utc, write_shop

HOT_CUSTOMER = 7
CARD_PREFIX = "000000424242"

_NAMES = (
    None,
    "",
    "Ana",
    "ana",
    "Änne",
    "\U0001f600",
    "～",
    "n" * 255,
    "\U0001f600" * 256,
)
_LEVELS = ("free", "free", "pro", "pro", "elite", "Pro", " elite", "", None, "x" * 51)
_BIRTHDAYS = (None, date(1900, 1, 1), date(1969, 12, 31), date(1992, 2, 29))
_PRODUCTS = (
    "kettle",
    "Kettle",
    "kettle ",
    "quilt",
    "",
    None,
    "\U0001f600",
    "～",
    "p" * 256,
)
_COSTS = (
    *(12.5, 19.99, 0.005, 1.005, 250.0) * 8,
    None,
    None,
    0.0,
    -0.0,
    -3.25,
    1e9,
    2e9,
)
_NON_FINITE = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
_DESCRIPTIONS = (
    *("shipped", "cancelled", "was canceled") * 3,
    *(None, "", "CANCELLED", "cancellation", "uncancelled", 'a "b",\r\nc\\', " null "),
)
_BURST_DELAYS = (timedelta(), SECOND, 59 * SECOND, MINUTE, 10 * MINUTE)
_DELAYS = (
    *_BURST_DELAYS,
    *(
        HOUR,
        2 * HOUR,
        2 * HOUR,
        4 * HOUR,
        6 * HOUR,
        23 * HOUR,
        DAY,
        3 * DAY,
        8 * DAY,
        -HOUR,
    ),
)
_JITTERS = (
    timedelta(),
    timedelta(),
    timedelta(),
    MICROSECOND,
    -MICROSECOND,
    0.9 * SECOND,
)
_LAGS = (*(timedelta(), SECOND, 30 * SECOND) * 3, MINUTE, 3 * HOUR, DAY, 2 * DAY, -HOUR)
_MIDNIGHTS = [
    utc(f"2025-02-{day:02}") for day in (1, 7, 10, 14, 17, 21, 22, 22, 26, 28)
]


def customer(
    customer_id: int | None, created_at: datetime | None, **fields: object
) -> dict:
    null_row = dict.fromkeys(CUSTOMERS.columns)
    return null_row | {"customer_id": customer_id, "created_at": created_at} | fields


def order(
    order_id: int | None,
    customer_id: int | None,
    created_at: datetime | None,
    **fields: object,
) -> dict:
    base_fields = {
        "order_id": order_id,
        "customer_id": customer_id,
        "created_at": created_at,
    }
    return dict.fromkeys(ORDERS.source_columns) | base_fields | fields


def envelope(row: Mapping) -> bytes:
    """Serialize a row as a message key or value, independently of the library's encoder."""

    def serialize_value(value: object) -> object:
        if isinstance(value, datetime):
            return (value - EPOCH) // MICROSECOND
        if isinstance(value, date):
            return (value - EPOCH.date()).days
        return _NON_FINITE.get(str(value), value) if isinstance(value, float) else value

    field_types = {name: "int64" if name.endswith("_id") else "string" for name in row}
    fields = [
        {"type": field_type, "field": name} for name, field_type in field_types.items()
    ]
    payload = {name: serialize_value(value) for name, value in row.items()}
    return json.dumps({"schema": {"fields": fields}, "payload": payload}).encode()


def make_message(
    entity: Entity, offset: int, sent_at: datetime, row: Mapping, deleted: bool = False
) -> dict:
    return {
        "msg_key": envelope({entity.key: row[entity.key]}),
        "msg_value": None if deleted else envelope(row),
        "topic": entity.topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": sent_at,
        "timestamp_type": 0,
    }


def write_edge_case_shop(folder: Path, seed: int = 0) -> str:
    shop = _ShopGenerator(random.Random(seed))
    return write_shop(
        folder,
        shop_customers=shop.source[CUSTOMERS],
        shop_orders=shop.source[ORDERS],
        lake_customers=shop.lake[CUSTOMERS],
        lake_orders=shop.lake[ORDERS],
        change_log=shop.log,
    )


class _ShopGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.source = {CUSTOMERS: [], ORDERS: []}
        self.lake = {CUSTOMERS: [], ORDERS: []}
        self.log: list[dict] = []
        self._offsets: Counter = Counter()
        self._ids = [-3, -2, 0, *range(1, 240), 2**40 + 1]
        order_ids = iter([-5, 2**41, *range(1, 10_000)])
        for customer_id in self._ids:
            is_hot_key = customer_id == HOT_CUSTOMER
            registered_at = LOG_END - 20 * HOUR if is_hot_key else self._registration()
            if is_hot_key or self._chance(0.95):
                self._life(
                    CUSTOMERS,
                    self._customer(customer_id, registered_at),
                    60 if is_hot_key else None,
                )
            products = rng.sample(
                _PRODUCTS, 2 if is_hot_key else rng.choice((1, 2, 2, 4))
            )
            delays = _DELAYS if is_hot_key or self._chance(0.5) else _BURST_DELAYS
            for order_index in range(250 if is_hot_key else rng.randrange(7)):
                placed_at = registered_at + rng.choice(delays) + rng.choice(_JITTERS)
                if is_hot_key:
                    placed_at += rng.randrange(60) * MINUTE
                row = self._order(
                    next(order_ids), customer_id, placed_at, rng.choice(products)
                )
                self._life(ORDERS, row, 80 if is_hot_key and order_index == 0 else None)
        self.log += [
            message | {"topic": "postgres.public.vouchers", "msg_offset": offset}
            for offset, message in enumerate(self.log[:30])
        ]

    def _chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def _registration(self) -> datetime:
        midnight = self.rng.choice([*_MIDNIGHTS, *[LOG_END] * 4])
        lead_time = self.rng.choice((timedelta(), MINUTE, MINUTE, 2 * HOUR, 13 * HOUR))
        return midnight - lead_time + self.rng.choice(_JITTERS)

    def _customer(self, customer_id: int, registered_at: datetime) -> dict:
        choice = self.rng.choice
        street = f"{self.rng.randrange(250)} Test Row"
        return customer(
            customer_id,
            (
                registered_at
                if customer_id == HOT_CUSTOMER or self._chance(0.96)
                else None
            ),
            name=choice(_NAMES),
            birthday=choice(_BIRTHDAYS),
            membership_level=choice(_LEVELS),
            shipping_address=choice(
                (street, street, f" {street} ", f"\t{street}", " ", None)
            ),
        )

    def _order(
        self, order_id: int, customer_id: int, placed_at: datetime, product: str | None
    ) -> dict:
        choice = self.rng.choice
        card = f"{CARD_PREFIX}{(customer_id + self._chance(0.1)) % 10_000:04}"
        return order(
            order_id,
            customer_id,
            placed_at if self._chance(0.97) else None,
            product=product,
            cost=(
                choice(_COSTS)
                if self._chance(0.98)
                else choice((math.nan, math.inf, -math.inf))
            ),
            description=choice(_DESCRIPTIONS),
            credit_card_number=choice((card, card, card, f"{card} ", "", None)),
        )

    def _life(self, entity: Entity, row: dict, num_versions: int | None) -> None:
        """Generate a row's change history, and store its final state in the source table."""
        created_at = row["created_at"] or LOG_START + DAY
        changed_at, deleted = created_at, False
        for _ in range(num_versions or self.rng.choice((1, 1, 2, 3))):
            changed_at += self.rng.choice(_LAGS) / (10 if num_versions else 1)
            if self._chance(0.97):
                self._capture(entity, row, changed_at, deleted)
            final_row = None if deleted else row
            deleted = self._chance(0.15)
            if self._chance(0.7):
                row = self._edited(entity, row, created_at)
        if final_row or num_versions:
            self.source[entity].append(final_row or row)

    def _edited(self, entity: Entity, row: dict, created_at: datetime) -> dict:
        new_created_at = created_at + self.rng.choice(_DELAYS)
        if entity == CUSTOMERS:
            new_values = self._customer(0, new_created_at)
        else:
            new_values = self._order(
                0,
                self.rng.choice(self._ids),
                new_created_at,
                self.rng.choice(_PRODUCTS),
            )
        updated_columns = self.rng.sample(entity.attributes, self.rng.choice((1, 1, 2)))
        return row | {name: new_values[name] for name in updated_columns}

    def _capture(
        self, entity: Entity, row: dict, changed_at: datetime, deleted: bool
    ) -> None:
        if changed_at < LOG_START:
            lake_row = {} if deleted else dict(row)
            if self._chance(0.15):
                lake_row[self.rng.choice(entity.columns)] = None
            self.lake[entity] += [
                lake_row | {"processed_at": changed_at}
            ] * self.rng.choice((1, 1, 1, 2))
            return
        partition = row[entity.key] % 3 if self._chance(0.95) else self.rng.randrange(3)
        offset_step = 1 if self._chance(0.95) else self.rng.choice((2, 70_000))
        self._offsets[entity, partition] += offset_step
        message = make_message(
            entity, self._offsets[entity, partition], changed_at, row, deleted
        )
        message["msg_partition"] = partition
        message["msg_timestamp"] = min(changed_at, LOG_END - SECOND)
        if self._chance(0.05):
            message["msg_key"] = self.rng.choice(
                (None, b"{", envelope({entity.key: "soon"}))
            )
        if not deleted and self._chance(0.08):
            message["msg_value"] = self._damaged(row)
        self.log.append(message)

    def _damaged(self, row: dict) -> bytes:
        valid_envelope = envelope(row)
        target_field = self.rng.choice(list(row))
        duplicate_fields = [{"field": "f", "type": "t"}] * 2
        malformed_fields = [
            {"field": 1, "type": "int64"},
            "field",
            None,
            *duplicate_fields,
        ]
        return self.rng.choice(
            (
                b"",
                b"not json",
                b"[]",
                b'{"payload": null}',
                valid_envelope[:-1],
                valid_envelope + b" x",
                envelope(row | {target_field: "12"}),
                envelope(row | {"coupon_code": "TEST10"}),
                envelope(
                    {name: value for name, value in row.items() if name != target_field}
                ),
                json.dumps(
                    json.loads(valid_envelope)
                    | {"schema": {"fields": malformed_fields}}
                ).encode(),
            )
        )
