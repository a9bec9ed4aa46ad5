"""Explicit schemas for the shop's source tables, CDC messages and lake tables. None are inferred."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


@dataclass(frozen=True)
class Entity:
    """A CDC source table in the shop database.

    ``required`` lists the columns declared NOT NULL in the source. ``withheld`` lists string
    columns that exist upstream but are excluded from ``schema``, so that no reader or decoder loads
    them by accident. ``added`` lists string fields present only in newer messages.
    """

    name: str
    topic: str
    key: str
    schema: StructType
    required: tuple[str, ...]
    withheld: tuple[str, ...] = ()
    added: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The columns other than the primary key."""
        return [name for name in self.columns if name != self.key]

    @property
    def source_columns(self) -> list[str]:
        return [*self.columns, *self.withheld]

    @property
    def lake_schema(self) -> StructType:
        """The schema of the append-only lake table: ``schema`` plus the ingestion timestamp."""
        return schema(self.schema, processed_at=TIMESTAMP)

    @property
    def key_schema(self) -> StructType:
        return StructType([self.schema[self.key]])

    def including(self, *names: str) -> Entity:
        """Return a copy whose schema includes the given ``withheld`` or ``added`` string fields."""
        return replace(self, schema=schema(self.schema, **dict.fromkeys(names, TEXT)))


def get_distinct_columns(entities: Iterable[Entity]) -> list[str]:
    """Return the distinct column names across all entities, preserving order."""
    return list(dict.fromkeys(name for entity in entities for name in entity.columns))


CARD_NUMBER = "credit_card_number"

CUSTOMERS = Entity(
    name="customers",
    topic="postgres.public.customers",
    key="customer_id",
    schema=schema(
        customer_id=LONG,
        name=TEXT,
        birthday=DATE,
        membership_level=TEXT,
        shipping_address=TEXT,
        created_at=TIMESTAMP,
    ),
    required=("customer_id",),
)

ORDERS = Entity(
    name="orders",
    topic="postgres.public.orders",
    key="order_id",
    schema=schema(
        order_id=LONG,
        customer_id=LONG,
        product=TEXT,
        cost=DOUBLE,
        description=TEXT,
        created_at=TIMESTAMP,
    ),
    required=("order_id", "customer_id"),
    withheld=(CARD_NUMBER,),
    added=("coupon_code",),
)

ENTITIES = (CUSTOMERS, ORDERS)

MESSAGES_SCHEMA = schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    timestamp_type=INT,
)

# Sort key for messages within a topic.
LOG_ORDER = ("msg_partition", "msg_offset")

# Membership levels from lowest to highest, and the source's column length limits.
MEMBERSHIP_LEVELS = ("free", "pro", "elite")
MAX_LENGTH = {"name": 255, "membership_level": 50, "product": 255}
