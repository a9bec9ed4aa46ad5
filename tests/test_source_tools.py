"""Test the CSV round-trip check, inserts and synthetic sample data generation."""

import pytest
from pyspark.sql.functions import col

from keeplake.functions.risk import is_cancelled
from keeplake.functions.times import DAY
from keeplake.plans.source.csv_check import (
    round_trip_id_range,
    csv_export_check,
    write_and_read_csv,
)
from keeplake.plans.source.inserts import insert_customers, insert_orders
from keeplake.plans.source.sample_data import (
    generate_orders,
    sample_customers,
    sample_orders,
)
from keeplake.schemas import CUSTOMERS, LONG, MEMBERSHIP_LEVELS, ORDERS, TEXT, schema
from keeplake.sinks.batches import BatchTable
from keeplake.sources import tables
from keeplake.timeline import LOG_END
from tests.support import (
    assert_same_rows,
    list_data_files,
    frame,
    records,
    get_logged_values,
)

EDGE_CASE_STRINGS = (
    *(
        "null",
        " padded ",
        " ",
        "\t",
        "#no comment",
        "a,b",
        '"',
        '""',
        '"quoted"',
        'a "b" c',
    ),
    *(
        "\\",
        'a\\"b',
        "a\\",
        "\\N",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "end\n",
        "é\U0001f600",
    ),
)


def test_csv_round_trip_preserves_non_empty_strings(spark, output):
    texts = (*EDGE_CASE_STRINGS, "", None)
    rows = [
        {"id": row_id, "inner": text, "last": text} for row_id, text in enumerate(texts)
    ]
    csv_df = write_and_read_csv(
        frame(spark, rows, schema(id=LONG, inner=TEXT, last=TEXT)), output
    )
    actual = [
        (row["_c1"], row["_c2"])
        for row in records(csv_df.orderBy(col("_c0").cast("long")))
    ]
    assert actual == [(text or None, text or None) for text in texts]


def test_csv_export_overwrites_previous_export_and_preserves_rows(
    spark, awkward_shop, output
):
    round_trip_id_range(spark, f"{output}/csv_export")
    csv_df = csv_export_check(spark, awkward_shop, output=output)
    fields = dict(zip(csv_df.columns, ORDERS.schema))
    typed_columns = [
        csv_df[name].cast(field.dataType).alias(field.name)
        for name, field in fields.items()
    ]
    assert_same_rows(
        csv_df.select(typed_columns),
        tables.shop_orders(spark, awkward_shop).replace("", None),
    )


def test_csv_smoke_check_reports_five_rows(spark, output, reports):
    assert sorted(
        row["_c0"] for row in records(round_trip_id_range(spark, output))
    ) == list("01234")
    assert get_logged_values(reports.records) == [{"rows": 5}]


def test_inserts_assign_sequential_ids_without_rewriting_rows(spark, output):
    def make_names_df(*names):
        return frame(spark, [{"name": name} for name in names], schema(name=TEXT))

    table = BatchTable(spark, output, CUSTOMERS.schema)
    insert_customers(table, make_names_df("b", "a"), order="name", now=LOG_END)
    initial_files = list_data_files(output)
    insert_customers(table, make_names_df("c"), order="name", now=LOG_END + DAY)

    rows = records(table.read().orderBy("customer_id"))
    actual = [(row["customer_id"], row["name"], row["created_at"]) for row in rows]
    assert actual == [(1, "a", LOG_END), (2, "b", LOG_END), (3, "c", LOG_END + DAY)]
    assert initial_files < list_data_files(output)


def test_insert_orders_rejects_unknown_customer(spark, output):
    table = BatchTable(spark, output, ORDERS.schema)
    customers_df = spark.range(3).toDF("customer_id")
    with pytest.raises(ValueError, match="no customer 3"):
        insert_orders(
            table,
            spark.range(4).toDF("customer_id"),
            customers_df,
            "customer_id",
            LOG_END,
        )
    assert table.read().isEmpty()


def test_sample_customers_preserve_only_id_and_created_at(spark, awkward_shop):
    sample_df = sample_customers(spark, awkward_shop)
    source_df = tables.shop_customers(spark, awkward_shop)
    assert sample_df.dtypes == source_df.dtypes
    assert_same_rows(
        *(df.select("customer_id", "created_at") for df in (sample_df, source_df))
    )
    rows = records(sample_df.dropna(subset="created_at"))
    assert {row["membership_level"] for row in rows} == set(MEMBERSHIP_LEVELS)
    assert all(
        7000 <= (row["created_at"].date() - row["birthday"]).days <= 25000
        for row in rows
    )


def test_sample_orders_respect_generator_settings(spark, shop):
    orders_df = sample_orders(spark, shop, cancel_rate=0.4)
    assert orders_df.dtypes == tables.shop_orders(spark, shop).dtypes
    orders_pdf = orders_df.select(
        "order_id", "cost", is_cancelled().alias("cancelled")
    ).toPandas()
    assert orders_pdf.order_id.is_unique
    assert orders_pdf.cost.between(10, 500).all()
    assert orders_pdf.cancelled.mean() == pytest.approx(0.4, abs=0.03)


def test_sample_orders_depend_on_seed_not_partitioning(spark, tiny_shop):
    customers_df = tables.shop_customers(spark, tiny_shop)
    assert_same_rows(
        generate_orders(customers_df.repartition(5)), generate_orders(customers_df)
    )
    assert (
        generate_orders(customers_df, seed=1)
        .intersect(generate_orders(customers_df))
        .isEmpty()
    )
