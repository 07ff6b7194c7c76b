"""A generated day follows its own laws, and rows wait until what they name has arrived."""

from math import ceil

import pytest
from pyspark.sql import functions as F

from starload.operators.synth import sample_many
from starload.plans.daily_changes import generate_day
from starload.plans.held_rows import hold_rows
from starload.session import new_work_dir, read_source
from starload.sources.stage import read_batches
from starload.specs import CUSTOMER_ADDRESS, ECOM_CUSTOMER, ORDER1, ORDER_LINE_ITEM, PRODUCT, SOURCE_TABLES, SPECS

AT = "2024-06-29 00:00:00"


@pytest.fixture(scope="module")
def day(spark, small):
    sources = {s.name: read_source(spark, small, s) for s in SOURCE_TABLES}
    stage = new_work_dir(spark, "test-day")
    return sources, stage, generate_day(sources, stage, AT, seed=3).collect()


def test_a_hundredth_of_each_table_is_updated(day):
    sources, _, rows = day
    for spec in SOURCE_TABLES:
        keys = {r[0] for r in sources[spec.name].select(spec.key).distinct().collect()}
        found = [r for r in rows if r["source_table"] == spec.name and r["operation"] == "update"]
        assert len(found) == len({r["source_key"] for r in found}) == ceil(len(keys) / 100)
        assert {r["source_key"] for r in found} <= keys
        assert all(r["changed_column"] == spec.mutable[0] and r["parent_key"] is None for r in found)
        assert all(r["new_value"] is None or r["new_value"].endswith("_UPD") for r in found)


def test_new_rows_follow_the_greatest_key_and_their_parents(day):
    sources, _, rows = day
    keys = {(s.name, op): [r["source_key"] for r in rows if (r["source_table"], r["operation"]) == (s.name, op)] for s in SOURCE_TABLES for op in ("insert", "update")}
    for spec in SOURCE_TABLES:
        top = sources[spec.name].agg(F.max(spec.key)).first()[0]
        new = sorted(keys[spec.name, "insert"])
        assert new == list(range(top + 1, top + 1 + len(new)))
    for spec in (ECOM_CUSTOMER, ORDER1, PRODUCT):
        assert len(keys[spec.name, "insert"]) == len(keys[spec.name, "update"])
    for child, parent, k in ((CUSTOMER_ADDRESS, ECOM_CUSTOMER, 1), (ORDER_LINE_ITEM, ORDER1, 5)):
        links = sorted(r["parent_key"] for r in rows if r["source_table"] == child.name and r["operation"] == "insert")
        assert links == sorted((keys[parent.name, "insert"] + keys[parent.name, "update"]) * k)


def test_staged_rows_are_whole_and_linked_to_one_row(spark, day):
    sources, stage, rows = day
    batch = rows[0]["batch_id"]
    assert batch == 1 + max(df.agg(F.max("batch_id")).first()[0] for df in sources.values())
    staged = {s.name: read_batches(spark, s, stage, [batch]) for s in SOURCE_TABLES}
    assert sum(df.count() for df in staged.values()) == len(rows)
    for spec in SOURCE_TABLES:
        assert staged[spec.name].columns == spec.columns
        assert staged[spec.name].where(F.col(spec.updated_at) != F.lit(AT).cast("timestamp_ntz")).isEmpty()
    new_orders = staged["order1"].where(F.col(ORDER1.key) > sources["order1"].agg(F.max("order_id")).first()[0])
    pairs = sources["customer_address"].select("customer_id", F.col("customer_address_id").alias("order_shipping_address_id"))
    assert new_orders.join(pairs, ["customer_id", "order_shipping_address_id"], "left_anti").isEmpty()


def test_the_same_seed_gives_the_same_day(spark, day):
    sources, _, rows = day
    again = generate_day(sources, new_work_dir(spark, "test-day"), AT, seed=3).collect()
    assert sorted(again, key=repr) == sorted(rows, key=repr)


def test_large_samples_are_exact_and_repeatable(spark):
    keys = spark.range(10_000).withColumnRenamed("id", "k")
    picks = [{r[0] for r in sample_many(keys.repartition(n), "k", 700, seed).collect()} for n, seed in ((3, 1), (7, 1), (3, 2))]
    assert [len(p) for p in picks] == [700] * 3
    assert picks[0] == picks[1] != picks[2]


def test_a_line_waits_for_its_orders_customer(spark):
    """Invented rows: customer 1 arrives in batch 5, its order in 2, a line in 3; customer 2 never arrives."""
    given = {
        "ecom_customer": [{"customer_id": 1, "batch_id": 5}],
        "product": [{"product_id": 7, "batch_id": 4}],
        "store": [],
        "customer_address": [],
        "order1": [{"order_id": 10, "customer_id": 1, "batch_id": 2}, {"order_id": 11, "customer_id": 2, "batch_id": 2}, {"order_id": 12, "customer_id": None, "batch_id": 2}],
        "order_line_item": [{"order_line_item_id": n, "order_id": o, "order_line_item_product_id": 7, "batch_id": b} for n, o, b in ((100, 10, 3), (101, 11, 3), (102, 12, 3), (103, 12, 6), (103, 12, 6))],
        "store_sales": [],
    }
    sources = {name: spark.createDataFrame([tuple(r.get(c) for c in SPECS[name].columns) for r in rows], SPECS[name].schema) for name, rows in given.items()}
    folder = new_work_dir(spark, "test-held")
    held = {r["source_key"]: (r["released_batch_id"], r["missing"]) for r in hold_rows(sources, folder).collect()}
    assert held == {10: (5, ["customer"]), 11: (None, ["customer"]), 100: (5, ["order", "product"]), 101: (None, ["order", "product"]), 102: (4, ["product"])}
    # Each row is stored once, under the batch that releases it.
    stored = spark.read.parquet(f"{folder}/order_line_item").groupBy("released_batch_id").count().collect()
    assert {r[0]: r[1] for r in stored} == {None: 1, 4: 1, 5: 1, 6: 2}
