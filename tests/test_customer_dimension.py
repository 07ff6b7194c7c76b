"""The one-plan customer fold against a batch-by-batch load of the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.plans import customer as C
from starload.session import read_table
from starload.specs import CUSTOMER_DIM_SCHEMA

from . import brute_force
from .helpers import normalized, spark_rows

COLUMNS = [f.name for f in CUSTOMER_DIM_SCHEMA.fields]


def _tied_keys(customers):
    """Keys with two different latest rows in one batch, where either choice is right."""
    tied = (
        customers.distinct()
        .groupBy("batch_id", "customer_id", "customer_updated_at")
        .count()
        .where("count > 1")
        .select("customer_id")
    )
    return {r[0] for r in tied.collect()}


@pytest.mark.parametrize("where", ["small", "odd"])
def test_fold_equals_batch_by_batch(spark, request, where):
    root = request.getfixturevalue(where)
    cust = read_table(spark, root, "ecom_customer")
    addr = read_table(spark, root, "customer_address")
    got = spark_rows(C.customer_dimension(cust, addr))
    want = brute_force.load(spark_rows(cust), spark_rows(addr))
    skip = _tied_keys(cust)
    got = [r for r in got if r["customer_key"] not in skip]
    want = [r for r in want if r["customer_key"] not in skip]
    assert len(got) > 0
    assert normalized(got, COLUMNS) == normalized(want, COLUMNS)


def test_as_of_a_batch(spark, small):
    cust = read_table(spark, small, "ecom_customer")
    addr = read_table(spark, small, "customer_address")
    got = spark_rows(C.customer_dimension(cust, addr, through_batch=62))
    want = brute_force.load(spark_rows(cust), spark_rows(addr), through=62)
    assert normalized(got, COLUMNS) == normalized(want, COLUMNS)


def _dim(spark, customers, addresses):
    cs = spark.createDataFrame(customers, read_table_schema("ecom_customer"))
    ad = spark.createDataFrame(addresses, read_table_schema("customer_address"))
    return {r["customer_key"]: r for r in spark_rows(C.customer_dimension(cs, ad))}


def read_table_schema(name):
    from starload.specs import SPECS

    return SPECS[name].schema


def _cust(cid, batch, day, **kw):
    # Made-up customer rows for the test; the password and card number are not real.
    base = dict(
        customer_id=cid,
        customer_name="Name",
        customer_user_id="user",
        customer_password="pw",
        customer_email="e@x",
        customer_referral_type="OA",
        customer_sex="F",
        customer_date_of_birth=dt.date(1990, 1, 1),
        customer_loyalty_number=100 + cid,
        customer_credit_card_number="1234",
        customer_is_preferred=True,
        customer_is_active=True,
        customer_inserted_at=dt.datetime(2024, 3, 1, 8),
        customer_updated_at=dt.datetime(2024, 3, day, 8),
        batch_id=batch,
    )
    base.update(kw)
    return base


def _addr(cid, aid, batch, day, text, kind="S"):
    # Made-up address rows for the test.
    return dict(
        customer_id=cid,
        customer_address_id=aid,
        customer_address=text,
        customer_address_type=kind,
        customer_address_inserted_at=dt.datetime(2024, 3, 1, 8),
        customer_address_updated_at=dt.datetime(2024, 3, day, 9),
        batch_id=batch,
    )


BILL = "Ada Lind Nowak\n48 Heron Street\nTarnfield, NY 30417"
SHIP = "Ada Lind Nowak\n7 Mill Row\nEast Corby,NJ 08155"


def test_patch_transitions_and_address_only_change(spark):
    none = {k: None for k in _cust(0, 0, 1) if k not in ("customer_id", "batch_id", "customer_updated_at")}
    customers = [
        _cust(45, 1, 1),
        _cust(46, 1, 1, customer_referral_type="\tam\n"),
        # A partial update: only the flag, the rest NULL.
        dict(_cust(45, 2, 2), **{**none, "customer_is_active": False}),
        dict(_cust(45, 4, 4), **{**none, "customer_is_active": True, "customer_email": "new@x"}),
        dict(_cust(46, 3, 3), **{**none, "customer_is_active": None}),
    ]
    addresses = [
        _addr(45, 1, 1, 1, BILL, "B"),
        _addr(46, 2, 3, 3, SHIP.replace("08155", "54322_UPD")),
        _addr(46, 3, 3, 2, "two\nlines"),  # malformed and older: ignored
        _addr(99, 4, 2, 2, SHIP),  # a customer never sent: quarantined
    ]
    d = _dim(spark, customers, addresses)
    assert set(d) == {45, 46}
    a, b = d[45], d[46]
    assert (a["surrogate_key"], b["surrogate_key"]) == (1, 2)
    assert a["is_active"] is True and a["email"] == "new@x"
    assert a["activation_date"] == dt.date(2024, 3, 4)
    assert a["deactivation_date"] == dt.date(2099, 12, 31)
    assert a["billing_city"] == "Tarnfield" and a["shipping_city"] == "N/A"
    assert a["user_id"] == "user"
    assert b["referral_type"] == "Affiliate Marketing"
    assert b["is_active"] is True and b["deactivation_date"] == dt.date(2099, 12, 31)
    assert b["shipping_zip"] == "54322_UPD" and b["shipping_city"] == "East Corby"
    assert b["billing_name"] == "N/A"
    assert b["last_update_date"] == dt.date(2024, 3, 3)


def test_empty_and_repeated_batches_change_nothing(spark):
    customers = [_cust(1, 1, 1), _cust(2, 1, 1), _cust(1, 2, 2, customer_email="b@x")]
    once = _dim(spark, customers, [])
    twice = _dim(spark, customers + [_cust(1, 2, 2, customer_email="b@x")], [])
    assert once == twice
    assert once[1]["email"] == "b@x"


def test_inactive_insert_keeps_open_deactivation(spark):
    d = _dim(spark, [_cust(7, 1, 1, customer_is_active=False)], [])
    assert d[7]["deactivation_date"] == dt.date(2099, 12, 31)
    assert d[7]["activation_date"] == dt.date(2024, 3, 1)


def test_keys_dense_and_in_first_arrival_order(spark, small):
    cust = read_table(spark, small, "ecom_customer")
    dim = C.customer_dimension(cust, read_table(spark, small, "customer_address"))
    rows = dim.select("customer_key", "surrogate_key").collect()
    keys = sorted(r[1] for r in rows)
    assert keys == list(range(1, len(keys) + 1))
    first = {r[0]: r[1] for r in cust.groupBy("customer_id").agg(F.min("batch_id")).collect()}
    order = sorted(first, key=lambda k: (first[k], k))
    assert [dict((r[0], r[1]) for r in rows)[k] for k in order] == list(range(1, len(order) + 1))
