"""Shipments matched to order lines, against a plain queue per customer and product."""

import random
from collections import defaultdict

from starload import jobs
from starload.plans import sales
from starload.session import read_source
from starload.specs import ORDER_LINE_ITEM


def plain_match(lines, shipments):
    """Units shipped and time of completion per line, shipment by shipment."""
    out = {r["id"]: [0, None] for r in lines}
    queues = defaultdict(list)
    for r in sorted(lines, key=lambda r: (r["at"], r["id"])):
        queues[r["who"]].append(r)
    for s in sorted(shipments, key=lambda s: s["at"]):
        left = s["n"]
        for r in queues[s["who"]]:
            if r["at"] > s["at"] or not left:
                break
            took = min(left, r["n"] - out[r["id"]][0])
            left -= took
            out[r["id"]][0] += took
            if took and out[r["id"]][0] == r["n"]:
                out[r["id"]][1] = s["at"]
    return out


def test_matches_equal_a_queue(spark):
    import datetime as dt

    from starload.plans.delivery import match_shipments
    from starload.specs import INVENTORY_EVENT_SCHEMA

    rng = random.Random(6)
    day = lambda: dt.datetime(2024, 3, 1) + dt.timedelta(days=rng.randrange(12))
    orders = [(i, rng.randrange(3), day()) for i in range(120)]
    lines = [(i, rng.randrange(120), rng.randrange(4), rng.randint(1, 5)) for i in range(400)]
    shipments = [(rng.randrange(3), rng.randrange(4), rng.randint(1, 9), day()) for _ in range(150)]
    o = spark.createDataFrame([(*r, False, None, 1) for r in orders], "order_id long, customer_id long, order_execution_time timestamp_ntz, order_cancelled boolean, order_line_item_updated_at timestamp_ntz, batch_id long")
    li = spark.createDataFrame([(*r, 1.0, None, 1) for r in lines], "order_line_item_id long, order_id long, order_line_item_product_id long, order_line_item_quantity long, order_line_item_unit_price double, order_line_item_updated_at timestamp_ntz, batch_id long")
    names = {"inventory_ship_customer_id": 0, "inventory_product_id": 1, "inventory_quantity": 2, "inventory_inserted_at": 3}
    events = spark.createDataFrame([tuple(s[names[f]] if f in names else "shipment" if f == "inventory_event_type" else None for f in INVENTORY_EVENT_SCHEMA.names) for s in shipments], INVENTORY_EVENT_SCHEMA)
    found = {r["order_line_item_id"]: [r["shipped_quantity"], r["completed_at"]] for r in match_shipments(o, li, events).collect()}
    by_order = {i: (who, at) for i, who, at in orders}
    plain = plain_match(
        [{"id": i, "who": (by_order[order][0], product), "at": by_order[order][1], "n": n} for i, order, product, n in lines],
        [{"who": (who, product), "n": n, "at": at} for who, product, n, at in shipments],
    )
    assert found == plain


def test_every_counted_line_appears_once(spark, small):
    rows = jobs.match_shipments_to_orders(spark, small).collect()
    assert len({r["order_line_item_id"] for r in rows}) == len(rows) <= sales.current_lines(read_source(spark, small, ORDER_LINE_ITEM)).count()
    assert all(0 <= r["shipped_quantity"] <= r["quantity"] and (r["completed_at"] is None) == (r["shipped_quantity"] < r["quantity"]) for r in rows)
