"""Stored loads: stage layout, snapshots per batch, restarts and replays."""

import tempfile

from pyspark.sql import functions as F

from starload.plans import customer as C
from starload.plans import warehouse as W
from starload.session import read_table
from starload.sources.snapshots import VersionedTable
from starload.sources.stage import extract_batches, read_batches, staged_batches
from starload.specs import ORDER_LINE_ITEM, STORE

from .helpers import normalized, spark_rows


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"starload-{prefix}-")


def _same(a, b):
    cols = a.columns
    assert normalized(spark_rows(a), cols) == normalized(spark_rows(b.select(*cols)), cols)


def test_resume_and_replay_equal_one_pass(spark, small):
    cust = read_table(spark, small, "ecom_customer")
    addr = read_table(spark, small, "customer_address")
    batches = list(range(1, 121))
    wh = W.Warehouse(spark, _fresh("resume"))
    first = W.CustomerLoad(wh)
    assert first.run(cust, addr, batches[:60]) == batches[:60]
    again = W.CustomerLoad(W.Warehouse(spark, wh.root))
    assert again.run(cust, addr, batches + [30, 120]) == batches[60:]
    assert again.run(cust, addr, batches) == []
    _same(again.dimension(), C.customer_dimension(cust, addr))
    _same(again.dimension(as_of=62), C.customer_dimension(cust, addr, through_batch=62))
    audit = again.audit()
    rows = {r["batch_id"]: r for r in spark_rows(audit)}
    assert sorted(rows) == batches
    assert rows[120]["dimension_rows"] == again.dimension().count()


def test_reset_starts_empty_without_deleting(spark, small):
    cust = read_table(spark, small, "ecom_customer")
    addr = read_table(spark, small, "customer_address")
    wh = W.Warehouse(spark, _fresh("reset"))
    load = W.CustomerLoad(wh)
    load.run(cust, addr, [1, 2])
    wh.reset()
    fresh = W.CustomerLoad(wh)
    assert fresh.dim.committed_batches() == []
    assert fresh.run(cust, addr, [1]) == [1]


def test_stage_replaces_batches_and_keeps_empty_ones_typed(spark, small):
    stores = read_table(spark, small, "store")
    stage = _fresh("stage")
    extract_batches(spark, stores, STORE, stage, range(1, 6))
    extract_batches(spark, stores, STORE, stage, range(1, 6))
    assert staged_batches(spark, STORE, stage) == [1, 2, 3, 4, 5]
    back = read_batches(spark, STORE, stage)
    assert back.schema == STORE.schema
    want = stores.where(F.col("batch_id") <= 5)
    assert back.count() == want.count()
    empty = [b for b in range(1, 6) if want.where(F.col("batch_id") == b).isEmpty()]
    for b in empty:
        df = read_batches(spark, STORE, stage, [b])
        assert df.schema == STORE.schema and df.count() == 0


def test_replica_one_by_one_equals_all_at_once(spark, small):
    lines = read_table(spark, small, "order_line_item")
    top = int(lines.agg(F.max("batch_id")).first()[0])
    schema = ORDER_LINE_ITEM.schema
    payload = type(schema)([f for f in schema.fields if f.name != "batch_id"])
    stepwise = VersionedTable(spark, _fresh("replica1"), payload, ["order_line_item_id"])
    for b in range(1, top + 1, 17):
        W.replicate(spark, lines, ORDER_LINE_ITEM, stepwise, range(b, min(b + 17, top + 1)))
    once = VersionedTable(spark, _fresh("replica2"), payload, ["order_line_item_id"])
    W.replicate(spark, lines, ORDER_LINE_ITEM, once, range(1, top + 1))
    _same(stepwise.snapshot(with_batch=True), once.snapshot(with_batch=True))
    assert stepwise.snapshot().count() == lines.select("order_line_item_id").distinct().count()


def test_an_older_batch_is_folded_in_its_place(spark, small):
    cust = read_table(spark, small, "ecom_customer")
    addr = read_table(spark, small, "customer_address")
    load = W.CustomerLoad(W.Warehouse(spark, _fresh("late")))
    first = [b for b in range(1, 41) if b != 12]
    assert load.run(cust, addr, first) == first
    assert load.run(cust, addr, [12]) == [12]
    upto = cust.where(F.col("batch_id") <= 40), addr.where(F.col("batch_id") <= 40)
    _same(load.dimension(), C.customer_dimension(*upto))
    _same(load.dimension(as_of=20), C.customer_dimension(cust, addr, through_batch=20))


def test_compaction_keeps_every_snapshot(spark, small):
    lines = read_table(spark, small, "order_line_item")
    payload = type(ORDER_LINE_ITEM.schema)([f for f in ORDER_LINE_ITEM.schema.fields if f.name != "batch_id"])
    table = VersionedTable(spark, _fresh("compact"), payload, ["order_line_item_id"], compact_every=3)
    plain = VersionedTable(spark, _fresh("plain"), payload, ["order_line_item_id"], compact_every=None)
    for b in range(1, 121, 15):
        W.replicate(spark, lines, ORDER_LINE_ITEM, table, range(b, b + 15))
        W.replicate(spark, lines, ORDER_LINE_ITEM, plain, range(b, b + 15))
    assert any(r.get("base") for r in table.records())
    _same(table.snapshot(with_batch=True), plain.snapshot(with_batch=True))
    _same(table.snapshot(as_of=50, with_batch=True), plain.snapshot(as_of=50, with_batch=True))
