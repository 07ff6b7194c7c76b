"""The daily cycle, batch by batch, as a backlog and with late batches, equals the one-plan targets after every batch."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.plans import customer, date_dimension, product, sales, store
from starload.plans.daily import DailyWarehouse
from starload.plans.warehouse import Warehouse
from starload.session import read_source
from starload.specs import SOURCE_TABLES

from .helpers import normalized, spark_rows


def _same(a, b, leave_out=()):
    cols = [c for c in a.columns if c not in leave_out]
    assert normalized(spark_rows(a.select(*cols)), cols) == normalized(spark_rows(b.select(*cols)), cols)


def _expected(sources, upto):
    """The five targets computed in one plan each from the rows of all batches up to ``upto``."""
    s = {n: df.where(F.col("batch_id") <= upto) for n, df in sources.items()}
    dim = customer.customer_dimension(s["ecom_customer"], s["customer_address"])
    return {
        "customer_dim": dim,
        "product_dim": product.product_dimension(s["product"], s["inv_supplier"]),
        "store_dim": store.store_dimension(s["store"], s["store_location"]),
        "date_dim": date_dimension.date_dimension(date_dimension.sale_dates(s["order1"], s["store_sales"])),
        "sales_fact": sales.sales_fact(s["order1"], s["order_line_item"], s["store_sales"], dim, s["product"], s["store"]),
    }


def _daily(spark):
    return DailyWarehouse(Warehouse(spark, tempfile.mkdtemp(prefix="starload-daily-")))


def test_every_batch_of_a_backlog_stays_readable(spark, small):
    sources = {s.name: read_source(spark, small, s) for s in SOURCE_TABLES}
    daily = _daily(spark)
    assert daily.run(sources, [1]) == [1]
    assert daily.run(sources, [2, 3]) == [2, 3]
    assert daily.run(sources, range(1, 121)) == list(range(4, 121))
    assert daily.run(sources, [60]) == []
    sizes = {(r["target"], r["batch_id"]): r["rows"] for r in daily.rows_by_batch().collect()}
    assert len(sizes) == 5 * 120
    for batch in (2, 47, 120):
        stored, expected = daily.targets(batch), _expected(sources, batch)
        for name, df in expected.items():
            _same(stored[name], df)
            assert sizes[name, batch] == stored[name].count()
    assert spark.sql("SELECT count(*) FROM sales_fact").first()[0] == sizes["sales_fact", 120]
    assert {(r["target"], r["rows"], r["last_batch_id"]) for r in daily.summary().collect()} == {(n, sizes[n, 120], 120) for n in expected}


def test_late_batch_after_a_stop_is_worked_in_at_its_place(spark, small, monkeypatch):
    sources = {s.name: read_source(spark, small, s) for s in SOURCE_TABLES}
    daily = _daily(spark)
    daily.run(sources, range(2, 41))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(daily.fact, "upsert", stop)
        daily.run(sources, range(41, 121))
    assert daily.run(sources, range(41, 121)) == list(range(41, 121))
    numbers = {n: daily.targets()[n].select(k, s).collect() for n, k, s in (("customer_dim", "customer_key", "surrogate_key"), ("product_dim", "product_id", "product_surrogate_key"))}
    assert daily.run(sources, [1]) == [1] and daily.run(sources, [1]) == []
    surrogates = ("surrogate_key", "product_surrogate_key", "store_surrogate_key")
    for batch in (20, 120):
        stored = daily.targets(batch)
        for name, df in _expected(sources, batch).items():
            _same(stored[name], df, leave_out=surrogates)
    for name, before in numbers.items():
        after = dict(map(tuple, daily.targets()[name].select(*before[0].__fields__).collect()))
        assert all(after[key] == number for key, number in map(tuple, before))
        assert sorted(after.values()) == list(range(1, len(after) + 1))


def test_fact_is_stored_by_date(spark, small):
    fact = jobs.load_sales_fact(spark, small)
    plan = fact.where("date_key = 20240401")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_key" in plan
