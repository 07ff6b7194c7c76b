"""The purchase forecast: close to or better than one chance for all, and blind to what comes later."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.plans.purchase_chance import purchase_chances

LAST = dt.date(2024, 6, 28)
FACT = "customer_key long, date_key int, transaction_type string, is_cancelled boolean"


def _sales(spark, changed=lambda day: True):
    """Invented sales: every third customer buys often, the others seldom."""
    rng = random.Random(4)
    days = [(c, LAST - dt.timedelta(d)) for c in range(600) for d in range(112) if rng.random() < (0.1 if c % 3 == 0 else 0.005)]
    days = [*filter(lambda r: changed(r[1]), days), (600, LAST)]
    return spark.createDataFrame([(c, int(f"{d:%Y%m%d}"), "SALE", False) for c, d in days], FACT)


def _customers(spark):
    return spark.createDataFrame([(c, dt.date(2024, 1, 1)) for c in range(600)] + [(600, LAST), (601, None)], "customer_key long, start_date date")


def test_frequent_buyers_are_told_from_others(spark):
    rows = purchase_chances(_customers(spark), _sales(spark)).collect()
    assert len(rows) == 602 and all(0 <= r["buy_probability"] <= 1 for r in rows)
    tested = [r for r in rows if r["bought"] is not None]
    assert {r["customer_key"] for r in tested} == set(range(600))
    share = sum(r["bought"] for r in tested) / 600
    error = sum((r["backtest_probability"] - r["bought"]) ** 2 for r in tested)
    assert error < 0.5 * sum((share - r["bought"]) ** 2 for r in tested)


def test_trial_does_not_see_the_days_it_predicts(spark):
    first = LAST - dt.timedelta(27)
    trials = [{r[0]: r[2] for r in purchase_chances(_customers(spark), s).collect()} for s in (_sales(spark), _sales(spark, lambda day: day < first))]
    assert trials[0] == pytest.approx(trials[1])


def test_no_sales_at_all(spark):
    rows = purchase_chances(_customers(spark), spark.createDataFrame([], FACT)).collect()
    assert len(rows) == 602 and {r["buy_probability"] for r in rows} == {0.0}


def test_error_on_the_retail_tables(spark, small):
    rows = jobs.predict_customer_purchases(spark, small)
    assert rows.count() == rows.select("customer_key").distinct().count() == jobs.customer_dimension(spark, small).count()
    tested = rows.where(F.col("bought").isNotNull()).collect()
    share = sum(r["bought"] for r in tested) / len(tested)
    own, best = (sum((p - r["bought"]) ** 2 for r, p in ((r, f(r)) for r in tested)) for f in (lambda r: r["backtest_probability"], lambda r: share))
    assert own <= best * (1 + len(tested) ** -0.5)
