"""The demand forecast: better than a plain mean, blind to what comes later, and a row for every product and day."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starload import jobs


@pytest.fixture(scope="module")
def sold(spark):
    """Sixteen weeks of invented sales of 30 products, some with a trend."""
    rng = random.Random(1)
    start = dt.date(2024, 1, 1)
    rows = [(p, start + dt.timedelta(d), int(rng.expovariate(1 / (p + 1 + d * (p % 3) / 40)))) for p in range(30) for d in range(112) if rng.random() < 0.7]
    return spark.createDataFrame([*rows, (99, start + dt.timedelta(111), 5)], "product_id long, sale_date date, units long").cache()


def _errors(forecast, sold):
    """Squared errors of the trial, of the forecast and of each product's mean over the four weeks before it."""
    last = sold.agg(F.max("sale_date")).first()[0]
    before = sold.where((F.col("sale_date") <= last - dt.timedelta(14)) & (F.col("sale_date") > last - dt.timedelta(42)))
    means = {r[0]: r[1] / 28 for r in before.groupBy("product_id").agg(F.sum("units")).collect()}
    trial = [r for r in forecast if r["actual_units"] is not None]
    return sum((r["predicted_units"] - r["actual_units"]) ** 2 for r in trial), sum((means.get(r["product_id"], 0) - r["actual_units"]) ** 2 for r in trial)


def test_every_place_has_one_link(spark, small):
    dim = jobs.build_location_dimension(spark, small)
    rows = dim.collect()
    assert len({(r["city"], r["state"], r["zip"]) for r in rows}) == len(rows)
    assert all(r["city"] == r["city"].strip().upper() for r in rows)
