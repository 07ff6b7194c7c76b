"""How likely each customer is to buy in the next four weeks, tried out on the last four.

Customers are grouped by how often they bought lately.  The share of a group
that bought in the following four weeks, observed once, is the chance given
to customers who are in that group now.  Small groups lean on the overall share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_of_key
from .sales import UNKNOWN_KEY

SPAN = 28
#: Customers that the overall share counts for in each group's own share.
PRIOR = 10
#: More days with a purchase do not form further groups.
MOST_DAYS = 6


def purchase_chances(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """``customer_key, buy_probability, backtest_probability, bought`` for each row of ``customers``.

    Days count from the latest purchase D.  The backtest predicts the last 28
    days up to D from earlier ones alone, for customers who started before
    them; it is NULL for others.  Without any purchase all chances are 0.
    """
    sale = (F.col("transaction_type") == "SALE") & ~F.coalesce("is_cancelled", F.lit(False)) & F.col("date_key").isNotNull()
    bought = fact.where(sale).select(F.col("customer_key"), date_of_key(F.col("date_key")).alias("day"))
    last = bought.agg(F.max("day")).first()[0]
    # Spans of 28 days backwards from D: 0 is the latest.
    span = F.floor(F.datediff(F.lit(last).cast("date"), "day") / SPAN)
    days = bought.where((span <= 3) & (F.col("customer_key") != UNKNOWN_KEY)).distinct().groupBy("customer_key")
    spans = [F.count(F.when(span == n, 1)).alias(f"_days_{n}") for n in range(4)]
    known = customers.select("customer_key", "start_date").join(days.agg(*spans), "customer_key", "left").na.fill(0)

    def started(spans_ago: int) -> Column:
        return F.coalesce(F.col("start_date") < F.date_sub(F.lit(last).cast("date"), SPAN * spans_ago - 1), F.lit(False))

    def habit(n: int) -> Column:
        """The group of a customer at the end of span n: days with a purchase in the two spans up to it."""
        return F.least(F.col(f"_days_{n}") + F.col(f"_days_{n + 1}"), F.lit(MOST_DAYS))

    def shares(n: int) -> DataFrame:
        """For customers there before span n, how many of each group bought in it; at most seven rows."""
        groups = known.where(started(n + 1)).groupBy(habit(n + 1).alias(f"_group_{n}")).agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col(f"_days_{n}") > 0, 1)).alias("_k"))
        whole = Window.partitionBy()
        overall = F.sum("_k").over(whole) / F.sum("_n").over(whole)
        return groups.select(f"_group_{n}", ((F.col("_k") + PRIOR * overall) / (F.col("_n") + PRIOR)).alias(f"_share_{n}"), overall.alias(f"_overall_{n}"))

    rows = known
    for n in (0, 1):
        found = shares(n)
        overall = found.agg(F.max(f"_overall_{n}").alias(f"_any_{n}"))
        rows = rows.withColumn(f"_group_{n}", habit(n)).join(F.broadcast(found.drop(f"_overall_{n}")), f"_group_{n}", "left").join(F.broadcast(overall))
    chance = [F.coalesce(f"_share_{n}", f"_any_{n}", F.lit(0.0)) for n in (0, 1)]
    tested = started(1)
    return rows.select(
        "customer_key",
        chance[0].alias("buy_probability"),
        F.when(tested, chance[1]).alias("backtest_probability"),
        F.when(tested, F.col("_days_0") > 0).alias("bought"),
    )
