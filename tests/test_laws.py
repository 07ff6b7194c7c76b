"""Laws the history, generation, estimate and sampling queries must keep."""

import math

from pyspark.sql import functions as F

from starload import jobs
from starload.specs import CUSTOMER_DIM_SCHEMA

from .helpers import spark_rows


def test_transitions_alternate_and_end_in_the_final_flag(spark, small):
    events = spark_rows(jobs.track_activation_history(spark, small))
    final = {r["customer_key"]: r["is_active"] for r in spark_rows(jobs.customer_dimension(spark, small))}
    per = {}
    for e in sorted(events, key=lambda e: (e["customer_key"], e["batch_id"])):
        per.setdefault(e["customer_key"], []).append(e["transition"])
    assert per
    for key, seq in per.items():
        assert all(a != b for a, b in zip(seq, seq[1:])), key
        assert (seq[-1] == "reactivated") == bool(final[key]), key


def test_change_log_replays_one_snapshot_into_the_next(spark, small):
    versions = {
        (r["customer_key"], r["batch_id"]): r for r in spark_rows(jobs.customer_dimension_versions(spark, small))
    }
    log = spark_rows(jobs.dimension_change_log(spark, small))
    by_version = {}
    for e in log:
        by_version.setdefault((e["customer_key"], e["batch_id"]), []).append(e)
    as_text = {f.name: f for f in CUSTOMER_DIM_SCHEMA.fields}
    previous = {}
    for key, batch in sorted(versions):
        row = versions[(key, batch)]
        if key in previous:
            before = dict(previous[key])
            for e in by_version.get((key, batch), []):
                before[e["column_name"]] = e["new_value"]
            after = {c: (None if row[c] is None else str(row[c]).lower() if isinstance(row[c], bool) else str(row[c])) for c in as_text if c not in ("surrogate_key", "customer_key")}
            assert before == after, (key, batch)
        previous[key] = {
            c: (None if row[c] is None else str(row[c]).lower() if isinstance(row[c], bool) else str(row[c]))
            for c in as_text
            if c not in ("surrogate_key", "customer_key")
        }


def test_type2_versions_never_overlap_or_leave_gaps(spark, small):
    rows = spark_rows(jobs.scd2_customer_history(spark, small))
    per = {}
    for r in rows:
        per.setdefault(r["customer_key"], []).append(r)
    for key, vs in per.items():
        vs.sort(key=lambda r: r["version"])
        assert [v["version"] for v in vs] == list(range(1, len(vs) + 1))
        for a, b in zip(vs, vs[1:]):
            assert a["valid_to_batch"] == b["valid_from_batch"] and not a["is_current_row"]
        assert vs[-1]["valid_to_batch"] is None and vs[-1]["is_current_row"]


def test_generated_rows(spark, small):
    rows = jobs.generate_rows(spark, small, n=500)
    top = jobs._customers(spark, small).agg(F.max("customer_id"), F.max("batch_id")).first()
    keys = sorted(r[0] for r in rows.select("customer_id").collect())
    assert keys == list(range(top[0] + 1, top[0] + 501))
    r = rows.first()
    assert (r["customer_referral_type"], r["customer_sex"], r["customer_name"], r["customer_loyalty_number"]) == ("OA", "F", "AAA", 98)
    assert r["batch_id"] == top[1] + 1


def test_references_come_from_one_candidate_uniformly(spark, small):
    orders = jobs.attach_references(spark, small, n=20000)
    addr = jobs._addresses(spark, small)
    pairs = {(r[0], r[1]) for r in addr.select("customer_address_id", "customer_id").collect()}
    got = orders.select("order_shipping_address_id", "customer_id").collect()
    assert all((a, c) in pairs for a, c in got)
    counts = orders.groupBy("order_shipping_address_id").count().select("count").collect()
    candidates = addr.where(F.col("customer_id").isNotNull()).select("customer_address_id").distinct().count()
    expected = 20000 / candidates
    chi2 = sum((c[0] - expected) ** 2 / expected for c in counts) + (candidates - len(counts)) * expected
    assert chi2 < candidates + 6 * math.sqrt(2 * candidates)


def test_children_fan_out(spark, small):
    lines = jobs.generate_children(spark, small, k=3)
    per = lines.groupBy("order_id").count().select("count").distinct().collect()
    assert [r[0] for r in per] == [3]
    ids = sorted(r[0] for r in lines.select("order_line_item_id").collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    prices = {r[0]: r[1] for r in jobs.read_source(spark, small, jobs.PRODUCT).select("product_id", "product_unit_cost").collect()}
    assert all(prices[r[0]] == r[1] for r in lines.select("order_line_item_product_id", "order_line_item_unit_price").collect())


def test_mutated_sample(spark, small):
    out = jobs.mutate_sample(spark, small, n=40)
    assert out.count() == 40 == out.select("customer_id").distinct().count()
    assert all(e is None or e.endswith("_UPD") for (e,) in out.select("customer_email").collect())
    again = jobs.mutate_sample(spark, small, n=40)
    assert sorted(spark_rows(out), key=str) == sorted(spark_rows(again), key=str)


def test_estimates_within_bounds(spark, small):
    fact = jobs.sales_fact(spark, small)
    from starload.plans import sales as S

    exact = {
        (r[0], r[1]): r[2]
        for r in S.counted(fact)
        .where(F.col("customer_key") != -1)
        .groupBy("sales_month", "channel")
        .agg(F.countDistinct("customer_key"))
        .collect()
    }
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_buyers_by_month(spark, small).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert est[k] == v if v < 100 else abs(est[k] - v) <= 0.05 * v


def test_sample_is_repeatable_and_near_one_percent(spark):
    from starload.plans import sales as S

    fact = spark.range(200000).select(F.lit("store").alias("channel"), F.col("id").alias("source_id"))
    kept = S.sample_fact(fact).count()
    assert abs(kept - 2000) <= 4 * math.sqrt(0.0099 * 200000)
    assert S.sample_fact(fact.repartition(7)).count() == kept


def test_fact_balances_with_its_sources(spark, small):
    rows = spark_rows(jobs.fact_source_reconciliation(spark, small))
    assert rows and all(r["is_balanced"] for r in rows)


def test_order_value_quantiles_are_order_values_of_the_right_rank(spark, small):
    from starload.functions.money import line_amount
    from starload.plans import web

    orders, lines = jobs.read_source(spark, small, jobs.ORDER1), jobs.read_source(spark, small, jobs.ORDER_LINE_ITEM)
    o, li = web.counted_orders(orders, lines)
    values = (
        li.groupBy("order_id")
        .agg(F.sum(line_amount(F.col("order_line_item_quantity"), F.col("order_line_item_unit_price"))).alias("v"))
        .where(F.col("v").isNotNull())
        .join(o, "order_id")
        .select(F.date_format("order_execution_time", "yyyy-MM").alias("m"), F.col("v").cast("double").alias("v"))
    )
    per = {}
    for m, v in values.collect():
        per.setdefault(m, []).append(v)
    for r in spark_rows(jobs.approx_order_value_quantiles(spark, small)):
        vals = sorted(per[r["order_month"]])
        n = len(vals)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)
