"""Streaming jobs against their batch counterparts, across restarts and new files."""

import tempfile

from pyspark.sql import functions as F

from starload import jobs
from starload.plans import customer as C
from starload.plans import sales as S
from starload.session import read_table
from starload.specs import CUSTOMER_ADDRESS, ECOM_CUSTOMER, ECOM_FEED_SCHEMA
from starload.streaming import ecom, sales
from starload.streaming.feed import accepted_rows, parse_messages

from .helpers import normalized, spark_rows


def _tmp(p):
    return tempfile.mkdtemp(prefix=f"starload-{p}-")


def _same(a, b):
    cols = a.columns
    assert normalized(spark_rows(a), cols) == normalized(spark_rows(b.select(*cols)), cols)


def _split(spark, df, key, folder):
    """Write ``df`` as two files, the second holding the upper half of ``key``."""
    mid = df.agg(F.expr(f"percentile_approx({key}, 0.5)")).first()[0]
    df.where(F.col(key) <= mid).coalesce(1).write.parquet(f"{folder}/part1")
    return df.where(F.col(key) > mid), mid


def test_feed_dimension_equals_batch_load_of_accepted_rows(spark, small):
    feed = spark.read.schema(ECOM_FEED_SCHEMA).parquet(f"{small}/ecom_feed.parquet")
    work = _tmp("feed")
    got = ecom.stream_customer_dimension(spark, small, work, "ecom_feed.parquet")
    parsed = parse_messages(feed.dropDuplicates(["msg_topic", "msg_partition", "msg_offset"]))
    want = C.customer_dimension(accepted_rows(parsed, ECOM_CUSTOMER), accepted_rows(parsed, CUSTOMER_ADDRESS))
    _same(got, want)
    again = ecom.stream_customer_dimension(spark, small, work, "ecom_feed.parquet")
    _same(again, want)


def test_ingest_lands_each_message_once_across_deliveries(spark, small):
    feed = spark.read.parquet(f"{small}/ecom_feed.parquet")
    src = _tmp("feed-src")
    rest, _ = _split(spark, feed, "msg_offset", src)
    work = _tmp("ingest")
    ecom.ingest_ecom_stream(spark, f"{src}/*", work)
    # The second delivery repeats the first file's rows as redeliveries.
    rest.unionByName(feed.limit(50)).coalesce(1).write.parquet(f"{src}/part2")
    got = ecom.ingest_ecom_stream(spark, f"{src}/*", work)
    distinct = feed.select("msg_topic", "msg_partition", "msg_offset").distinct().count()
    assert got.count() == distinct
    assert got.select("msg_topic", "msg_partition", "msg_offset").distinct().count() == distinct
    reasons = {r[0] for r in got.select("reject_reason").distinct().collect()}
    assert reasons <= {None, "unparsable", "bad_key"}


def test_sales_fact_stream_equals_batch_fact(spark, small):
    got = jobs.stream_sales_fact(spark, small)
    _same(got, jobs.sales_fact(spark, small))


def test_store_totals_survive_a_restart_with_new_files(spark, small):
    ss = read_table(spark, small, "store_sales")
    src = _tmp("ss-src")
    rest, _ = _split(spark, ss, "batch_id", src)
    work = _tmp("ss")
    sales.stream_store_daily_totals(spark, f"{src}/*", work)
    rest.coalesce(1).write.parquet(f"{src}/part2")
    got = sales.stream_store_daily_totals(spark, f"{src}/*", work)
    want = sales.daily_store_totals(S.current_store_sales(ss))
    _same(got, want)


def test_feed_dimension_with_early_batches_arriving_last(spark, small):
    feed = spark.read.parquet(f"{small}/ecom_feed.parquet")
    parsed = parse_messages(feed)
    src = _tmp("late-feed")
    late = parsed.where(F.coalesce(F.col("batch_id"), F.lit(0)) <= 30).select(*feed.columns)
    parsed.where(F.coalesce(F.col("batch_id"), F.lit(0)) > 30).select(*feed.columns).coalesce(1).write.parquet(f"{src}/part1")
    work = _tmp("late-dim")
    ecom.stream_customer_dimension(spark, f"{src}/*", work)
    late.coalesce(1).write.parquet(f"{src}/part2")
    got = ecom.stream_customer_dimension(spark, f"{src}/*", work)
    once = parse_messages(feed.dropDuplicates(["msg_topic", "msg_partition", "msg_offset"]))
    want = C.customer_dimension(accepted_rows(once, ECOM_CUSTOMER), accepted_rows(once, CUSTOMER_ADDRESS))
    _same(got, want)


def test_landed_rows_are_source_rows(spark, small):
    # The odd tables null values after the feed was written, so the real tables are used.
    work = _tmp("landed")
    ingested = ecom.ingest_ecom_stream(spark, small, work, "ecom_feed.parquet")
    assert ingested.where(F.col("reject_reason").isNull()).count() > 0
    for spec in (ECOM_CUSTOMER, CUSTOMER_ADDRESS):
        landed = ecom.landed(spark, work, spec)
        source = read_table(spark, small, spec.name)
        assert landed.count() > 0
        assert landed.select(*spec.columns).exceptAll(source.select(*spec.columns)).count() == 0
