"""Per topic and hour: message volume, delivery lag and late messages of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import run_available
from .ecom import feed_messages
from .feed import parse_messages

LATE_AFTER_SECONDS = 3600


def lag_by_hour(parsed: DataFrame) -> DataFrame:
    lag = F.when(
        F.col("reject_reason").isNull() & F.col("updated_at").isNotNull(),
        F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("msg_timestamp")) / F.lit(1e6),
    )
    return (
        parsed.withColumn("_lag", lag)
        .groupBy("msg_topic", F.date_trunc("hour", F.col("msg_timestamp")).cast("timestamp_ntz").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("_lag") > LATE_AFTER_SECONDS, 1)).alias("late_messages"),
        )
    )


def stream_feed_lag_monitor(spark: SparkSession, folder: str, work: str, pattern: str | None = None) -> DataFrame:
    """A streaming aggregation in complete mode: every message counts, however late.

    The state is one row per (topic, hour); the full result replaces the
    published table after every micro-batch.
    """
    target = f"{work}/lag_by_hour"

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    stream = lag_by_hour(parse_messages(feed_messages(spark, folder, pattern)))
    run_available(stream, f"{work}/_checkpoint", handle, mode="complete")
    return spark.read.parquet(target)
