"""The e-commerce change stream: landing it, and keeping the customer dimension current."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ..plans import customer as C
from ..plans.warehouse import fold_onto
from ..sources.snapshots import VersionedTable
from ..specs import CUSTOMER_ADDRESS, CUSTOMER_DIM_SCHEMA, ECOM_CUSTOMER, ECOM_FEED_SCHEMA
from .common import file_stream, read_epochs, run_available, write_epoch
from .feed import MESSAGE_KEY, TOPICS, accepted_rows, ingest_columns, parse_messages

INGEST_SCHEMA = StructType(
    [
        StructField("msg_topic", StringType()),
        StructField("msg_partition", ECOM_FEED_SCHEMA["msg_partition"].dataType),
        StructField("msg_offset", LongType()),
        StructField("entity_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("reject_reason", StringType()),
    ]
)


def feed_messages(spark: SparkSession, folder: str, pattern: str | None) -> DataFrame:
    """The message stream, each (topic, partition, offset) once.

    Redeliveries carry the same bytes, so the first copy is kept; the key set
    lives in the streaming state store (RocksDB at scale).
    """
    return file_stream(spark, folder, ECOM_FEED_SCHEMA, pattern).dropDuplicates(MESSAGE_KEY)


def _land(parsed: DataFrame, work: str, epoch: int) -> None:
    write_epoch(ingest_columns(parsed), f"{work}/ingested", epoch)
    for spec in TOPICS.values():
        write_epoch(accepted_rows(parsed, spec), f"{work}/stage/{spec.name}", epoch, ["batch_id"])
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(*ECOM_FEED_SCHEMA.fieldNames(), "reject_reason")
    write_epoch(rejected, f"{work}/quarantine", epoch)


def ingest_ecom_stream(spark: SparkSession, folder: str, work: str, pattern: str | None = None) -> DataFrame:
    """Land the feed: accepted rows to the stage per topic and batch, rejects to a quarantine."""

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _land(parsed, work, epoch)
        finally:
            parsed.unpersist()

    run_available(feed_messages(spark, folder, pattern), f"{work}/_checkpoint", handle)
    return read_epochs(spark, f"{work}/ingested", INGEST_SCHEMA)


def landed(spark: SparkSession, work: str, spec) -> DataFrame:
    return read_epochs(spark, f"{work}/stage/{spec.name}", spec.schema)


def stream_customer_dimension(spark: SparkSession, folder: str, work: str, pattern: str | None = None) -> DataFrame:
    """Keep the dimension equal to the batch load over every change landed so far.

    Each micro-batch lands its rows, then refolds from the earliest batch it
    touched: the versioned dimension's snapshot just before that batch is the
    starting point and every later landed batch is folded again, so a late
    message for an early batch lands in its place and renumbers nothing that
    the batch load would not.  The commit records the batch ids it covers; a
    replayed epoch writes the same versions again.
    """
    table = VersionedTable(spark, f"{work}/customer_dim", CUSTOMER_DIM_SCHEMA, ["customer_key"])

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _land(parsed, work, epoch)
            ok = parsed.where(F.col("reject_reason").isNull())
            touched = sorted(int(r[0]) for r in ok.select("batch_id").distinct().collect())
        finally:
            parsed.unpersist()
        if not touched:
            return
        done = table.committed_batches()
        folded = sorted(set(touched) | {b for b in done if b > touched[0]})
        cust = landed(spark, work, ECOM_CUSTOMER).where(F.col("batch_id").isin(folded))
        addr = landed(spark, work, CUSTOMER_ADDRESS).where(F.col("batch_id").isin(folded))
        versions, _ = fold_onto(table, cust, addr, folded)
        table.commit(C.to_dimension(versions, keep=("batch_id",)), folded)

    run_available(feed_messages(spark, folder, pattern), f"{work}/_checkpoint", handle)
    return table.snapshot()
