"""Parsing the e-commerce change stream: one JSON row image per message.

Each topic carries rows of one source table.  Values are parsed with that
table's declared schema (dates and timestamps as text, then cast), never an
inferred one.  A value that is not a JSON object is 'unparsable'; a missing
or non-integer key or batch id is 'bad_key'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from ..specs import CUSTOMER_ADDRESS, ECOM_CUSTOMER, TableSpec

TOPICS: dict[str, TableSpec] = {
    "ecom.customer": ECOM_CUSTOMER,
    "ecom.customer_address": CUSTOMER_ADDRESS,
}
MESSAGE_KEY = ["msg_topic", "msg_partition", "msg_offset"]


def _wire_schema(spec: TableSpec) -> StructType:
    """The table schema with dates and timestamps read as text."""
    return StructType(
        [
            StructField(f.name, StringType() if isinstance(f.dataType, (DateType, TimestampNTZType)) else f.dataType)
            for f in spec.schema.fields
        ]
    )


def _typed(parsed: Column, spec: TableSpec) -> Column:
    fields = []
    for f in spec.schema.fields:
        v = parsed[f.name]
        if isinstance(f.dataType, (DateType, TimestampNTZType)):
            v = v.try_cast(f.dataType)
        fields.append(v.alias(f.name))
    return F.struct(*fields)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``reject_reason``, ``entity_id``, ``batch_id``, ``updated_at`` and one row struct per topic."""
    value = F.col("msg_value")
    is_object = F.json_object_keys(value).isNotNull()
    out = messages.withColumn("_object", is_object)
    for topic, spec in TOPICS.items():
        parsed = F.from_json(value, _wire_schema(spec))
        out = out.withColumn(
            spec.name, F.when((F.col("msg_topic") == topic) & F.col("_object"), _typed(parsed, spec))
        )
    key = F.lit(None).cast("bigint")
    batch = F.lit(None).cast("bigint")
    updated = F.lit(None).cast("timestamp_ntz")
    for topic, spec in TOPICS.items():
        row = F.col(spec.name)
        key = F.when(F.col("msg_topic") == topic, row[spec.key]).otherwise(key)
        batch = F.when(F.col("msg_topic") == topic, row[spec.batch_column]).otherwise(batch)
        updated = F.when(F.col("msg_topic") == topic, row[spec.updated_at]).otherwise(updated)
    known_topic = F.col("msg_topic").isin(*TOPICS)
    reason = (
        F.when(~F.col("_object") | ~known_topic, F.lit("unparsable"))
        .when(key.isNull() | batch.isNull(), F.lit("bad_key"))
    )
    return out.select(
        *messages.columns,
        *[spec.name for spec in TOPICS.values()],
        key.alias("entity_id"),
        batch.alias("batch_id"),
        updated.alias("updated_at"),
        reason.alias("reject_reason"),
    )


def ingest_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "msg_topic", "msg_partition", "msg_offset", "entity_id", "batch_id", "updated_at", "reject_reason"
    )


def accepted_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """The source rows carried by accepted messages of the topic of ``spec``."""
    return parsed.where(F.col("reject_reason").isNull() & F.col(spec.name).isNotNull()).select(f"{spec.name}.*")
