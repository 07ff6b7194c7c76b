"""Stock on hand kept current as inventory files land.

Each micro-batch stores the lines not seen before, by file name and line
number, so that a file delivered again changes nothing.  A file may arrive over several
micro-batches: all its lines so far are parsed anew, exactly as the batch ingestion
does, and replace what was parsed of it before.  Stock is then the signed sum over the
latest version of each event id, so a corrected event in a later file
replaces its earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..plans import inventory as I
from ..specs import INVENTORY_DROP_SCHEMA, INVENTORY_EVENT_SCHEMA
from .common import epoch_path, file_stream, read_epochs, run_available, write_epoch

PARSED_SCHEMA = StructType(
    [StructField("file_name", StringType()), INVENTORY_DROP_SCHEMA["line_number"]]
    + list(INVENTORY_EVENT_SCHEMA.fields)
    + [StructField("reject_reason", StringType()), StructField("epoch_id", LongType())]
)


def stream_inventory_on_hand(spark: SparkSession, folder: str, work: str, pattern: str | None = None) -> DataFrame:
    position = ["file_name", "line_number"]

    def handle(batch: DataFrame, epoch: int) -> None:
        # Lines stored by earlier epochs; a replayed epoch rewrites its own folders.
        seen = read_epochs(spark, f"{work}/lines", INVENTORY_DROP_SCHEMA, before_epoch=epoch)
        write_epoch(batch.join(seen.select(*position), position, "left_anti"), f"{work}/lines", epoch)
        fresh = spark.read.schema(INVENTORY_DROP_SCHEMA).parquet(epoch_path(f"{work}/lines", epoch))
        begun = seen.join(fresh.select("file_name").distinct(), "file_name", "left_semi").select(*fresh.columns)
        parsed = I.ingest_inventory(fresh.unionByName(begun)).withColumn("epoch_id", F.lit(epoch))
        write_epoch(parsed.withColumn("rejected", F.col("reject_reason").isNotNull()), f"{work}/records", epoch, ["rejected"])

    run_available(file_stream(spark, folder, INVENTORY_DROP_SCHEMA, pattern), f"{work}/_checkpoint", handle)
    records = read_epochs(spark, f"{work}/records", PARSED_SCHEMA)
    last = records.groupBy("file_name").agg(F.max("epoch_id").alias("epoch_id"))
    return I.inventory_on_hand(I.current_events(records.join(last, ["file_name", "epoch_id"], "left_semi")))
