"""Shared pieces of the streaming jobs.

Sources are folders of Parquet files read with a declared schema.  Sinks are
``foreachBatch`` functions that write each micro-batch into a folder named by
its epoch, in overwrite mode, so a micro-batch replayed after a failure
replaces its own output instead of adding to it; with the checkpoint this
gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources import fs


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder``, or of the table that ``pattern`` names in it.

    A table may be one file or a folder of part files.  The bracketed dot makes
    its path a pattern, which the file source resolves to either.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{pattern.replace('.', '[.]')}" if pattern else folder)


def epoch_path(base: str, epoch: int) -> str:
    return f"{base}/epoch={epoch:010d}"


def write_epoch(df: DataFrame, base: str, epoch: int, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(epoch_path(base, epoch))


def read_epochs(spark: SparkSession, base: str, schema: StructType, before_epoch: int | None = None) -> DataFrame:
    """All epochs written under ``base`` (or only those before ``before_epoch``)."""
    if not fs.exists(spark, base):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", base).parquet(base)
    if before_epoch is not None:
        df = df.where(F.col("epoch") < before_epoch)
    return df.select(*schema.fieldNames())


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything available now, then stop; a restart resumes from ``checkpoint``."""
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
