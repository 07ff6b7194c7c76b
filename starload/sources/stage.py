"""The Parquet stage: one replaceable directory per (table, batch).

``extract_batches`` writes every batch of a source table in one job,
partitioned by ``batch_id`` with dynamic partition overwrite, so a batch that
is extracted again replaces its directory and leaves the others alone.
Batches without rows get a directory with a mark; read with the declared schema
(as every stage read is) it yields an empty, typed DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import conform
from ..specs import TableSpec
from . import fs


def _batch_dir(stage: str, spec: TableSpec, batch: int) -> str:
    return f"{stage}/{spec.name}/batch_id={batch}"


def extract_batches(
    spark: SparkSession,
    source: DataFrame,
    spec: TableSpec,
    stage: str,
    batches: Iterable[int],
    compression: str = "snappy",
) -> None:
    """Stage the rows of ``batches`` from ``source``, cast to the declared schema."""
    wanted = sorted(set(int(b) for b in batches))
    rows = conform(source, spec).where(F.col(spec.batch_column).isin(wanted))
    before = set(staged_batches(spark, spec, stage))
    # Range partitioning keeps each task on a few consecutive batches (one file per
    # batch and task) while still splitting a large batch across tasks.
    (
        rows.repartitionByRange(F.col(spec.batch_column), F.col(spec.key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(spec.batch_column)
        .parquet(f"{stage}/{spec.name}")
    )
    after = set(staged_batches(spark, spec, stage))
    empty = [b for b in wanted if b not in after]
    restaged = [b for b in wanted if b in before]
    if restaged:
        # Batches staged before may have lost all their rows; only then is a scan needed.
        written = {int(r[0]) for r in rows.select(spec.batch_column).distinct().collect()}
        empty += [b for b in restaged if b not in written]
    present = before
    if not empty:
        return
    payload_schema = StructType([f for f in spec.schema.fields if f.name != spec.batch_column])
    for b in empty:
        target = _batch_dir(stage, spec, b)
        if b in present and not fs.data_files(spark, target):
            continue  # already an empty batch
        if b in present:
            # A batch that had rows and now has none: let Spark replace it.
            spark.createDataFrame([], payload_schema).coalesce(1).write.mode("overwrite").parquet(target)
        else:
            # Object stores keep no bare folders.
            fs.write_text_atomically(spark, f"{target}/_empty", "")


def read_batches(spark: SparkSession, spec: TableSpec, stage: str, batches: Iterable[int] | None = None) -> DataFrame:
    """Read staged batches with the declared schema (partition pruning on ``batch_id``).

    Asking for a batch that was never staged is an error.
    """
    if batches is not None:
        batches = sorted(set(int(b) for b in batches))
        missing = sorted(set(batches) - set(staged_batches(spark, spec, stage)))
        if missing:
            raise ValueError(f"{spec.name}: batches {missing} are not staged")
    df = spark.read.schema(spec.schema).option("basePath", f"{stage}/{spec.name}").parquet(f"{stage}/{spec.name}")
    if batches is not None:
        df = df.where(F.col(spec.batch_column).isin(batches))
    return conform(df, spec)


def staged_batches(spark: SparkSession, spec: TableSpec, stage: str) -> list[int]:
    return sorted(
        int(n.split("=", 1)[1])
        for n in fs.list_names(spark, f"{stage}/{spec.name}")
        if n.startswith(f"{spec.batch_column}=")
    )
