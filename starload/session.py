"""Reading source tables and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .specs import SPECS, TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared types and column order; absent columns become typed NULLs."""
    present = set(df.columns)
    cols: list[Column] = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; declared source tables are conformed to their spec."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    spec = SPECS.get(name)
    return conform(df, spec) if spec is not None else df


def read_source(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    return conform(spark.read.parquet(f"{root}/{spec.name}.parquet"), spec)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stages and snapshots.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own; a cluster
    session without it is an error, since executors need a shared location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="starload-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/starload/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def written_once(df: DataFrame) -> DataFrame:
    """The same rows, stored in the checkpoint folder all executors share.

    What was shuffled to make them is no longer needed then and leaves the disks at once.
    """
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        # The setting holds for plans made under it, so this one is made anew.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(cleanup, before)
