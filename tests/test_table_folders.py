"""Tables stored as folders of part files, long quoted fields and complete declarations."""

from __future__ import annotations

import os
import time
from pathlib import Path

from starload import jobs
from starload.session import written_once
from starload.specs import SPECS

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_a_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    spark.read.parquet(f"{TABLES}/store_sales.parquet").repartition(3).write.parquet(str(tmp_path / "store_sales.parquet"))
    parts = jobs.stream_store_daily_totals(spark, str(tmp_path))
    whole = jobs.stream_store_daily_totals(spark, TABLES)
    assert whole.count() > 0
    assert sorted(map(tuple, parts.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_every_declared_table_names_all_columns_of_its_source(spark):
    for name, spec in SPECS.items():
        path = f"{TABLES}/{name}.parquet"
        if os.path.exists(path):
            assert set(spark.read.parquet(path).columns) <= set(spec.schema.fieldNames()), name


def test_stored_rows_leave_no_shuffled_files(spark):
    folders = [Path(d.getPath()) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled():
        return {f for d in folders for f in d.rglob("shuffle_*")}

    before, rows = shuffled(), spark.range(1000).repartition(4, "id")
    stored, until = written_once(rows), time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == rows.count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
