"""A versioned table on plain Parquet: one readable snapshot per committed batch.

Parquet has no MERGE, and overwriting a path that is being read destroys it.
So a table is a log of row versions plus a log of commits:

* ``data/<commit>/`` holds the versions one commit wrote: for every key a
  batch changed, its whole row after that batch, tagged with ``batch_id``;
* ``_commits/<seq>.json`` lists the batch ids of one commit and names its
  folder; it is written last, under a temporary name and renamed, so a
  stopped job leaves no half-visible commit.

The snapshot after batch b is, per key, the version with the greatest batch
id up to b, and among versions of the same batch the one of the latest
commit (a refold that rewrote later batches wins over what it replaced); a
table of whole histories takes the latest commit first.  A
commit writes only what changed, O(changes) rather than O(table), and every
committed batch stays readable.  ``compact`` writes the current snapshot as a
base, so reading the latest state no longer scans older commits; bases never
replace data, so older batches stay readable too.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from . import fs

BATCH_FIELD = StructField("batch_id", LongType(), True)


class VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int | None = 32,
        whole_history: bool = False,
        partition_by: str | None = None,
    ):
        """``whole_history``: a commit holds all versions its keys have from the commit's first batch on,
        so a later commit replaces what earlier ones say about these batches.
        ``partition_by``: a key column by which the files are laid out, so that filters on it prune them.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self.whole_history = whole_history
        self.partition_by = partition_by

    # --- commit log ---------------------------------------------------------------------------

    def records(self) -> list[dict]:
        out = []
        for name in fs.list_names(self.spark, f"{self.root}/_commits"):
            if name.endswith(".json") and not name.startswith("."):
                out.append(json.loads(fs.read_text(self.spark, f"{self.root}/_commits/{name}")))
        return sorted(out, key=lambda r: r["seq"])

    def commits(self) -> list[dict]:
        """One entry per committed batch: batch_id, seq and data folder (bases excluded)."""
        out = []
        for r in self.records():
            if not r.get("base"):
                out.extend({"batch_id": b, "seq": r["seq"], "data": r["data"]} for b in r["batches"])
        return sorted(out, key=lambda c: (c["seq"], c["batch_id"]))

    def committed_batches(self) -> list[int]:
        return sorted({c["batch_id"] for c in self.commits()})

    def last_batch(self) -> int | None:
        done = self.committed_batches()
        return done[-1] if done else None

    def _write_record(self, record: dict) -> None:
        fs.write_text_atomically(self.spark, f"{self.root}/_commits/{record['seq']:08d}.json", json.dumps(record))

    def _columns(self):
        return [F.col(f.name).cast(f.dataType) for f in self.schema.fields] + [F.col("batch_id").cast("bigint")]

    def _write(self, versions: DataFrame, folder: str) -> None:
        rows, path = versions.select(*self._columns()), f"{self.root}/data/{folder}"
        if self.partition_by is None:
            rows.write.mode("errorifexists").parquet(path)
        else:
            # Rebalancing gives small partitions one file and splits large ones over tasks.
            rows.hint("rebalance", F.col(self.partition_by)).write.mode("errorifexists").partitionBy(self.partition_by).parquet(path)

    def commit(
        self, versions: DataFrame, batch_ids: Iterable[int], side_outputs: dict[str, DataFrame] | None = None
    ) -> None:
        """Write ``versions`` (schema + ``batch_id``) and mark ``batch_ids`` committed.

        ``side_outputs`` (an audit, rejected rows) are written into the same
        commit, so they become visible together with the versions.
        """
        batch_ids = sorted(set(int(b) for b in batch_ids))
        if not batch_ids:
            return
        records = self.records()
        seq = max([r["seq"] for r in records], default=0) + 1
        folder = f"{seq:08d}-{uuid.uuid4().hex[:8]}"
        for name, df in (side_outputs or {}).items():
            df.write.mode("errorifexists").parquet(f"{self.root}/side/{name}/{folder}")
        self._write(versions, folder)
        self._write_record({"seq": seq, "data": folder, "batches": batch_ids})
        since_base = [r for r in records if r["seq"] > self._latest_base_seq(records)]
        if self.compact_every and len(since_base) + 1 >= self.compact_every:
            self.compact()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Commit rows whose keys are all new; an existing or repeated key is an error."""
        keys = rows.select(*self.keys)
        known = self.snapshot().select(*self.keys).distinct()
        taken = keys.unionByName(known).groupBy(*self.keys).count().where("count > 1").take(5)
        if taken:
            raise ValueError(f"keys exist already: {[tuple(r)[:-1] for r in taken]}")
        self.commit(rows.withColumn("batch_id", F.lit(batch_id)), [batch_id])

    @staticmethod
    def _latest_base_seq(records: list[dict]) -> int:
        return max([r["seq"] for r in records if r.get("base")], default=0)

    def compact(self) -> None:
        """Write the latest snapshot, with each row's batch id, as a base for later reads."""
        records = self.records()
        committed = self.committed_batches()
        if not committed:
            return
        seq = max(r["seq"] for r in records) + 1
        folder = f"{seq:08d}-base-{uuid.uuid4().hex[:8]}"
        self._write(self.snapshot(with_batch=True), folder)
        self._write_record({"seq": seq, "data": folder, "batches": [], "base": True, "upto": committed[-1], "covers": committed})

    # --- reads --------------------------------------------------------------------------------

    def versions(self, as_of: int | None = None) -> DataFrame:
        """Committed versions up to ``as_of``, with the ``_seq`` of the commit that wrote them."""
        records = self.records()
        committed = {b for r in records if not r.get("base") for b in r["batches"]}
        if as_of is not None:
            committed = {b for b in committed if b <= as_of}
        bases = [
            r for r in records
            if r.get("base") and (as_of is None or r["upto"] <= as_of) and set(r["covers"]) <= committed
        ]
        base = bases[-1] if bases else None
        use = [r for r in records if not r.get("base") and (base is None or r["seq"] > base["seq"])]
        if base is not None:
            use = [base] + use
        return self._read(use).where(F.col("batch_id").isin(sorted(committed)))

    def _read(self, records: list[dict]) -> DataFrame:
        schema = StructType(self.schema.fields + [BATCH_FIELD])
        df = self.spark.createDataFrame([], schema).withColumn("_seq", F.lit(0))
        for n, r in enumerate(records):
            part = self.spark.read.schema(schema).parquet(f"{self.root}/data/{r['data']}").withColumn("_seq", F.lit(r["seq"]))
            df = df.unionByName(part) if n else part
        return df

    def history(self) -> DataFrame:
        """Every version that the snapshots of all batches consist of, with its ``batch_id``."""
        rows = self._read([r for r in self.records() if not r.get("base")])
        w = Window.partitionBy(*self.keys).orderBy("batch_id") if self.whole_history else Window.partitionBy(*self.keys, "batch_id")
        return rows.withColumn("_newest", F.max("_seq").over(w)).where("_seq = _newest").drop("_seq", "_newest")

    def side_output(self, name: str) -> DataFrame | None:
        """The named side output of every commit, or None if no commit wrote one."""
        folders = sorted({r["data"] for r in self.records() if not r.get("base")})
        paths = [p for p in (f"{self.root}/side/{name}/{f}" for f in folders) if fs.exists(self.spark, p)]
        return self.spark.read.parquet(*paths) if paths else None

    def snapshot(self, as_of: int | None = None, with_batch: bool = False) -> DataFrame:
        """Per key, the version of the greatest batch up to ``as_of``, latest commit first."""
        v = self.versions(as_of)
        w = Window.partitionBy(*self.keys).orderBy(*[F.desc(c) for c in (("_seq", "batch_id") if self.whole_history else ("batch_id", "_seq"))])
        drop = ["_rn", "_seq"] + ([] if with_batch else ["batch_id"])
        return v.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop(*drop)
