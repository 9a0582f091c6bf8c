"""Versioned state tables for ``foreachBatch`` stream jobs.

A stream job keeps its state (balances, open login windows, plate claims,
buffered rows) as small parquet tables under its own folder, one version per
micro-batch id, plus one commit marker per finished version:

    <root>/<table>/v=<batch_id>/run=<run>/...    state and output tables
    <root>/_commits/<batch_id>-<run>          written last

Micro-batch ``n`` reads the newest committed version below ``n`` and writes
version ``n`` to a folder of the run's own. Spark replays an uncommitted
micro-batch with the same id and the same input rows; what an interrupted run
left has no marker and is never read, so a restart neither loses nor doubles
anything. Outputs appended per
micro-batch live in versioned folders too; readers take committed versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = uuid.uuid4().hex[:12]

    # -- file system access through Hadoop, so any cluster file system works --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def runs(self) -> dict[int, str]:
        """The run that finished each committed version."""
        fs, p = self._fs_path(f"{self.root}/_commits")
        if not fs.exists(p):
            return {}
        names = sorted(s.getPath().getName().split("-") for s in fs.listStatus(p))
        return {int(version): run for version, run in names}

    def committed(self) -> list[int]:
        return sorted(self.runs())

    def latest(self, before: int | None = None) -> int | None:
        versions = [v for v in self.committed() if before is None or v < before]
        return versions[-1] if versions else None

    def commit(self, version: int) -> None:
        """Make this run's tables of ``version`` count, unless an earlier run had finished it."""
        if version not in self.runs():
            fs, p = self._fs_path(f"{self.root}/_commits/{version}-{self.run}")
            fs.create(p, True).close()

    # -- tables --
    def path(self, name: str, version: int, run: str | None = None) -> str:
        return f"{self.root}/{name}/v={version}/run={run or self.run}"

    def write(self, name: str, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, version))

    def read(self, name: str, version: int | None, schema: str) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, version, self.runs()[version]))

    def read_all(self, name: str, schema: str) -> DataFrame:
        """Union of every committed version of an append-per-batch output."""
        paths = [self.path(name, version, run) for version, run in sorted(self.runs().items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def scalar(self, name: str, version: int | None, default: dict) -> dict:
        """A one-row state table as a dict (high-water marks and the like)."""
        if version is None:
            return dict(default)
        row = self.spark.read.parquet(self.path(name, version, self.runs()[version])).first()
        return row.asDict() if row else dict(default)

    def write_scalar(self, name: str, values: dict, version: int, schema: str) -> None:
        self.write(name, self.spark.createDataFrame([tuple(values[k] for k in values)], schema), version)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def max_opt(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


class BucketedView:
    """A table kept in member-hash buckets, rewritten one bucket at a time.

    ``<root>/<name>/v=<batch>/run=<run>/_bucket=<k>/`` holds bucket ``k`` as written by
    micro-batch ``batch``; a manifest (one row per bucket, versioned with the
    store) says which version of each bucket is current. A micro-batch
    rewrites only the buckets its changes touch, so its cost follows the
    change, not the size of the view.
    """

    def __init__(self, store: VersionedStore, name: str, schema: str, buckets: int = 64):
        self.store, self.name, self.schema, self.buckets = store, name, schema, buckets

    def bucket_of(self, member_id) -> "F.Column":
        return F.pmod(F.xxhash64(member_id), F.lit(self.buckets)).cast("int")

    def manifest(self, version: int | None) -> dict[int, int]:
        if version is None:
            return {}
        rows = self.store.read(f"{self.name}_manifest", version, "bucket int, version long").collect()
        return {r["bucket"]: r["version"] for r in rows}

    def read(self, manifest: dict[int, int], buckets: list[int] | None = None) -> DataFrame:
        spark = self.store.spark
        wanted = sorted(manifest) if buckets is None else [b for b in buckets if b in manifest]
        paths, runs = [], self.store.runs()
        for b in wanted:
            path = f"{self.store.path(self.name, manifest[b], runs[manifest[b]])}/_bucket={b}"
            fs, p = self.store._fs_path(path)
            if fs.exists(p):
                paths.append(path)
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, version: int, manifest: dict[int, int], touched: list[int]) -> dict[int, int]:
        """Write the rows of the touched buckets as ``version``; returns the new manifest.

        The rows of a bucket are brought together first. Else every task would write a small file into every bucket.
        """
        rows = df.withColumn("_bucket", self.bucket_of(F.col("member_id"))).hint("rebalance", "_bucket")
        rows.write.mode("overwrite").partitionBy("_bucket").parquet(self.store.path(self.name, version))
        updated = dict(manifest)
        updated.update({b: version for b in touched})
        table = self.store.spark.createDataFrame(sorted(updated.items()), "bucket int, version long")
        self.store.write(f"{self.name}_manifest", table, version)
        return updated

    def written(self, version: int) -> DataFrame:
        """The rows that this run has written as ``version``, which need not be committed yet."""
        return self.store.spark.read.schema(self.schema).parquet(self.store.path(self.name, version))
