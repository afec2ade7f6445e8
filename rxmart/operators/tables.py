"""Table sinks: versioned publishing, upserts, keyed appends and merges of partial counts.

Plain Parquet folders have no transactions, so every write goes to a new version
folder and a version counts as published only once Spark's job commit has
written its ``_SUCCESS`` marker. Readers take the newest complete version, so a
failed or interrupted write is never seen and a rerun simply publishes a newer
version. Tables that belong together are written for one release and appear all at
once. Nothing is overwritten in place and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
RELEASES = "_releases"  # one empty file per published release
COMPRESSION = "zstd"    # a third smaller than Spark's default on issuance rows, and no slower to write


class TableStore:
    """Published mart tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str, release: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.release = release

    # filesystem helpers: Hadoop's public FileSystem API through the session's
    # JVM gateway, so the same code lists HDFS, object stores and local folders.
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    # releases -----------------------------------------------------------------
    def for_release(self) -> TableStore:
        """The same tables; only the returned store sees what it publishes until :meth:`commit_release`."""
        return TableStore(self.spark, self.root, uuid.uuid4().hex)

    def commit_release(self) -> None:
        """Show every table written for this release to all readers, by creating one file."""
        fs, p = self._fs_path(f"{self.root}/{RELEASES}/{self.release}")
        fs.create(p, False).close()

    def new_version(self, prefix: str) -> str:
        """A folder name later than earlier ones, ending in the release that it belongs to, if any."""
        name = f"{prefix}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        return f"{name}.{self.release}" if self.release else name

    def is_published(self, folder: str) -> bool:
        """Whether the folder's write has committed and its release, if any, is visible here."""
        release = folder.rpartition("/")[2].partition(".")[2]
        visible = release in ("", self.release) or self._exists(f"{self.root}/{RELEASES}/{release}")
        return visible and self._exists(f"{folder}/{SUCCESS_MARKER}")

    # versions -----------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        base = self.table_dir(name)
        return [v for v in self._list_dirs(base) if v.startswith("v") and self.is_published(f"{base}/{v}")]

    def latest_path(self, name: str) -> str | None:
        """The newest complete version (checked newest first, so old versions cost one listing)."""
        base = self.table_dir(name)
        for v in reversed([v for v in self._list_dirs(base) if v.startswith("v")]):
            if self.is_published(f"{base}/{v}"):
                return f"{base}/{v}"
        return None

    def read_latest(self, name: str) -> DataFrame | None:
        """The newest published rows of ``name`` (plain versions or a partitioned table)."""
        if self._exists(f"{self.table_dir(name)}/manifests"):
            return PartitionedTable(self, name, "").read()
        path = self.latest_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and return its folder.

        The version becomes visible to readers only when the write has committed.
        """
        path = f"{self.table_dir(name)}/{self.new_version('v')}"
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=COMPRESSION)
        return path

    def replace_table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh: publish ``df`` as the new version of ``name`` and return the published rows."""
        path = self.publish(name, df, partition_by)
        return self.spark.read.parquet(path)


class PartitionedTable:
    """A table kept as partitions that runs rewrite independently, published through manifests.

    Each run writes only the partitions it changes, into its own run folder. A
    manifest lists, for every partition value, the folder holding its current
    rows; a new manifest (the previous entries plus the rewritten partitions) is
    written as a small Spark job, so it is visible only once committed. Readers
    take the newest committed manifest. A run that stops before its manifest is
    committed leaves the table as it was. Nothing is overwritten or deleted.
    """

    def __init__(self, store: TableStore, name: str, column: str):
        self.store = store
        self.spark = store.spark
        self.name = name
        self.column = column
        self.base = store.table_dir(name)

    def manifest(self) -> dict[int, str]:
        """Partition value → folder, from the newest committed manifest (empty when none)."""
        folder = f"{self.base}/manifests"
        for v in reversed(self.store._list_dirs(folder)):
            if self.store.is_published(f"{folder}/{v}"):
                rows = self.spark.read.json(f"{folder}/{v}", schema="part long, path string")
                return {r["part"]: r["path"] for r in rows.collect()}
        return {}

    def read(self, parts: list[int] | None = None, schema=None, entries: dict[int, str] | None = None
             ) -> DataFrame | None:
        """Rows of the listed partitions (all by default), or None when the table has none.

        ``entries`` is a manifest already read, to save reading it again.
        """
        entries = self.manifest() if entries is None else entries
        paths = [p for k, p in sorted(entries.items()) if parts is None or k in parts]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def stage(self, rows: DataFrame, sort_within: list[str] | None = None, clustered: bool = False) -> str:
        """Write ``rows`` (with the partition column) into a new run folder; nothing is published yet.

        ``clustered`` rows already lie together by partition in a few tasks and are not shuffled again.
        """
        run_dir = f"{self.base}/runs/r{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        out = rows if clustered else rows.repartition(self.column)
        if sort_within:
            out = out.sortWithinPartitions(self.column, *sort_within)
        out.write.mode("errorifexists").partitionBy(self.column).parquet(run_dir, compression=COMPRESSION)
        return run_dir

    def commit(self, run_dir: str, keep=None, previous: dict[int, str] | None = None, only=None) -> None:
        """Publish a staged run with a new manifest.

        ``keep(part)`` says which partitions of the previous manifest stay as they
        are; every other previous partition is replaced by the run's partition of
        the same value, or dropped when the run has none. Without ``keep`` the run
        replaces the whole table. ``previous`` is the manifest the run started
        from, when the caller has already read it. ``only`` names the run's partitions
        to publish (all by default).
        """
        prefix = f"{self.column}="
        written = {int(d[len(prefix):]): f"{run_dir}/{d}" for d in self.store._list_dirs(run_dir)
                   if d.startswith(prefix) and d[len(prefix):].lstrip("-").isdigit()}
        if keep is not None and previous is None:
            previous = self.manifest()
        entries = {k: p for k, p in previous.items() if keep(k)} if keep is not None else {}
        entries.update({k: p for k, p in written.items() if only is None or k in only})
        manifest = f"{self.base}/manifests/{self.store.new_version('m')}"
        self.spark.createDataFrame(sorted(entries.items()), "part long, path string") \
            .coalesce(1).write.mode("errorifexists").json(manifest)

    def write(self, rows: DataFrame, keep=None, sort_within: list[str] | None = None) -> None:
        """Stage ``rows`` and publish them (see :meth:`stage` and :meth:`commit`)."""
        self.commit(self.stage(rows, sort_within), keep)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and overwrite the non-key columns of existing keys.

    ``updates`` must hold one row per key. With only key columns this is a keyed
    append. Expressed as an anti join plus union, so both sides are shuffled once
    on the keys and no row of the target is compared with more than its own key.
    """
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def first_per_key(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per key in ascending ``order`` (for instance by batch, then position).

    An arg-min aggregate over a struct led by the order columns: partial minima
    combine map-side, so a key repeated millions of times never gathers its rows
    in one task the way a ranking window would.
    """
    others = [c for c in rows.columns if c not in keys]
    if not others:
        return rows.distinct()
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in others])
    return rows.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*rows.columns)


def append_new(target: DataFrame, rows: DataFrame, keys: list[str] | None = None, order: list | None = None) -> DataFrame:
    """Append rows whose key is not yet in the target, the first row per key in ``order`` winning.

    Without ``order``, the row with the smallest other columns wins, so reruns agree.
    Without keys this is a plain append.
    """
    if not keys:
        return target.unionByName(rows.select(*target.columns))
    fresh = first_per_key(rows, keys, order or [])
    fresh = fresh.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def merge_partials(partials: DataFrame, keys: list[str], batch_col: str = "batch_no",
                   run_col: str | None = None) -> DataFrame:
    """Sum per-batch partial aggregates by key; a replayed batch is counted once.

    Each batch's partial rows are unique per (batch, key), so an unchanged replay
    yields exact duplicates of rows already staged and is removed by de-duplicating
    on (batch, key) before the sum. Where a replay can bring other figures, ``run_col``
    names the column that tells runs apart: each batch counts as its latest run left it.
    """
    if run_col is not None:
        latest = partials.groupBy(batch_col).agg(F.max(run_col).alias(run_col))
        partials = partials.join(latest, [batch_col, run_col], "left_semi").drop(run_col)
    measures = [c for c in partials.columns if c not in keys and c != batch_col]
    staged = partials.dropDuplicates([batch_col, *keys])
    return staged.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
