"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet cannot replace two tables atomically, and overwriting leaves readers without data while a
job runs or after it fails. Every update therefore writes to new directories, and a small manifest,
created last, lists the directories that make up the new version::

    <location>/data/<update>/<table>/part-*.parquet
    <location>/_versions/<number>.json          the highest number is current

A table that is not in the manifest is read from ``<location>/<table>.parquet``, which is how inputs are
delivered. A location supports one writer at a time. Old versions are never deleted here; see
:meth:`Tables.superseded`.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hirefunnel.concurrency import run_concurrently
from hirefunnel.schemas import TABLE_SCHEMAS
from hirefunnel.settings import PARQUET_CODEC
from hirefunnel.storage.paths import SharedPath

# A table whose last column has this name is partitioned by it.
BUCKET_COLUMN = "state_bucket"

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 400 * 2**10

# A task writes up to this many buckets concurrently, buffering one row group each, then falls back to sorting.
_MAX_OPEN_BUCKETS = 32
_BUCKET_ROW_GROUP_BYTES = 4 * 2**20


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of the schema, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (
                f.name
                if f.name in existing_cols
                else lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        ]
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)


def _write_buckets(df: DataFrame, path: str) -> None:
    """Write bucket partitions with concurrent writers in each task, to avoid shuffling or sorting a large table."""
    conf = df.sparkSession.conf
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    if was_unset := conf.get(max_writers_key, None) is None:
        conf.set(max_writers_key, _MAX_OPEN_BUCKETS)
    try:
        writer = df.write.option("parquet.block.size", _BUCKET_ROW_GROUP_BYTES)
        writer.parquet(path, partitionBy=BUCKET_COLUMN, compression=PARQUET_CODEC)
    finally:
        if was_unset:
            conf.unset(max_writers_key)


class ConcurrentUpdateError(RuntimeError):
    """Another writer committed first, so this update did not take effect.

    Conflict detection is best-effort, not a lock. A commit checks for the next manifest and then renames its own into
    place, so where rename overwrites or is not atomic, as on local disks and object stores, two writers can both succeed.
    """


class Tables:
    """The tables at a location, pinned to the version that was current when it was opened."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = SharedPath(spark, location)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self._entries: dict[str, dict] = manifest.get("tables", {})
        self.properties: dict = manifest.get("properties", {})

    def __contains__(self, name: str) -> bool:
        return name in self._entries or (self.root / f"{name}.parquet").exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def read(self, name: str, skip_writes: int = 0) -> DataFrame:
        """Read the table, excluding the rows from its first ``skip_writes`` writes."""
        schema = self.schema(name)
        paths = self.paths(name)[skip_writes:]
        reader = self.spark.read.schema(schema)
        # Spark's partition discovery supports only one root directory per read.
        return (
            reduce(DataFrame.union, map(reader.parquet, paths))
            if BUCKET_COLUMN in schema.names
            else reader.parquet(*paths)
        )

    def spread(self, name: str) -> DataFrame:
        """Read the table with enough partitions for expensive per-row processing.

        A table delivered as a single file can have fewer row groups than there are cores, which would
        leave most of them idle. Only such a table is repartitioned; any other is returned unchanged.
        """
        df, paths = self[name], self.paths(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        first_path = SharedPath(self.spark, paths[0])
        if (
            len(paths) > 1
            or first_path.is_folder()
            or first_path.size() > num_cores * _ROW_GROUP_BYTES
        ):
            return df
        num_partitions = min(num_cores, first_path.size() // _MIN_BYTES_PER_TASK)
        return (
            df.repartition(num_partitions, *df.columns[:2])
            if num_partitions > 1
            else df
        )

    def paths(self, name: str) -> list[str]:
        """Return the current data paths of a table."""
        return [
            path if ":" in path else f"{self.root}/{path}"
            for path in self._entry(name)["paths"]
        ]

    def written(self) -> dict[str, list[str]]:
        """Return the current data paths of every table in the manifest, keyed by table name."""
        return {name: self.paths(name) for name in self._entries}

    def require(self, *names: str) -> None:
        """Raise ``FileNotFoundError`` if any of the named tables is missing."""
        if missing := [name for name in names if name not in self]:
            raise FileNotFoundError(f"Missing under {self.root}: {', '.join(missing)}")

    def create_views(self, *names: str) -> None:
        """Register the named tables as temporary views for ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def superseded(self) -> list[str]:
        """List the unreferenced directories of earlier versions and failed updates, for retention cleanup."""
        referenced = {
            path for entry in self._entries.values() for path in entry["paths"]
        }
        finished_updates = [
            name
            for name in (self.root / "data").names()
            if int(name.split("-")[0]) <= self.version
        ]
        table_dirs = [
            f"data/{name}/{table}"
            for name in finished_updates
            for table in (self.root / f"data/{name}").names()
        ]
        return [
            f"{self.root}/{table_dir}"
            for table_dir in table_dirs
            if table_dir not in referenced
        ]

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        txn = Transaction(self)
        yield txn
        manifest = json.dumps({"tables": txn.entries, "properties": txn.properties})
        try:
            self._manifest(self.version + 1).create_text(manifest)
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.root} changed since version {self.version}"
            ) from error
        self.version += 1
        self._entries, self.properties = txn.entries, txn.properties

    def _entry(self, name: str) -> dict:
        return self._entries.get(name) or {
            "paths": [f"{name}.parquet"],
            "schema": TABLE_SCHEMAS[name].jsonValue(),
        }

    def _manifest(self, version: int) -> SharedPath:
        return self.root / f"_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions have no gaps, so there is no need to list the thousands of manifests that a stream creates.
        """
        version, step = 0, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Transaction:
    """Pending writes, at most one per table, that are invisible to readers until :meth:`Tables.update` commits them."""

    def __init__(self, base: Tables):
        self.base = base
        self.entries = dict(base._entries)
        self.properties = dict(base.properties)
        self._folder = f"data/{base.version + 1:010d}-{uuid4().hex[:8]}"

    def replace(self, name: str, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the table and return a scan of the written rows.

        With ``rebalance=False``, a bucketed table is written without a shuffle, as one file per task and bucket.
        """
        return self._write(
            name, df, {"paths": [], "schema": df.schema.jsonValue()}, rebalance
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.base.spark, writes)))

    def append(
        self, name: str, df: DataFrame, keep_writes: int | None = None
    ) -> DataFrame:
        """Append rows to the table and return a scan of the appended rows.

        If ``keep_writes`` is set, only the first ``keep_writes`` existing writes are retained.
        """
        if name not in self.base:
            return self.replace(name, df)
        entry = self.base._entry(name)
        return self._write(name, df, {**entry, "paths": entry["paths"][:keep_writes]})

    def adopt(self, source: Tables, name: str) -> None:
        """Shallow-clone a table from another location, referencing its files without copying or modifying them."""
        self.entries[name] = {**source._entry(name), "paths": source.paths(name)}

    def _write(
        self, name: str, df: DataFrame, entry: dict, rebalance: bool = True
    ) -> DataFrame:
        table_dir = f"{self._folder}/{name}"
        path = f"{self.base.root}/{table_dir}"
        if BUCKET_COLUMN not in df.columns:
            df.write.parquet(path, compression=PARQUET_CODEC)
        elif rebalance:
            df.hint("rebalance", BUCKET_COLUMN).write.parquet(
                path, partitionBy=BUCKET_COLUMN, compression=PARQUET_CODEC
            )
        else:
            _write_buckets(df, path)
        self.entries[name] = {**entry, "paths": [*entry["paths"], table_dir]}
        return self.base.spark.read.schema(df.schema).parquet(path)
