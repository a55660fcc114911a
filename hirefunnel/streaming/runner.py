"""Read input tables as streams and apply each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hirefunnel.schemas import TABLE_SCHEMAS
from hirefunnel.storage.keyed import KeyedTable
from hirefunnel.storage.scratch import scratch_scope
from hirefunnel.storage.tables import Tables, Transaction, create_empty_table

_CHECKPOINT_DIR = "_checkpoint"

# State grows with the data, so keep it on local disk in RocksDB and upload only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default it processes all available data and then stops.

    With ``every_seconds`` it runs at that interval until stopped. ``files_per_batch`` limits the size of
    a micro-batch; a larger backlog is split across several.
    """

    files_per_batch: int = 1_000
    every_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream. It may be a single file or a directory that receives new files."""
    tables = Tables(spark, data_dir)
    tables.require(name)
    if name in tables.written():
        raise ValueError(
            f"{name} at {tables.root} is replaced as a whole by each import, so no stream can follow it. "
            f"Run refresh_incremental after each import, or deliver new files into a folder {name}.parquet."
        )
    table_path = tables.root / f"{name}.parquet"
    # The file source accepts only a directory or a glob, so match a single file with a glob.
    path = (
        str(table_path) if table_path.is_folder() else f"{data_dir}/{{{name}.parquet}}"
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .parquet(path)
    )


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    trigger_config: TriggerConfig,
    on_tick: Callable[[], None] = lambda: None,
) -> None:
    """Run a streaming query, checkpointing under ``location``. ``on_tick`` is called each interval and at the end."""
    trigger = (
        {"processingTime": f"{trigger_config.every_seconds} seconds"}
        if trigger_config.every_seconds
        else {"availableNow": True}
    )
    with _session_defaults(spark, _STATE_STORE_DEFAULTS):
        query = (
            writer.option("checkpointLocation", f"{location}/{_CHECKPOINT_DIR}")
            .trigger(**trigger)
            .start()
        )
    try:
        while trigger_config.every_seconds and not query.awaitTermination(
            trigger_config.every_seconds
        ):
            on_tick()
        query.awaitTermination()
    finally:
        query.stop()
    on_tick()


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamingTables:
    """Tables maintained by a streaming query.

    Each micro-batch's ID is committed together with its writes. This makes the writes idempotent: a batch
    that Spark replays after a failure is detected and not applied twice.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.tables = Tables(spark, location)
        self._writer_turn = Lock()

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        with self._writer_turn, scratch_scope(), self.tables.update() as txn:
            yield txn

    def follow(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], None],
        trigger_config: TriggerConfig,
        on_tick: Callable[[], None] = lambda: None,
    ) -> None:
        """Run the stream, passing the new or updated rows of each micro-batch to ``process_batch``."""
        if (
            "last_batch" in self.tables.properties
            and not (self.tables.root / _CHECKPOINT_DIR).exists()
        ):
            raise FileNotFoundError(
                f"The tables at {self.tables.root} cannot be continued without their checkpoint."
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.tables.properties.get("last_batch", -1):
                # Consume the replayed batch anyway, because Spark saves a batch's state only as its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.update() as txn:
                process_batch(txn, batch_df)
                txn.properties["last_batch"] = batch_id

        writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
        run(self.tables.spark, writer, str(self.tables.root), trigger_config, on_tick)

    def mirror(
        self,
        aggregate_df: DataFrame,
        table: KeyedTable,
        trigger_config: TriggerConfig,
        filter_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Upsert the rows of a streaming aggregate that pass ``filter_batch`` into a table, and return the table."""
        self.follow(
            aggregate_df,
            lambda txn, batch_df: table.upsert(txn, filter_batch(batch_df)),
            trigger_config,
        )
        if table.name not in self.tables:
            return create_empty_table(self.tables.spark, aggregate_df.schema)
        return table.read(self.tables)
