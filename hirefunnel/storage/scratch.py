"""Materialize intermediate results under the cluster's checkpoint directory.

A materialized table survives executor loss, truncates the lineage, allows column pruning in later
steps, and gives Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.settings import PARQUET_CODEC
from hirefunnel.storage.paths import SharedPath, TemporaryFolder

_current_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_current_codec: ContextVar[str | None] = ContextVar("scratch_codec", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirefunnel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    temp_dir = TemporaryFolder(SharedPath(spark, get_checkpoint_root(spark)))
    if (temp_dirs := _current_scope.get()) is not None:
        temp_dirs.append(temp_dir)
    return str(temp_dir.path / label)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Wrap work whose results are written elsewhere, so that a long-lived session does not accumulate temporary files.
    """
    temp_dirs: list[TemporaryFolder] = []
    token = _current_scope.set(temp_dirs)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def packed_scratch() -> Iterator[None]:
    """Compress data materialized in a block or function with the same codec as stored tables, for disk-bound work."""
    token = _current_codec.set(PARQUET_CODEC)
    try:
        yield
    finally:
        _current_codec.reset(token)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute the DataFrame once, write it to shared storage and return a scan of the result.

    If ``spark`` is given, the result is bound to that session. This detaches a micro-batch from its
    stream's session, where adaptive query execution may be disabled.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, label)
    writer = (
        df.write.option("compression", codec)
        if (codec := _current_codec.get())
        else df.write
    )
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
