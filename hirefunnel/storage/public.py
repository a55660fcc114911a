"""Publish files under names that stay stable across runs, because consumers outside Spark link to them.

All files are written to a staging directory first and only then moved over their previous versions, so readers
never see a missing or partially written file, and no stale data remains. Tables are directories of numbered part files.
If a table has fewer part files than before, the surplus ones are overwritten with zero-row files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirefunnel.concurrency import run_concurrently
from hirefunnel.storage.exports import list_part_files, write_sorted_csv
from hirefunnel.storage.paths import SharedPath, TemporaryFolder
from hirefunnel.storage.scratch import get_checkpoint_root


class PublicFolder:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = SharedPath(spark, location)
        self.schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return str(self.root / name)

    def table(self, name: str) -> DataFrame:
        """Read a table that was published through this instance."""
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    @contextmanager
    def publication(self) -> Iterator[StagedPublication]:
        """Stage files and move them into place if the block exits without an error."""
        checkpoint_root = SharedPath(self.spark, get_checkpoint_root(self.spark))
        staging_dir = TemporaryFolder(
            checkpoint_root
            if checkpoint_root.shares_file_system(self.root)
            else self.root / ".."
        )
        try:
            publication = StagedPublication(self, staging_dir.path)
            yield publication
            for staged_path, target_path in publication.moves:
                staged_path.replace(target_path)
        finally:
            staging_dir.remove()


class StagedPublication:
    """The staged files of one publication, not yet visible to readers."""

    def __init__(self, public_folder: PublicFolder, staging_dir: SharedPath):
        self.moves: list[tuple[SharedPath, SharedPath]] = []
        self._public = public_folder
        self._staging = staging_dir

    def document(self, name: str, text_df: DataFrame) -> str:
        """Stage a one-row, one-column DataFrame as a single UTF-8 file and return the staged path."""
        directory = self._staging / name
        text_df.coalesce(1).write.text(str(directory))
        (part,) = list_part_files(directory)
        self.moves.append((part, self._public.root / name))
        return str(part)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a DataFrame as Parquet and return the staged data, which is readable until the publication ends."""
        self._parts(
            name, "parquet", df, lambda output_df, path: output_df.write.parquet(path)
        )
        self._public.schemas[name] = df.schema
        return df.sparkSession.read.schema(df.schema).parquet(str(self._staging / name))

    def tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage several tables concurrently."""
        run_concurrently(
            self._public.spark,
            [partial(self.table, name, df) for name, df in tables.items()],
        )

    def sorted_csv(
        self, name: str, df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._parts(
            name,
            "csv",
            df,
            lambda output_df, path: write_sorted_csv(
                output_df, columns, order_by, path
            ),
        )

    def _parts(
        self,
        name: str,
        extension: str,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
    ) -> None:
        def get_target_path(index: int) -> SharedPath:
            return self._public.root / name / f"part-{index:05d}.{extension}"

        def write_parts(
            output_df: DataFrame, directory: SharedPath
        ) -> list[SharedPath]:
            write_fn(output_df, str(directory))
            return list_part_files(directory)

        parts = write_parts(df, self._staging / name)
        if get_target_path(len(parts)).exists():
            empty_parts_dir = self._staging / f"{name}-blank"
            (empty_part,) = write_parts(df.limit(0), empty_parts_dir)
            while get_target_path(len(parts)).exists():
                parts.append(empty_part.copy(empty_parts_dir / f"copy-{len(parts)}"))
        self.moves.extend(
            (part, get_target_path(index)) for index, part in enumerate(parts)
        )
