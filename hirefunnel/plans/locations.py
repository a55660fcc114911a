"""Helpers for resolving and opening job output locations."""

from pyspark.sql import SparkSession

from hirefunnel.storage.public import PublicFolder
from hirefunnel.storage.scratch import new_scratch_path
from hirefunnel.storage.tables import Tables


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def open_output_tables(spark: SparkSession, output_dir: str | None) -> Tables:
    return Tables(spark, resolve_output_location(spark, output_dir))


def open_public_folder(spark: SparkSession, output_dir: str | None) -> PublicFolder:
    return PublicFolder(spark, resolve_output_location(spark, output_dir))


def open_working_copy(
    source: Tables, output_dir: str | None, *table_names: str
) -> Tables:
    """Open the output store for editing, initializing missing tables from ``source`` without copying their data."""
    store = open_output_tables(source.spark, output_dir)
    if missing_tables := [
        name for name in table_names if name not in store and name in source
    ]:
        with store.update() as update:
            for name in missing_tables:
                update.adopt(source, name)
    return store
