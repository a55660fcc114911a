"""Import folders of raw files into the source tables.

File IDs are assigned in path order, which therefore determines the processing order. Every skipped file is logged
and recorded in the file listing with the reason.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.schemas import MARKDOWN_LINES, SEARCH_PROFILES, SHEET_ROWS, WORKBOOKS
from hirefunnel.storage.paths import SharedPath
from hirefunnel.storage.scratch import materialize
from hirefunnel.storage.tables import Tables, create_empty_table

log = logging.getLogger(__name__)

SOURCE_FILES = "source_files"

_EXTENSIONS = {
    "workbooks": (".xlsx",),
    "tracker_lines": (".md", ".markdown"),
    "checklist_lines": (".md", ".markdown"),
}
_EMPTY = "empty"
_HIDDEN = "hidden name"
_FOREIGN = "other extension"

# Gap between consecutive file IDs, so that files imported later can be inserted between existing ones.
_ID_SPACING = 2**20


class SourceFiles:
    """The input files for one table: a single file with any extension, or all files under a folder.

    The file listing is held in driver memory, like Spark's own file index.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        path: str,
        known_ids: Mapping[str, int] | None = None,
    ):
        """List the files and number them from 1, or preserve the ``known_ids`` of a previous import if given."""
        self.spark = spark
        self.table = table
        self._root = SharedPath(spark, path)
        self._extensions = _EXTENSIONS[table] if self._root.is_folder() else ("",)
        self._files, root = sorted(self._root.files()), str(self._root)
        self._problems = {
            path: self._problem(path, size, root) for path, size, _ in self._files
        }
        if self._problems.get(root) == _HIDDEN:
            raise ValueError(
                f"Spark cannot read {root}, because its name starts with '_' or '.'."
            )

        source_paths = [
            path
            for path, problem in self._problems.items()
            if problem in (None, _EMPTY)
        ]
        self.ids = dict(
            zip(
                source_paths,
                (
                    range(1, len(source_paths) + 1)
                    if known_ids is None
                    else _assign_stable_ids(source_paths, known_ids)
                ),
            )
        )
        for path, problem in self._problems.items():
            if problem:
                log.warning("No %s were read from %s: %s.", table, path, problem)

    def listing(self) -> DataFrame:
        """Return one row per file, with a ``file_id`` if it is a source file and a ``problem`` if it is skipped."""
        paths = list(self._problems)
        columns = {
            "table_name": pa.array([self.table] * len(paths), pa.string()),
            "path": pa.array(paths, pa.string()),
            "file_id": pa.array(map(self.ids.get, paths), pa.int64()),
            "uploaded_at": pa.array(
                [modified_at for *_, modified_at in self._files],
                pa.timestamp("ms", "UTC"),
            ),
            "problem": pa.array(self._problems.values(), pa.string()),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def rows(self) -> DataFrame:
        return (
            self._workbooks() if self.table == "workbooks" else self._markdown_lines()
        )

    def _problem(self, path: str, size: int, root: str) -> str | None:
        relative_path = path.removeprefix(root) or path[path.rindex("/") :]
        if not path.lower().endswith(self._extensions):
            return _FOREIGN
        return (
            _HIDDEN
            if "/_" in relative_path or "/." in relative_path
            else None if size else _EMPTY
        )

    def _load(self, file_format: str) -> DataFrame:
        extension_globs = (
            "".join(f"[{char}{char.upper()}]" for char in extension)
            for extension in self._extensions
        )
        reader = self.spark.read.format(file_format)
        return reader.load(
            str(self._root),
            pathGlobFilter="*{" + ",".join(extension_globs) + "}",
            recursiveFileLookup=True,
        )

    def _workbooks(self) -> DataFrame:
        """Read the workbooks. Spark skips zero-byte files, so add them from the listing to report them as unreadable."""
        contents = self._load("binaryFile").select(
            _decode_file_path(), col("content").alias("file_bytes")
        )
        empty_files = (
            self.listing()
            .where(col("problem") == _EMPTY)
            .withColumn("file_bytes", lit(b""))
        )
        loaded_files = contents.join(self.listing().where(isnull("problem")), "path")
        return loaded_files.unionByName(empty_files).select(WORKBOOKS.names)

    def _markdown_lines(self) -> DataFrame:
        """Read numbered lines. Each split of a large file is numbered locally, then offset by the preceding lines."""
        lines = materialize(
            self._load("text").select(
                _decode_file_path(),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("place"),
                col("value").alias("line_text"),
            ),
            "markdown-lines",
        )
        splits = lines.groupBy("path", "split").agg(
            count("*").alias("size"), F.max("place").alias("last_place")
        )
        last_line_no = F.sum("size").over(Window.partitionBy("path").orderBy("split"))
        offsets = splits.select(
            "path", "split", (last_line_no - col("last_place")).alias("shift")
        )
        split_metadata = offsets.join(self.listing().where(isnull("problem")), "path")
        with_offsets = skew_safe_join(
            lines, split_metadata, "path", "split", how="inner"
        )
        return with_offsets.withColumn(
            "line_no", (col("place") + col("shift")).cast("int")
        ).select(MARKDOWN_LINES.names)


def _decode_file_path() -> Column:
    """URL-decode each row's source file path so that it matches the file listing."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
        "path"
    )


def _assign_stable_ids(paths: Sequence[str], known_ids: Mapping[str, int]) -> list[int]:
    """Assign ascending IDs, preserving those of known paths. Renumber all paths only if an ID gap is exhausted."""
    ids = [0]
    for is_known, group in groupby(paths, known_ids.__contains__):
        group = list(group)
        if is_known:
            ids += map(known_ids.get, group)
            continue
        next_index = len(ids) - 1 + len(group)
        step = (
            (known_ids[paths[next_index]] - ids[-1]) // (len(group) + 1)
            if next_index < len(paths)
            else _ID_SPACING
        )
        if step < 1:
            return _assign_stable_ids(paths, {})
        ids += range(ids[-1] + step, ids[-1] + step * len(group) + 1, step)
    return ids[1:]


def read_profile_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``narrative.headline`` and both ``target_roles`` lists from a YAML profile as a ``search_profiles`` row."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading a profile file needs the PyYAML package.") from error

    profile = yaml.safe_load(SharedPath(spark, path).read_text()) or {}
    narrative, targets = (
        profile.get(section) or {} for section in ("narrative", "target_roles")
    )
    row = (
        1,
        narrative.get("headline"),
        targets.get("primary"),
        targets.get("secondary"),
    )
    return spark.createDataFrame([row], SEARCH_PROFILES)


def import_files(
    spark: SparkSession,
    data_dir: str,
    workbooks: str,
    trackers: str,
    checklists: str,
    profile: str | None = None,
) -> Tables:
    """Import the files into the source tables at ``data_dir`` for use by downstream jobs.

    Each path is a file or a folder. A missing path fails the import before any table is written, except
    for the optional profile. The ``source_files`` table lists every file, including skipped ones. File IDs are
    stable across imports, so that incremental loads do not treat unchanged files as modified.
    """
    paths = {
        "workbooks": workbooks,
        "tracker_lines": trackers,
        "checklist_lines": checklists,
    }
    if missing := [
        path for path in paths.values() if not SharedPath(spark, path).exists()
    ]:
        raise FileNotFoundError(f"Missing sources: {', '.join(missing)}")
    tables = Tables(spark, data_dir)
    previous_files = (
        tables[SOURCE_FILES].where(isnotnull("file_id")).collect()
        if SOURCE_FILES in tables
        else []
    )
    sources = [
        SourceFiles(
            spark,
            table,
            path,
            {
                file.path: file.file_id
                for file in previous_files
                if file.table_name == table
            },
        )
        for table, path in paths.items()
    ]

    has_profile = profile is not None and SharedPath(spark, profile).exists()
    imported = {
        **{files.table: files.rows() for files in sources},
        SOURCE_FILES: reduce(DataFrame.union, [files.listing() for files in sources]),
        "search_profiles": (
            read_profile_file(spark, profile)
            if has_profile
            else create_empty_table(spark, SEARCH_PROFILES)
        ),
    }
    if "sheet_rows" not in tables:
        imported["sheet_rows"] = create_empty_table(spark, SHEET_ROWS)
    with tables.update() as update:
        update.replace_all(imported)
    return tables
