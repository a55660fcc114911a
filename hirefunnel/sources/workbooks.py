"""Decode XLSX files into raw spreadsheet rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from hirefunnel.schemas import SHEET_COLUMNS
from hirefunnel.sources import xlsx

# Serialize the decoder module with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_DECODED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "line_no": pa.int32(),
        **dict.fromkeys((*SHEET_COLUMNS, "error"), pa.string()),
    }
)
_ROWS_PER_BATCH = 10_000


def decode(workbooks: DataFrame) -> DataFrame:
    """Decode the first worksheet of each file into raw rows. Python only decodes; cleaning is done in Spark.

    A file that cannot be fully read produces a single row with an ``error`` and a null ``line_no``,
    which the sheet parser skips.
    """

    def decode_file(file_id: int, content: bytes) -> list[tuple]:
        try:
            sheet = xlsx.Workbook(content).rows(len(SHEET_COLUMNS))
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can raise almost any exception from the zip, zlib and XML modules.
            return [
                (
                    file_id,
                    None,
                    *[None] * len(SHEET_COLUMNS),
                    f"{type(error).__name__}: {error}",
                )
            ]
        return [(file_id, line_no, *cells, None) for line_no, cells in sheet.items()]

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=_DECODED_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["file_bytes"]):
                rows += decode_file(file_id.as_py(), content.as_py())
                if len(rows) >= _ROWS_PER_BATCH:
                    yield to_record_batch(rows)
                    rows = []
        if rows:
            yield to_record_batch(rows)

    return workbooks.select("file_id", "file_bytes").mapInArrow(
        decode_partition, from_arrow_schema(_DECODED_SCHEMA)
    )


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the files that :func:`decode` failed to read, with their error messages."""
    return decoded.where(col("error").isNotNull()).select("file_id", "error")
