"""Helpers for running NumPy and Arrow code over text in size-bounded batch slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``SLICE_BYTES`` of a string, binary or list column. Rows are never split."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            lengths.fill_null(0).to_numpy().cumsum(dtype=np.int64) // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def replace_column(
    df: DataFrame, column: str, compute: Callable[[pa.Array], Mapping], output_ddl: str
) -> DataFrame:
    """Replace ``column`` with the columns in ``output_ddl``, which ``compute`` returns by name for each slice of it."""
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(output_ddl)])
    fields = list(to_arrow_schema(StructType.fromDDL(output_ddl)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, column):
            computed = compute(batch[column])
            result = batch.drop_columns([column])
            for field in fields:
                result = result.append_column(
                    field, pa.array(computed[field.name], field.type)
                )
            yield result

    return df.mapInArrow(process_batches, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size object with cloudpickle so that its code is included. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def as_list(values: pa.Array) -> list:
    """Convert a flat array without nulls to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and concatenated bytes of a ``large_string`` or ``large_binary`` array."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_offsets_and_bytes(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    """Build an array from offsets and bytes without copying. This is the inverse of :func:`to_offsets_and_bytes`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
