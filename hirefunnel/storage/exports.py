"""Sorted CSV exports for consumers outside Spark."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substr,
    when,
)

from hirefunnel.functions.text import empty_to_null, null_to_empty
from hirefunnel.operators.ordering import with_row_numbers
from hirefunnel.storage.paths import SharedPath

_CRLF = "\r\n"
_PART_FILE_PATTERN = re.compile(r"part-(?P<task>\d+)-.*-c(?P<piece>\d+)\.")

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


def list_part_files(directory: SharedPath) -> list[SharedPath]:
    """List the part files that a single write produced in a directory, in row order."""
    matches = filter(None, map(_PART_FILE_PATTERN.match, directory.names()))
    return [
        directory / m.string
        for m in sorted(matches, key=lambda m: (int(m["task"]), int(m["piece"])))
    ]


def write_sorted_csv(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    path: str,
    records_per_file: int = 200_000,
) -> None:
    """Write RFC 4180 CSV in parallel. Each part file has a header, and the parts are numbered in row order.

    Spark's CSV writer rewrites line breaks inside values when records end in CRLF, so the records
    are formatted here and written as text. Null is written as an empty field.
    """
    records = df.select(
        struct(*order_by).alias("order"),
        concat_ws(",", *map(_quote_field, columns)).alias("record"),
    )
    # A sentinel row with a null record sorts first, so that an empty result still gets a header.
    sentinel_row = df.sparkSession.range(0, 1, 1, 1).select(
        lit(None).cast("string").alias("record")
    )
    sorted_df = (
        records.unionByName(sentinel_row, allowMissingColumns=True)
        .orderBy("order")
        .withColumn(
            "place", monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
        )
    )
    header = when(col("place") % records_per_file == 0, ",".join(columns))
    lines = sorted_df.select(concat_ws(_CRLF, header, "record"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(path, lineSep=_CRLF)


def read_sorted_csv(
    spark: SparkSession, path: str, columns: Sequence[str], row_number_col: str
) -> DataFrame:
    """Read published CSV part files with values unaltered and rows numbered from 1. Empty fields become null."""
    file_name = col("_metadata.file_name")
    records = spark.read.text(path, wholetext=True).select(
        regexp_extract(file_name, r"\Apart-(\d+)", 1).cast("int").alias("part"),
        posexplode(_split_outside_quotes(col("value"), _CRLF)).alias("place", "record"),
    )
    numbered_df = with_row_numbers(
        records.where(col("place") > 0), ["part", "place"], row_number_col
    )
    fields_df = numbered_df.withColumn(
        "fields", _split_outside_quotes(concat("record", lit(",")), ",")
    )
    return fields_df.select(
        row_number_col,
        *[
            _unquote_field(get("fields", i)).alias(name)
            for i, name in enumerate(columns)
        ],
    )


def _quote_field(name: str) -> Column:
    value, quote = null_to_empty(name), lit('"')
    escaped = concat(quote, replace(value, quote, lit('""')), quote)
    return when(value.rlike(r'[",\r\n]'), escaped).otherwise(value)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return empty_to_null(when(field.startswith('"'), unquoted).otherwise(field))


def _split_outside_quotes(text: Column, terminator: str) -> Column:
    return regexp_extract_all(
        text, lit(f'((?:"[^"]*+"|[^"{terminator}]++)*+){terminator}'), 1
    )
