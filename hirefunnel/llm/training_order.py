"""Token shards in training order, so that a trainer can read sequentially and resume from any position.

Texts are tokenized once and concatenated into a stream, which is split into fixed-length sequences. A keyed permutation
assigns each sequence a slot, and each range of slots is written as one file of fixed-stride records::

    <folder>/shard-000000.bin    little-endian token ids; slot s is at offset (s mod shard_sequences) * stride
    <folder>/documents/          Parquet: each document's start offset in the stream and its token count
    <folder>/_layout.json        written last, so it marks the output as complete

A reader's only state is the current slot, and the inverse permutation maps a slot to its sequence.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hirefunnel.llm.batches import (
    SLICE_BYTES,
    as_list,
    from_offsets_and_bytes,
    to_offsets_and_bytes,
    share,
    iter_batch_slices,
)
from hirefunnel.llm.byte_bpe import ByteBpe
from hirefunnel.llm.documents import text_or_empty
from hirefunnel.llm.feistel import FeistelPermutation
from hirefunnel.llm.task_files import create_file, open_file, require_empty_folder
from hirefunnel.storage.paths import SharedPath
from hirefunnel.storage.scratch import new_scratch_path, scratch_scope


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a folder of shards, as stored in its ``_layout.json``."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    pad_id: int
    key: str

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.sequences, self.key)

    def read(
        self, folder_uri: str, start: int = 0, end: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(first_slot, sequences)`` chunks, beginning at slot ``start``. Does not require a Spark session."""
        end = self.sequences if end is None else min(end, self.sequences)
        while start < end:
            shard, index_in_shard = divmod(start, self.shard_sequences)
            shard_end = min(end, (shard + 1) * self.shard_sequences)
            with open_file(_shard_uri(folder_uri, shard)) as file:
                file.seek(index_in_shard * self.stride)
                while count := min(
                    shard_end - start, max(SLICE_BYTES // self.stride, 1)
                ):
                    tokens = np.frombuffer(file.read(count * self.stride), self.dtype)
                    yield start, tokens.reshape(count, self.sequence_length)
                    start += count


def file_order(docs: DataFrame) -> list[Column]:
    """Return sort keys that put a scan's input splits in storage order: by file path, then by offset in the file."""
    metadata = docs.metadataColumn("_metadata")
    return [metadata["file_path"], metadata["file_block_start"]]


def write_training_order(
    docs: DataFrame,
    tokenizer: ByteBpe,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    split_order: Sequence[Column] = (),
) -> ShardLayout:
    """Tokenize ``text`` and write it to a new folder as shards shuffled by ``key``, with a ``doc_id`` index.

    Each text is followed by the end id, the first id after the vocabulary, and continues into the next sequence if
    it does not fit. Only the stream's last sequence is padded, using the id after the end id. Null and empty texts
    are skipped, duplicate rows are not deduplicated, null ids are indexed as null, other columns are ignored, and
    empty input produces a layout with no shards.

    The stream follows input partition order, unless ``split_order`` provides sort keys that are constant within each
    split. With :func:`file_order`, the same files and key produce byte-identical shards on any cluster.
    """
    target = require_empty_folder(docs.sparkSession, folder)
    end_id = tokenizer.size
    pad_id = tokenizer.size + 1
    base_layout = ShardLayout(
        0,
        sequence_length,
        shard_sequences,
        "<u2" if pad_id < 2**16 else "<u4",
        end_id,
        pad_id,
        key,
    )
    with scratch_scope():
        stream, total_tokens = _assign_global_offsets(
            _tokenize_documents(docs, tokenizer, base_layout, split_order)
        )
        layout = replace(base_layout, sequences=-(-total_tokens // sequence_length))
        stream.drop("tokens").write.parquet(str(target / "documents"))
        if layout.sequences:
            _write_shards(
                _split_into_sequence_fragments(
                    _pad_stream(stream, total_tokens, layout), layout
                ),
                layout,
                str(target),
            )
    (target / "_layout.json").create_text(json.dumps(asdict(layout)))
    return layout


def locate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``slot``, ``sequence_id``, ``offset`` and ``n_tokens`` for each sequence a document overlaps.

    Use this to trace what a trainer saw at a given step, or to find the slots of a document that must be removed.
    """
    source = SharedPath(spark, folder)
    layout = _read_layout(source)
    length = layout.sequence_length
    start = col("start")
    end = col("start") + col("n_tokens")

    @arrow_udf("long")
    def to_slot(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(layout.permutation.forward(sequence_ids.to_numpy()))

    overlapping_ids = expr(
        f"sequence(start div {length}, (start + n_tokens - 1) div {length})"
    )
    fragments = spark.read.parquet(str(source / "documents")).withColumn(
        "sequence_id", explode(overlapping_ids)
    )
    sequence_start = col("sequence_id") * length
    return fragments.select(
        *("doc_id", to_slot("sequence_id").alias("slot"), "sequence_id"),
        (greatest(start, sequence_start) - sequence_start).alias("offset"),
        (least(end, sequence_start + length) - greatest(start, sequence_start)).alias(
            "n_tokens"
        ),
    )


def read_training_order(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Read ``slot``, ``shard``, ``sequence_id``, ``n_tokens`` (excluding padding) and raw ``tokens`` from slot ``start`` on."""
    source = SharedPath(spark, folder)
    layout, uri = _read_layout(source), str(source)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in as_list(batch["id"])):
            shard_start = shard * layout.shard_sequences
            for first_slot, chunk in layout.read(
                uri, max(start, shard_start), shard_start + layout.shard_sequences
            ):
                slots = first_slot + np.arange(len(chunk))
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": slots // layout.shard_sequences,
                        "sequence_id": layout.permutation.backward(slots),
                        "n_tokens": (chunk != layout.pad_id).sum(axis=1),
                        "tokens": [tokens.tobytes() for tokens in chunk],
                    }
                )

    shards = spark.range(
        min(start // layout.shard_sequences, layout.shards), layout.shards
    )
    return shards.mapInArrow(
        read_shards,
        "slot long, shard long, sequence_id long, n_tokens long, tokens binary",
    )


def _tokenize_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    layout: ShardLayout,
    split_order: Sequence[Column],
) -> DataFrame:
    """Return each document's ``tokens`` and ``start`` offset in its split. Materialized, as slots depend on the token total."""
    spark = docs.sparkSession
    broadcast_tokenizer = share(spark, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_offsets = Counter()
        for batch in iter_batch_slices(batches, "text"):
            ids = broadcast_tokenizer.value.encode(batch["text"])
            terminated_ids = np.insert(
                ids.values.to_numpy(), ids.offsets.to_numpy()[1:], layout.end_id
            ).astype(layout.dtype)
            bounds = ids.offsets.to_numpy() + np.arange(len(ids) + 1)
            counts, starts = np.diff(bounds), []
            for split, count in zip(as_list(batch["split"]), counts.tolist()):
                starts.append(split_offsets[split])
                split_offsets[split] += count
            tokens = from_offsets_and_bytes(
                pa.large_binary(), bounds * layout.token_bytes, terminated_ids
            ).cast(pa.binary())
            passthrough = {name: batch[name] for name in ("doc_id", "rank", "split")}
            yield pa.record_batch(
                {**passthrough, "start": starts, "n_tokens": counts, "tokens": tokens}
            )

    sort_key = struct(*split_order, spark_partition_id().alias("_partition"))
    texts = docs.select(
        "doc_id",
        sort_key.alias("rank"),
        xxhash64(sort_key).alias("split"),
        text_or_empty(),
    )
    schema = StructType(
        [
            *texts.drop("text").schema,
            *StructType.fromDDL("start long, n_tokens long, tokens binary"),
        ]
    )
    path = new_scratch_path(spark, "tokens")
    encoded = texts.where(col("text") != "").mapInArrow(encode, schema)
    encoded.write.option("parquet.compression.codec.zstd.level", "5").parquet(
        path, compression="zstd"
    )
    return spark.read.schema(schema).parquet(path)


def _assign_global_offsets(tokenized: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with ``start`` as an offset into the whole stream, and the total token count.

    There is only one size per input split, so the sizes are safe to collect and broadcast.
    """
    splits = tokenized.groupBy("rank", "split").agg(F.sum("n_tokens").alias("size"))
    sorted_splits = splits.orderBy("rank").select("split", "size").toArrow()
    sizes = sorted_splits["size"].to_numpy()
    split_offsets = pa.table(
        {"split": sorted_splits["split"], "shift": sizes.cumsum() - sizes}
    )
    joined = tokenized.join(
        broadcast(tokenized.sparkSession.createDataFrame(split_offsets)), "split"
    )
    start = (col("start") + col("shift")).alias("start")
    return joined.select("doc_id", start, "n_tokens", "tokens"), int(sizes.sum())


def _pad_stream(stream: DataFrame, total_tokens: int, layout: ShardLayout) -> DataFrame:
    pad_bytes = np.full(
        -total_tokens % layout.sequence_length, layout.pad_id, layout.dtype
    ).tobytes()
    padding = stream.sparkSession.createDataFrame(
        pa.table({"start": [total_tokens], "tokens": [pad_bytes]})
    )
    return stream.select("start", "tokens").union(padding)


def _split_into_sequence_fragments(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split the stream into contiguous sequence fragments, each with its ``slot`` and ``offset`` within the sequence.

    Spark's shuffle codec compresses token ids poorly, so each fragment is entropy-coded with zstd before the shuffle.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in iter_batch_slices(batches, "tokens"):
            byte_bounds, data = to_offsets_and_bytes(
                batch["tokens"].cast(pa.large_binary())
            )
            tokens, bounds = data.view(layout.dtype), byte_bounds // layout.token_bytes
            positions = np.repeat(
                batch["start"].to_numpy() - bounds[:-1], np.diff(bounds)
            ) + np.arange(len(tokens))
            fragment_starts = np.flatnonzero(
                (positions % layout.sequence_length == 0)
                | (np.diff(positions, prepend=-1) != 1)
            )
            if fragments := [
                compress(tokens[start:end].tobytes())
                for start, end in pairwise([*fragment_starts, len(tokens)])
            ]:
                sequence_ids, offsets = np.divmod(
                    positions[fragment_starts], layout.sequence_length
                )
                slots = layout.permutation.forward(sequence_ids)
                yield pa.record_batch(
                    {"slot": slots, "offset": offsets, "tokens": fragments}
                )

    return stream.mapInArrow(split_batches, "slot long, offset long, tokens binary")


def _write_shards(fragments: DataFrame, layout: ShardLayout, folder_uri: str) -> None:
    """Range-partition by slot and write the shards. Slots are dense, so equal-sized ranges are known without sampling."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        rows = (
            row
            for batch in batches
            for row in zip(as_list(batch["slot"]), as_list(batch["tokens"]))
        )
        for shard, shard_rows in groupby(
            rows, lambda row: row[0] // layout.shard_sequences
        ):
            with create_file(_shard_uri(folder_uri, shard)) as file:
                bytes_written = sum(
                    file.write(decompress(tokens)) for _, tokens in shard_rows
                )
            yield pa.record_batch({"bytes": [bytes_written]})

    num_partitions = min(
        layout.shards,
        int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_id = expr(
        f"cast(slot div {layout.shard_sequences} * {num_partitions} div {layout.shards} as int)"
    )
    shards = (
        fragments.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(write_partition, "bytes long")
    )
    if (
        total_bytes := shards.agg(F.sum("bytes")).first()[0]
    ) != layout.sequences * layout.stride:
        raise OSError(
            f"{total_bytes} bytes were written for {layout.sequences} sequences of {layout.stride} bytes."
        )


def _read_layout(folder: SharedPath) -> ShardLayout:
    return ShardLayout(**json.loads((folder / "_layout.json").read_text()))


def _shard_uri(folder_uri: str, shard: int) -> str:
    return f"{folder_uri}/shard-{shard:06d}.bin"
