import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from hirefunnel.llm.feistel import FeistelPermutation
from hirefunnel.llm.training_order import (
    file_order,
    locate_documents,
    read_training_order,
    write_training_order,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    documents,
    make_document_rows,
    sort_rows,
    prose,
)

ROWS = [
    *make_document_rows(map(prose, range(40))),
    *(row for row in EDGE_CASE_ROWS if row[0] != 9010),
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices) and np.array_equal(
        permutation.backward(slots), indices
    )


def test_permutation_shuffles_by_key_without_a_lookup_table():
    indices = np.arange(5000)
    slots_a, slots_b = (FeistelPermutation(5000, key).forward(indices) for key in "ab")
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    large_permutation = FeistelPermutation(3 * 10**15, "a")
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(indices)), indices
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward(np.array([5]))


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("order") / "epoch 1%"
    return output_dir, write_training_order(
        documents(spark, ROWS),
        tokenizer,
        str(output_dir),
        "key",
        64,
        shard_sequences=200,
    )


def test_inverting_permutation_recovers_all_documents(spark, written, expected_ids):
    output_dir, layout = written
    rows = read_training_order(spark, str(output_dir)).orderBy("sequence_id").collect()
    assert (
        sorted(row.slot for row in rows)
        == [row.sequence_id for row in rows]
        == list(range(layout.sequences))
    )

    stream = np.concatenate(
        [np.frombuffer(row.tokens, layout.dtype)[: row.n_tokens] for row in rows]
    )
    tokenized_docs = [
        ids[:-1].tolist()
        for ids in np.split(stream, np.flatnonzero(stream == layout.end_id)[:-1] + 1)
    ]
    assert sorted(tokenized_docs) == sorted(
        expected_ids(text) for _, text, *_ in ROWS if text
    )


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(spark, written):
    output_dir, layout = written
    shards = [path.read_bytes() for path in sorted(output_dir.glob("shard-*.bin"))]
    assert len(shards) == layout.shards > 8 and {
        len(shard) for shard in shards[:-1]
    } == {200 * 64 * 2}

    remaining_bytes = b"".join(shards)[333 * layout.stride :]
    assert (
        b"".join(
            batch.tobytes() for _, batch in layout.read(f"file:{output_dir}", start=333)
        )
        == remaining_bytes
    )
    resumed_rows = (
        read_training_order(spark, str(output_dir), start=333).orderBy("slot").collect()
    )
    assert b"".join(row.tokens for row in resumed_rows) == remaining_bytes


def test_write_is_deterministic_and_never_overwrites(
    spark, tokenizer, written, tmp_path
):
    output_dir, _ = written
    write_training_order(
        documents(spark, ROWS), tokenizer, str(tmp_path), "key", 64, shard_sequences=200
    )
    assert all(
        path.read_bytes() == (tmp_path / path.name).read_bytes()
        for path in output_dir.glob("shard-*")
    )
    with pytest.raises(FileExistsError):
        write_training_order(
            documents(spark, ROWS), tokenizer, str(output_dir), "other"
        )


def test_index_locates_tokens_of_every_document(spark, written, expected_ids):
    output_dir, layout = written
    tokens_by_slot = np.concatenate(
        [batch for _, batch in layout.read(f"file:{output_dir}")]
    )
    actual, ids = [], []
    for segment in (
        locate_documents(spark, str(output_dir))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids += tokens_by_slot[
            segment.slot, segment.offset : segment.offset + segment.n_tokens
        ].tolist()
        if ids[-1] == layout.end_id:
            actual.append((segment.doc_id, ids[:-1]))
            ids = []
    assert not ids and sort_rows(actual) == sort_rows(
        (row[0], expected_ids(row[1])) for row in ROWS if row[1]
    )


@pytest.mark.parametrize(
    ("split_bytes", "partitions"), [(2**27, range(1, 2)), (4096, range(8, 40))]
)
def test_file_order_stream_is_independent_of_input_partitioning(
    spark, tokenizer, expected_ids, tmp_path, split_bytes, partitions
):
    rows = [row for row in ROWS if row[0] != 9009]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    (tmp_path / "in").mkdir()
    for name, part in zip("abc", (table[:5], table[5:35], table[35:])):
        pq.write_table(part, tmp_path / "in" / f"{name}.parquet", row_group_size=4)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    docs_df = session.read.parquet(str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    assert docs_df.rdd.getNumPartitions() in partitions

    layout = write_training_order(
        docs_df, tokenizer, output_dir, "key", 64, 200, split_order=file_order(docs_df)
    )
    tokens_by_slot = np.concatenate(
        [batch for _, batch in layout.read(f"file:{output_dir}")]
    )
    stream = (
        tokens_by_slot[layout.permutation.forward(np.arange(layout.sequences))]
        .ravel()
        .tolist()
    )
    expected = [
        token
        for _, text, *_ in rows
        if text
        for token in (*expected_ids(text), layout.end_id)
    ]
    assert stream == expected + [layout.pad_id] * (-len(expected) % 64)


def test_full_last_sequence_is_not_padded(spark, tokenizer, expected_ids, tmp_path):
    ids = expected_ids(prose(1))
    docs_df = documents(spark, make_document_rows([prose(1)] * 3))
    layout = write_training_order(
        docs_df, tokenizer, str(tmp_path), "key", sequence_length=len(ids) + 1
    )
    assert [batch.tolist() for _, batch in layout.read(f"file:{tmp_path}")] == [
        [[*ids, layout.end_id]] * 3
    ]


def test_pickled_layout_does_not_require_library_on_executors(written):
    assert not re.search(rb"hirefunnel\.(?!llm)", cloudpickle.dumps(written[1]))


def test_empty_input_produces_layout_without_shards(
    spark, tokenizer, written, tmp_path
):
    layout = write_training_order(
        documents(spark, []), tokenizer, str(tmp_path), "key", 64, shard_sequences=200
    )
    assert layout == replace(written[1], sequences=0)
    assert (
        read_training_order(spark, str(tmp_path)).collect()
        == locate_documents(spark, str(tmp_path)).collect()
        == []
    )
