import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hirefunnel.llm import pre_tokens
from hirefunnel.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows

CHARACTER_CLASSES = pre_tokens.character_classes()
EDGE_CASE_TEXTS = st.lists(
    st.text("  ''stredlvmA1.\n\t\x00\x1c\x85\xa0é²漢🙂▁　́", max_size=14),
    min_size=1,
    max_size=8,
)
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@given(EDGE_CASE_TEXTS)
@settings(max_examples=600, deadline=None, database=None)
def test_pre_tokenization_matches_regex(texts):
    matches, offsets = pre_tokens.split(
        pa.array(["skipped", *texts])[1:], CHARACTER_CLASSES
    )
    actual = [
        matches[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        [match.encode() for match in regex.findall(pre_tokens.SPLIT_PATTERN, text)]
        for text in texts
    ]


@given(
    EDGE_CASE_TEXTS
    | st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1)
)
@settings(max_examples=200, deadline=None, database=None)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(
    tokenizer, expected_ids
):
    """A contraction is a separate token after a letter or digit, but not after any other character."""
    unassigned_chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if unicodedata.category(chr(code_point)) == "Cn"
    ]
    text = "'s ".join(unassigned_chars)
    assert np.array_equal(tokenizer.encode(pa.array([text])).values, expected_ids(text))


def test_lowest_rank_merges_first_and_exact_matches_skip_merging():
    small_tokenizer = ByteBpe([*BYTE_TOKENS, b"bc", b"ab", b"aa", b"xyz"])
    assert small_tokenizer.encode(pa.array(["abc", "aaa", "xyz"])).to_pylist() == [
        [97, 256],
        [258, 97],
        [259],
    ]
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe(BYTE_TOKENS[1:])


def test_edge_case_documents_round_trip(spark, tokenizer, expected_ids):
    rows = [
        *(row for row in EDGE_CASE_ROWS if row[0] != 9010),
        (1, "<|endoftext|> <unk> " + "x" * 20_000, "en", "web"),
    ]
    encoded = encode_documents(documents(spark, rows), tokenizer)
    assert sort_rows(encoded.collect()) == sort_rows(
        (doc_id, expected_ids(text or "")) for doc_id, text, *_ in rows
    )

    decoded = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    assert sort_rows(decoded.collect()) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_handles_null_token_ids_and_empty_input(spark, tokenizer):
    encoded = spark.createDataFrame([(1, None)], "doc_id long, token_ids array<int>")
    assert decode_documents(encoded, tokenizer).collect() == [(1, b"")]
    assert encode_documents(documents(spark, []), tokenizer).collect() == []
