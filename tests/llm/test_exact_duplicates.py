import pytest

from hirefunnel.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicates,
    with_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    sort_rows,
    prose,
    collect_sorted_rows,
)

TEXT = prose(1, 2000)
ROWS = [
    *make_document_rows(
        [
            TEXT,
            TEXT + " ",
            TEXT.upper(),
            TEXT[:-1],
            "A. B. ",
            "B. A. ",
            "A. B. A. B. ",
            "." * 3000,
            TEXT,
            "",
        ]
    ),
    *make_document_rows([prose(2)] * 300, start=100),
    *make_document_rows(map(str, range(40)), start=500),
    (None, TEXT, "en", "web"),
    *EDGE_CASE_ROWS,
]


def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
    group_ids = [row[0] for row in ROWS if (row[1] or "") == (text or "")]
    keep_id = max(
        (member_id for member_id in group_ids if member_id is not None), default=None
    )
    return doc_id, keep_id, len(group_ids), doc_id == keep_id


@pytest.mark.parametrize(
    "sizes",
    [{}, {"chunk_bytes": 200, "fingerprint_bits": 4}],
    ids=["default", "colliding"],
)
def test_duplicate_groups_match_full_text_comparison(spark, sizes):
    actual = exact_duplicates(documents(spark, ROWS), **sizes)
    assert collect_sorted_rows(
        actual, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(compute_expected_row(*row[:2]) for row in ROWS)


def test_removes_duplicates_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(row[:4] for row in deduplicated.collect()) == sort_rows(
        {row for row in ROWS if compute_expected_row(*row[:2])[3]}
    )


def test_chunking_is_lossless_and_stable_under_edits(spark):
    texts = [TEXT, "A new start. " + TEXT, *(row[1] or "" for row in EDGE_CASE_ROWS)]
    chunks = dict(
        with_chunks(
            documents(spark, make_document_rows(texts)).select("doc_id", "text"), 500
        ).collect()
    )
    assert ["".join(chunks[doc_id]) for doc_id in range(len(texts))] == texts
    assert 250 < len(TEXT) / len(chunks[0]) < 1000
    assert len(set(chunks[0]) - set(chunks[1])) <= 1
