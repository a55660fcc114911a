import hashlib
import html
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from hirefunnel.llm import queries, queries_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    SCHEMA,
    mutate_text,
    make_document_rows,
    prose,
    split_words,
)
from tests.support import assert_same_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_documents(directory: Path, rows: list[tuple]) -> str:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(rows)))
    pq.write_table(table, directory / "documents.parquet")
    return str(directory)


def test_exact_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "report", [queries.personal_data_spans, queries.exact_duplicate_groups]
)
def test_no_python_runs_on_executors(spark, sample_dir, monkeypatch, report):
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    captured_dfs.append(report(spark, sample_dir))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs]
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).where("not base_failed")
    rows = verdicts.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    high_quality_flags, low_quality_flags = (
        [row.kept for row in rows if row.quality == label] for label in (1, 0)
    )
    assert sum(high_quality_flags) >= 0.99 * len(high_quality_flags) and sum(
        low_quality_flags
    ) <= 0.05 * len(low_quality_flags)


def test_page_texts_match_sample_articles(spark, sample_dir):
    pages = queries.page_texts(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "pages"), "page_id"
    )
    for page in pages.collect():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        assert (page.text, page.n_chars) == (
            " ".join(html.unescape(article).split()),
            len(page.text),
        )


def test_pipeline_encodes_documents_that_pass_all_filters(
    spark, tmp_path, expected_ids
):
    clean_rows = make_document_rows(map(prose, range(60)))
    # Inject a synthetic low-quality document, an exact duplicate and a near duplicate.
    injected_rows = make_document_rows(
        [" | ".join(split_words(prose(70))), prose(1), mutate_text(prose(2), 1, 1)],
        start=100,
    )
    rows = (
        clean_rows
        + injected_rows
        + [row for row in EDGE_CASE_ROWS if row[0] not in (9005, 9009)]
    )
    result = corpus_pipeline.run(spark, write_documents(tmp_path, rows)).collect()

    expected_docs = {
        row[:2]
        for row in rows
        if len(split_words(row[1])) >= 10 and row[0] not in (100, 1, 102)
    }
    text_by_hash = {sha256(text): text for _, text in expected_docs}
    assert (
        len(result) == len(expected_docs)
        and {(row.doc_id, text_by_hash[row.decoded_sha256]) for row in result}
        == expected_docs
    )
    for row in result:
        ids = expected_ids(text_by_hash[row.decoded_sha256])
        assert (row.token_ids, row.n_tokens, row.ids_sha256) == (
            ids,
            len(ids),
            sha256(",".join(map(str, ids))),
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
