"""Test the pipeline on a synthetic corpus with one case per stage, and every job on empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridhaul.llm.__main__ import JOBS
from gridhaul.runtime import as_table
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def empty_corpus(small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "conversations"):
        pq.write_table(
            pq.read_schema(f"{small.folder}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    footer = "All rights reserved by nobody"
    passage = generate_text("item", 30)
    rows = [
        (1, f"{generate_text(1, 50)}. You worthless idiot.\n{footer}", "xx", "web"),
        (2, f"{generate_text(2, 50)}\n{footer}", "xx", "web"),
        (3, f"{generate_text(3, 50)}\n{footer}", "xx", "web"),
        (4, generate_text(4, 3000), "xx", "books"),
        (5, generate_text(4, 3001), "xx", "books"),
        (6, f"{generate_text(6, 50)} {passage}", "xx", "web"),
        *edge_case_rows(),
    ]
    with_conflicting_columns(
        make_documents(spark, rows), "n_lines", "score"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(pa.table({"doc_id": [2], "toxic": [0]}), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [passage]}), tmp_path / "benchmark.parquet"
    )

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    ids = Counter(row[0] for row in rows)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = as_table(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        docs, previous_ids, ids = (
            output_df,
            ids,
            Counter(row.doc_id for row in output_df.collect()),
        )
        dropped_ids.append(sorted((previous_ids - ids).elements()))
    assert dropped_ids == [[1], [], [5, 902, 903, 905], [6]]
    by_id = {row.doc_id: row for row in docs.collect()}
    assert (by_id[2].text, by_id[3].text, by_id[3].n_chars) == (
        rows[1][1],
        generate_text(3, 50),
        len(generate_text(3, 50)),
    )
    assert {(row.n_lines, row.score, row["a.b"]) for row in by_id.values()} == {
        ("extra",) * 3
    }

    copy_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()
    )
    assert copy_counts[2] == copy_counts[3] == 3 and copy_counts.keys() <= ids.keys()


def test_pipeline_handles_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", JOBS)
def test_jobs_handle_empty_tables(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).collect() == []
