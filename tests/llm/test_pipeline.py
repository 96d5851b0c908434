"""End-to-end tests for the corpus pipeline. The email address in this file is synthetic test data."""

import pytest

import corpus_pipeline
from shelfrank.sources.workspace import Workspace
from tests.llm.corpus import create_dataframe, generate_text, with_clashing_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
OTHER_SYLLABLES = ("zé", "qux", "yff", "ög", "bw")


def write_documents(spark, folder, rows):
    docs_df = with_clashing_columns(
        create_dataframe(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    return docs_df.dtypes


def test_pipeline_chains_stages_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    clean_rows = [(n, generate_text(n, 150), "aa") for n in range(20)]
    clean_rows += [
        (n, generate_text(n, 150, OTHER_SYLLABLES), "bb") for n in range(20, 40)
    ]
    rows = [
        *clean_rows,
        clean_rows[5],
        (50, None, None),
        (51, "12 345", "aa"),
        (52, clean_rows[0][1], None),
        (53, clean_rows[1][1] + " kalo", "aa"),
        (54, generate_text(54, 20_000) + " jo@mail.example", "aa"),
        (None, generate_text(55, 150), "aa"),
    ]
    input_dtypes = write_documents(spark, tmp_path, rows)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("near_dedup", lambda *_: 1 / 0)],
        )
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    segments = corpus_pipeline.run(spark, str(tmp_path), output_dir).collect()

    tables = [
        Workspace(spark, str(tmp_path), output_dir).table(name)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [len(table.versions) for table in tables] == [1] * 5
    remaining_ids = [row[0] for row in rows]
    for table, dropped_ids in zip(tables, [(50, 51), (0, 5), (53,), ()]):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert table.read().dtypes == input_dtypes
        assert sorted(
            (row.doc_id for row in table.read().collect()), key=str
        ) == sorted(remaining_ids, key=str)
    redacted_row = tables[3].read().filter("doc_id = 54").first()
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert {segment.doc_id for segment in segments} == set(remaining_ids)
    assert sum(segment.length for segment in segments) == sum(
        segment.doc_tokens for segment in segments if segment.start == 0
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, 5, None]),
        ("exact_dedup", [2, 3, 4, 5]),
        ("near_dedup", [1, 3, 5, None]),
        ("pii", [1, 2, 3, 3, 4, 5, None]),
        ("packing", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, kept):
    docs = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 40)),
        (3, generate_text(3, 40)),
        (4, generate_text(4, 40)),
        (None, generate_text(4, 40)),
    ]
    rows = [
        (*row, "aa", f"source{9 - n}", None)
        for n, row in enumerate([*docs, (5, generate_text(5, 60_000))])
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        with_clashing_columns(create_dataframe(spark, rows, DOCUMENT_SCHEMA)),
        "unused",
    )
    output_rows = (
        result_df.filter("start = 0") if name == "packing" else result_df
    ).collect()
    assert sorted((row.doc_id for row in output_rows), key=str) == kept
    if name.endswith("dedup"):
        assert [row.source for row in output_rows if row.doc_id == 3] == ["source6"]


def test_empty_table(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
