import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    read_documents,
    with_checksums,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.llm.test_near_dedup import brute_force_components, get_shingles
from tests.llm.test_packing import assert_packed
from tests.support.compare import query_duckdb, assert_same_rows
from tiffin.llm import twins
from tiffin.session import map_concurrently


def test_each_stage_consumes_previous_stage_output(spark, on_every_corpus, tmp_path):
    def check(data_dir):
        output_dir = tmp_path / data_dir.replace("/", "-")
        pieces = with_checksums(corpus_pipeline.run(spark, data_dir, str(output_dir)))
        tables = [
            pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
        ]
        assert all(table.schema.equals(DOCUMENTS_SCHEMA) for table in tables)
        quality_filtered, language_filtered, stripped, deduped = (
            table.to_pylist() for table in tables
        )

        expected_ids = query_duckdb(
            data_dir,
            f"SELECT doc_id FROM ({twins.statement('quality_rules')}) WHERE kept",
        )[1]
        assert_same_rows([(row["doc_id"],) for row in quality_filtered], expected_ids)
        assert 0.99 * len(quality_filtered) <= len(language_filtered) == len(stripped)
        assert all(row["n_chars"] == len(row["text"]) for row in stripped)
        components = brute_force_components(
            [get_shingles(row["text"]) for row in stripped]
        )
        assert len(deduped) == len(set(map(frozenset, components)))
        assert_packed(pieces, deduped, 4096)
        if read_documents(data_dir):
            assert sum(row["n_chars"] for row in stripped) < sum(
                len(row["text"]) for row in language_filtered
            )
            assert len(deduped) < len(stripped)

    on_every_corpus(check)


@pytest.mark.parametrize(
    ("stage", "without_words", "repeated"),
    [
        (corpus_pipeline.keep_good_quality, 0, 3),
        (corpus_pipeline.keep_known_languages, 0, 3),
        (corpus_pipeline.remove_boilerplate, 5, 3),
        (corpus_pipeline.keep_one_near_copy, 5, 1),
    ],
)
def test_standalone_stage_handles_edge_cases_and_extra_columns(
    spark, odd_docs, odd_dir, stage, without_words, repeated
):
    inputs = [odd_docs, with_conflicting_columns(odd_docs)]
    baseline_df, extra_cols_df = map_concurrently(
        spark, lambda docs: stage(spark, docs, odd_dir), inputs
    )
    rows = baseline_df.collect()
    assert baseline_df.dtypes == odd_docs.dtypes
    assert sum(not split_on_whitespace(row.text) for row in rows) == without_words
    assert sum(row.doc_id == 300 for row in rows) == repeated
    assert {None, 304, 305} <= {row.doc_id for row in rows}
    assert_extra_columns_preserved(extra_cols_df, baseline_df)


def test_standalone_packing_handles_edge_cases_and_extra_columns(
    spark, odd_docs, odd_dir
):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(odd_docs), odd_dir
    )
    assert_packed(with_checksums(pieces_df), read_documents(odd_dir), 4096)


def test_resume_skips_completed_stages(spark, odd_dir, tmp_path, monkeypatch):
    def run_pipeline(*conditions, resume=False):
        filters = (
            lambda _, docs, __, condition=condition: docs.filter(condition)
            for condition in conditions
        )
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), filters))
        )
        return corpus_pipeline.run(spark, odd_dir, str(tmp_path), resume)

    failing_condition = F.assert_true(
        F.col("doc_id") != 3, "made up for the test"
    ).isNull()
    with pytest.raises(PySparkException, match="made up for the test"):
        run_pipeline("doc_id BETWEEN 1 AND 4", failing_condition)
    with pytest.raises(FileExistsError, match="holds first$"):
        run_pipeline(failing_condition, failing_condition)
    assert_same_rows(
        run_pipeline(failing_condition, "doc_id > 2", resume=True).select("doc_id"),
        [(3,), (4,)],
    )


def test_resume_rejects_output_with_missing_upstream_table(spark, odd_dir, tmp_path):
    (tmp_path / "packing").mkdir()
    with pytest.raises(FileExistsError, match="packing"):
        corpus_pipeline.run(spark, odd_dir, str(tmp_path), resume=True)
