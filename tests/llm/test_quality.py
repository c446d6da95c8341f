import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows, physical_plan
from tiffin.llm import quality, sketches


def with_symbols(text: str) -> str:
    return " ".join(f"{word}*" for word in split_on_whitespace(text))


def test_quality_bounds_are_computed_per_language_and_source(spark, nothing_broadcast):
    rows = [make_document(i, generate_text(i), source="stories") for i in range(40)]
    rows += [
        make_document(100 + i, with_symbols(generate_text(i)), source="code")
        for i in range(35)
    ]
    rows += [
        make_document(200 + i, generate_text(i, lang="south"), "south", "code")
        for i in range(40)
    ]
    symbol_text = with_symbols(generate_text("probe"))
    group_by_doc_id = {
        901: ("north", "code"),
        902: ("north", "stories"),
        903: ("south", "code"),
        904: ("south", "tiny"),
    }
    rows += [
        make_document(doc_id, symbol_text, *group)
        for doc_id, group in group_by_doc_id.items()
    ]

    rejected = (
        quality.build_quality_report(create_documents_df(spark, rows))
        .filter("NOT kept")
        .collect()
    )
    assert {row.doc_id for row in rejected} == {902, 903, 904}
    assert all("symbols" in row.out_of_bounds for row in rejected)


def test_duplicates_do_not_skew_source_bounds(spark):
    low_quality_text = " ".join(
        f"<<<###{word}###>>>" for word in split_on_whitespace(generate_text("junk"))
    )
    rows = [
        make_document(
            doc_id, generate_text(doc_id) if doc_id < 40 else low_quality_text
        )
        for doc_id in range(400)
    ]
    report_df = quality.build_quality_report(create_documents_df(spark, rows))
    assert_same_rows(
        report_df.select("doc_id", "kept"),
        [(doc_id, doc_id < 40) for doc_id in range(400)],
    )


def test_report_agrees_with_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    report_df = quality.build_quality_report(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    rows = report_df.filter("NOT base_failed").join(labels_df, "doc_id").collect()
    assert all(row.kept for row in rows if row.quality)
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.05


def test_filter_preserves_all_columns_without_shuffle(odd_docs):
    filtered_df = quality.drop_low_quality(odd_docs)
    assert "Exchange hashpartitioning" not in physical_plan(filtered_df)
    assert_same_rows(
        filtered_df.select("doc_id"),
        quality.build_quality_report(odd_docs).filter("kept").select("doc_id"),
    )
    assert_extra_columns_preserved(
        quality.drop_low_quality(with_conflicting_columns(odd_docs)), filtered_df
    )


def test_merged_sketches_match_full_sketch_and_meet_error_bound(spark):
    values = np.concatenate(
        [np.zeros(100), np.random.RandomState(0).lognormal(0, 3, 1901)]
    )
    df = spark.createDataFrame(
        [("k", i % 7, float(x)) for i, x in enumerate(values)], ["key", "part", "x"]
    )
    merged_df = sketches.merge_sketches(
        sketches.build_sketch(df, ["key", "part"], "x"), ["key"]
    )
    assert_same_rows(merged_df, sketches.build_sketch(df, ["key"], "x"))

    probabilities = {"zero": 0.01, "middle": 0.5, "tail": 0.999}
    quantiles = sketches.compute_quantiles(merged_df, ["key"], **probabilities).first()
    for name, probability in probabilities.items():
        assert quantiles[name] == pytest.approx(
            np.quantile(values, probability, method="inverted_cdf"), rel=0.00501
        )
