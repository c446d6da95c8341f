import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support.compare import query_duckdb, assert_same_rows
from tiffin.llm import exact_dedup, queries, twins


def test_hash_collisions_are_not_treated_as_duplicates():
    texts = pa.array(["b", "a", "b", "", "c", "a", "", "ab"])
    for hashes in ([0] * 8, [-1, 31, -1, 63, 31, 31, 63, -1]):
        assert exact_dedup.find_first_occurrences(np.array(hashes), texts).tolist() == [
            0,
            1,
            0,
            3,
            4,
            1,
            3,
            7,
        ]


def test_oversized_buckets_are_repartitioned(spark, tmp_path, monkeypatch):
    texts = [generate_text(i % 110, 10 + 200 * (i % 11 == 0)) for i in range(200)] + [
        "FLOOD",
        "flood",
    ] * 50
    data_dir = write_tables(
        tmp_path, [make_document(*entry) for entry in enumerate(texts)]
    )
    spill_calls = []
    original_spill = exact_dedup.spilled
    monkeypatch.setattr(
        exact_dedup,
        "spilled",
        lambda df, purpose: spill_calls.append(purpose) or original_spill(df, purpose),
    )

    report_df = exact_dedup.build_exact_duplicate_report(
        queries.read_documents(spark, data_dir), bucket_bytes=1000
    )
    assert_same_rows(
        report_df, query_duckdb(data_dir, twins.statement("exact_copies"))[1]
    )
    assert spill_calls.count("dedup-buckets") > 1


def test_keeps_one_full_row_per_distinct_text(odd_docs):
    deduped_df = exact_dedup.drop_exact_duplicates(odd_docs)
    assert sorted(
        row.doc_id for row in deduped_df.filter("doc_id BETWEEN 300 AND 303").collect()
    ) == [301, 302, 303, 303]
    assert_extra_columns_preserved(
        exact_dedup.drop_exact_duplicates(with_conflicting_columns(odd_docs)),
        deduped_df,
    )
