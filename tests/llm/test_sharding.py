import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document,
    create_documents_df,
    read_documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tiffin.llm import queries
from tiffin.llm.scatter import assign_random_buckets
from tiffin.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    sizes = list(map(len, slots))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert slots == [list(range(size)) for size in sizes]


def test_every_document_has_one_slot(spark, on_every_corpus):
    def check(data_dir):
        rows = queries.shuffled_shards(spark, data_dir).collect()
        texts = [
            (row["doc_id"], (row["text"] or "").encode())
            for row in read_documents(data_dir)
        ]
        expected = [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
        ]
        assert_same_rows([row[:4] for row in rows], expected)
        assert_balanced_and_contiguous(rows, 8)

    on_every_corpus(check)


def test_shuffle_order_depends_on_seed_not_partitioning(spark, tmp_path):
    rows = [make_document(doc_id, f"text {doc_id}") for doc_id in range(3000)]

    def collect_ordered_ids(sharded_df):
        return [
            row.doc_id
            for row in sorted(
                sharded_df.collect(), key=lambda row: (row.shard, row.slot)
            )
        ]

    baseline_ids = collect_ordered_ids(
        write_shards(
            create_documents_df(spark, rows), str(tmp_path / "shards"), 3, seed=1
        )
    )
    assert baseline_ids == collect_ordered_ids(
        shuffle_into_shards(
            create_documents_df(spark, rows[::-1], partitions=5), 7, seed=1
        )
    )
    reseeded_ids = collect_ordered_ids(
        shuffle_into_shards(create_documents_df(spark, rows), 3, seed=2)
    )
    assert (
        np.abs(np.corrcoef([baseline_ids, reseeded_ids, range(3000)]) - np.eye(3)).max()
        < 0.1
    )

    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert baseline_ids == [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs = create_documents_df(
        spark,
        [
            *(make_document(doc_id, "other") for doc_id in range(10_000)),
            *[make_document(1, "flood")] * 5000,
        ],
    )
    bucketed = assign_random_buckets(docs, seed=0, bucket_bytes=35_000)
    sizes = dict(bucketed.rows.groupBy("bucket").count().collect())
    assert sum(sizes.values()) == 15_000 and max(sizes.values()) < 650
    assert sizes == dict(
        bucketed.counts.groupBy("bucket").agg(F.sum("copies")).collect()
    )


def test_duplicate_rows_with_nested_columns_are_sharded_evenly(spark):
    docs = create_documents_df(
        spark,
        [make_document(None, None, None, None)] * 5000 + [make_document(1, "one")],
    )
    rows = (
        shuffle_into_shards(with_conflicting_columns(docs), 8)
        .select("shard", "slot")
        .collect()
    )
    assert len(rows) == 5001
    assert_balanced_and_contiguous(rows, 8)


def test_preserves_extra_columns(odd_docs):
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(odd_docs).withColumn("slot", F.lit("old")), 3
    )
    assert_balanced_and_contiguous(sharded_df.select("shard", "slot").collect(), 3)
    assert_extra_columns_preserved(sharded_df.drop("shard", "slot"), odd_docs)


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(tuple(fisher_yates(4, (seed,))) for seed in range(12_000))
    assert len(counts) == 24 and all(400 < count < 600 for count in counts.values())
