import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document,
    mutate_text,
    create_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows
from tiffin.llm import near_dedup, queries
from tiffin.llm.minhash import MinHash


def get_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(shingle_sets: list[set]) -> list[set[int]]:
    """Return the indices in each set's connected component, linking sets with Jaccard similarity >= 0.75."""
    inverted_index = defaultdict(list)
    components = [{i} for i in range(len(shingle_sets))]
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if (
                100 * overlap >= 75 * (len(shingles) + len(shingle_sets[j]) - overlap)
                and j not in components[i]
            ):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    return components


def brute_force_report(rows: list[dict]) -> list[tuple]:
    shingle_sets = [get_shingles(row["text"]) for row in rows]
    report = []
    for row, shingles, component in zip(
        rows, shingle_sets, brute_force_components(shingle_sets)
    ):
        min_doc_id = min(
            {rows[member]["doc_id"] for member in component} - {None}, default=None
        )
        report.append(
            (row["doc_id"], len(shingles), min_doc_id, row["doc_id"] == min_doc_id)
        )
    return report


def test_clusters_match_brute_force(spark, on_every_corpus):
    on_every_corpus(
        lambda data_dir: assert_same_rows(
            queries.near_copies(spark, data_dir),
            brute_force_report(read_documents(data_dir)),
        )
    )


def test_oversized_buckets_preserve_connected_components(spark, nothing_broadcast):
    original = generate_text("original")
    shared_prefix = generate_text("passage", 100)
    words = split_on_whitespace(generate_text("path", 400))
    texts = [mutate_text(original, i, 1 + i % 4) for i in range(150)]
    texts += [f"{shared_prefix} {generate_text(i, 8 + i % 40)}" for i in range(150)]
    texts += [
        " ".join(words[start : start + 74])
        for start in (*range(0, 200, 10), *range(201, 320, 10))
    ]
    random.Random(0).shuffle(texts)
    rows = [make_document(*entry) for entry in enumerate(texts)]

    report_df = near_dedup.build_near_duplicate_report(
        create_documents_df(spark, rows),
        blocks=near_dedup.BlockLimits(nodes=3, shingles=2000),
    )
    assert_same_rows(report_df, brute_force_report(rows))


def test_keeps_one_full_row_per_cluster(odd_docs):
    is_duplicate = F.coalesce(
        F.col("doc_id").isin(6, 301, 302, 307),
        F.col("text").eqNullSafe(generate_text("twice")),
    )
    deduped_df = near_dedup.drop_near_duplicates(with_conflicting_columns(odd_docs))
    assert_extra_columns_preserved(
        deduped_df, odd_docs.filter(~is_duplicate).distinct()
    )


@pytest.mark.parametrize("seed", range(10))
def test_spanning_links_match_brute_force_components(seed):
    rng = random.Random(seed)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 9))) for _ in range(120)]
    root_by_node = dict(
        MinHash().spanning_links(
            [np.array(sorted(shingles)) for shingles in shingle_sets],
            range(len(shingle_sets)),
        )
    )
    roots = [root_by_node.get(i, i) for i in range(len(shingle_sets))]
    assert [
        {j for j, other_root in enumerate(roots) if other_root == root}
        for root in roots
    ] == brute_force_components(shingle_sets)


def test_band_collision_rate_matches_lsh_probability():
    word_lists = [[f"w{pair}x{i}" for i in range(84)] for pair in range(300)]
    texts = [
        " ".join(words[start : start + 74]) for words in word_lists for start in (0, 10)
    ]
    bands = (
        MinHash()
        .summarise(pa.array(texts))
        .field("bands")
        .values.to_numpy()
        .reshape(300, 2, -1)
    )
    collision_counts = (bands[:, 0] == bands[:, 1]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(32 * 0.75**4, rel=0.05)
    assert collision_counts.var() == pytest.approx(
        32 * 0.75**4 * (1 - 0.75**4), rel=0.3
    )
