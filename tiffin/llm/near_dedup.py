"""Near-duplicate clustering: circulant MinHash finds candidates, and exact Jaccard similarity verifies each edge.

1. Rows with identical shingle sets are deduplicated into one node.
2. Nodes that share an LSH band are candidates. Band buckets with the same minimum node (the pivot) form one
   group, so each text is shuffled to about two groups rather than one per band.
3. A task compares a group's shingle sets exactly and emits only a spanning tree of each component.
4. An oversized group is first compared in small blocks that each include the pivot, which connects a large
   cluster of near-duplicates in linear time. Nodes that remain disconnected are then regrouped by rare shingles
   (prefix filtering). This loses no edges and separates texts that only share a passage. Buckets are never
   capped, and candidate pairs are never materialised.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.frames import spilled, pack_row
from tiffin.llm.minhash import MinHash
from tiffin.llm.tasks import apply_arrow_udf, slice_by_bytes, iter_groups
from tiffin.operators.components import connected_components
from tiffin.operators.joins import broadcast_if_small, lookup
from tiffin.operators.ordering import first_per_key
from tiffin.session import materialize

# Composite key that distinguishes rows for deduplication, even when doc_id is null or not unique.
_ROW_KEY_COLUMNS = ("doc_id", "text_hash")


@dataclass(frozen=True)
class BlockLimits:
    """Groups with more than `nodes` nodes or `shingles` shingles are split into blocks.

    A task compares at most two blocks at a time. These limits affect only how the work is partitioned;
    every candidate pair is resolved regardless of their values.
    """

    nodes: int = 128
    shingles: int = 1 << 19


def build_near_duplicate_report(
    docs: DataFrame, minhash: MinHash = MinHash(), blocks: BlockLimits = BlockLimits()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its component's minimum doc_id) and `kept` flag.

    A row is kept if its doc_id equals its component_id, so duplicate rows all get the same result. Null or blank
    texts match nothing. Null doc_ids sort last. Rows that share a doc_id are each evaluated on their own text.
    Other columns are ignored. Empty input gives empty output.
    """
    rows = _with_canonical_row(docs, minhash, blocks)
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "best.doc_id AS component_id",
        "best.doc_id <=> doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), blocks: BlockLimits = BlockLimits()
) -> DataFrame:
    """Keep one row, with all columns, per `build_near_duplicate_report` component. Ties are broken arbitrarily."""
    clustered = materialize(_with_canonical_row(docs, minhash, blocks))
    is_canonical = F.col("node") == F.col("best.node")
    keep_flags = clustered.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.bool_or(is_canonical).alias("one_stays"),
        F.bool_and(is_canonical).alias("all_stay"),
    )
    duplicate_keys = broadcast_if_small(
        keep_flags.filter(~F.col("all_stay")).drop("all_stay")
    )

    keyed_rows = _select_with_row_key(docs, pack_row())
    deduplicated = lookup(
        keyed_rows, duplicate_keys, _ROW_KEY_COLUMNS, "anti", nulls_match=True
    )
    if not (keep_one_keys := duplicate_keys.filter("one_stays")).isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup(
                keyed_rows, keep_one_keys, _ROW_KEY_COLUMNS, "semi", nulls_match=True
            ).dropDuplicates(_ROW_KEY_COLUMNS)
        )
    return deduplicated.select("row.*")


def _select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *columns)


def _with_canonical_row(
    docs: DataFrame, minhash: MinHash, blocks: BlockLimits
) -> DataFrame:
    """Return each row's key, node id and shingle count, with its canonical row's key and node id as `best`."""
    summary = apply_arrow_udf(
        minhash.summarise,
        "text",
        "n_shingles bigint, digest binary, bands array<bigint>",
    )
    signatures = _select_with_row_key(
        docs, F.monotonically_increasing_id().alias("node"), summary.alias("summary")
    )
    signatures = spilled(
        signatures.select(*_ROW_KEY_COLUMNS, "node", "summary.*"), "signatures"
    )

    order_by = [F.asc_nulls_last("doc_id"), "text_hash", "node"]
    nodes = spilled(
        first_per_key(signatures.filter("n_shingles > 0"), ["digest"], order_by),
        "distinct-sets",
    )
    labelled_nodes = materialize(
        _with_component_labels(
            nodes.select(*_ROW_KEY_COLUMNS, "node", "digest"),
            _find_component_roots(docs, nodes, minhash, blocks),
        )
    )

    row_id = F.struct(*_ROW_KEY_COLUMNS, "node")
    canonical_by_label = first_per_key(labelled_nodes, ["label"], order_by).select(
        "label", row_id.alias("best")
    )
    canonical_by_digest = lookup(
        labelled_nodes.select("digest", "label"), canonical_by_label, "label"
    ).select("digest", "best")
    rows = lookup(signatures.drop("bands"), canonical_by_digest, "digest")
    return rows.select(
        *_ROW_KEY_COLUMNS,
        "node",
        "n_shingles",
        F.coalesce("best", row_id).alias("best"),
    )


def _with_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup(nodes, roots, "node")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, blocks: BlockLimits
) -> DataFrame:
    """Compute connected components over all verified near-duplicate edges."""
    bucket_entries = nodes.select(
        "node",
        F.col("node").alias("label"),
        "n_shingles",
        F.explode("bands").alias("bucket"),
    )
    members = _build_candidate_groups(bucket_entries)
    candidate_keys = lookup(
        nodes.select(*_ROW_KEY_COLUMNS, "node"), members.select("node"), "node", "semi"
    )
    texts = lookup(
        _select_with_row_key(docs, "text"),
        broadcast_if_small(candidate_keys),
        _ROW_KEY_COLUMNS,
        "inner",
        nulls_match=True,
    )
    texts = spilled(texts.select("node", "text").dropDuplicates(["node"]), "candidates")

    required_blocks = F.greatest(
        F.count("*") / blocks.nodes, F.sum("n_shingles") / blocks.shingles
    )
    members = materialize(
        lookup(
            members,
            members.groupBy("pivot").agg(F.ceil(required_blocks).alias("blocks")),
            "pivot",
        )
    )
    block_ids = F.when(
        F.col("node") == F.col("pivot"), _all_block_ids("blocks")
    ).otherwise(F.array(_random_block_id("blocks")))
    tiles = members.withColumn("block", F.explode(block_ids)).withColumn(
        "tile", F.xxhash64("pivot", "block")
    )
    roots = connected_components(_verify_candidate_edges(tiles, texts, minhash))

    oversized_group_nodes = members.filter("blocks > 1").select("node")
    if oversized_group_nodes.isEmpty():
        return roots
    labelled_texts = _with_component_labels(
        lookup(texts, oversized_group_nodes, "node", "semi"), roots
    )
    tiles = _assign_cross_label_tiles(
        _build_candidate_groups(_select_prefix_shingles(labelled_texts, minhash)),
        blocks,
    )
    return connected_components(
        roots.union(_verify_candidate_edges(tiles, texts, minhash))
    )


def _build_candidate_groups(bucket_entries: DataFrame) -> DataFrame:
    """Return the nodes of all buckets with more than one label, with one row per node and `pivot`."""
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), _has_multiple_labels().alias("is_mixed")
    )
    multi_label_buckets = buckets.filter("is_mixed").select("bucket", "pivot")
    return materialize(
        lookup(bucket_entries, multi_label_buckets, "bucket", "inner")
        .drop("bucket")
        .distinct()
    )


def _has_multiple_labels() -> Column:
    return F.min("label") < F.max("label")


def _all_block_ids(num_blocks: Column | str) -> Column:
    return F.sequence(F.lit(1).cast("bigint"), num_blocks)


def _random_block_id(num_blocks: Column | str) -> Column:
    """Hash each node of a group to a pseudo-random block id from 1 to `num_blocks`."""
    return F.pmod(F.xxhash64("pivot", "node"), num_blocks) + 1


def _select_prefix_shingles(labelled_texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's prefix (its rarest shingles) as `bucket`, sized so that prefixes of similar sets overlap.

    Shingles that occur under only one label are treated as the rarest, and are omitted as they cannot add an edge.
    """
    shingle_sets = labelled_texts.select(
        "node",
        "label",
        apply_arrow_udf(minhash.shingle_lists, "text", "array<bigint>").alias(
            "shingles"
        ),
    )
    bucket_entries = shingle_sets.selectExpr(
        "node",
        "label",
        "bigint(size(shingles)) AS n_shingles",
        "explode(shingles) AS bucket",
    )
    frequencies = bucket_entries.groupBy("bucket").agg(
        F.count("*").alias("holders"), _has_multiple_labels().alias("is_mixed")
    )
    shared_shingles = lookup(
        bucket_entries,
        frequencies.filter("is_mixed").drop("is_mixed"),
        "bucket",
        "inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    ranked = shared_shingles.withColumn(
        "rank", F.row_number().over(frequency_window).cast("bigint")
    )
    return ranked.filter(
        100 * F.col("rank") >= minhash.min_percent * F.col("n_shingles")
    ).select(*bucket_entries.columns)


def _assign_cross_label_tiles(members: DataFrame, blocks: BlockLimits) -> DataFrame:
    """Assign each group's nodes to tiles (block pairs) so that any two nodes with different labels share a tile.

    Nodes of a group's largest label are already connected. They fill the inner blocks, which are paired with the
    outer blocks but never with each other. When there are few outer nodes, the inner blocks are also kept small.
    """
    label_sizes = members.groupBy("pivot", "label").agg(
        F.sum("n_shingles").alias("weight"), F.count("*").alias("nodes")
    )
    largest = F.max(F.struct("weight", "nodes", "label"))
    inner_block_size = F.greatest(
        F.sum("nodes") - largest["nodes"], F.lit(blocks.nodes)
    )
    block_counts = label_sizes.groupBy("pivot").agg(
        largest["label"].alias("largest"),
        F.ceil((F.sum("weight") - largest["weight"]) / blocks.shingles).alias("outer"),
        F.ceil(
            F.greatest(
                largest["weight"] / blocks.shingles, largest["nodes"] / inner_block_size
            )
        ).alias("inner"),
    )
    is_inner = F.col("label") == F.col("largest")
    num_outer = F.col("outer")
    assignments = lookup(members, block_counts, "pivot").select(
        "pivot",
        "node",
        "label",
        F.when(is_inner, num_outer + _random_block_id("inner"))
        .otherwise(_random_block_id(num_outer))
        .alias("block"),
        F.explode(
            _all_block_ids(
                F.when(is_inner, num_outer).otherwise(num_outer + F.col("inner"))
            )
        ).alias("partner"),
    )
    tile_id = F.xxhash64(
        "pivot", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.filter("block != partner").withColumn("tile", tile_id)


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the full shingle sets within each tile and return edges between the labels they connect.

    Shingling happens after the shuffle because texts are smaller than their shingle sets.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in slice_by_bytes(batch))
        shingled = (
            chunk.drop_columns("text").append_column(
                "set", minhash.shingle_lists(chunk["text"])
            )
            for chunk in chunks
        )
        for _, tile in iter_groups(shingled, "tile"):
            shingle_sets = [shingles.values.to_numpy() for shingles in tile["set"]]
            if edges := minhash.spanning_links(shingle_sets, tile["label"].to_pylist()):
                yield pa.record_batch(list(zip(*edges)), ["node", "root"])

    tile_texts = lookup(tiles.select("tile", "node", "label"), texts, "node").drop(
        "node"
    )
    return (
        tile_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, "node bigint, root bigint")
    )
