"""Pack tokenised documents into training sequences, using first-fit decreasing bin packing to reduce padding.

The corpus is randomly partitioned into groups of roughly a thousand documents, and each is packed independently.
A random group has the same length distribution as the corpus, so it packs almost as well, wasting about one extra
sequence. Only documents longer than a sequence are split.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import (
    to_list_array,
    from_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tiffin.llm.scatter import assign_random_buckets
from tiffin.llm.tasks import prepare_session
from tiffin.llm.tokens import as_uint32_bytes, make_cached_encoder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = f"array<struct<{', '.join(f'{name} bigint' for name in _PIECE_FIELDS)}>>"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    seed: int = 0,
    group_bytes: int = 4 << 20,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per sequence.

    Each row has a unique `sequence_id`, at most `capacity` `token_ids`, and the document `pieces` it contains.
    A piece covers `length` tokens of a document from `start`, placed at `offset` in the sequence. `doc_tokens` is
    the document's total token count, including the trailing `eos_id`. Token ids are not padded, and are returned
    as a list, or serialised with `as_uint32_bytes` if `as_bytes` is set.

    Null text is treated as empty and encodes to just `eos_id`. Every row is packed, including duplicates and rows
    with a null doc_id. Pieces of equal length are placed in seeded random order, so the result does not depend on
    the input partitioning. Other columns are ignored. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token")
    prepare_session(docs.sparkSession)
    encoder = make_cached_encoder(tokenizer_path, eos_id)
    bucketed = assign_random_buckets(
        docs.select(F.col("doc_id").cast("bigint"), "text"), seed, group_bytes
    )
    num_groups = bucketed.buckets

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = group.sort_by("draw")["row"].combine_chunks()
        token_ids, pieces = _pack(
            rows.field("doc_id"), encoder.get()(rows.field("text")), capacity
        )
        token_ids = as_uint32_bytes(token_ids) if as_bytes else token_ids
        sequence_ids = np.arange(len(pieces)) * num_groups + key[0].as_py()
        return pa.table(
            {"sequence_id": sequence_ids, "token_ids": token_ids, "pieces": pieces}
        )

    schema = f"sequence_id bigint, token_ids {'binary' if as_bytes else 'array<int>'}, pieces {_PIECES_TYPE}"
    return bucketed.rows.groupBy("bucket").applyInArrow(pack_group, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of `token_ids`."""
    slice_fn, token_width = (
        (F.substring, 4)
        if dict(sequences.dtypes)["token_ids"] == "binary"
        else (F.slice, 1)
    )

    def add_token_ids(piece: Column) -> Column:
        return piece.withField(
            "token_ids",
            slice_fn(
                "token_ids",
                token_width * piece["offset"] + 1,
                token_width * piece["length"],
            ),
        )

    return sequences.select(
        "sequence_id", F.inline(F.transform("pieces", add_token_ids))
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin with enough capacity, and return the bin indices.

    The bins are the leaves of a tournament tree in which each node stores the maximum remaining capacity in its
    subtree. A top-down pass finds the leftmost bin that fits, and a bottom-up pass updates its ancestors.
    """
    num_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        bins.append(node - num_leaves)
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins


def _pack(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> tuple[pa.ListArray, pa.ListArray]:
    flat_tokens, doc_offsets = from_lists(token_ids)
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)

    descending_order = np.argsort(-lengths, kind="stable")
    bins = np.array(first_fit(lengths[descending_order].tolist(), capacity))
    bin_order = descending_order[np.argsort(bins, kind="stable")]
    packed_tokens = (
        to_list_array(flat_tokens, lengths_to_offsets(lengths)).take(bin_order).values
    )
    doc_indices = doc_indices[bin_order]
    starts = starts[bin_order]
    lengths = lengths[bin_order]

    bin_offsets = lengths_to_offsets(np.bincount(bins))
    token_offsets = lengths_to_offsets(lengths)
    offsets_in_sequence = (
        token_offsets[:-1]
        - token_offsets[bin_offsets][offsets_to_segment_ids(bin_offsets)]
    )
    pieces = pa.StructArray.from_arrays(
        [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            offsets_in_sequence,
        ],
        _PIECE_FIELDS,
    )
    return to_list_array(packed_tokens, token_offsets[bin_offsets]), to_list_array(
        pieces, bin_offsets
    )
