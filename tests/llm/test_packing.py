from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    token_checksum,
    read_documents,
    with_checksums,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tiffin.llm import packing, queries
from tiffin.llm.tokens import resolve_tokenizer_path


def assert_packed(pieces, documents, capacity):
    """Assert that every token is packed exactly once, with no gaps or overflow, and return the sequence lengths."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for row in documents:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        chunks = (
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
        expected += [
            (row["doc_id"], start, len(chunk), token_checksum(chunk), len(ids))
            for start, chunk in chunks
        ]
    assert_same_rows(
        [
            (row.doc_id, row.start, row.length, row.ids_crc32, row.doc_tokens)
            for row in pieces
        ],
        expected,
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return list(sequence_lengths.values())


def test_packs_all_tokens_with_low_padding_overhead(spark, on_every_corpus):
    def check(data_dir):
        lengths = assert_packed(
            queries.packed_sequences(spark, data_dir).collect(),
            read_documents(data_dir),
            4096,
        )
        assert len(lengths) <= 1.02 * sum(lengths) / 4096 + 1

    on_every_corpus(check)


def test_multi_group_packing_is_independent_of_partitioning(odd_docs, odd_dir):
    def pack(docs):
        sequences_df = packing.pack_documents(
            docs,
            resolve_tokenizer_path(queries.WORD_TOKENIZER),
            512,
            2,
            group_bytes=30_000,
        )
        return with_checksums(packing.explode_pieces(sequences_df))

    pieces = pack(odd_docs)
    assert_packed(pieces, read_documents(odd_dir), 512)
    assert_same_rows(pack(with_conflicting_columns(odd_docs).repartition(5)), pieces)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    remaining_capacity = [20] * len(lengths)
    expected = []
    for length in lengths:
        expected.append(
            next(
                i
                for i, available in enumerate(remaining_capacity)
                if available >= length
            )
        )
        remaining_capacity[expected[-1]] -= length
    assert packing.first_fit(lengths, 20) == expected
