import io
import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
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
from tiffin.llm import queries
from tiffin.llm.elias_fano import EliasFano
from tiffin.llm.token_store import (
    TokenFileStream,
    TokenFileReader,
    read_token_store,
    write_token_store,
)
from tiffin.llm.tokens import resolve_tokenizer_path


def assert_store_contains(rows, data_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    encoded = [
        (row["doc_id"], [*tokenizer.encode(row["text"] or "").ids, 2])
        for row in read_documents(data_dir)
    ]
    rows = sorted(rows, key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [(doc_id, len(ids), token_checksum(ids)) for doc_id, ids in encoded],
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_round_trip_matches_tokenizer_output_in_order(spark, on_every_corpus):
    on_every_corpus(
        lambda data_dir: assert_store_contains(
            queries.token_store_round_trip(spark, data_dir).collect(), data_dir
        )
    )


def test_multi_file_store_round_trips_and_ignores_orphan_files(
    spark, odd_docs, odd_dir, tmp_path
):
    path = tmp_path / "a store 100%"
    docs = with_conflicting_columns(odd_docs)
    write_token_store(
        docs,
        str(path),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        2,
        file_tokens=5000,
    )
    files = list(path.glob("*.tokens"))
    (path / "part-left-by-a-lost-task.tokens").write_bytes(files[0].read_bytes())

    assert len(files) > 5
    assert_store_contains(with_checksums(read_token_store(spark, str(path))), odd_dir)


@pytest.mark.parametrize(("id_bytes", "largest"), [(2, 65_535), (4, 65_536)])
def test_reader_supports_random_access(id_bytes, largest):
    doc_ids = [None, -(2**63), 7, 7, 2**63 - 1]
    token_ids = [[1], [], [largest, 2], [3] * 1000, [4]]
    batch = pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids})
    content = b"".join(
        TokenFileStream([batch[:3], batch[3:]], id_bytes, most_tokens=2000)
    )
    reader = TokenFileReader(pa.BufferReader(content), start=10)
    for index, start in enumerate([10, 11, 11, 13, 1013]):
        expected = {
            "doc_id": doc_ids[index],
            "start": start,
            "token_ids": token_ids[index],
        }
        assert reader.documents(index, index + 1).to_pylist() == [expected]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=80),
    st.integers(1, 40),
)
def test_elias_fano_select_recovers_all_values(values, repeats):
    values = sorted(values * repeats)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_encoded_size_is_near_optimal():
    offsets = np.cumsum(np.random.RandomState(0).randint(1, 2000, 50_000))
    bits_per_offset = 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < 2.2 + math.log2(offsets[-1] / len(offsets))
