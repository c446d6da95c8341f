import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, read_documents
from tests.support.compare import assert_same_rows
from tiffin.llm import bpe, queries
from tiffin.llm.arrays import WordCache, lengths_to_offsets
from tiffin.llm.merges import MergeTable
from tiffin.llm.tokens import (
    library_encoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
TEXT_FRAGMENTS = [
    *" \n\t\r  　\u0085 '.1aAsΣİé́",
    "the",
    "'ll",
    "<|endoftext|>",
    "aaaa",
    "  ",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_matches_reference_tokenizer(spark, on_every_corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))

    def build_expected_row(row):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)

    on_every_corpus(
        lambda data_dir: assert_same_rows(
            queries.bpe_round_trip(spark, data_dir),
            map(build_expected_row, read_documents(data_dir)),
        )
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_both_encoders_match_reference_tokenizer_on_arbitrary_text(name):
    tokenizer_json = read_tokenizer_json(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    speculative_encoder = bpe.SpeculativeEncoder(tokenizer_json)
    cached_encoder = library_encoder(tokenizer_json, end_id=2)

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS),
            min_size=1,
            max_size=8,
        )
    )
    def check(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            speculative_encoder.encode(pa.array(texts, pa.string())).to_pylist()
            == expected
        )
        assert cached_encoder(pa.array(texts, pa.string())).to_pylist() == [
            [*ids, 2] for ids in expected
        ]

    check()


def test_text_is_not_split_when_splitting_would_change_tokenization():
    config = json.loads(
        read_tokenizer_json(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "one\ntwo\tthree"
    expected = Tokenizer.from_str(tokenizer_json).encode(text).ids
    assert library_encoder(tokenizer_json, 2)(pa.array([text])).to_pylist() == [
        [*expected, 2]
    ]
    assert bpe.SpeculativeEncoder(tokenizer_json).encode(
        pa.array([text])
    ).to_pylist() == [expected]


def test_byte_level_round_trip_is_lossless(spark, odd_docs):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    rows = odd_docs.select(
        "text", bpe.decode(bpe.encode("text", path), path).alias("back")
    ).collect()
    assert all(row.back == (row.text or "") for row in rows)

    tokenizer = Tokenizer.from_file(path)
    malformed_ids = [[127], [64, 99_999, 65], []]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*malformed_ids, None]], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(bpe.decode("ids", path)).collect()] == [
        *map(tokenizer.decode, malformed_ids),
        "",
    ]


def reference_bpe_merge(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    word = list(word)
    for left, right, merged in merges:
        for i in range(len(word)):
            if word[i : i + 2] == [left, right]:
                word[i : i + 2] = [merged]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_pair_checks_reject_exactly_the_incorrect_proposals(seed):
    rng = random.Random(seed)
    merges = []
    vocab = ["a", "b", "c"]
    while len(merges) < 25:
        left, right = (rng.randrange(rng.randint(2, len(vocab))) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [rng.choices(range(3), [5, 3, 1], k=rng.randint(0, 12)) for _ in range(300)]
    symbols = np.array(sum(words, []))
    offsets = lengths_to_offsets([len(word) for word in words])
    table, right = MergeTable(merges, len(vocab)), [
        reference_bpe_merge(word, merges) for word in words
    ]

    tokens, token_offsets = table.propose(symbols, offsets)
    mismatches = [
        i
        for i, proposal in enumerate(np.split(tokens, token_offsets[1:-1]))
        if proposal.tolist() != right[i]
    ]
    assert 0 < len(mismatches) < len(words)
    assert table.failing_words(tokens, token_offsets).tolist() == mismatches
    assert table.encode(symbols, offsets).to_pylist() == right


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=40, step=2)
    for words in (["a", "bb"], ["bb", "ccc", "a", "dddd"], ["a", "ccc"]):
        assert cache.values_of(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "dddd", "ccc"]


def test_decode_skips_null_ids(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    first, *rest = (
        Tokenizer.from_file(path).encode("with a gap", add_special_tokens=False).ids
    )
    ids_df = spark.createDataFrame(
        [([first, None, *rest],), ([None],)], "ids array<int>"
    )
    assert [text for (text,) in ids_df.select(bpe.decode("ids", path)).collect()] == [
        "with a gap",
        "",
    ]
