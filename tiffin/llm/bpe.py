"""BPE encoding and decoding as column functions. Both are narrow transformations and need no shuffle.

Results match the `tokenizers` library for the same tokenizer file. Its normaliser and pre-tokenizer split the
text into words, so Unicode classes are handled identically; `MergeTable` then encodes the words as tokens.
"""

import json
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from tiffin.llm.arrays import (
    WordCache,
    Words,
    to_list_array,
    from_lists,
    lengths_to_offsets,
)
from tiffin.llm.merges import MergeTable
from tiffin.llm.tasks import SLICE_BYTES, WorkerCache, apply_arrow_udf
from tiffin.llm.tokens import (
    Encoder,
    has_plain_added_tokens,
    read_tokenizer_json,
    get_splitter,
)

# Bytes that byte-level vocabularies map to their own code point. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Prefix that distinguishes added tokens from words. Byte-level words never contain a literal space.
_ADDED_TOKEN_MARKER = " "


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode text as token ids, without adding special tokens, truncating or padding.

    Null and empty texts yield an empty array. An added token's string is encoded as that token. Each row is
    encoded independently of other rows and columns.
    """
    return apply_arrow_udf(_make_encoder(tokenizer_path), text, "array<int>")


def decode(token_ids: Column | str, tokenizer_path: str) -> Column:
    """Decode token ids to text, including special tokens. Null and empty arrays yield an empty string.

    A byte-level decoder restores the bytes and replaces invalid UTF-8 with U+FFFD. If the tokenizer has no
    decoder, tokens are joined with spaces. Null and out-of-vocabulary ids are skipped.
    """
    return apply_arrow_udf(_make_decoder(tokenizer_path), token_ids, "string")


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Encode and decode text in a single Python worker, returning a struct of `token_ids` and `decoded`."""
    encoder = _make_encoder(tokenizer_path)
    decoder = _make_decoder(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [token_ids, decoder(token_ids)], ["token_ids", "decoded"]
        )

    return apply_arrow_udf(
        encode_and_decode,
        text,
        "token_ids array<int>, decoded string",
        SLICE_BYTES // 2,
    )


def _make_encoder(tokenizer_path: str) -> Encoder:
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    _validate_bpe_config(json.loads(tokenizer_json))
    encoder = WorkerCache(partial(SpeculativeEncoder, tokenizer_json))
    return lambda texts: encoder.get().encode(texts)


def _make_decoder(tokenizer_path: str) -> Callable[[pa.ListArray], pa.Array]:
    config = json.loads(read_tokenizer_json(tokenizer_path))
    decoder_type = config["decoder"] and config["decoder"]["type"]
    if decoder_type not in (None, "ByteLevel"):
        raise ValueError(f"The decoder {decoder_type} is not supported")
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    char_to_byte = {character: byte for byte, character in _byte_alphabet().items()}

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if decoder_type and char_to_byte.keys() >= set(token)
            else token.encode()
        )

    token_bytes = pa.array(
        [
            id_to_token.get(token_id) and token_to_bytes(id_to_token[token_id])
            for token_id in range(max(id_to_token) + 2)
        ]
    )
    return partial(_spell, token_bytes, b"" if decoder_type else b" ")


def _spell(
    spellings: pa.BinaryArray, separator: bytes, lists: pa.ListArray
) -> pa.Array:
    """Decode lists of token ids by looking up each token's bytes in `spellings`.

    The last entry of `spellings` is a null sentinel for all out-of-vocabulary ids.
    """
    ids, offsets = from_lists(lists, for_null=-1)
    valid_indices = np.flatnonzero(
        spellings.is_valid().to_numpy(zero_copy_only=False)[
            ids.clip(-1, len(spellings) - 1)
        ]
    )
    joined = pc.binary_join(
        to_list_array(
            spellings.take(ids[valid_indices]), np.searchsorted(valid_indices, offsets)
        ),
        separator,
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _byte_alphabet() -> dict[int, str]:
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    return {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
        byte: chr(0x100 + n) for n, byte in enumerate(non_printable)
    }


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("The tokenizer must be a BPE model over byte-level words")
    if any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ) or not has_plain_added_tokens(config):
        raise ValueError(
            f"Added tokens with options are not supported, nor {', '.join(_UNSUPPORTED_OPTIONS)}"
        )


class SpeculativeEncoder:
    """BPE encoder that splits texts into segments and then words, caching the encoding of each distinct one."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        # The library tokenizer only normalises and pre-tokenizes, so it needs no vocabulary.
        empty_vocab_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._normalise = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._find_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._split = get_splitter(config)

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        model = config["model"]
        vocabulary = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(merges, max((vocabulary | self._added).values()) + 1)
        characters = [
            chr(code_point)
            for code_point in range(ord(max(_byte_alphabet().values())) + 1)
        ]
        self._inner_symbols, self._last_symbols = (
            np.array(
                [vocabulary.get(character + suffix, -1) for character in characters]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._words = WordCache(self._encode_words, max_bytes=24 << 20)
        self._segments = WordCache(self._encode_segments, max_bytes=24 << 20)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._segments.joined(self._split(texts))

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        words = pa.array(map(self._words_of, segments), pa.list_(pa.string()))
        return self._words.joined(
            Words.numbered(words.values, words.offsets.to_numpy())
        )

    def _words_of(self, segment: str) -> list[str]:
        words = []
        for i, part in enumerate(self._added_pattern.split(segment)):
            words += (
                [_ADDED_TOKEN_MARKER + part]
                if i % 2
                else [word for word, _ in self._find_words(self._normalise(part))]
            )
        return words

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as token ids. Each added token is a single symbol; out-of-vocabulary characters are skipped."""
        added_token_ids = {
            i: self._added[word[1:]]
            for i, word in enumerate(words)
            if word[0] == _ADDED_TOKEN_MARKER
        }
        masked_words = [
            _ADDED_TOKEN_MARKER if i in added_token_ids else word
            for i, word in enumerate(words)
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, masked_words), np.int64))
        code_points = np.frombuffer("".join(masked_words).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols[code_points]
        symbols[offsets[1:] - 1] = self._last_symbols[code_points[offsets[1:] - 1]]
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        valid_indices = np.flatnonzero(symbols >= 0)
        return self._merges.encode(
            symbols[valid_indices], np.searchsorted(valid_indices, offsets)
        )
