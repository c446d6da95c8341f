"""Tokenization with the `tokenizers` library, cached so that each distinct word is encoded only once."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tiffin.llm.arrays import WordCache, Words, to_list_array, from_lists, utf8_bytes
from tiffin.llm.tasks import WorkerCache

Encoder = Callable[[pa.Array], pa.ListArray]

# Split pattern used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers and pre-tokenizers whose output for the text before a whitespace run is independent of what follows.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Pre-tokenizers with the same property that also split words at whitespace.
_SPLITTING_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether all added tokens are matched literally, regardless of the surrounding text."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        token[option] for token in config["added_tokens"] for option in options
    )


def get_splitter(config: dict) -> Callable[[pa.Array], Words]:
    """Return a text splitter that preserves token ids. Texts are left unsplit unless splitting is known to be safe."""

    def flatten_steps(step: dict | None) -> Iterator[dict]:
        if step and step["type"] == "Sequence":
            for child in step.get("normalizers") or step.get("pretokenizers") or ():
                yield from flatten_steps(child)
        elif step:
            yield step

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    steps = [
        *flatten_steps(config["normalizer"]),
        *flatten_steps(config["pre_tokenizer"]),
    ]
    can_split = (
        all(
            matches_any(step, _LOCAL_NORMALIZERS + _SPLITTING_PRE_TOKENIZERS)
            for step in steps
        )
        and any(matches_any(step, _SPLITTING_PRE_TOKENIZERS) for step in steps)
        and has_plain_added_tokens(config)
        and not any(
            character.isspace()
            for token in config["added_tokens"]
            for character in token["content"]
        )
    )
    return _split_before_spaces if can_split else _keep_unsplit


def _keep_unsplit(texts: pa.Array) -> Words:
    return Words.numbered(texts.fill_null(""), np.arange(len(texts) + 1))


def _split_before_spaces(texts: pa.Array) -> Words:
    data, offsets = utf8_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    split_points = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[~np.isin(data[split_points - 2], _WIDE_SPACE_BYTES)]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Words.numbered(segments, np.searchsorted(boundaries, offsets))


def library_encoder(definition: str, end_id: int) -> Encoder:
    """Build an encoder that tokenizes each text without special tokens and appends `end_id`. Nulls are treated as empty."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    split = get_splitter(json.loads(definition))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_segments(segments: list[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    cache = WordCache(encode_segments)

    def encode(texts: pa.Array) -> pa.ListArray:
        ids, offsets = from_lists(cache.joined(split(texts)))
        return to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return encode


def make_cached_encoder(tokenizer_path: str, end_id: int) -> WorkerCache[Encoder]:
    return WorkerCache(
        partial(library_encoder, read_tokenizer_json(tokenizer_path), end_id)
    )


def as_uint32_bytes(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids as little-endian uint32 bytes for zero-copy use in training."""
    ids, offsets = from_lists(token_ids)
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(token_ids), buffers)
