"""Represent texts and words as flat NumPy arrays with offsets, for vectorised processing of document batches."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(
    lists: pa.ListArray, for_null: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into (values, offsets).

    Null lists are treated as empty. Null elements require a fill value in `for_null`.
    """
    elements = lists.flatten()
    if elements.null_count:
        elements = elements.fill_null(for_null)
    return elements.to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: text i has `codes[offsets[i]:offsets[i + 1]]`, which index `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. Null texts yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words.numbered(
        word_lists.flatten(),
        lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
    )


class WordCache:
    """Cache the per-word results of an expensive function.

    When the cache exceeds `max_bytes`, the newer half is evicted. Frequent words tend to appear early, so the
    older half holds nearly all of them.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        max_bytes: int = 40 << 20,
        step: int = 8192,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._step = step
        self._words, self._values = pa.array([], pa.string()), self._compute([])

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing any cache misses. `words` must be distinct."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        words = words.cast(self._words.type)
        hits = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = (
            new_words.slice(start, self._step)
            for start in range(0, len(new_words), self._step)
        )
        values = [
            self._compute(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._words, self._values = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._values, *values])
        return self._values.take(cache_indices)

    def joined(self, words: Words) -> pa.ListArray:
        """Concatenate the per-word results for each text. The cached function must return lists."""
        lists = self.values_of(words.distinct).take(words.codes)
        return to_list_array(lists.values, lists.offsets.to_numpy()[words.offsets])
