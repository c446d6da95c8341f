"""Shingling, circulant MinHash signatures, and exact Jaccard comparison of shingle sets within a task.

Circulant MinHash (Li and Li, "C-MinHash", ICML 2022) uses two permutations instead of one per coordinate.
The first permutes the positions of a set's elements. The second is applied at every circular shift, and the
minimum at shift k is coordinate k. All shifts of an element are contiguous in memory, so they take a single read.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tiffin.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from tiffin.llm.tasks import WorkerCache

_POSITION_BITS = 22
_SHINGLES_PER_STEP = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of `shingle_words` words.

    Two sets are near-duplicates if their Jaccard similarity is at least `min_percent` percent. A pair with
    similarity s shares no band with probability (1 - s ** rows) ** bands. With the defaults, this false negative
    rate is 5e-6 at the threshold and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than one shingle produces a single shingle of all its words. A text with no words has none.
        """
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
        padded[
            np.arange(len(words.codes)) + width * offsets_to_segment_ids(words.offsets)
        ] = word_hashes[words.codes]
        hashes = (sliding_window_view(padded, width) @ self._odd_factors(width)).view(
            np.int64
        )

        sets = []
        for text_index, (offset, word_count) in enumerate(
            zip(words.offsets.tolist(), np.diff(words.offsets).tolist())
        ):
            start = offset + width * text_index
            shingles = np.sort(
                hashes[start : start + max(word_count - width + 1, min(word_count, 1))]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature matrix, with one row per set."""
        permutation, shifts = WorkerCache(
            partial(_permutations, self.seed, self.bands * self.rows), key=self
        ).get()
        signatures = np.full((len(sets), shifts.shape[1]), len(permutation), np.uint32)
        for signature, shingles in zip(signatures, sets):
            positions = permutation[shingles % len(permutation)]
            for start in range(0, len(positions), _SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    shifts[positions[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                    out=signature,
                )
        return signatures

    def summarise(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH band keys."""
        sets = self.shingle_sets(texts)
        signatures = self.signatures(sets).astype(np.uint64)
        band_keys = (
            ((signatures + 1) * self._odd_factors(self.bands * self.rows))
            .reshape(-1, self.rows)
            .sum(axis=1)
        )
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "bands": to_list_array(
                band_keys.view(np.int64), self.bands * np.arange(len(sets) + 1)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        sets = self.shingle_sets(texts)
        return to_list_array(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    def spanning_links(
        self, sets: Sequence[np.ndarray], labels: Sequence[int]
    ) -> list[tuple[int, int]]:
        """Return (label, root) edges connecting all similar sets. Sets with the same label are already connected.

        Prefix filtering limits comparisons to pairs that share one of their rarest shingles, as similar sets must.
        Union-find skips pairs that are already connected. Collections of set indices are stored as integer bitsets.
        """
        _, codes, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        frequency_ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        first_shared_rank = np.count_nonzero(frequencies == 1)
        ranked_sets = [
            np.sort(shingles)
            for shingles in np.split(
                frequency_ranks[codes],
                lengths_to_offsets([len(shingles) for shingles in sets])[1:-1],
            )
        ]

        inverted_index = defaultdict(int)
        members = defaultdict(int)
        parents = {}
        in_current_set = np.zeros(len(frequencies), bool)

        def find_root(label: int) -> int:
            while label in parents:
                parents[label] = parents.get(parents[label], parents[label])
                label = parents[label]
            return label

        for index, shingles in enumerate(ranked_sets):
            prefix = shingles[: len(shingles) * (100 - self.min_percent) // 100 + 1]
            candidates = 0
            for shingle in prefix[prefix >= first_shared_rank].tolist():
                inverted_index[shingle] |= 1 << index
                candidates |= inverted_index[shingle]
            root = find_root(labels[index])
            members[root] |= 1 << index
            in_current_set[shingles] = True
            while candidates := candidates & ~members[root]:
                candidate = candidates.bit_length() - 1
                candidates ^= 1 << candidate
                overlap = np.count_nonzero(in_current_set[ranked_sets[candidate]])
                if 100 * overlap >= self.min_percent * (
                    len(shingles) + len(ranked_sets[candidate]) - overlap
                ):
                    new_root = parents[root] = find_root(labels[candidate])
                    members[new_root] |= members.pop(root)
                    root = new_root
            in_current_set[shingles] = False
        return [(label, find_root(label)) for label in list(parents)]

    def _odd_factors(self, count: int) -> np.ndarray:
        return np.random.PCG64(self.seed).random_raw(count) | np.uint64(1)


def _permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a view of the circulant one, where row p holds p's value at each shift."""
    rng = np.random.RandomState(seed)
    initial, circulant = (
        rng.permutation(np.arange(1 << _POSITION_BITS, dtype=np.uint32))
        for _ in range(2)
    )
    return initial, sliding_window_view(
        np.concatenate([circulant, circulant[: coordinates - 1]]), coordinates
    )
