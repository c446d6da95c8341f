"""Speculative byte-pair encoding (BPE) of words, with verification.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap greedy longest-match tokenisation
can therefore be verified pair by pair. Only words with an invalid pair fall back to step-by-step merging.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tiffin.llm.arrays import to_list_array, offsets_to_segment_ids

_NONE = -1


class MergeTable:
    """BPE merge rules for a vocabulary of `vocab_size` ids, given as (left, right, merged) in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], vocab_size: int):
        self._size = vocab_size
        self._steps = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        }
        self._left, self._right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(self._left * vocab_size + self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(vocab_size, _NONE)
        self._made_at[merged] = ranks
        max_input_rank = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (
            not len(merges)
            or (self._made_at[merged] != ranks).any()
            or (max_input_rank >= ranks).any()
        ):
            raise ValueError(
                "There must be merges, each of which makes a new token out of tokens made before it"
            )
        self._build_trie(merges, self._stay_apart(self._left, self._right, ranks))

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]], reachable_mask: np.ndarray
    ) -> None:
        """Build a trie of the tokens that encode to themselves. Node i < vocab_size represents base symbol i."""
        token_symbols = {
            symbol: (symbol,)
            for symbol in np.flatnonzero(self._made_at == _NONE).tolist()
        }
        edges: dict[int, int] = {}
        token_by_node = {}
        for (left, right, merged), is_reachable in zip(merges, reachable_mask):
            if is_reachable and left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[merged] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                token_by_node[node] = merged
        self._edges = pd.Index(edges, dtype=np.int64)
        self._token_at = np.full(self._size + len(edges), _NONE)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode each word's base symbol ids as BPE token ids."""
        tokens, token_offsets = self.propose(symbols, offsets)
        failed_words = self.failing_words(tokens, token_offsets)
        reencoded = [
            self.merge_exactly(symbols[offsets[word] : offsets[word + 1]].tolist())
            for word in failed_words
        ]
        proposed = to_list_array(tokens.astype(np.int32), token_offsets)
        take_indices = np.arange(len(proposed))
        take_indices[failed_words] = len(proposed) + np.arange(len(failed_words))
        return pa.concat_arrays([proposed, pa.array(reencoded, proposed.type)]).take(
            take_indices
        )

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise all words by greedy longest match. The trie traversal is vectorised over all start positions."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(symbols))
        longest_match = symbols.copy()
        match_end = starts + 1
        nodes, depth = symbols, 1
        while len(starts):
            within_word = starts + depth < word_end[starts]
            starts = starts[within_word]
            edges = self._edges.get_indexer(
                nodes[within_word] * self._size + symbols[starts + depth]
            )
            starts = starts[edges != _NONE]
            nodes = edges[edges != _NONE] + self._size
            depth = depth + 1
            tokens = self._token_at[nodes]
            match_starts = starts[tokens != _NONE]
            longest_match[match_starts], match_end[match_starts] = (
                tokens[tokens != _NONE],
                match_starts + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        cursors = offsets[:-1][np.diff(offsets) > 0]
        while len(cursors):
            is_token_start[cursors] = True
            next_starts = match_end[cursors]
            cursors = next_starts[next_starts < word_end[cursors]]
        token_starts = np.flatnonzero(is_token_start)
        return longest_match[token_starts], np.searchsorted(token_starts, offsets)

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words containing an adjacent token pair that BPE would not produce."""
        word_ids = offsets_to_segment_ids(offsets)
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_compatible = self._stay_apart(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), len(self._pairs)),
        )
        return np.unique(word_ids[pair_starts[~is_compatible]])

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below `rank_limit`.

        The merges that produced the tokens are undone in reverse rank order. At each step, the two subtokens at
        the boundary must not merge earlier than the merge just undone. For equal ranks, the leftmost applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            is_compatible[pending] = (boundary_rank == _NONE) | (
                boundary_rank >= rank_limit
            )
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            is_active = is_compatible[pending] & (
                np.maximum(left_rank, right_rank) != _NONE
            )
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[is_active]
            left = np.where(undo_left, self._right[left_rank], left)[is_active]
            right = np.where(undo_left, right, self._left[right_rank])[is_active]
            pending = pending[is_active]
        return is_compatible

    def merge_exactly(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word in rank order. A heap keeps this near linear even for very long words."""
        tokens = [_NONE, *symbols, _NONE]
        get_merge = self._steps.get
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (merge, pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if (merge := get_merge(pair))
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_merge((tokens[pos], tokens[right_pos])) is merge:
                tokens[pos], tokens[right_pos] = merge[1], _NONE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for left_pos in (prev_pos[pos], pos):
                    if next_merge := get_merge(
                        (tokens[left_pos], tokens[next_pos[left_pos]])
                    ):
                        heapq.heappush(heap, (next_merge, left_pos))
        return [token for token in tokens if token != _NONE]
