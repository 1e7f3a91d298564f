"""Exact byte-pair encoding (BPE) merges: the lowest-ranked adjacent pair is merged first, leftmost on ties."""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd

# The vectorized path makes one pass per merge, so its quadratic cost is too high for longer words.
_MAX_VECTORIZED_LENGTH = 64


class Merges:
    """A vocabulary's BPE merge rules, given as (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray) -> None:
        self._pairs = pd.Index(rules[:, 0] << 32 | rules[:, 1])
        self._merged = rules[:, 2]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to the non-empty words delimited by `offsets`. Return token IDs and new offsets."""
        lengths = np.diff(offsets)
        results = [
            (lengths[:0], symbols[:0]),
            *self._in_step(symbols.astype(np.int32), offsets),
        ]
        for word in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            token_ids = self._by_heap(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            results.append((np.full(len(token_ids), word), np.array(token_ids)))
        words, token_ids = map(np.concatenate, zip(*results, strict=True))
        return (
            token_ids[words.argsort(kind="stable")],
            np.r_[0, np.bincount(words, minlength=len(lengths)).cumsum()],
        )

    def _in_step(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Vectorize merges across short words, stored as columns of a matrix that shrinks by one row per merge.

        A word is added when the row count equals its length, and emitted when no rule applies. The rank
        of each adjacent pair is cached, so a merge only looks up the two new pairs it creates.
        """
        lengths = np.diff(offsets)
        no_rule = len(self._merged)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        max_length = int(lengths[lengths <= _MAX_VECTORIZED_LENGTH].max(initial=0))
        words, (tokens, ranks) = np.empty(0, np.int64), np.empty(
            (2, max_length, 0), np.int32
        )
        for length in range(max_length, 0, -1):
            rows = np.arange(length, dtype=np.int32)[:, None]
            new_words = np.flatnonzero(lengths == length)
            words, indices = (
                np.concatenate([words, new_words]),
                offsets[new_words] + rows,
            )
            tokens, ranks = np.hstack([tokens, symbols.take(indices)]), np.hstack(
                [ranks, initial_ranks.take(indices)]
            )
            ranks[-1] = no_rule
            best = (ranks * _MAX_VECTORIZED_LENGTH + rows).min(axis=0)
            finished = best >= no_rule * _MAX_VECTORIZED_LENGTH
            yield np.repeat(words[finished], length), tokens[:, finished].T.ravel()

            words, tokens, ranks, best = (
                array.compress(~finished, axis=-1)
                for array in (words, tokens, ranks, best)
            )
            (rank, row), column = np.divmod(best, _MAX_VECTORIZED_LENGTH), np.arange(
                len(words)
            )
            shift_mask = rows[:-1] > row
            tokens, ranks = (
                matrix[:-1] + np.diff(matrix, axis=0) * shift_mask
                for matrix in (tokens, ranks)
            )
            tokens[row, column] = merged = self._merged[rank]
            # At word boundaries these writes land in the last row, which is reset before it is read.
            ranks[row - 1, column] = self._ranks(tokens[row - 1, column], merged)
            ranks[row, column] = self._ranks(
                merged, tokens[row + 1 - len(tokens), column]
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs without a rule rank last."""
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, len(self._merged), ranks).astype(np.int32)

    def _by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one word using a min-heap and a linked list, where -1 marks the end and deleted symbols."""
        symbols.append(-1)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def get_pair(pos: int) -> int:
            return (
                symbols[pos] << 32 | symbols[next_pos[pos]] if symbols[pos] >= 0 else -1
            )

        def push_pair(pos: int) -> None:
            if (pair := get_pair(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(len(symbols)):
            push_pair(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair == get_pair(pos):
                right = next_pos[pos]
                symbols[pos], symbols[right] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [symbol for symbol in symbols if symbol >= 0]
