"""Character-level language models with interpolated Kneser-Ney smoothing, stored as sorted hash arrays.

A batch of n-grams is a matrix of code points with one n-gram per row.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITIONS_AT_ONCE = 2**21

# Normalize control characters to a space and all digits to zero.
_FOLDED = np.arange(sys.maxunicode + 1, dtype=np.uint32)
_FOLDED[: ord(" ")] = ord(" ")
_FOLDED[ord("0") : ord("9") + 1] = ord("0")


class Segment(NamedTuple):
    """Dictionary-encoded n-grams for a contiguous range of positions in a batch of texts."""

    grams: np.ndarray  # distinct n-grams
    occurrences: np.ndarray  # index into `grams` for each position
    texts: np.ndarray  # indices of the texts that overlap this segment
    starts: np.ndarray  # start offset of each of those texts in `occurrences`


class _HashArray(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel:
    """N-gram model where P(c | context) = discounted probability + backoff weight * P(c | shorter context).

    Lower orders use continuation counts: the number of distinct characters that precede an n-gram.
    Each order's discount is estimated from the number of n-grams with counts of one and two.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._orders: list[tuple[_HashArray, _HashArray]] = []
        while ngrams.shape[1]:
            hashes, first_indices, inverse = np.unique(
                _hash_ngrams(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(inverse, counts)
            singletons = np.count_nonzero(counts == 1)
            doubletons = np.count_nonzero(counts == 2)
            discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            probs = _HashArray(hashes, (counts - discount) / totals[context_ids])
            self._orders.insert(
                0,
                (
                    probs,
                    _HashArray(contexts, discount * np.bincount(context_ids) / totals),
                ),
            )
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character."""
        probability = 1 / len(_FOLDED)
        for order, (probs, backoffs) in enumerate(self._orders, 1):
            suffixes, suffix_ids = _deduplicate_ngrams(ngrams[:, -order:])
            discounted = probs.get(_hash_ngrams(suffixes), 0)
            backoff = backoffs.get(_hash_ngrams(suffixes[:, :-1]), 1)
            probability = discounted[suffix_ids] + backoff[suffix_ids] * probability
        return -np.log2(probability)


def iter_segments(texts: Sequence[str], order: int) -> Iterator[Segment]:
    """Yield segments of the n-grams ending at each character. Texts are lowercased and left-padded with spaces."""
    lowered = [text.lower() for text in texts]
    offsets = np.cumsum([0, *map(len, lowered)])
    codes = np.frombuffer(
        (" " * (order - 1)).join(["", *lowered]).encode("utf-32-le"), "<u4"
    )
    for segment_start in range(0, offsets[-1], _POSITIONS_AT_ONCE):
        bounds = np.clip(offsets, segment_start, segment_start + _POSITIONS_AT_ONCE)
        sizes = np.diff(bounds)
        text_ids = np.flatnonzero(sizes)
        start = segment_start + text_ids[0] * (order - 1)
        stop = bounds[-1] + (text_ids[-1] + 1) * (order - 1)
        ngrams, ngram_ids = _deduplicate_ngrams(
            np.lib.stride_tricks.sliding_window_view(
                _FOLDED.take(codes[start:stop]), order
            )
        )
        gap_ids = np.arange(text_ids[0], text_ids[-1])
        padding = (bounds[gap_ids + 1] + gap_ids * (order - 1) - start)[
            :, None
        ] + np.arange(order - 1)
        yield Segment(
            ngrams,
            np.delete(ngram_ids, padding.ravel()),
            text_ids,
            bounds[text_ids] - segment_start,
        )


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_rows = np.empty(len(encoded.dictionary), np.int32)
    unique_rows[inverse] = np.arange(len(ngrams), dtype=np.int32)
    return ngrams[unique_rows], inverse


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _MULTIPLIER
    return hashes
