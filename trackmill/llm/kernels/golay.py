"""Fuzzy match keys based on the perfect binary Golay code: every 23-bit word is within 3 bits of a codeword."""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
KEYS_PER_WORD = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CHECK_BITS = 11


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Decode each word and its one-bit neighbours to 12-bit codeword indices, nearest codeword first.

    A word at Hamming distance 3 from its nearest codeword has six. A closer word has one, repeated to fill the row.
    """
    return (
        words[:, None] ^ _build_syndrome_table()[compute_syndromes(words)]
    ) >> _CHECK_BITS


def fuzzy_keys(words: np.ndarray) -> np.ndarray:
    """Return a row of 24-bit keys per word. Words within Hamming distance 1 share at least one key.

    A key is the unordered pair of the word's nearest codeword and a nearby one. Two such words are each
    near the other's nearest codeword, so both produce that pair. Keying on pairs gives far fewer
    false positives than keying on single codewords.
    """
    codewords = nearby_codewords(words)
    return np.minimum(codewords, codewords[:, :1]) << 12 | np.maximum(
        codewords, codewords[:, :1]
    )


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to 4 bits, in ascending Hamming weight."""
    bit_flips = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_flips])
    by_syndrome: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for pattern, syndrome in zip(
        patterns.tolist(), compute_syndromes(patterns).tolist(), strict=True
    ):
        by_syndrome[syndrome].append(pattern)
    return np.array([group * (KEYS_PER_WORD // len(group)) for group in by_syndrome])
