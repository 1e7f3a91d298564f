"""Keyed permutation of the integers below an arbitrary bound, for format-preserving encryption."""

import hashlib
import hmac
import math
from collections.abc import Callable
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """Feistel network over two digits in the smallest base that covers the domain. Set `inverse` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute `value` within the `allowed` integers below `domain_size`. It must belong to that set.

        Each `tweak` selects an independent permutation. Results outside the set are re-encrypted
        (cycle walking), which always terminates because the cycle contains `value`.
        """
        base = math.isqrt(domain_size - 1) + 1
        subkey = hmac.digest(self.key, f"{tweak}:{domain_size:x}".encode(), "sha256")
        while True:
            value = self._rounds(value, base, subkey)
            if value < domain_size and allowed(value):
                return value

    def _rounds(self, value: int, base: int, subkey: bytes) -> int:
        num_bytes = base.bit_length() // 8 + 1
        halves = list(divmod(value, base))
        for round_index in reversed(range(ROUNDS)) if self.inverse else range(ROUNDS):
            target = round_index % 2
            message = (
                subkey + bytes([round_index]) + halves[1 - target].to_bytes(num_bytes)
            )
            round_output = int.from_bytes(
                hashlib.shake_256(message).digest(num_bytes + 8)
            )
            halves[target] = (
                halves[target] + (-round_output if self.inverse else round_output)
            ) % base
        return halves[0] * base + halves[1]
