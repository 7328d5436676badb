"""A keyed permutation of the integers in ``[0, bound)``, built on a Feistel network.

The network permutes a power-of-two domain. Cycle walking reapplies it until the value is below the
bound. See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass

_ROUNDS = 10
# Minimum half-block width. A smaller network has too few states to mix well.
_MIN_HALF_BITS = 4


@dataclass(frozen=True, repr=False)
class FeistelCipher:
    """A tweakable cipher: each ``key`` and ``tweak`` pair selects a permutation, or its inverse."""

    key: bytes
    inverse: bool = False

    def permute(self, value: int, bound: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, bound)``. There are no fixed points unless ``bound`` is 1.

        The network defines a secret cyclic order, and each value maps to its successor.
        """
        subkey = hmac.digest(self.key, f"{bound}:{tweak}".encode(), "sha256")
        position = _cycle_walk(value, bound, subkey, range(_ROUNDS))
        successor = (position + (-1 if self.inverse else 1)) % bound
        return _cycle_walk(successor, bound, subkey, range(_ROUNDS)[::-1])

    def permute_fields(
        self, fields: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several fields as one mixed-radix integer, keeping each within its domain."""
        rank = 0
        for field, domain in zip(fields, domains, strict=True):
            rank = rank * len(domain) + domain.index(field)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def _cycle_walk(value: int, bound: int, subkey: bytes, rounds: range) -> int:
    """Apply the network until the value is in range. Reversing ``rounds`` gives the inverse."""
    half_bits = max(_MIN_HALF_BITS, ((bound - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    half_bytes = (half_bits + 7) // 8
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            round_hash = hashlib.shake_256(
                subkey + bytes([round_index]) + right.to_bytes(half_bytes, "big")
            )
            left, right = right, left ^ (
                int.from_bytes(round_hash.digest(half_bytes), "big") & mask
            )
        value = right << half_bits | left
        if value < bound:
            return value
