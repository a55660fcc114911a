"""A keyed, table-free permutation of 0..size-1 (Black and Rogaway, "Ciphers with arbitrary finite domains")."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from hirefunnel.llm.numerics import splitmix64_mix


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the next even power of two, with cycle walking to keep values below ``size``.

    That domain is less than four times ``size``, so cycle walking takes fewer than four iterations on average.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._network(self._subkeys()))

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._network(self._subkeys()[::-1]))

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _network(self, subkeys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        shift = np.uint64(half_bits)
        mask = np.uint64(2**half_bits - 1)

        def apply_rounds(values: np.ndarray) -> np.ndarray:
            left, right = values >> shift, values & mask
            for subkey in subkeys:
                left, right = right, left ^ (splitmix64_mix(right + subkey) & mask)
            return right << shift | left

        return apply_rounds

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(values).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = permute(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)
