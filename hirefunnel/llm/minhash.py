"""b-bit MinHash (Li and König, 2010): compact signatures for estimating the Jaccard similarity of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from hirefunnel.llm.batches import as_list
from hirefunnel.llm.numerics import binomial_lower_bound, splitmix64_mix

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"

_SHINGLE_BATCH_SIZE = 512
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words, with a Jaccard similarity threshold of ``percent``.

    With the defaults, a pair exactly at the threshold shares no band with probability 5 in 10 million, and is
    rejected by its estimate with probability at most ``estimate_risk``. Both false negative rates fall steeply
    above the threshold. A lower threshold needs fewer rows per band; check :attr:`band_risk`.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    bits: int = 2
    estimate_risk: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words."
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def band_risk(self) -> float:
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set. A text with too few words yields one shingle, and a blank text yields none."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the ``SKETCH_SCHEMA`` columns: shingle count, 128-bit set digest, packed low bits and band keys."""
        shingle_sets = [
            self._hashed_shingles(text)
            for text in as_list(texts.cast(pa.large_binary()))
        ]
        # Rehash so that the low bits of different minima collide only by chance, independently for each hash.
        minima = splitmix64_mix(
            np.array([self._minima(hashes) for hashes in shingle_sets], np.uint64)
            + self._salts
        )
        buckets = (
            minima.reshape(len(shingle_sets), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        low_bits = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        return {
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ],
            "signature": [signature.tobytes() for signature in packed],
            "buckets": list(buckets),
        }

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the similarity of a packed signature to each candidate by counting mismatched b-bit fields."""
        diff_bits = candidates ^ signature
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> np.uint64(shift)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.hashes
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1, dtype=np.int64)
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to remain a candidate."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        return self._corrected(
            binomial_lower_bound(self.hashes, match_prob, self.estimate_risk)
        )

    def _corrected(self, match_count: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for random b-bit collisions between different minima."""
        collision_prob = 2.0**-self.bits
        return (match_count / self.hashes - collision_prob) / (1 - collision_prob)

    @cached_property
    def _salts(self) -> np.ndarray:
        return splitmix64_mix(
            np.arange(1, self.hashes + 1, dtype=np.uint64) * _MULTIPLIER
            + np.uint64(self.seed)
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the odd 32-bit integers."""
        return self._salts.astype(np.uint32) | 1

    def _hashed_shingles(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes * _MULTIPLIER + word_hashes[offset : offset + n_shingles]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def _minima(self, hashes: np.ndarray) -> np.ndarray:
        keys = (hashes >> np.uint64(32)).astype(np.uint32)[:, None] | 1
        minima = np.full(self.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                (keys[start : start + _SHINGLE_BATCH_SIZE] * self._permutations).min(
                    axis=0
                ),
                out=minima,
            )
        return minima
