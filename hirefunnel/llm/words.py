"""Vectorized word tokenization and n-gram matching over batches of texts, using collision-free integer codes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirefunnel.llm.numerics import splitmix64_mix


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order. ``codes`` index ``spellings``; ``owners`` index the texts."""

    spellings: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that lies within a single text."""
        count = max(len(self.codes) - width + 1, 0)
        return np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])

    def repeated_windows(self, width: int) -> np.ndarray:
        """Return the start indices of n-grams repeated within a text. Candidates are found by hash, then verified exactly."""
        starts = self.window_starts(width)
        hashes = self.owners[starts].astype(np.uint64)
        word_hashes = splitmix64_mix(self.codes.astype(np.uint64))
        for offset in range(width):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[starts + offset]
            )
        sorted_keys = np.sort(
            hashes >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
        )
        hash_matches = np.flatnonzero(np.diff(sorted_keys >> np.uint64(32)) == 0)
        candidates = sorted_keys[np.union1d(hash_matches, hash_matches + 1)].astype(
            np.uint32
        )

        codes = self.owners[candidates]
        for offset in range(width):
            codes = factorize_pairs(codes, self.codes[candidates + offset])
        return candidates[np.bincount(codes)[codes] > 1]


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based integer code to each distinct ``(first, second)`` pair."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]
