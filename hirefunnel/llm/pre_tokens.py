"""Pre-tokenization: split texts into the segments within which BPE merges are applied.

The splits match ``SPLIT_PATTERN``. Whether a match starts at a character depends only on the classes of nearby
characters, so all boundaries in a batch are found with vectorized comparisons instead of one match at a time.
"""

import numpy as np
import pyarrow as pa
import tiktoken

from hirefunnel.llm.batches import from_offsets_and_bytes, to_offsets_and_bytes

# The pre-tokenization regex for the 50k rank files, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to its character class in ``SPLIT_PATTERN``.

    Each Unicode version adds letters and digits, and regex engines differ in the version they support, so the classes
    are read from tiktoken, the engine the rank files target. With a single-byte vocabulary it performs no merges and
    returns only the bytes that a pattern matches. It is never run on documents.
    """
    class_table = np.full(0x110000, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(class_table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            char_class
        )
    return class_table


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def split(texts: pa.Array, class_table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the UTF-8 pre-tokens of all texts, in order, and each text's offset into that array."""
    offsets, data = to_offsets_and_bytes(texts.cast(pa.large_string()))
    code_points = _code_points(data.tobytes())
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
    split_offsets = char_offsets[
        _find_match_starts(code_points, class_table[code_points], is_text_boundary)
    ]
    return from_offsets_and_bytes(
        pa.large_binary(), split_offsets, data
    ), np.searchsorted(split_offsets, offsets)


def _find_match_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of match starts. ``is_text_boundary`` marks the start of each text and the end of the batch."""
    is_start = is_text_boundary.copy()
    is_space = char_classes == _SPACE
    # A run of one character class forms a match, including one leading space if present.
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # A whitespace run excludes its last character unless it ends the text.
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
