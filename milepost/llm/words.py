"""Word tokenization and 64-bit word and shingle fingerprints for a block of texts."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from milepost.llm.kernels import lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 constants.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordBatch:
    """Words of several texts in one buffer. Word i is ``data[starts[i]:ends[i]]``; text j starts at word firsts[j]."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, n_chunks)
        positions = np.repeat(self.starts, n_chunks) + chunk_offsets
        widths = np.minimum(np.repeat(self.ends, n_chunks) - positions, 8)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[positions] << (64 - 8 * widths).view(np.uint64)
        return np.add.reduceat(
            mix64(mix64(chunks) + (chunk_offsets + widths).view(np.uint64)),
            lengths_to_offsets(n_chunks)[:-1],
        )

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words from index `start` (inclusive) to `stop` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )


def split_words(texts: pa.Array, separators: bytes) -> WordBatch:
    """Lowercase A-Z and split on runs of `separators` (ASCII, including whitespace). Null text has no words."""
    translation = bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    return WordBatch(
        data,
        starts,
        ends,
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        ),
    )


def hash_shingles(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Return the fingerprint of every shingle of `size` words, indexed by its first word."""
    n_shingles = max(len(fingerprints) - size + 1, 0)
    combined = fingerprints[:n_shingles]
    for step in range(1, size):
        combined = combined * _GOLDEN_RATIO + fingerprints[step : step + n_shingles]
    return mix64(combined)
