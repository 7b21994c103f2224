"""Compute MinHash signatures and merge their posting lists within a tile of bounded size."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from milepost.llm.kernels import lengths_to_offsets, concat_ranges
from milepost.llm.words import WHITESPACE, mix64, hash_shingles, split_words

SHINGLES_TYPE = pa.list_(pa.int64())
SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "signature": pa.list_(pa.int64()),
    }
)

_COORDINATE_BITS = 8
_SHINGLE_BATCH_SIZE = 512


class MinHash:
    """Similarity threshold and MinHash signatures for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `min_percent`. Their signatures collide in each coordinate with probability equal to that similarity, so
    `min_collisions` is set to the highest value that keeps the false negative rate below `max_miss` for a pair exactly
    at the threshold. The default is 71 of 128, for which the rate is already below 1e-9 at a similarity of 0.8.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        min_percent: int = 75,
        coordinates: int = 128,
        max_miss: float = 1e-6,
    ):
        if (
            shingle_words < 1
            or not 0 < min_percent <= 100
            or not 0 < coordinates <= 1 << _COORDINATE_BITS
        ):
            raise ValueError(
                "Expected shingles of 1 word or more, 1 to 100 percent and 1 to 256 coordinates"
            )
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        p = min_percent / 100
        binomial_pmf = (
            comb(coordinates, n) * p**n * (1 - p) ** (coordinates - n)
            for n in range(coordinates)
        )
        self.min_collisions = sum(cdf <= max_miss for cdf in accumulate(binomial_pmf))
        if not self.min_collisions:
            raise ValueError(
                f"{coordinates} coordinates are too few to find a similarity of {min_percent} percent"
            )
        self._coordinates = np.arange(coordinates, dtype=np.uint64)
        self._permutations = mix64(self._coordinates)[:, None] | 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text with too few words forms a single shingle."""
        words = split_words(texts, WHITESPACE)
        fingerprints = words.fingerprints()
        hashes_by_text = (
            fingerprints[start:stop] for start, stop in pairwise(words.firsts)
        )
        return [
            (
                _sorted_unique(
                    hash_shingles(hashes, min(len(hashes), self.shingle_words))
                )
                if hashes.size
                else hashes
            )
            for hashes in hashes_by_text
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return `shingle_sets` as an Arrow array of `SHINGLES_TYPE`."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            SHINGLES_TYPE,
        )

    def signature(self, shingle_set: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty set. Each token packs a minimum hash value with its coordinate index."""
        batches = (
            shingle_set[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(shingle_set), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = np.minimum.reduce(
            [(self._permutations * batch).min(axis=1) for batch in batches]
        )
        return (min_hashes << _COORDINATE_BITS | self._coordinates).view(np.int64)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_TYPE` struct per text. The digest and signature are null for an empty shingle set."""
        sketches = [
            (
                (
                    len(shingles),
                    hashlib.sha256(shingles).digest()[:16],
                    self.signature(shingles),
                )
                if shingles.size
                else (0, None, None)
            )
            for shingles in self.shingle_sets(texts)
        ]
        return pa.array(sketches, SKETCH_TYPE)

    def links_in_tile(self, tile: pa.Table) -> pa.Table:
        """Return verified edges (``a``, ``b``) forming a spanning forest of the tile's near duplicates.

        Each row has a ``node``, its ``text``, the ``tokens`` it is indexed under and its current ``component``.
        If any rows are ``visiting``, only pairs of a visiting and a non-visiting row are compared.
        """
        tile = tile.sort_by([("visiting", "ascending"), ("node", "ascending")])
        pairs = np.array(list(self._merge_lists(tile)), np.int64).reshape(-1, 2)
        return pa.table(
            {"a": tile["node"].take(pairs[:, 0]), "b": tile["node"].take(pairs[:, 1])}
        )

    def _merge_lists(self, tile: pa.Table) -> Iterator[tuple[int, int]]:
        shingle_sets = self.shingle_sets(tile["text"].combine_chunks())
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        full_sets = _FullSets.of(shingle_sets)
        components = tile["component"].to_numpy().copy()
        tokens = tile["tokens"].to_pylist()
        n_indexed = tile["visiting"].to_pylist().count(False)
        posting_lists = _build_posting_lists(tokens[:n_indexed])

        for row in range(n_indexed if n_indexed < len(tile) else 1, len(tile)):
            shares_token = np.zeros(len(tile), bool)
            for token in posting_lists.keys() & tokens[row]:
                shares_token[posting_lists[token]] = True
            matched_rows = np.flatnonzero(
                shares_token[:row] & (components[:row] != components[row])
            )
            # Count collisions from the signatures to avoid scanning the long posting lists outside the prefix.
            collisions = np.count_nonzero(
                signatures[matched_rows] == signatures[row], axis=1
            )
            candidates = matched_rows[np.argsort(-collisions)][
                : np.count_nonzero(collisions >= self.min_collisions)
            ]
            # Verify the top candidate first: in a near-duplicate cluster, one match makes the other checks redundant.
            for batch in (candidates[:1], candidates[1:]):
                for other in full_sets.similar(
                    row, batch[components[batch] != components[row]], self.min_percent
                ):
                    if components[other] != components[row]:
                        components[components == components[row]] = components[other]
                        yield row, other


@dataclass(frozen=True)
class _FullSets:
    """Complete shingle sets encoded as dense integer ids, for one-to-many intersections."""

    members: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    is_marked: np.ndarray

    @classmethod
    def of(cls, shingle_sets: list[np.ndarray]) -> "_FullSets":
        vocabulary, members = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        return cls(
            members, lengths_to_offsets(sizes), sizes, np.zeros(len(vocabulary), bool)
        )

    def similar(self, row: int, candidates: np.ndarray, min_percent: int) -> np.ndarray:
        if not candidates.size:
            return candidates
        query_set = self.members[self.offsets[row] : self.offsets[row + 1]]
        sizes = self.sizes[candidates]
        self.is_marked[query_set] = True
        is_shared = self.is_marked[
            self.members[concat_ranges(self.offsets[candidates], sizes)]
        ]
        self.is_marked[query_set] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * n_shared >= min_percent * (len(query_set) + sizes - n_shared)
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]


def _build_posting_lists(tokens_by_row: list[list[int]]) -> dict[int, np.ndarray]:
    posting_lists = defaultdict(list)
    for row, tokens in enumerate(tokens_by_row):
        for token in tokens:
            posting_lists[token].append(row)
    return {token: np.array(rows) for token, rows in posting_lists.items()}
