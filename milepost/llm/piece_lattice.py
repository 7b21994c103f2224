"""Segmentation lattice for a SentencePiece vocabulary, with Viterbi and N-best A* search."""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from milepost.llm.kernels import lengths_to_offsets

_SPACE_MARK = "▁"
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
# Scores are quantized to this step so that sums are exact and equivalent paths tie exactly.
_SCORE_STEP = 2.0**-20
# Score of the first BPE merge. Large enough to distinguish late merges, small enough for exact sums on long texts.
_FIRST_MERGE_SCORE = 2.0**14


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with a byte-level trie of its pieces.

    `no_piece` is a sentinel id one past the last piece, with a score of negative infinity. ``trie[n]`` is the edge to
    node n + 1, encoded as ``256 * parent + byte``. ``is_joined[256 * a + b]`` is true if a piece may contain byte a
    followed by byte b.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    unknown_id: int
    byte_pieces: np.ndarray
    trie: pd.Index
    piece_at: np.ndarray
    is_joined: np.ndarray

    @property
    def no_piece(self) -> int:
        return len(self.surfaces)


def load_piece_model(path: str) -> PieceModel:
    """Read a lossless model: one with byte fallback that puts a space before a text and changes nothing else.

    A unigram model's scores are log-probabilities and are taken as they are. A BPE model only ranks its merges, so
    a piece scores by the merges that build it. The best path is then nearly always, but not always, the one that
    applying the merges in order would give, and the next best ones leave out or exchange late merges.
    """
    processor = SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    byte_pieces = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(processor.is_byte, byte_pieces)) or processor.normalize(
        "Ａ  b\n"
    ) != " Ａ  b\n".replace(" ", _SPACE_MARK):
        raise ValueError(
            f"{path} lacks byte fallback or normalises texts, so it cannot give them back unchanged"
        )

    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece for piece in ids if not any(check(piece) for check in special_checks)
    ]
    surfaces = {
        piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
        for piece in normal_ids
    }
    trie, piece_at, is_joined = _build_piece_trie(surfaces, no_piece=len(ids))
    surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)}
    surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()

    scores = np.array([processor.get_score(piece) for piece in ids])
    if (scores[normal_ids] % 1 == 0).all():
        ranked_ids = sorted(normal_ids, key=lambda piece: -scores[piece])
        scores[ranked_ids] = _compute_merge_scores(
            [surfaces[piece] for piece in ranked_ids]
        )
    scores[byte_pieces] = scores[normal_ids].min()
    scores = np.append(np.round(scores / _SCORE_STEP) * _SCORE_STEP, -np.inf)
    surfaces_by_id = [surfaces.get(piece, b"") for piece in ids]
    return PieceModel(
        surfaces_by_id,
        scores,
        processor.unk_id(),
        np.array(byte_pieces),
        trie,
        piece_at,
        is_joined,
    )


def _compute_merge_scores(ranked_pieces: list[bytes]) -> list[float]:
    """Score BPE pieces, given in merge order, as their own merge score plus the scores of the two merged parts.

    Merge scores follow the inverse square of the rank, so an early merge outweighs the later ones it conflicts with.
    Pieces not produced by a merge, such as single characters, score 0.
    """
    scores = {}
    for rank, piece in sorted(
        enumerate(ranked_pieces, 1), key=lambda entry: len(entry[1])
    ):
        merge_score = (
            math.ceil(_FIRST_MERGE_SCORE / rank**2 / _SCORE_STEP) * _SCORE_STEP
        )
        splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
        candidates = (
            scores[left] + scores[right] + merge_score
            for left, right in splits
            if left in scores and right in scores
        )
        scores[piece] = max(candidates, default=0.0)
    return [scores[piece] for piece in ranked_pieces]


def _build_piece_trie(
    surfaces: dict[int, bytes], no_piece: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    children = {}
    terminals = {}
    is_joined = np.zeros((256, 256), bool)
    # Never split before a UTF-8 continuation byte.
    is_joined[:, 0x80:0xC0] = True
    for piece, surface in surfaces.items():
        node = 0
        for byte in surface:
            node = children.setdefault(256 * node + byte, len(children) + 1)
        terminals[node] = piece
        is_joined[list(surface[:-1]), list(surface[1:])] = True
    piece_at = np.array(
        [terminals.get(node, no_piece) for node in range(len(children) + 1)],
        np.min_scalar_type(no_piece),
    )
    return pd.Index(list(children)), piece_at, is_joined.ravel()


class Lattice:
    """Concatenated lattices of many short text segments, so that each step is vectorized across segments.

    Segment i spans nodes ``firsts[i]`` to ``lasts[i]``, one byte per node. ``arcs[k, node]`` is the piece of k + 1
    bytes ending at that node. ``forward[node]`` is the Viterbi score of the best path from the start of the segment.
    """

    def __init__(self, model: PieceModel, data: np.ndarray, offsets: np.ndarray):
        self.model = model
        self.firsts = offsets[:-1] + np.arange(len(offsets) - 1)
        self.lasts = self.firsts + np.diff(offsets)
        self.arcs = _build_arcs(model, np.insert(data, offsets, _SEPARATOR))
        self.forward = np.zeros(self.arcs.shape[1])
        self._lengths = np.arange(1, len(self.arcs) + 1)[:, None]

        nodes, end_nodes = self.firsts, self.lasts
        for depth in range(1, np.diff(offsets).max(initial=0) + 1):
            is_active = nodes < end_nodes
            nodes = nodes[is_active] + 1
            end_nodes = end_nodes[is_active]
            self.forward[nodes] = self._scores_by_arc(nodes, depth).max(axis=0)

    def _scores_by_arc(
        self, nodes: np.ndarray, max_length: int | None = None
    ) -> np.ndarray:
        prefix_scores = self.forward.take(
            nodes - self._lengths[:max_length], mode="clip"
        )
        return prefix_scores + self.model.scores.take(
            self.arcs[:max_length].take(nodes, axis=1)
        )

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened piece ids of all best paths, their offsets, and their margins over the second best.

        The heuristic is exact, so the backward search finds the best path greedily and needs no priority queue.
        """
        best_pieces = np.full(len(self.forward), -1, np.int32)
        margins = np.full(len(self.firsts), np.inf)
        n_pieces = np.zeros(len(self.firsts), int)
        segments = np.arange(len(self.firsts))
        nodes = self.lasts
        while nodes.size:
            scores = self._scores_by_arc(nodes)
            arcs = scores.argmax(axis=0)
            scores[arcs, np.arange(len(nodes))] = -np.inf
            margins[segments] = np.minimum(
                margins[segments], self.forward[nodes] - scores.max(axis=0)
            )
            best_pieces[nodes] = self.arcs[arcs, nodes]
            n_pieces[segments] += 1
            nodes = nodes - arcs - 1
            is_active = nodes > self.firsts[segments]
            segments = segments[is_active]
            nodes = nodes[is_active]
        return best_pieces[best_pieces >= 0], lengths_to_offsets(n_pieces), margins

    def ranked_paths(
        self, segments: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through the sequence of segments, best first, as (score loss, piece ids per segment).

        Runs A* backwards from the last node. A partial path's priority is its own score plus the Viterbi score of its
        current node. This heuristic is exact, so complete paths are yielded in score order. Ties are broken in LIFO
        order, which favours a shorter final piece, consistent with left-to-right merging.
        """
        start_nodes = self.firsts[segments].tolist()
        end_nodes = self.lasts[segments].tolist()
        *prefix_scores, best_score = accumulate(
            self.forward[end_nodes].tolist(), initial=0.0
        )
        forward = self.forward.item
        piece_score = self.model.scores.item
        no_piece = self.model.no_piece
        queue = [(0.0, 0, len(end_nodes) - 1, end_nodes[-1], 0.0, None)]
        tie_breaker = count(-1, -1)
        while queue:
            loss, _, segment, node, score, tail = heapq.heappop(queue)
            if node == start_nodes[segment]:
                if not segment:
                    yield loss, _backtrack_pieces(tail, len(end_nodes))
                    continue
                segment, node = segment - 1, end_nodes[segment - 1]
            for length, piece in zip(
                count(len(self.arcs), -1), self.arcs[::-1, node].tolist()
            ):
                if piece != no_piece:
                    new_score = score + piece_score(piece)
                    loss = best_score - (
                        prefix_scores[segment] + forward(node - length) + new_score
                    )
                    heapq.heappush(
                        queue,
                        (
                            loss,
                            next(tie_breaker),
                            segment,
                            node - length,
                            new_score,
                            (segment, piece, tail),
                        ),
                    )


def _build_arcs(model: PieceModel, data: np.ndarray) -> np.ndarray:
    """Build arcs by traversing the trie from all positions at once. Out-of-vocabulary characters get byte fallback."""
    positions = np.flatnonzero(data != _SEPARATOR)
    matches = []
    nodes = np.zeros_like(positions)
    while positions.size:
        nodes = model.trie.get_indexer(256 * nodes + data[positions]) + 1
        in_trie = np.flatnonzero(nodes)
        positions = positions[in_trie]
        nodes = nodes[in_trie]
        matches.append((positions, model.piece_at[nodes]))
        positions = positions + 1

    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    widths = np.diff(char_starts, append=len(data))
    arcs = np.full(
        (max(len(matches) - 1, widths.max()), len(data)),
        model.no_piece,
        model.piece_at.dtype,
    )
    for arc, (positions, pieces) in zip(arcs, matches):
        arc[positions] = pieces
    needs_fallback = np.repeat(
        arcs[widths - 1, char_starts + widths - 1] == model.no_piece, widths
    )
    arcs[0, needs_fallback] = model.byte_pieces[data[needs_fallback]]
    return arcs


def _backtrack_pieces(tail: tuple | None, n_segments: int) -> list[list[int]]:
    pieces = [[] for _ in range(n_segments)]
    while tail:
        segment, piece, tail = tail
        pieces[segment].append(piece)
    return pieces
