"""SentencePiece N-best encoding of full texts, and decoding.

Texts are split into segments wherever no piece can span two adjacent bytes, which is usually at word boundaries.
Forward Viterbi scores are computed once per distinct segment in a block of texts. A text's N best paths can differ
from its best path only in the N - 1 segments with the smallest margin over their second-best path, so the backward A*
search is restricted to those and remains exact. No shuffle is needed, and the vocabulary is serialized with the job.
"""

from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    get,
    inline,
    reverse,
    size,
)

from milepost.functions import ColumnOrName
from milepost.llm.kernels import apply_kernel, apply_text_kernel, lengths_to_offsets
from milepost.llm.piece_lattice import Lattice, PieceModel

_PIECE_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "piece_ids": _PIECE_IDS_TYPE}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "piece_ids": _PIECE_IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
    }
)

# Larger blocks have a higher share of repeated words, so they benefit more from deduplication.
_BLOCK_BYTES = 1 << 21


def with_piece_encodings(
    documents: DataFrame, model: PieceModel, n_best: int = 4
) -> DataFrame:
    """Add the ``piece_ids`` and ``score`` of each text's best segmentation, and the next best as ``alternatives``.

    There are up to `n_best` - 1 alternatives, best first, each with a ``score`` and ``edits``. An edit replaces the ids
    in [``start``, ``end``) with its own ``piece_ids``. Use `piece_ids_at_rank` to reconstruct an alternative.

    Texts are never truncated, and ties are broken deterministically. Empty text has no pieces, and null text yields
    nulls. All rows are preserved, including duplicates, and existing columns with the same names are replaced.
    Only the ``text`` column is read, and empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("Expected at least one segmentation")
    encoding = apply_text_kernel(
        partial(encode_block, model, n_best), "text", _ENCODING_TYPE, _BLOCK_BYTES
    )
    return documents.drop(*_ENCODING_TYPE.names).select("*", inline(array(encoding)))


def piece_ids_at_rank(rank: int) -> Column:
    """Return the ids of the segmentation at 0-based `rank` in `with_piece_encodings` output, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["piece_ids"],
            F.slice(ids, edit["end"] + 1, size(ids)),
        )

    if rank == 0:
        return col("piece_ids")
    return aggregate(
        reverse(get("alternatives", rank - 1)["edits"]), "piece_ids", apply_edit
    )


def decode_piece_ids(piece_ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. Every segmentation round-trips exactly, and a null array returns null.

    Control pieces are dropped, null and out-of-range ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    surfaces = pa.array(model.surfaces, pa.binary())
    unknown_id = model.unknown_id

    def decode(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        pieces = surfaces.take(
            np.where((flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, unknown_id)
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), b""
        ).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
        return pa.array(texts, pa.string(), mask=ids.is_null())

    return apply_kernel(decode, piece_ids, pa.string())


def encode_block(model: PieceModel, n_best: int, texts: pa.Array) -> pa.Array:
    """Encode a block of texts into a struct array of the columns added by `with_piece_encodings`."""
    segments, first_segments = _split_into_segments(model, texts)
    distinct = segments.dictionary
    segment_ids = segments.indices.to_numpy()
    offsets = lengths_to_offsets(pc.binary_length(distinct).to_numpy())
    lattice = Lattice(
        model,
        np.frombuffer(distinct.buffers()[2] or b"", np.uint8, offsets[-1]),
        offsets,
    )
    pieces, piece_offsets, margins = lattice.best_paths()
    paths = pa.ListArray.from_arrays(piece_offsets, pieces).take(segment_ids)
    ids = paths.values.to_numpy()
    starts = paths.offsets.to_numpy()
    best_scores = lattice.forward[lattice.lasts]

    def find_alternatives(first: int, stop: int, score: float) -> list[tuple]:
        if first == stop or n_best == 1:
            return []
        candidates = first + np.sort(
            np.argsort(margins[segment_ids[first:stop]], kind="stable")[: n_best - 1]
        )
        spans = [
            (int(starts[i] - starts[first]), int(starts[i + 1] - starts[first]))
            for i in candidates
        ]
        (_, best_path), *other_paths = islice(
            lattice.ranked_paths(segment_ids[candidates]), n_best
        )
        return [
            (
                score - loss,
                [
                    (*span, new)
                    for span, old, new in zip(spans, best_path, path)
                    if new != old
                ],
            )
            for loss, path in other_paths
        ]

    text_bounds = list(pairwise(first_segments.tolist()))
    scores = [best_scores[segment_ids[first:stop]].sum() for first, stop in text_bounds]
    alternatives = pa.array(
        [
            find_alternatives(*bounds, score)
            for bounds, score in zip(text_bounds, scores)
        ],
        _ALTERNATIVES_TYPE,
    )
    columns = [
        pa.ListArray.from_arrays(starts[first_segments], ids),
        pa.array(scores, pa.float64()),
        alternatives,
    ]
    return pa.StructArray.from_arrays(
        columns, fields=list(_ENCODING_TYPE), mask=texts.is_null()
    )


def _split_into_segments(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the segments of all texts as one dictionary-encoded array, and the index of each text's first segment."""
    prefixed = [
        b" " + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in prefixed])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.is_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return segments.dictionary_encode(), np.searchsorted(boundaries, text_offsets)
