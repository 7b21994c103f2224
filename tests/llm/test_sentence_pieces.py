import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import array
from sentencepiece import SentencePieceProcessor

from milepost.llm.piece_lattice import load_piece_model
from milepost.llm.queries import piece_encodings
from milepost.llm.sentence_pieces import (
    decode_piece_ids,
    encode_block,
    piece_ids_at_rank,
    with_piece_encodings,
)
from milepost.llm.tables import PIECE_MODEL_FILE, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))


def brute_force_best_scores(model, text: str, n_best: int) -> list[float]:
    """Return the n-best segmentation scores using exhaustive dynamic programming over all prefixes of the text."""
    fallback_ids = set(model.byte_pieces.tolist()) | {model.unknown_id}
    piece_scores = {
        piece.decode(): model.scores[i]
        for i, piece in enumerate(model.surfaces)
        if i not in fallback_ids
    }
    text, top_scores = f" {text}", [[0.0]]
    for character in set(text) - piece_scores.keys():
        piece_scores[character] = sum(
            model.scores[model.byte_pieces[byte]] for byte in character.encode()
        )
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - 16, 0), end)
            if text[start:end] in piece_scores
        ]
        scores = [
            prev_score + piece_scores[text[start:end]]
            for start in starts
            for prev_score in top_scores[start]
        ]
        top_scores.append(sorted(scores, reverse=True)[:n_best])
    return top_scores[-1]


def list_segmentations(encoding: dict) -> list[list[int]]:
    paths = [encoding["piece_ids"]]
    for alternative in encoding["alternatives"]:
        paths.append(list(encoding["piece_ids"]))
        for edit in reversed(alternative["edits"]):
            paths[-1][edit["start"] : edit["end"]] = edit["piece_ids"]
    return paths


def write_unigram_model(
    path: Path, scores: dict[str, float], byte_fallback: bool = True
) -> str:
    """Write a unigram model with synthetic scores in SentencePiece's protobuf format and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    normalizer_spec = b"\x18\x01\x20\x00"
    path.write_bytes(
        b"".join(
            [*pieces, encode_field(2, trainer_spec), encode_field(3, normalizer_spec)]
        )
    )
    return str(path)


@pytest.mark.parametrize("n_best", [1, 2, 12])
def test_n_best_segmentations_are_exact_distinct_and_lossless(
    model, sample_rows, n_best
):
    texts = [text for _, text in sample_rows[:8]] + [
        "a",
        "a" * 300,
        "the " * 50,
        " " * 70,
        EDGE_CASE_ROWS[11][1],
    ]
    for text, encoding in zip(
        texts, encode_block(model, n_best, pa.array(texts)).to_pylist()
    ):
        paths = list_segmentations(encoding)
        scores = [
            candidate["score"] for candidate in (encoding, *encoding["alternatives"])
        ]
        assert (
            scores
            == brute_force_best_scores(model, text, n_best)
            == [model.scores[path].sum() for path in paths]
        )
        assert len(set(map(tuple, paths))) == len(paths)
        assert {
            b"".join(model.surfaces[piece_id] for piece_id in path).decode()
            for path in paths
        } == {f" {text}"}


def test_unigram_n_best_matches_sentencepiece(tmp_path):
    rng = random.Random(0)
    pieces = [
        "▁",
        *"abcd",
        "▁a",
        "▁b",
        "▁c",
        "ab",
        "bc",
        "cd",
        "da",
        "▁ab",
        "abc",
        "bcd",
        "▁cda",
        "dab",
        "abcd",
    ]
    path = write_unigram_model(
        tmp_path / "unigram.model", {piece: -rng.uniform(1, 9) for piece in pieces}
    )
    texts = ["abcd", "abc cda", "bcdab", "ab é cd"]
    actual = encode_block(load_piece_model(path), 5, pa.array(texts)).to_pylist()
    processor = SentencePieceProcessor(model_file=path)
    assert list(map(list_segmentations, actual)) == [
        processor.nbest_encode(text, nbest_size=5) for text in texts
    ]


def test_bpe_segmentation_matches_sentencepiece_for_nearly_all_words(
    model, sample_rows
):
    words = [word for _, text in sample_rows for word in text.split()]
    actual = encode_block(model, 1, pa.array(words)).field("piece_ids").to_pylist()
    expected = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    ).encode(words)
    assert sum(
        actual_ids == expected_ids for actual_ids, expected_ids in zip(actual, expected)
    ) >= 0.99 * len(words)


def test_merge_ties_are_broken_left_to_right(model):
    texts = ["z" * 5, "x " + "!" * 5, "x " + "?" * 5, "x " + "|" * 5]
    actual = encode_block(model, 3, pa.array(texts)).field("piece_ids").to_pylist()
    assert actual == SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    ).encode(texts)


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        load_piece_model(
            write_unigram_model(
                tmp_path / "lossy.model", {"a": -1.5}, byte_fallback=False
            )
        )


def test_sample_corpus_round_trips_in_spark_and_sentencepiece(
    spark, sample_tables, sample_rows
):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    texts = dict(sample_rows)
    rows = piece_encodings(spark, sample_tables).toArrow().to_pylist()
    assert {row["doc_id"]: processor.decode(row["piece_ids"]) for row in rows} == texts
    assert all(row["decodes_exactly"] for row in rows)
    bpe_piece_count = sum(map(len, processor.encode(list(texts.values()))))
    assert sum(row["n_pieces"] for row in rows) == pytest.approx(
        bpe_piece_count, rel=0.05
    )


def test_edge_case_rows_round_trip(odd_documents, no_documents, model):
    encoded_df = with_piece_encodings(odd_documents, model)
    assert (
        encoded_df.select("doc_id", decode_piece_ids("piece_ids", model)).collect()
        == EDGE_CASE_ROWS
    )
    assert encoded_df.select("piece_ids", "score", "alternatives").take(2) == [
        (None, None, None),
        ([], 0, []),
    ]
    assert with_piece_encodings(no_documents, model).collect() == []


def test_piece_ids_at_rank_reconstructs_alternative_segmentations(spark, model):
    encoded_df = with_piece_encodings(
        make_documents_df(spark, [(1, "thinor eresh thinor eresh")]), model, n_best=6
    )
    row = encoded_df.withColumn(
        "paths", array(*map(piece_ids_at_rank, range(7)))
    ).first()
    assert row.paths == [*list_segmentations(row.asDict(recursive=True)), None]


def test_decoding_skips_control_pieces_and_replaces_invalid_ids_and_bytes(spark, model):
    word_id = model.surfaces.index(b" the")
    lead_byte_id = int(model.byte_pieces[0xC3])
    ids_df = make_df(
        spark,
        [([1, word_id, 2],), ([word_id, -1, 10**6, None],), ([lead_byte_id],)],
        "ids array<int>",
    )
    texts = [row[0] for row in ids_df.select(decode_piece_ids("ids", model)).collect()]
    assert texts == ["the", "the ⁇  ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"]
