"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random
from collections import defaultdict

from milepost.llm.chat import (
    escape_control_tokens,
    format_conversations,
    extract_loss_text,
    unescape_control_tokens,
    with_token_count,
)
from milepost.llm.chat_digests import compute_conversation_digests
from milepost.llm.chat_parts import PART_SCHEMA, make_text_parts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    with_clashing_columns,
)
from tests.support.comparison import assert_same_rows

CONTROL_STRINGS = [
    "<|start|>",
    "<|message|>",
    "<|end|>",
    "<|image|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
]
MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string"


def make_messages_df(spark, rows):
    messages_df = make_df(spark, rows, f"{MESSAGE_SCHEMA}, text string")
    return with_clashing_columns(messages_df).withColumn(
        "parts", make_text_parts("text")
    )


def compute_expected_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append((conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256))
    return digests


def collect_digests(formatted_df):
    return compute_conversation_digests(formatted_df).drop("formatted_chars").collect()


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(
    spark, tokenizer
):
    question = [
        {"type": "text", "text": "Compare 😀 <"},
        {"type": "text", "text": "|image|> with "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "."},
        {"type": "video", "uri": "d"},
    ]
    turns = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    messages_df = make_df(spark, turns, f"{MESSAGE_SCHEMA}, parts array<{PART_SCHEMA}>")

    row = (
        with_token_count(format_conversations(messages_df), tokenizer)
        .withColumn("learned", extract_loss_text())
        .first()
    )

    assert row.text == (
        r"<|start|>user<|message|>Compare 😀 <\|image|> with <|image|><|audio|><|end|>"
        "<|start|>assistant<|message|>See <|document|>.<|document|><|end|>"
    )
    assert [
        (part.uri, row.text[part.start : part.end], part.n_tokens)
        for part in row.attachments
    ] == [
        ("a.png", "<|image|>", 3),
        ("b.wav", "<|audio|>", 38),
        ("c.pdf", "<|document|>", 512),
        ("d", "<|document|>", 256),
    ]
    assert [row.text[span.start : span.end] for span in row.loss_mask] == [
        "See ",
        ".",
    ] and row.learned == "See ."
    texts = ["user", r"Compare 😀 <\|image|> with ", "assistant", "See ", "."]
    assert (
        row.n_tokens
        == sum(len(tokenizer.encode_ordinary(text)) for text in texts)
        + 6
        + 3
        + 38
        + 512
        + 256
    )


def test_escaping_removes_control_tokens_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"<[\\\\|/$\n", "s>", "INST]", "end|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(3000)
    ] + [r"C:\new [x] <b>"]
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select(
            escape_control_tokens("text"),
            unescape_control_tokens(escape_control_tokens("text")),
        )
        .collect()
    )
    assert [unescaped for _, unescaped in rows] == texts
    assert not any(token in escaped for escaped, _ in rows for token in CONTROL_STRINGS)
    assert rows[-1][0] == texts[-1]


def test_sample_conversations_round_trip(corpus):
    formatted_df = format_conversations(
        corpus.conversations.withColumn("parts", make_text_parts("text"))
    )
    assert_same_rows(
        collect_digests(formatted_df),
        compute_expected_digests(corpus.conversations.collect()),
    )


def test_edge_case_and_adversarial_rows_round_trip(spark):
    roles = ["user", "assistant", None]
    rows = [
        (i % 2 or None, turn, roles[i % 3], text)
        for i, (turn, text) in enumerate(EDGE_CASE_ROWS)
    ]
    rows += [
        (2, 0, role, text)
        for text in CONTROL_STRINGS
        for role in (text, "assistant", "assistant")
    ]
    rows += [
        (3, 0, "assistant", "ends in <"),
        (3, 1, "assistant", r"\|starts oddly <\\"),
    ]
    assert_same_rows(
        collect_digests(format_conversations(make_messages_df(spark, rows))),
        compute_expected_digests(rows),
    )


def test_splits_long_conversations_into_bounded_segments(spark, many_tasks):
    rows = [
        (None, min(turn, 300), "assistant", f"answer {min(turn, 300)}")
        for turn in range(1000)
    ]
    rows += [
        (conv_id, turn, "user", "question")
        for conv_id, n_turns in ((1, 64), (2, 65))
        for turn in range(n_turns)
    ]
    formatted_df = format_conversations(make_messages_df(spark, rows), max_turns=64)

    expected = [
        (None, segment, 64 if segment < 15 else 40, False) for segment in range(16)
    ]
    expected += [(1, 0, 64, True), (2, 0, 64, False), (2, 1, 1, False)]
    assert_same_rows(
        formatted_df.select("conv_id", "segment", "n_turns", "is_whole").collect(),
        expected,
    )
    assert_same_rows(collect_digests(formatted_df), compute_expected_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_digests(format_conversations(make_messages_df(spark, []))) == []
