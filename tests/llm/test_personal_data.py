"""Tests for PII detection and redaction. All addresses and numbers are synthetic or well-known test values."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.deobfuscation import PII_PREFILTER_PATTERN, build_default_transducers
from milepost.llm.personal_data import (
    PII_TYPES,
    find_spans,
    redact_personal_data,
    with_personal_data,
)
from milepost.llm.queries import personal_data_report
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support.comparison import assert_same_rows

TRANSDUCERS = build_default_transducers()
FRAGMENTS = [
    *"a@.+-_ (0é１O",
    *"b.c|25|256|1.2.|4111 1111 |com| at | dot |[at]|(.)|one|plus | oh|triple |&commat;|&#1;| arroba | . ".split(
        "|"
    ),
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_unobfuscated_spans_match_brute_force_and_prefilter_has_no_false_negatives(
    text,
):
    spans = find_spans(text, TRANSDUCERS)
    assert [
        span[:3] for span in spans if not span[3]
    ] == brute_force.find_unobfuscated_identifiers(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()
    )


OBFUSCATED_IDENTIFIERS = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)example.org"),
    ("email", "jane dot doe at mail dot example dot net"),
    ("email", "jane_at_example_dot_com"),
    ("email", "jane @ example.com"),
    ("email", "jane @ mail . example . com"),
    ("email", "jane -at- example -dot- com"),
    ("email", "jane (ät) example (Punkt) de"),
    ("email", "jane arroba example punto es"),
    ("email", "jane arobase example point fr"),
    ("email", "&#106;ane&commat;example&#x2E;co&#109;"),
    ("email", "jane%40example.com"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jan\N{CYRILLIC SMALL LETTER IE}@example.com"),
    ("email", "o\N{LATIN SMALL LIGATURE FFI}ce\N{ZERO WIDTH SPACE}@example.com"),
    ("ip", "192[.]0[.]2[.]44"),
    ("ip", "one nine two dot zero dot two dot four four"),
    ("card", "four " + " ".join(["one"] * 15)),
    (
        "card",
        "4111 one-one-one-one 1111 \N{MATHEMATICAL BOLD DIGIT ONE}11\N{ARABIC-INDIC DIGIT ONE}",
    ),
    ("phone", "plus one five five five five five five zero one zero zero"),
    ("phone", "+49 drei null fünf fünf fünf 0100"),
    ("phone", "plus one triple five triple five oh one oh oh"),
    ("phone", "+1 555 555 O1OO"),
]


def test_obfuscated_identifiers_map_to_source_offsets(spark):
    texts = [
        f"😀 one\N{SOFT HYPHEN} note: {identifier}; the end"
        for _, identifier in OBFUSCATED_IDENTIFIERS
    ]
    rows = with_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    actual = [
        [
            (span.kind, row.text[span.start : span.end], span.disguised)
            for span in row.personal_data
        ]
        for row in rows
    ]
    assert actual == [
        [(kind, identifier, True)] for kind, identifier in OBFUSCATED_IDENTIFIERS
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot on the map, or visit us at example.com.",
        "One plus two is three, and version 1.2.3 costs 4111 1111 1111 1112.",
        "Oh, stay-at-home.com will double one day, and at some point AI will know it.",
        "300.1.2.3 is no address and +1 555 is no number. Обычный текст.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text, TRANSDUCERS) == []


def test_word_after_phone_number_is_not_parsed_as_digit():
    assert find_spans("+1 555 555 0100 Un appel suffit.", TRANSDUCERS) == [
        ("phone", 0, 15, False)
    ]


@pytest.mark.parametrize(
    "unit", ["a", "0", "1.", " ", "a@", " at a", "+1 ", "O", " oh", "@a . ", "&#"]
)
def test_detects_identifier_after_long_repetitive_prefix(unit):
    text = unit * 100_000 + "; jane@example.com"
    assert find_spans(text, TRANSDUCERS)[-1] == (
        "email",
        len(text) - 16,
        len(text),
        False,
    )


def test_sample_corpus_report_matches_brute_force(spark, sample_tables, sample_rows):
    expected = []
    for doc_id, text in sample_rows:
        spans = brute_force.find_unobfuscated_identifiers(text)
        labels = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_TYPES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(labels.encode()).hexdigest(), labels, 0)
        )
    assert_same_rows(personal_data_report(spark, sample_tables).collect(), expected)


def test_redaction_merges_overlapping_spans_into_one_placeholder(spark):
    text = "Ask jane dot doe@example.com at 192.0.2.1 or +1 (555) 555-0100."
    assert (
        redact_personal_data(make_documents_df(spark, [(1, text)])).first().text
        == "Ask [EMAIL] at [IP] or [PHONE]."
    )


def test_edge_case_rows_pass_through_unchanged(odd_documents, no_documents):
    assert [
        row.personal_data for row in with_personal_data(odd_documents).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert redact_personal_data(odd_documents).collect() == odd_documents.collect()
    assert redact_personal_data(with_personal_data(no_documents)).collect() == []
