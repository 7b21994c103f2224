"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The same detectors run on both the original and the deobfuscated text. Matches found only after deobfuscation
are mapped back to offsets in the original. All detectors run in linear time, and no shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from milepost.functions import ColumnOrName
from milepost.llm.deobfuscation import (
    PII_PREFILTER_PATTERN,
    Transducer,
    build_default_transducers,
    deobfuscate,
)
from milepost.llm.kernels import apply_text_kernel

PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int, bool]


def detect_pii_spans(text: ColumnOrName) -> Column:
    """Return the PII spans in a text as an array of (``kind``, ``start``, ``end``, ``disguised``) structs.

    Offsets are in code points of the original text, end exclusive. Spans are sorted by start, kind (in `PII_TYPES`
    order) and end, and may overlap. Texts are never truncated, and a null or empty text yields an empty array.
    """
    transducers = build_default_transducers()

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan(texts, transducers)], _SPANS_TYPE)

    return apply_text_kernel(detect_batch, text, _SPANS_TYPE)


def redact_text(text: ColumnOrName) -> Column:
    """Replace each PII span with a tag such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and take the tag of the first span.
    """
    transducers = build_default_transducers()

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _replace_spans_with_tags(text, spans)
                for text, spans in _scan(texts, transducers)
            ],
            pa.string(),
        )

    return apply_text_kernel(redact_batch, text, pa.string())


def with_personal_data(documents: DataFrame) -> DataFrame:
    """Add or overwrite a ``personal_data`` column with `detect_pii_spans`, preserving all rows, including duplicates.

    Only ``text`` is read, so other columns may be null. Empty input returns no rows.
    """
    return documents.withColumn("personal_data", detect_pii_spans("text"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Redact PII in ``text``, preserving all other columns and all rows, including duplicates."""
    return documents.withColumn("text", redact_text("text"))


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Find the PII spans in a single text, both as written and after deobfuscation by `transducers`."""
    plain_spans = set(_iter_pii_matches(text))
    deobfuscated = deobfuscate(text, transducers)
    all_spans = set(plain_spans)
    if deobfuscated.text != text:
        all_spans.update(
            (pii_type, *deobfuscated.source_span(*span))
            for pii_type, *span in _iter_pii_matches(deobfuscated.text)
        )
    sorted_spans = sorted(
        all_spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2])
    )
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _scan(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> Iterator[tuple[str | None, list[Span]]]:
    """Yield each text with its PII spans. A fast regex prefilter rules out most texts."""
    for text, may_contain_pii in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist(),
    ):
        yield text, find_spans(text, transducers) if may_contain_pii else []


def _iter_pii_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII type. Invalid matches are dropped, not retried."""
    # Scanning backwards from each @ is equivalent to a full-address regex but avoids rescanning long words.
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()

    for pii_type, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and a valid Luhn checksum."""
    reversed_digits = [
        int(character) for character in reversed(match) if character in digits
    ]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        12 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= sum(character in digits for character in match) <= 15


def _replace_spans_with_tags(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
