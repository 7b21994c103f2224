"""Transducers that normalize obfuscated identifiers and track character offsets back to the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

# ASCII equivalents of confusable Cyrillic and Greek letters, full stops and dashes that Unicode does not decompose.
_CONFUSABLES = {
    "АВЕЅІЈКМНОРСТУХ": "ABESIJKMHOPCTYX",
    "аеѕіјорсухԁһӏԛԝ": "aesijopcyxdhlqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "。｡": "..",
    "‐‑‒–—−": "------",
}

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

# Letters used as look-alikes for digits inside a number.
_LETTER_TO_DIGIT = str.maketrans("OlI", "011")

# Common email TLDs. A bare "at" counts as obfuscation only before a spelled-out domain that ends in one of them.
_TOP_LEVEL_DOMAINS = "com org net edu gov mil int info biz io co ai dev eu uk de fr es nl ch ca au jp cn ru br example"

_DIGIT = f"(?:{'|'.join(_WORD_TO_DIGIT)})"
_REPEAT = f"(?:{'|'.join(_REPEAT_COUNTS)})"
# A single number word between a numeral and ordinary text is treated as prose, not as another digit.
_NUMBER_IN_PROSE = rf"(?<=[0-9] ){_DIGIT} (?!(?:{_DIGIT}|{_REPEAT}|oh)\b)[^\W\d]"
_SPELLED_DIGIT = rf"\b(?!{_NUMBER_IN_PROSE})({_DIGIT})\b(?:[ -](?={_DIGIT}\b))?"
_GAP, _SPACES = r"[ \t]{0,3}", r"[ \t]{1,3}"
_MARKED_AT = rf"[\[({{<]{_GAP}(?:at|ät|arroba|arobase|@){_GAP}[\])}}>]|_at_|\b(?:arroba|arobase)\b"
_MARKED_DOT = rf"[\[({{<]{_GAP}(?:dot|punkt|punto|point|\.){_GAP}[\])}}>]|_dot_"
_DOT_WORD = "(?:dot|punkt|punto)"
_DOT = rf"(?:{_GAP}(?:{_MARKED_DOT}){_GAP}|{_SPACES}(?:{_DOT_WORD}|-dot-){_SPACES})"
# These forms are common in prose, so they are only matched in the domain after an @.
_LOOSE_DOT = rf"{_SPACES}(?:\.|point){_SPACES}"
_LABEL = r"[a-z0-9-]{1,63}"
_TOP_LEVEL_DOMAIN = rf"(?:{_TOP_LEVEL_DOMAINS.replace(' ', '|')})\b"
_SPELLED_DOMAIN = rf"(?:{_LABEL}(?:\.|{_DOT})){{0,8}}{_LABEL}{_DOT}{_TOP_LEVEL_DOMAIN}"
_LOOSE_DOMAIN = rf"(?:{_LABEL}{_LOOSE_DOT}){{1,8}}{_TOP_LEVEL_DOMAIN}"
_CHARACTER_REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);"
_INVISIBLE = r"[\xad\u200b-\u200f\u2060-\u2064\ufe00-\ufe0f\ufeff]+"
_UNUSUAL_CHAR = r"[^\x00-\x7f\xc0-\xff]"

# A text that does not match this pattern has no digit or @, and deobfuscating it cannot reveal an identifier.
PII_PREFILTER_PATTERN = (
    rf"[0-9@]|{_UNUSUAL_CHAR}|{_CHARACTER_REFERENCE}|(?i:{_MARKED_AT}|{_MARKED_DOT}|\b{_DOT_WORD}\b"
    rf"|\b(?:{_DIGIT}|{_REPEAT})\W+(?:{_DIGIT}|oh)\b)"
)


@dataclass(frozen=True)
class Alignment:
    """An offset mapping that stores each length-changing edit as (start, end, source_start, source_end)."""

    edits: Sequence[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the rewritten text to the corresponding span of the source."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        n_prior_edits = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[n_prior_edits - 1] if n_prior_edits else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites every match of a pattern."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment with the input."""
        edits = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), Alignment(edits)


@dataclass(frozen=True)
class DeobfuscatedText:
    """A deobfuscated text and the alignments that map it back to the original."""

    text: str
    alignments: Sequence[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the deobfuscated text to the corresponding span of the original."""
        for alignment in reversed(self.alignments):
            start, end = alignment.source_span(start, end)
        return start, end


def deobfuscate(text: str, transducers: Sequence[Transducer]) -> DeobfuscatedText:
    """Apply the transducers in order, recording the alignment of each step."""
    alignments = []
    for transducer in transducers:
        text, alignment = transducer.apply(text)
        alignments.append(alignment)
    return DeobfuscatedText(text, alignments)


def build_default_transducers() -> list[Transducer]:
    """Build transducers that decode escapes and normalize homoglyphs, spelled-out digits, "at", "dot" and "plus"."""
    homoglyphs = _build_homoglyph_map()
    rules = {
        _CHARACTER_REFERENCE: lambda match: html.unescape(match[0]),
        "%40": lambda _: "@",
        _INVISIBLE: lambda _: "",
        r"[\ufb00-\ufb06]": lambda match: unicodedata.normalize("NFKC", match[0]),
        rf"{_UNUSUAL_CHAR}+": lambda match: match[0].translate(homoglyphs),
        rf"(?i){_GAP}(?:{_MARKED_AT}){_GAP}|{_SPACES}(?:at|-at-){_SPACES}(?={_SPELLED_DOMAIN})": lambda _: "@",
        rf"(?i){_SPACES}@{_SPACES}(?=[a-z])": lambda _: "@",
        rf"(?i){_DOT}": lambda _: ".",
        rf"(?i)@{_LOOSE_DOMAIN}": lambda match: re.sub(
            _LOOSE_DOT, ".", match[0], flags=re.IGNORECASE
        ),
        rf"(?i){_SPELLED_DIGIT}": lambda match: _WORD_TO_DIGIT.get(
            match[1].lower(), match[0]
        ),
        r"(?i)([0-9])((?:[ -]oh\b)++)": lambda match: match[1]
        + "0" * match[2].lower().count("oh"),
        rf"(?ai)\b({_REPEAT})[ -]([0-9])": lambda match: match[2]
        * _REPEAT_COUNTS[match[1].lower()],
        r"\b(?=[OlI]*+[0-9])[0-9OlI]++\b": lambda match: match[0].translate(
            _LETTER_TO_DIGIT
        ),
        rf"(?i)\bplus{_GAP}(?=[0-9])": lambda _: "+",
    }
    return [
        Transducer(re.compile(pattern), rewrite) for pattern, rewrite in rules.items()
    ]


def _build_homoglyph_map() -> dict[int, str]:
    """Build a translation table to ASCII for confusables, digits of all scripts and NFKC compatibility variants."""
    table = {
        ord(homoglyph): normalized
        for pair in _CONFUSABLES.items()
        for homoglyph, normalized in zip(*pair, strict=True)
    }
    for code_point in chain(range(0xA0, 0xC0), range(0x100, 0x20000)):
        normalized = str(
            unicodedata.decimal(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        if len(normalized) == 1 and normalized.isascii():
            table[code_point] = normalized
    return table
