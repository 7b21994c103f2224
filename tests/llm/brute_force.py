"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

Rows = Sequence[tuple[int | None, str | None]]

NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize(text: str | None, pattern: str) -> list[str]:
    """Lowercase ASCII letters and return the tokens that match ``pattern``."""
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def build_ngrams(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of the given size."""
    return list(zip(*(words[offset:] for offset in range(size))))


def find_near_duplicate_groups(rows: Rows) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) per document, using all-pairs Jaccard similarity."""
    tokenized_docs = [tokenize(text, NOT_WHITE_SPACE) for _, text in rows]
    shingle_sets, groups = [
        set(build_ngrams(words, min(len(words), 5))) for words in tokenized_docs
    ], list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right))
            and groups[i] != groups[j]
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(rows, groups):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def compute_contamination(rows: Rows, benchmark_items: Rows) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids, contaminated) per document, using exhaustive n-gram lookup."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text, ALPHANUMERIC)
        for item_ngram in build_ngrams(words, min(len(words), 13)):
            item_ids_by_ngram[item_ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text, ALPHANUMERIC)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(build_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                0 < 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def compute_text_statistics(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = re.findall(NOT_WHITE_SPACE, text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search(NOT_WHITE_SPACE, line)
    ]
    trigrams = build_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_unobfuscated_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) spans of unobfuscated PII, sorted by start offset."""

    def count_digits(match: str) -> int:
        return len(re.findall("[0-9]", match))

    def passes_luhn(match: str) -> bool:
        products = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(reversed(re.findall("[0-9]", match)))
        )
        return sum(product - 9 * (product > 9) for product in products) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= count_digits(match) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= count_digits(match) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
