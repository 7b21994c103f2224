"""Detect licences in documents using the Dice coefficient of word bigrams. Uses only built-in Spark functions.

Two bigram sets can reach a coefficient t only if the size of each, and of their intersection, is at least t / (2 - t)
times the size of the other. These bounds give two pruning steps with no false negatives: templates that share too few
bigrams with the whole document are dropped, and each passage is compared only with templates of a compatible size. Most
documents have no candidate templates and are never split into passages. The scan is a single projection with no shuffle.
"""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from milepost.llm.columns import let
from milepost.llm.license_templates import (
    STANDARD_TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from milepost.operators.frames import alias_columns

# Normalise differences between copies of the same licence: copyright holder, spelling and version format.
_NORMALIZATION_RULES = {
    r"copyright[ (c)©]{1,6}[0-9]{4}[0-9, -]*(?:(?!all rights|licen[cs]ed|released)[^.,;\n]){0,60}": "",
    r"licenc": "licens",
    r"v(?<!\p{L}v)\.? ?(?=[0-9])": "version ",
    r"\.(?<=[0-9]\.)0(?![0-9])": "",
}
_WORD = r"\p{L}+|\p{N}+"
# Any line without words ends a paragraph, so leading comment markers do not affect the split.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
_SENTENCE_END = r"[.!?]\s"

_CATALOG_SCHEMA = (
    "array<struct<license string, terms string, strictness int, bigrams array<string>, "
    "length int, n_paragraphs int, min_size int, max_size int>>"
)


def with_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_dice: float = 0.85,
) -> DataFrame:
    """Add the ``licenses`` named or quoted in ``text``, as an array of (``license``, ``terms``, ``dice``) structs.

    Candidate passages are the full text, its lines, its sentences, and windows with as many paragraphs as a template.
    Each passage is matched to its most similar template, with ties going to the strictest. Each template is also
    compared with sliding windows of its own word count, so it is detected regardless of the surrounding text. A window
    is suppressed if a better match overlaps most of it. Each licence appears once with its highest coefficient, ordered
    strictest first; terms not in `LICENSE_CATEGORIES` rank as the strictest.

    Texts are never truncated, and a null or empty text yields an empty array. All rows are preserved, including
    duplicates, and an existing ``licenses`` column is overwritten. Only ``text`` is read, and empty input returns no rows.
    Templates with fewer than two words never match.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("Expected a Dice coefficient above 0 and at most 1")
    catalog = _build_template_catalog(documents.sparkSession, templates, min_dice)
    vocabulary = sorted({bigram for entry in catalog for bigram in entry["bigrams"]})

    def detect_licenses(text: Column) -> Column:
        known_bigrams = array_distinct(
            F.filter(_extract_bigrams(text), lambda bigram: bigram.isin(vocabulary))
        )
        candidates = let(
            known_bigrams,
            lambda bigrams: F.filter(
                _catalog_to_literal(catalog),
                lambda entry: _has_min_bigram_overlap(entry, bigrams),
            ),
        )
        return let(
            candidates,
            lambda entries: when(
                size(entries) > 0, _match_licenses(text, entries, min_dice)
            ),
        )

    return documents.withColumn(
        "licenses",
        coalesce(let(_normalize_text(col("text")), detect_licenses), array()),
    )


def _normalize_text(text: Column) -> Column:
    text = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def _extract_bigrams(normalized_text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        return transform(
            F.slice(words, 2, size(words)),
            lambda word, i: concat(words[i], lit(" "), word),
        )

    return let(regexp_extract_all(normalized_text, lit(_WORD), 0), to_bigrams)


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_dice: float
) -> list[dict]:
    """Build catalogue entries with size bounds, normalising templates with the same expressions as documents."""
    template_texts = from_json(
        lit(json.dumps([template.text.strip() for template in templates])),
        "array<string>",
    )
    normalized_texts = (
        spark.range(0, 1, 1, 1)
        .select(explode(template_texts))
        .select(_normalize_text(col("col")).alias("text"))
    )
    features = normalized_texts.select(
        _extract_bigrams(col("text")), size(split("text", _PARAGRAPH_END))
    )
    min_size_ratio = Fraction(str(min_dice)) / (2 - Fraction(str(min_dice)))
    return [
        {
            "license": template.license,
            "terms": template.terms,
            "strictness": (*LICENSE_CATEGORIES, template.terms).index(template.terms),
            "bigrams": distinct_bigrams,
            "length": len(all_bigrams),
            "n_paragraphs": n_paragraphs,
            "min_size": math.ceil(len(distinct_bigrams) * min_size_ratio),
            "max_size": math.floor(len(distinct_bigrams) / min_size_ratio),
        }
        for template, (all_bigrams, n_paragraphs) in zip(
            templates, features.collect(), strict=True
        )
        if (distinct_bigrams := list(dict.fromkeys(all_bigrams)))
    ]


def _catalog_to_literal(catalog: list[dict]) -> Column:
    """Return the catalogue as a literal column. Unlike ``from_json``, this cast is evaluated once, at planning time."""
    return parse_json(lit(json.dumps(catalog))).cast(_CATALOG_SCHEMA)


def _has_min_bigram_overlap(template: Column, bigrams: Column) -> Column:
    min_size = template["min_size"]
    return (size(bigrams) >= min_size) & (
        size(array_intersect(template["bigrams"], bigrams)) >= min_size
    )


def _extract_passages(text: Column, templates: Column) -> Column:
    def build_paragraph_windows(paragraphs: Column) -> Column:
        def build_windows(length: Column) -> Column:
            starts = sequence(lit(1), greatest(lit(1), size(paragraphs) - length + 1))
            return transform(
                starts,
                lambda start: array_join(F.slice(paragraphs, start, length), " "),
            )

        return flatten(
            transform(
                array_union(templates["n_paragraphs"], array(lit(1))), build_windows
            )
        )

    short_passages = (
        split(text, delimiter)
        for delimiter in (r"\n", _SENTENCE_END, rf"\n|{_SENTENCE_END}")
    )
    return array_distinct(
        concat(
            array(text),
            let(split(text, _PARAGRAPH_END), build_paragraph_windows),
            *short_passages,
        )
    )


def _dice_coefficient(bigrams: Column, template: Column) -> Column:
    intersection_size = size(array_intersect(bigrams, template["bigrams"]))
    return 2 * intersection_size / (size(bigrams) + size(template["bigrams"]))


def _find_similar_windows(
    bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Return the template-length sliding windows that score at least `min_dice`, sorted by start position.

    A window starts at each occurrence of a template bigram, or earlier if it would run past the end of the text.
    """

    def match_template(template: Column) -> Column:
        def score_window(start: Column) -> Column:
            dice = let(
                array_distinct(F.slice(bigrams, start + 1, length)),
                lambda window: _dice_coefficient(window, template),
            )
            match = F.struct(
                dice.alias("dice"),
                *_select_struct_fields(
                    template, "length", "strictness", "license", "terms"
                ),
            )
            return F.struct(
                *alias_columns(start=start, end=start + length, match=match)
            )

        def is_candidate_start(start: Column) -> Column:
            return (start == last_start) | array_contains(
                template["bigrams"], bigrams[start]
            )

        length = template["length"]
        last_start = size(bigrams) - length
        starts = F.filter(sequence(lit(0), last_start), is_candidate_start)
        return F.filter(
            transform(starts, score_window),
            lambda window: window["match"]["dice"] >= min_dice,
        )

    eligible_templates = F.filter(
        templates, lambda template: template["length"] <= size(bigrams)
    )
    return sort_array(flatten(transform(eligible_templates, match_template)))


def _suppress_overlapping_matches(windows: Column, templates: Column) -> Column:
    """Drop matches mostly overlapped by a better one, so part of a licence is not mistaken for a related licence."""

    def suppress_within(max_radius: Column) -> Column:
        def is_local_maximum(window: Column, index: Column) -> Column:
            def is_better_overlap(other: Column) -> Column:
                overlap = least(window["end"], other["end"]) - greatest(
                    window["start"], other["start"]
                )
                return (2 * overlap > window["match"]["length"]) & (
                    other["match"] > window["match"]
                )

            def is_suppressed_within(radius: Column) -> Column:
                return exists(
                    F.slice(
                        windows, greatest(lit(1), index + 1 - radius), 2 * radius + 1
                    ),
                    is_better_overlap,
                )

            # Check nearby windows first to skip the full search: most are suppressed by one that starts a word away.
            return ~is_suppressed_within(size(templates)) & ~is_suppressed_within(
                max_radius
            )

        return transform(
            F.filter(windows, is_local_maximum),
            lambda window: window["match"].dropFields("length"),
        )

    # Each template has at most one window per word, which bounds the index distance between overlapping windows.
    return let(size(templates) * array_max(templates["length"]), suppress_within)


def _match_licenses(text: Column, templates: Column, min_dice: float) -> Column:
    def find_best_template(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            dice = _dice_coefficient(bigrams, template)
            return F.struct(
                dice.alias("dice"),
                *_select_struct_fields(template, "strictness", "license", "terms"),
            )

        eligible_templates = F.filter(
            templates,
            lambda entry: size(bigrams).between(entry["min_size"], entry["max_size"]),
        )
        return array_max(transform(eligible_templates, score_template))

    def deduplicate_by_license(matches: Column) -> Column:
        def get_best_match(spdx_id: Column) -> Column:
            first_match = get(
                matches, (array_position(matches["license"], spdx_id) - 1).cast("int")
            )
            return F.struct(
                *_select_struct_fields(first_match, "license", "terms", "dice")
            )

        return transform(array_distinct(matches["license"]), get_best_match)

    passage_matches = transform(
        _extract_passages(text, templates),
        lambda passage: let(
            array_distinct(_extract_bigrams(passage)), find_best_template
        ),
    )
    similar_windows = let(
        _extract_bigrams(text),
        lambda bigrams: _find_similar_windows(bigrams, templates, min_dice),
    )
    window_matches = let(
        similar_windows,
        lambda windows: _suppress_overlapping_matches(windows, templates),
    )
    accepted_matches = concat(
        F.filter(passage_matches, lambda match: match["dice"] >= min_dice),
        window_matches,
    )
    sortable_matches = transform(
        accepted_matches,
        lambda match: F.struct(
            *_select_struct_fields(match, "strictness", "dice", "license", "terms")
        ),
    )
    return let(sort_array(sortable_matches, asc=False), deduplicate_by_license)


def _select_struct_fields(struct: Column, *names: str) -> list[Column]:
    return alias_columns(**{name: struct[name] for name in names})
