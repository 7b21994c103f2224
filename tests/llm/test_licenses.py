import random
import textwrap
from collections.abc import Iterator

import pytest

from milepost.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from milepost.llm.licenses import with_licenses
from milepost.llm.queries import license_scan
from tests.llm.brute_force import build_ngrams
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_words
from tests.support.inspection import get_query_plan

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def scan_licenses(spark, texts, **options):
    return [
        row.licenses
        for row in with_licenses(
            make_documents_df(spark, enumerate(texts)), **options
        ).collect()
    ]


def detect_license_names(spark, texts):
    return [
        [match.license for match in matches] for matches in scan_licenses(spark, texts)
    ]


def test_detects_sample_corpus_notices_without_python_udfs_or_shuffle(
    spark, sample_tables, sample_rows
):
    result_df = license_scan(spark, sample_tables)
    expected = {
        doc_id: spdx_id
        for doc_id, text in sample_rows
        for notice, spdx_id in NOTICES.items()
        if notice in text
    }
    assert (
        expected
        and {row.doc_id: row.all_licenses for row in result_df.collect() if row.license}
        == expected
    )
    assert [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_query_plan(result_df, "simple")
    ] == []


def test_distinguishes_each_template_in_comment_block_of_long_file(spark):
    filler = " ".join(generate_words(0, 300))
    comments = (
        textwrap.indent(template.text, "# ", lambda _: True)
        for template in STANDARD_TEMPLATES
    )
    texts = [
        f"{filler}\n\n# Copyright (c) 2020 Some Holder\n#\n{comment}\n\n{filler}"
        for comment in comments
    ]
    assert detect_license_names(spark, texts) == [
        [template.license] for template in STANDARD_TEMPLATES
    ]


def test_detection_tolerates_spelling_variants_copyright_holders_and_surrounding_text(
    spark,
):
    cases = {
        "RELEASED UNDER\nTHE MIT LICENCE": ["MIT"],
        "Some prose. Licensed under the Apache License v2! More prose follows here.": [
            "Apache-2.0"
        ],
        "Copyright © 2019, 2020 Some Holder All rights reserved": [
            "All-Rights-Reserved"
        ],
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0\n"
        * 2: ["CC-BY-NC-4.0", "MIT"],
        "We compared the MIT License with others, and reserved all rights to change our minds.": [],
    }
    assert detect_license_names(spark, cases) == list(cases.values())


def test_distinguishes_each_template_in_long_text_without_paragraph_breaks(spark):
    filler = " ".join(generate_words(0, 300))
    layouts = ("{filler}\n{text}", "{text} {filler}", "{filler} {text} {filler}")
    texts = [
        layout.format(filler=filler, text=template.text)
        for template in STANDARD_TEMPLATES
        for layout in layouts
    ]
    expected = [
        [(template.license, template.terms, 1.0)]
        for template in STANDARD_TEMPLATES
        for _ in layouts
    ]
    assert scan_licenses(spark, texts) == expected


def test_detects_notices_inside_sentences(spark):
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Our code is released under the MIT License and our data licensed under CC BY-NC 4.0": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "The page broke off where it said that this work is licensed under the": [],
    }
    assert detect_license_names(spark, cases) == list(cases.values())


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)
    words = generate_words(1, 40)

    def sample_excerpt() -> str:
        return " ".join(
            word
            for word in words[rng.randint(0, 12) : rng.randint(14, 40)]
            if rng.random() < 0.95
        )

    def dice_coefficient(*texts: str) -> float:
        left, right = (set(build_ngrams(text.split(), 2)) for text in texts)
        return 2 * len(left & right) / (len(left) + len(right))

    def score_windows(
        tokens: list[str],
    ) -> Iterator[tuple[tuple[float, int, str], set[int]]]:
        for template in templates:
            bigrams = list(build_ngrams(template.text.split(), 2))
            for start in range(len(tokens) - len(bigrams)):
                window = tokens[start : start + len(bigrams) + 1]
                if set(build_ngrams(window[:2], 2)) <= set(bigrams) or start + len(
                    window
                ) == len(tokens):
                    match = (
                        dice_coefficient(" ".join(window), template.text),
                        len(bigrams),
                        template.license,
                    )
                    yield match, set(range(start, start + len(bigrams)))

    def match_without_pruning(text: str) -> list[tuple]:
        candidates = [
            max(
                (dice_coefficient(text, template.text), template.license)
                for template in templates
            )
        ]
        windows = [*score_windows(text.split())]
        for match, span in windows:
            if not any(
                other_match > match and 2 * len(span & other_span) > len(span)
                for other_match, other_span in windows
            ):
                candidates.append((match[0], match[2]))
        best_scores = {
            name: score for score, name in sorted(candidates) if score >= min_dice
        }
        return [
            (name, "own", best_scores[name])
            for name in sorted(
                best_scores, key=lambda name: (best_scores[name], name), reverse=True
            )
        ]

    templates = [LicenseTemplate(f"L{i}", "own", sample_excerpt()) for i in range(4)]
    texts = [sample_excerpt() for _ in range(300)]
    expected = [match_without_pruning(text) for text in texts]
    assert (
        scan_licenses(spark, texts, templates=templates, min_dice=min_dice) == expected
    )


def test_edge_case_rows_and_single_word_templates_produce_no_matches(
    spark, odd_documents, no_documents
):
    assert [row.licenses for row in with_licenses(odd_documents).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert with_licenses(no_documents).collect() == []
    assert scan_licenses(
        spark, ["word"], templates=[LicenseTemplate("L", "own", "word")]
    ) == [[]]
