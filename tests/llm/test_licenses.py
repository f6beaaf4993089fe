"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import re
from itertools import pairwise

import pytest

from moodmill.llm.corpus import read_corpus_table
from moodmill.llm.license_notices import PHRASES, TEMPLATES
from moodmill.llm.licenses import license_scan_query, scan_licenses
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, prose

# Synthetic license notices.
NOTICES = [
    "Released under the MIT License.\nmit-LICENSE; see the Apache\nlicense",
    "mit licenses, smit license, mİt license, mit\u00a0license, general public",
    "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
    "all of the rights that we reserved",
    "Redistribution and use in source and binary forms, with or without\r\n"
    "changes, are permitted provided that the following conditions are met:\r\n\r\nmit",
    "general.\n\nPublic.\nLicense",
]


def split_words(text: str) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)


def brute_force_license_scan(
    doc_id: int, text: str, threshold_percent: int = 80
) -> tuple:
    words = split_words(text)
    phrase_matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for phrase_words in [phrase.split()]
        for i in range(len(words))
        if words[i : i + len(phrase_words)] == phrase_words
    ]
    templates = [
        (key, set(pairwise(split_words(t))))
        for key in TEMPLATES
        for t in TEMPLATES[key]
    ]
    blocks = re.split(r"(?<=[.!?])\r?\n|\n[ \t\r]*\n", text)
    template_matches = sorted(
        (block_index, label, len(bigrams & template) / len(template))
        for block_index, bigrams in enumerate(
            set(pairwise(split_words(block))) for block in blocks
        )
        for label, template in templates
        if 100 * len(bigrams & template) >= threshold_percent * len(template)
    )
    offsets = [i for i, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    return (
        *(
            doc_id,
            len(words),
            len(phrase_matches),
            min(offsets, default=None),
            max(offsets, default=None),
        ),
        *(
            ",".join(sorted(phrase_labels)),
            ",".join(
                sorted(phrase_labels | {label for _, label, _ in template_matches})
            ),
        ),
        max((containment for *_, containment in template_matches), default=0.0),
        [
            dict(zip(("block", "label", "containment"), match, strict=True))
            for match in template_matches
        ],
    )


@pytest.mark.parametrize("percent", [80, 35, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(3)
    template_texts = [text for texts in TEMPLATES.values() for text in texts]
    perturbed_texts = [
        " ".join(
            word
            for word in rng.choice(template_texts).split()
            if rng.random() > n / 1000
        )
        + rng.choice([" ", "\n", ".\n"])
        + rng.choice([prose(20, n), rng.choice(template_texts)])
        for n in range(300)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*NOTICES, *perturbed_texts], 100),
        (100, NOTICES[0]),
        (None, NOTICES[2]),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, rows), min_containment_percent=percent
    )
    assert_rows(
        result_df,
        [brute_force_license_scan(n, text or "", percent) for n, text in rows],
    )


def test_assigns_expected_license_labels(spark):
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(NOTICES))))
    expected = ["apache,mit", "", "all-rights-reserved,cc-by-nc", "", "bsd", "gpl"]
    assert_rows(result_df.select("doc_id", "labels"), enumerate(expected))


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*result[:-1], len(result[-1]))
        for result in (brute_force_license_scan(*row) for row in rows)
    ]
    assert_rows(license_scan_query(spark, sample_dir), expected)


def test_handles_empty_inputs_and_rejects_single_word_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    result_df = scan_licenses(
        make_documents_df(spark, [(1, NOTICES[0])]), templates={}, phrases={}
    )
    assert_rows(result_df, [(1, 11, 0, None, None, "", "", 0.0, [])])
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), {"mit": ["MIT"]})
