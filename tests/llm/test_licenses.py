"""Tests for license detection. The notices and copyright holders are fictional."""

import random

import pyarrow as pa
import pytest

from gavel.llm import queries
from gavel.llm.licenses import LicenseMatcher, LicenseTemplate, get_default_templates
from tests.compare import collect_rows
from tests.llm.texts import apply_random_edits, random_text


@pytest.fixture(scope="module")
def scan():
    matcher = LicenseMatcher.build(get_default_templates())
    return lambda *texts: [
        [match["license"] for match in matches]
        for matches in matcher.findings(pa.array(texts)).to_pylist()
    ]


def test_each_template_matches_only_its_own_license(scan):
    rng = random.Random(1)
    templates = get_default_templates()
    actual = scan(
        *(
            f"{random_text(rng, 30)}\n{template.text}\n{random_text(rng, 30)}"
            for template in templates
        )
    )
    assert actual == [[template.license] for template in templates]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("# RELEASED under the\n# MIT licence", ["MIT"]),
        ("Distributed under the terms of the GNU GPL, version 3.", ["GPL-3.0"]),
        (
            "Available under CC BY-NC-SA 4.0. All rights reserved.",
            ["CC-BY-NC-SA-4.0", "All-Rights-Reserved"],
        ),
        ("All rights reserved. " * 3000, ["All-Rights-Reserved"]),
        (
            "She studied at MIT, and was licensed under state law. All rights matter.",
            [],
        ),
    ],
    ids=["comment", "wording", "two", "repeated", "none"],
)
def test_detects_license_notices(scan, text, expected):
    assert scan(text) == [expected]


def test_detects_full_license_with_custom_copyright_holder(scan):
    text = next(
        template.text
        for template in get_default_templates()
        if template.license == "BSD-3-Clause"
    )
    customized = text.replace(
        "the copyright holder", "Example Widgets of Nowhere, Inc."
    ).replace("HOLDERS", "OWNERS")
    assert scan(customized) == [["BSD-3-Clause"]]


def test_finds_notice_at_end_of_long_text(scan):
    assert scan(
        f"{random_text(random.Random(3), 500_000)} SPDX-License-Identifier: ISC"
    ) == [["ISC"]]


def test_matches_do_not_cross_document_boundaries(scan):
    assert scan("All rights", "reserved") == [[], []]


def test_pruned_search_matches_brute_force():
    def get_bigrams(words):
        return set(zip(words, words[1:]))

    rng = random.Random(2)
    templates = [
        LicenseTemplate(str(length), "made up", random_text(rng, length))
        for length in (6, 12, 25, 40)
    ]
    texts = [
        f"{random_text(rng, 5)} {apply_random_edits(rng, rng.choice(templates).text, rng.randrange(5))} {random_text(rng, 5)}"
        for _ in range(60)
    ]
    matches_per_text = (
        LicenseMatcher.build(templates, 0.8).findings(pa.array(texts)).to_pylist()
    )
    for words, matches in zip(map(str.split, texts), matches_per_text):
        passages = [
            get_bigrams(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        template_bigrams = {
            template.license: get_bigrams(template.text.split())
            for template in templates
        }
        max_dice = {
            name: max(2 * len(a & b) / (len(a) + len(b)) for a in passages)
            for name, b in template_bigrams.items()
        }
        expected = {name: dice for name, dice in max_dice.items() if dice >= 0.8}
        assert {match["license"]: match["dice"] for match in matches} == expected


def test_license_scan_query_finds_corpus_notices(spark, medium_dir, corpus):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "BY-NC",
    }
    phrases["All-Rights-Reserved"] = "All rights reserved"
    actual = collect_rows(
        queries.license_scan(spark, medium_dir).orderBy("doc_id").select("licenses")
    )
    assert actual == [
        (",".join(name for name, phrase in phrases.items() if phrase in text),)
        for text in corpus.text
    ]
