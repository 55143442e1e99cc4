"""Tests for license matching against a brute-force scan of every template and document."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import regex

from staffcast.llm import queries
from staffcast.llm.license_scan import ShingleWindowing, LicenseScan
from staffcast.llm.license_templates import TEMPLATES, Template
from tests.llm.support import (
    collect_multiset,
    uses_python_udf,
    read_sample_rows,
    make_documents_df,
)


def shingles(text: str | None) -> list[tuple]:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def containment(doc_shingles: list[tuple], template_shingles: list[tuple]) -> float:
    template_set = set(template_shingles)
    window_size = math.ceil(1.5 * len(template_shingles))
    windows = (
        doc_shingles[i : i + window_size]
        for i, shingle in enumerate(doc_shingles)
        if shingle in template_set
    )
    return max(
        (len(template_set.intersection(window)) for window in windows), default=0
    ) / len(template_set)


def brute_force_license_scan(rows) -> Counter:
    shingles_by_template = {
        template.name: shingles(template.text) for template in TEMPLATES
    }
    return Counter(
        (doc_id, name, score)
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for name, template_shingles in shingles_by_template.items()
        if (score := containment(doc_shingles, template_shingles)) >= 0.8
    )


def test_sample_documents_match_brute_force_scan(spark, medium):
    expected = brute_force_license_scan(
        (r["doc_id"], r["text"]) for r in read_sample_rows(medium, "documents")
    )
    matches_df = queries.license_scan(spark, medium.path)
    assert not uses_python_udf(matches_df)
    assert (
        expected
        and collect_multiset(matches_df.select("doc_id", "template", "containment"))
        == expected
    )


@pytest.mark.parametrize(
    "banding",
    [ShingleWindowing(), ShingleWindowing(window=5, passage=3, rows_per_band=2)],
)
def test_detects_exact_and_edited_notices_at_every_offset(spark, banding):
    rng, texts = random.Random(7), []
    for template in TEMPLATES:
        for offset in range(12):
            words = template.text.upper().split()
            for _ in range(offset % 3):
                words[rng.randrange(len(words))] = "edited"
            filler = [
                f"w{rng.randrange(10**6)}" for _ in range(offset + rng.randrange(9))
            ]
            texts.append("\n * ".join(filler[:offset] + words + filler[offset:]))
    matches_df = LicenseScan(banding=banding).matches(
        make_documents_df(spark, enumerate(texts))
    )
    expected = brute_force_license_scan(enumerate(texts))
    assert (
        collect_multiset(matches_df.select("doc_id", "template", "containment"))
        == expected
    )


def test_each_template_is_its_own_closest_match(spark):
    documents_df = make_documents_df(
        spark, enumerate(template.text for template in TEMPLATES)
    )
    closest_df = (
        LicenseScan()
        .matches(documents_df)
        .filter("is_closest")
        .select("doc_id", "license")
    )
    assert set(collect_multiset(closest_df)) == set(
        enumerate(template.license for template in TEMPLATES)
    )


def test_shingles_from_separate_notices_do_not_cause_false_positive(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    apache = "Licensed under the Apache License, Version 2.0."
    mit_after_partial_match = (
        "Under the MIT dome " + "and so on " * 50 + "under the MIT License"
    )
    matches_df = LicenseScan().matches(
        make_documents_df(
            spark, [(1, f"{gpl}\n{apache}"), (2, mit_after_partial_match)]
        )
    )
    assert set(
        collect_multiset(
            matches_df.select("doc_id", "license", "first_word", "last_word")
        )
    ) == {
        (1, "GPL-3.0", 7, 12),
        (1, "Apache-2.0", 13, 20),
        (2, "MIT", 155, 158),
    }


def test_band_count_is_minimal_for_miss_probability():
    banding = ShingleWindowing(window=8, miss_probability=1e-6)
    assert (
        (7 / 8) ** banding.n_bands(1, 0.8)
        <= 1e-6
        < (7 / 8) ** (banding.n_bands(1, 0.8) - 1)
    )


def test_handles_edge_case_rows(spark, either_size):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "rights reserved"),
        (4, notice),
        (4, notice),
        (None, notice),
    ]
    rows += [(5, "filler words " * 100_000 + notice), (4, "same id, no notice")]
    rows += [(6, notice * 50_000)]
    matches_df = LicenseScan().matches(make_documents_df(spark, rows))
    spans = collect_multiset(matches_df.select("doc_id", "first_word", "last_word"))
    assert spans == {
        (4, 1, 3): 2,
        (None, 1, 3): 1,
        (5, 200_001, 200_003): 1,
        (6, 1, 3): 1,
    }


def test_handles_empty_table_and_rejects_short_template(spark):
    assert LicenseScan().matches(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseScan([Template("short", "MIT", "MIT License")]).matches(
            make_documents_df(spark, [])
        )
