"""Tests for license scanning, checked against an exhaustive sliding-window search."""

import random
import re

import pytest

from doortime.llm import queries
from doortime.llm.license_templates import TEMPLATES, LicenseTemplate
from doortime.llm.licenses import BAND_ROWS, required_band_count, scan_licenses
from doortime.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_column


def shingles(text: str) -> list[tuple[str, ...]]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def best_containment(text: str, template: str) -> float:
    text_shingles = shingles(text)
    template_shingles = shingles(template)
    length = len(template_shingles)
    padding = len(template_shingles) // 4
    windows = (
        text_shingles[max(start - padding, 0) : start + length + padding]
        for start in range(-length, len(text_shingles))
    )
    return max(len(set(template_shingles) & set(window)) for window in windows) / len(
        set(template_shingles)
    )


def test_detects_every_template_regardless_of_case_and_line_breaks(spark, native_only):
    notices = (template.text.upper().replace(" ", "\n * ") for template in TEMPLATES)
    texts = [f"{prose(i, i)} {notice} {prose(i)}" for i, notice in enumerate(notices)]
    rows = (
        stage(scan_licenses(documents(spark, enumerate(texts))), "notices")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.category) for row in rows] == [
        ([t.license], t.category) for t in TEMPLATES
    ]
    assert [row.matches[0].first_word for row in rows] == list(range(len(rows)))
    assert {row.matches[0].containment for row in rows} == {1}


def test_edited_notice_matches_agree_with_exhaustive_search(spark):
    # These license texts are synthetic.
    templates = [
        LicenseTemplate(f"L{n}", "permissive", " ".join(f"w{n}x{i}" for i in range(n)))
        for n in (8, 12, 17, 45, 120)
    ]
    rng, texts = random.Random(0), []
    for doc_id in range(200):
        words = templates[doc_id % 5].text.split()
        for _ in range(rng.randint(1, 1 + len(words) // 10)):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [["other"], [], [words[position], "added"]]
            )
        texts.append(f"{prose(doc_id, 20)} {' '.join(words)} {prose(-doc_id, 20)}")
    containments = [
        best_containment(text, templates[doc_id % 5].text)
        for doc_id, text in enumerate(texts)
    ]
    matches = collect_column(
        scan_licenses(documents(spark, enumerate(texts)), templates),
        "matches",
        "doc_id",
    )
    assert [
        [match["containment"] for match in doc_matches] for doc_matches in matches
    ] == [[c] if c >= 0.8 else [] for c in containments]
    assert 50 < sum(c >= 0.8 for c in containments) < 150


def test_handles_edge_cases_and_scattered_repeated_or_multiple_notices(spark):
    scattered_text = f" {prose(0, 30)} ".join(
        map(" ".join, shingles("under the Apache License, Version 2.0"))
    )
    multi_notice_text = f"{prose(1, 50_000)} Released under the MIT License. {'All rights reserved. ' * 300}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, scattered_text, "all rights are reserved"]),
        (None, multi_notice_text),
        (None, multi_notice_text),
    ]
    results = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), keep=None
    ).collect()
    assert len(results) == len(rows) and {row.serial for row in results} == {"mine"}
    for row in results:
        expected = (
            ([50_001, 50_005], "proprietary") if row.doc_id is None else ([], None)
        )
        assert ([match.first_word for match in row.matches], row.category) == expected


def test_query_matches_only_documents_that_mention_a_license(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    expected_ids = collect_column(
        docs.filter("text RLIKE '(?i)licensed? |license[.]|rights reserved'"),
        "doc_id",
        "doc_id",
    )
    matched_df = queries.license_notices(spark, f"{data_root}/sf0.01").filter(
        "category IS NOT NULL"
    )
    assert collect_column(matched_df, "doc_id", "doc_id") == expected_ids != []


def test_band_count_meets_target_recall_at_minimum_similarity():
    miss_probability = 1 - (0.6 / 1.4) ** BAND_ROWS
    assert (
        miss_probability ** required_band_count(0.8, 0.999)
        <= 0.001
        < miss_probability ** (required_band_count(0.8, 0.999) - 1)
    )
    assert required_band_count(1, 0.999) == 1


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    for template in (
        LicenseTemplate("short", "permissive", "two words"),
        LicenseTemplate("odd", "unheard of", "one two three"),
    ):
        with pytest.raises(ValueError):
            scan_licenses(documents(spark, []), [template])
