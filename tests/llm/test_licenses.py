import random

import pytest

from docferry.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from docferry.llm.licenses import MatchingConfig, scan_licenses
from docferry.llm.queries import license_notices
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{prose(i, 0)}\n{template.text.upper()}\n{prose(50, 1)}"
        for i, template in enumerate(COMMON_TEMPLATES)
    ]
    result = scan_licenses(make_numbered_documents(spark, texts)).select(
        "doc_id", "licenses", "terms", "matches.start"
    )
    assert_rows_equal(
        result,
        [
            (i, [template.license], template.terms, [i])
            for i, template in enumerate(COMMON_TEMPLATES)
        ],
    )


def test_containment_threshold_applies_to_edited_notices_at_any_offset(spark):
    notice = " ".join(f"clause{i}" for i in range(62))
    shingles = set(brute_force.word_ngrams(notice.split(), 3))
    variants = [
        replace_random_words(notice, random.Random(seed).randint(2, 7), seed)
        for seed in range(300)
    ]
    containments = [
        len(shingles & set(brute_force.word_ngrams(variant.split(), 3))) / len(shingles)
        for variant in variants
    ]
    texts = [
        f"{prose(i, 0)} {variant} {prose(i % 9, 1)}"
        for i, variant in enumerate(variants)
    ]
    result = scan_licenses(
        make_numbered_documents(spark, texts),
        [LicenseTemplate("Own", "reserved", notice)],
    )
    expected = [
        (doc_id, [containment] * (containment >= 0.8))
        for doc_id, containment in enumerate(containments)
    ]
    assert_rows_equal(result.select("doc_id", "matches.containment"), expected)
    assert min(containments) < 0.8 in containments


def test_reports_strictest_terms_and_ignores_near_misses(spark):
    texts = [
        "Under the MIT license. Photos under CC BY-NC 4.0",
        "under the GNU General Public License, version 1",
    ]
    result = scan_licenses(make_numbered_documents(spark, texts)).drop("matches")
    assert_rows_equal(
        result, [(0, ["CC-BY-NC-4.0", "MIT"], "non_commercial"), (1, [], None)]
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (7, f"{EDGE_CASE_ROWS[12][1]} All rights reserved.")],
        )
    )
    expected = [(doc_id, [], []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (7, ["All-Rights-Reserved"], [150_003])
    ]
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "licenses", "matches.end"), expected
    )
    assert (
        scan_licenses(documents(spark, [])).isEmpty()
        and scan_licenses(docs, []).filter("terms > ''").isEmpty()
    )


def test_detects_licenses_in_sample_data_without_shuffle(spark, sample_dir):
    markers = {
        "All-Rights-Reserved": "All rights",
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU Gen",
    }
    markers["MIT"] = "MIT License"
    docs = read_table_rows(sample_dir, "documents")
    result = license_notices(spark, sample_dir)
    expected = [
        (
            row["doc_id"],
            [name for name, marker in markers.items() if marker in row["text"]],
        )
        for row in docs
    ]
    assert_rows_equal(result.select("doc_id", "licenses"), expected)
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("similarity", [0.1, 0.5])
def test_uses_fewest_bands_that_meet_false_negative_bound(similarity):
    bands = MatchingConfig().bands(similarity)
    assert (1 - similarity**2) ** bands <= 1e-6 < (1 - similarity**2) ** (bands - 1)


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="too few words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Own", "reserved", "Mine!")]
        )
