"""Test license scanning against a naive name search and on modified license notices."""

import random

import pytest

from beatbook.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, LicenseTemplate
from beatbook.llm.licenses import scan_licenses
from beatbook.llm.queries import license_labels
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.building import (
    make_corpus_dir,
    documents,
    make_document_rows,
    make_edge_case_rows,
    plain_words,
)

LICENSE_PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def expected_license_matches(doc_id: int | None, text: str | None) -> tuple:
    words = plain_words(text)
    matches = [
        (start, label)
        for label, phrase in zip(
            LICENSE_PHRASES, map(str.split, LICENSE_PHRASES.values())
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    span = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *span, labels


def test_license_name_matches_agree_with_naive_search(spark, tmp_path):
    rng = random.Random(0)
    words = [
        "MIT ",
        "mit-",
        "License,",
        "license\n",
        "licenses ",
        "Apache_",
        "general ",
        "PUBLIC ",
    ]
    texts = ["".join(rng.choices(words, k=rng.randrange(25))) for _ in range(1500)]
    rows = make_document_rows([*texts, "mit license " * 5000]) + make_edge_case_rows(
        "(MIT License)"
    )
    actual = license_labels(spark, make_corpus_dir(tmp_path, rows)).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [expected_license_matches(*row[:2]) for row in rows],
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, row.n_base > 0) for row in actual
    )


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(
    spark, tmp_path
):
    notice = NOTICE_TEMPLATES[0].text
    cases = {
        f"Copyright someone.\n * {notice.upper()}": "mit",
        notice.replace("any person", "any living person").replace(
            "associated ", ""
        ): "mit",
        notice.replace("free of charge", "for a charge"): "",
        notice.replace("without restriction", "without much restriction"): "",
        "Granted free of charge, and without restriction.": "",
        "It is under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "GNU Lesser General Public License. All rights reserved.": "all-rights-reserved,gpl,lgpl",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    }
    actual = sorted(
        license_labels(
            spark, make_corpus_dir(tmp_path, make_document_rows(cases))
        ).collect()
    )
    assert [row.labels for row in actual] == list(cases.values())
    assert actual[0].score == 1 and 0.9 < actual[1].score < 1


def test_matches_spdx_tags_but_not_bare_identifiers(spark, tmp_path):
    cases = {
        "// SPDX-License-Identifier: MIT\nint main();": "mit",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "gpl-2.0",
        "# SPDX-License-Identifier: LGPL-3.0-only": "lgpl",
        "# spdx-license-identifier: BSD-3-Clause\n# SPDX-License-Identifier: ISC": "bsd,isc",
        "SPDX-License-Identifier: GPL-1.0": "",
        "They studied at MIT and wrote about GPL-2.0.": "",
    }
    actual = sorted(
        license_labels(
            spark, make_corpus_dir(tmp_path, make_document_rows(cases))
        ).collect()
    )
    assert [(row.labels, row.n_base) for row in actual] == [
        (labels, 0) for labels in cases.values()
    ]


def test_templates_match_own_text_and_invalid_template_is_rejected(spark, tmp_path):
    docs = documents(
        spark, tmp_path, make_document_rows(template.text for template in TEMPLATES)
    )
    matches_df = scan_licenses(docs).selectExpr("doc_id", "inline(matches)")
    self_matches_df = matches_df.filter("doc_id = template").select("score")
    assert collect_rows(self_matches_df) == [(1.0,)] * len(TEMPLATES)
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(docs, [LicenseTemplate("own", "Some terms", ("other terms",))])
