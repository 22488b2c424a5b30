import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_terms import evaluate_spdx_expression
from tallyhouse.llm.licenses import scan_licenses
from tests.llm import corpora

BASE_LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}

# Synthetic license notices, mapped to their expected labels and score.
LICENSE_CASES = {
    "The MIT -- License; apache\nLICENSE mit license": (["apache", "mit"], 0.9),
    "submit license, mit licenses, mité license, MİT license": ([], 0.5),
    "GNU Lesser General Public License": (["gpl", "lgpl"], 0.6),
    "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 0.1),
    "é /* SPDX-License-Identifier: (CC-BY-NC-4.0 OR MIT) */": (
        ["cc-by-nc", "mit"],
        0.9,
    ),
    "<!-- SPDX-License-Identifier: GPL-2.0+ -->\nAll rights reserved.": (
        ["gpl", "proprietary"],
        0.4,
    ),
    "SPDX-License-Identifier: MIT AND (\nSPDX-License-Identifier: 0BSD": (
        ["bsd", "unknown"],
        0.2,
    ),
    "Add an SPDX license identifier to each file.": ([], 0.5),
}


def expected_base_report(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    phrases = (
        (i, tuple(words[i : i + size]))
        for size in (2, 3)
        for i in range(len(words) - size + 1)
    )
    matches = [
        (start, BASE_LICENSE_PHRASES[phrase])
        for start, phrase in phrases
        if phrase in BASE_LICENSE_PHRASES
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    ("expression", "openness"),
    [
        ("MIT OR GPL-3.0-only AND AGPL-3.0", 0.9),
        ("(MIT OR GPL-3.0-only) AND AGPL-3.0", 0.3),
        ("mit and GPL-2.0+ with Classpath-exception-2.0", 0.5),
        ("((LicenseRef-own))", 0.2),
        ("CC-BY-NC-SA-4.0 or CC-BY-SA-4.0", 0.6),
    ],
)
def test_spdx_operator_precedence(expression, openness):
    assert evaluate_spdx_expression(expression).openness == pytest.approx(openness)


@pytest.mark.parametrize(
    "expression",
    ["", "()", "MIT OR", "AND MIT", "(MIT", "MIT)", "MIT ISC", "(a OR b) WITH x"],
)
def test_rejects_malformed_spdx_expressions(expression):
    with pytest.raises(ValueError, match="unexpected|WITH"):
        evaluate_spdx_expression(expression)


def test_labels_and_scores(spark):
    df = corpora.with_clashing_columns(
        corpora.table(spark, list(enumerate(LICENSE_CASES))), "labels", "mentions"
    )
    result = scan_licenses(df).collect()
    assert {row.text: (row.labels, row.score) for row in result} == LICENSE_CASES
    corpora.assert_extra_columns_preserved(result)


def test_empty_input(spark):
    assert scan_licenses(corpora.table(spark, [])).collect() == []


def test_query_matches_brute_force_on_stored_and_edge_case_rows(
    spark, data_dir, tmp_path
):
    docs = [
        *corpora.load_documents(data_dir),
        *corpora.make_edge_case_documents(),
        *enumerate(LICENSE_CASES),
    ]
    corpora.table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    result = [row[:6] for row in queries.license_report(spark, str(tmp_path)).collect()]
    assert sorted(result, key=repr) == sorted(
        (expected_base_report(*doc) for doc in docs), key=repr
    )
