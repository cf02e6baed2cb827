import re

import pytest

from shelfrank.llm.license_templates import NOTICES, Template
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_records,
    generate_text,
    sample,
)
from tests.support import rows

LICENSE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_LABELS.items()]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_labels_match_reference_scan_and_extend_base_labels(spark, tmp_path):
    synthetic_records = [
        (-1, "CC BY-NC " * 3_000),
        (-2, "cc by cc by nc nc; UNDER the\nMIT_license"),
        (-3, "under the MİT license, under the mit licenseé, under the mit"),
        (-4, "under the GNU General Public License, version 3. All rights reserved"),
        (-5, "nc"),
    ]
    records = [
        *sample("documents", "doc_id", "text"),
        *synthetic_records,
        synthetic_records[1],
        *EDGE_CASE_ROWS,
    ]
    make_documents_df(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    result = license_labels(spark, str(tmp_path)).toArrow()
    assert sort_records(rows(result, *result.column_names[:6])) == sort_records(
        (doc_id, *reference_license_scan(text)) for doc_id, text in records
    )
    for base_labels, labels, score in rows(result, "base_labels", "labels", "score"):
        assert set(base_labels.split(",")) <= {
            "",
            *labels.split(","),
        } and score == bool(labels)
    assert (-4, "all-rights-reserved,gpl-3") in rows(result, "doc_id", "labels")


def test_adjacent_diagonals_merge_into_one_verified_span(spark):
    words = generate_text(3, 50).split()
    texts = [
        ["x", "y", *words],
        [*words[:20], "two", "more", *words[20:35], *words[36:]],
        [*words[:10], "other", *words[11:47]],
        [*words[:25], *["far"] * 30, *words[25:]],
        [*words[25:], *words[:25]],
        words[:39],
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    scanned_df = scan_licenses(docs_df, [Template("own", " ".join(words), 0.8)])
    spans = [
        [(m["first_word"], m["last_word"], m["similarity"]) for m in row[2]]
        for row in rows(scanned_df)
    ]
    assert spans == [[(2, 51, 1.0)], [(0, 50, 0.94)], [(0, 46, 0.92)], [], [], []]


def test_every_edited_notice_gets_its_label(spark):
    edited = [
        " ".join([*words[:5], "kindly", *words[5:]])
        for words in (notice.text.split() for notice in NOTICES)
    ]
    scanned = rows(
        scan_licenses(make_documents_df(spark, [*enumerate(edited)])),
        "doc_id",
        "matches",
    )
    assert [
        [m["label"] for m in matches if m["similarity"] < 1] for _, matches in scanned
    ] == [[n.label] for n in NOTICES]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert rows(scan_licenses(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="at least k words"):
        scan_licenses(make_documents_df(spark, []), [Template("short", "MIT License")])


def test_detects_edited_copy_despite_spurious_hits_on_adjacent_diagonals(spark):
    words = generate_text(3, 50).split()
    edited = [*words[:25], "other", *words[26:]]
    texts = [
        [*words[3:8], *edited],
        [*words[:4] * 2_000, *edited],
        [*edited, *words[-4:] * 2_000],
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    scanned_df = scan_licenses(docs_df, [Template("own", " ".join(words), 0.8)])
    spans = [
        [(m["first_word"], m["last_word"], m["similarity"]) for m in row[2]]
        for row in rows(scanned_df)
    ]
    assert spans == [[(5, 54, 0.98)], [(8_000, 8_049, 0.98)], [(0, 49, 0.98)]]
