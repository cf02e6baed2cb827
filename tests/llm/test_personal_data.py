"""All addresses, numbers and handles in this module are synthetic test data."""

import random
import re
from hashlib import sha256

from shelfrank.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
)
from shelfrank.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_records, sample
from tests.support import rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    )
    return [span for _, _, span in matches]


def test_seed_spans_match_reference_rules(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a@.+-_ (0🙂\n",
        "b.c",
        "x@y.z",
        "1.2",
        ".255",
        ".256",
        "4111 1111 1111 1111",
        "+44 20",
        "79460000",
    ]
    synthetic_records = [
        (-i, "".join(rng.choices(fragments, k=14))) for i in range(1, 2_000)
    ]
    synthetic_records += [
        (-3000, "7" * 40_000),
        (-3001, "a@b" + ".c" * 20_000),
        (-3002, "0000000000001.2.3.4 99999999999.1.1.1"),
    ]
    records = [
        *sample("documents", "doc_id", "text"),
        *synthetic_records,
        *synthetic_records[:50],
        (None, "a@b.cd"),
        *EDGE_CASE_ROWS,
    ]
    make_documents_df(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, spans in (
        (doc_id, reference_pii_spans(text)) for doc_id, text in records
    ):
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_RULES]
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans)
        )
    actual = [
        (
            *row[:-1],
            [span for span in row[-1].split(",") if span.startswith(tuple(PII_RULES))],
        )
        for row in rows(personal_data_spans(spark, str(tmp_path)))
    ]
    assert sort_records(actual) == sort_records(expected)


def test_bootstrapping_expands_from_seeds_across_iterations(spark):
    texts = [f"please contact user{n}@example.org today" for n in range(40)]
    texts += [f"please contact handle_{n}0 today" for n in range(5)]
    texts += [f"my alias: handle_{n}0" for n in range(5)] + ["my alias: nobody_knew"]
    texts += [f"see release v{n}.10.11-rc for details" for n in range(30)]
    texts += [f"see release 10.0.0.{n} for details" for n in range(4)]
    docs_df = make_documents_df(spark, [*enumerate(texts)])

    def find_identifiers(iterations):
        detections = rows(
            find_personal_data(docs_df, BootstrapConfig(iterations=iterations))
        )
        return {
            texts[doc_id][s["start"] : s["end"]]
            for doc_id, spans in detections
            for s in spans
            if s["kind"] == "identifier"
        }

    handles = {f"handle_{n}0" for n in range(5)}
    assert find_identifiers(1) == handles
    assert find_identifiers(3) == handles | {"nobody_knew"}


def test_long_tokens_are_masked_in_trusted_patterns_only(spark):
    # Synthetic access tokens. The one in untrusted_text differs from a trusted token only in its final character.
    tokens = ["tok_".ljust(length, "x") for length in (128, 129, 50_000)]
    untrusted_text = f"see release {tokens[-1][:-1]}y for details"
    texts = [
        f"please contact {value} today"
        for value in [*(f"user{n}@example.org" for n in range(20)), *tokens]
    ]
    masked = rows(
        mask_personal_data(
            make_documents_df(spark, [*enumerate([*texts, untrusted_text])])
        ),
        "doc_id",
        "text",
    )
    expected = (
        ["please contact [EMAIL] today"] * 20
        + ["please contact [IDENTIFIER] today"] * 3
        + [untrusted_text]
    )
    assert dict(masked) == dict(enumerate(expected))


def test_masking_replaces_only_pii_spans(spark):
    cases = {
        "﻿🙂 é a@b.cd﻿ and 10.0.0.1": "﻿🙂 é [EMAIL]﻿ and [IP]",
        "+1 (555) 555-0100, 4111-1111-1111-1111.": "[PHONE], [CARD].",
        "root@10.0.0.1 or +1 10.20.30.40x": "[EMAIL] or [PHONE]x",
        "é 1.1.1.1, " * 20_000: "é [IP], " * 20_000,
    }
    records, expected = (
        [*enumerate(texts), *enumerate(texts), *EDGE_CASE_ROWS]
        for texts in (cases, cases.values())
    )
    assert rows(mask_personal_data(make_documents_df(spark, records))) == rows(
        make_documents_df(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_personal_data(make_documents_df(spark, []))) == []
