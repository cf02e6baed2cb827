"""Test the line parsers on synthetic and deliberately corrupted input, using Python's JSON parser as a reference."""

import json
import random

from pyspark.sql import functions as F

from shelfrank.functions.conversions import to_text
from shelfrank.operators.lines import (
    parse_catalog,
    parse_dictionary_entries,
    parse_reviews,
)
from tests.support import rows

REVIEW_JSON = '{"user_id": "7", "parent_asin": "true", "asin": "[A]", "rating": 4.5, "text": "a\\"b", "x": [{"rating": 1}]}'


def make_lines_df(spark, lines: list[str]):
    return spark.createDataFrame(
        list(enumerate(lines)), "line_id BIGINT, raw_line STRING"
    )


def make_corrupted_line(rng: random.Random) -> str:
    line = REVIEW_JSON
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(line) + 1)
        token = rng.choice(
            [*"{}[]\",:\\ 0-e.'/\t", "", "", "null", '""', "NaN", "},{", "/**/"]
        )
        line = line[:pos] + token + line[pos + rng.choice([0, 1, 1, 3]) :]
    quoted = rng.choice(['"7"', '"true"', '"x"', *["none"] * 9])
    return line.replace(quoted, quoted.strip('"'))


def reference_parse_line(line: str) -> tuple:
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None, None, None, None
    text_fields = [
        record.get(name) for name in ("user_id", "parent_asin", "asin", "text")
    ]
    text_fields = [value if isinstance(value, str) else None for value in text_fields]
    rating = (
        float(record["rating"]) if type(record.get("rating")) in (int, float) else None
    )
    status = (
        "missing_key"
        if not all(text_fields[:2])
        else "loaded" if rating and 1 <= rating <= 5 else "bad_rating"
    )
    return status, *text_fields, rating


def test_parse_reviews_matches_strict_parser_on_corrupted_lines(spark):
    rng = random.Random(11)
    lines = [make_corrupted_line(rng) for _ in range(5000)]
    parsed = parse_reviews(make_lines_df(spark, lines))
    actual = rows(
        parsed,
        "line_id",
        "status",
        "user_id",
        "parent_asin",
        "asin",
        "review_text",
        "rating",
    )
    assert {row[1] for row in actual} == {
        "loaded",
        "malformed",
        "missing_key",
        "bad_rating",
    }
    for line, row in zip(lines, actual, strict=True):
        assert row[1:] == reference_parse_line(line), line


def test_long_lines_are_not_truncated(spark):
    text = 'a "b" 1\n' * 200_000
    details = {f"key {n}": str(n) for n in range(30_000)}
    review = json.dumps(
        {"text": text, "user_id": "ann", "parent_asin": "A", "rating": 5}
    )
    assert rows(
        parse_reviews(make_lines_df(spark, [review])), "status", "review_text"
    ) == [("loaded", text)]
    document = (
        json.dumps({"title": text, "details": details, "parent_asin": "A"})[:-1]
        + ', "price": 1.50}'
    )
    actual = rows(
        parse_catalog(make_lines_df(spark, [document])), "title", "price", "details"
    )
    assert actual == [(text, "1.50", list(details.items()))]
    entry = '"' + text.replace('"', '""') + '",7'
    assert rows(
        parse_dictionary_entries(make_lines_df(spark, [entry])), "id_key", "num"
    ) == [(text, 7)]


def test_parsers_do_not_fail_on_pathological_values(spark):
    values = [
        "[" * 5000 + "]" * 5000,
        "[" * 900 + "]" * 900,
        "9" * 5000,
        "1e999999",
        '{"a": 1, "a": 2}',
        '"\\ud800"',
    ]
    names = (
        "user_id",
        "rating",
        "timestamp",
        "price",
        "images",
        "categories",
        "details",
        "_seal",
    )
    lines = make_lines_df(
        spark,
        [
            f'{{"parent_asin": "A", "{name}": {value}}}'
            for name in names
            for value in values
        ],
    )
    for parse in (parse_reviews, parse_catalog):
        assert len(parse(lines).toArrow()) == len(names) * len(values)


def test_to_text_uses_scientific_notation_for_very_small_and_large_numbers(spark):
    expected = {
        4.0: "4.0",
        0.001: "0.001",
        0.0005: "5.0E-4",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
    }
    assert rows(
        spark.range(1).select([to_text(F.lit(number)) for number in expected])
    ) == [(*expected.values(),)]


def test_to_text_uses_shortest_round_trip_representation_for_doubles(spark):
    expected = {
        2e23: "2.0E23",
        -2.82879384806159e17: "-2.82879384806159E17",
        1e-9 / 3: "3.3333333333333337E-10",
    }
    expected |= {
        5e-324: "4.9E-324",
        1e100: "1.0E100",
        float("inf"): "Infinity",
        "2E3": "2E3",
    }
    assert rows(
        spark.range(1).select([to_text(F.lit(value)) for value in expected])
    ) == [(*expected.values(),)]


def test_duplicate_keys_in_nested_objects_do_not_invalidate_line(spark):
    review = '{"user_id": "ann", "parent_asin": "A", "rating": 4, "timestamp": {"a": 1, "a": 2}}'
    assert rows(
        parse_reviews(make_lines_df(spark, [review])), "status", "rating", "reviewed_at"
    ) == [("loaded", 4.0, None)]
    document = '{"parent_asin": "A", "title": {"t": 1, "t": 1}, "images": [{"large": "a", "large": "b"}]}'
    actual = rows(
        parse_catalog(make_lines_df(spark, [document])), "status", "title", "images"
    )
    assert actual == [("loaded", None, [{"large": "b"}])]


def test_numeric_literals_in_details_are_preserved_verbatim(spark):
    details = '{"a": 1e999, "b": 0.123456789012345678910, "c": {"d": [-1.50, "2", true]}, "e": "3 \\"4\\"", "f": null}'
    [(actual,)] = rows(
        parse_catalog(
            make_lines_df(spark, [f'{{"parent_asin": "A", "details": {details}}}'])
        ),
        "details",
    )
    assert [text for _, text in actual] == [
        "1e999",
        "0.123456789012345678910",
        '{"d":[-1.50,"2",true]}',
        '3 "4"',
        None,
    ]
