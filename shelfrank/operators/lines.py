"""Parse raw export lines into typed rows. Invalid lines are flagged in ``status`` instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import json_lines as json
from shelfrank.functions.conversions import parse_integer
from shelfrank.functions.csv_lines import csv_pair_field, is_csv_pair
from shelfrank.functions.times import from_epoch_millis
from shelfrank.functions.validity import has_key, is_valid_rating
from shelfrank.schemas import DICTIONARIES
from shelfrank.session import apply_defaults

LOADED = "loaded"

# Top-level JSON fields to parse for each record type.
REVIEW_JSON_SCHEMA = "user_id STRING, parent_asin STRING, asin STRING, text STRING, rating VARIANT, timestamp VARIANT"
CATALOG_JSON_SCHEMA = (
    "parent_asin STRING, title STRING, average_rating VARIANT, rating_number VARIANT, price VARIANT, "
    "images VARIANT, categories VARIANT"
)


def is_loaded() -> Column:
    return F.col("status") == LOADED


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into review columns. Fields with the wrong JSON type become null."""
    line = F.col("raw_line")
    json_fields = F.col("members")
    parsed_df = _with_columns_evaluated_once(
        _with_json_fields(lines, REVIEW_JSON_SCHEMA),
        user_id=json.get_string_field(line, json_fields, "user_id"),
        parent_asin=json.get_string_field(line, json_fields, "parent_asin"),
        asin=json.get_string_field(line, json_fields, "asin"),
        rating=json.as_number(json_fields["rating"]),
        review_text=json.get_string_field(line, json_fields, "text"),
        millis=json.as_integer(json_fields["timestamp"]),
    )
    rejection_reason = (
        F.when(json_fields.isNull(), "malformed")
        .when(~has_key("user_id") | ~has_key("parent_asin"), "missing_key")
        .when(~is_valid_rating(), "bad_rating")
    )
    timestamped_df = parsed_df.withColumn(
        "reviewed_at", from_epoch_millis(F.col("millis"))
    )
    return _with_status(timestamped_df, rejection_reason).drop("members", "millis")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse only the keys and rating of review lines, without decoding the text. Unparseable values become null."""
    line = F.col("raw_line")
    json_fields = F.col("members")
    keys = ("user_id", "parent_asin", "asin")
    parsed_df = _with_columns_evaluated_once(
        _with_json_fields(
            lines, "".join(f"{key} STRING, " for key in keys) + "rating VARIANT"
        ),
        **{key: json.get_string_field(line, json_fields, key) for key in keys},
        rating=json.as_number(json_fields["rating"]),
    )
    return parsed_df.drop("raw_line", "members")


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into catalog columns. Fields with the wrong JSON type become null."""
    line = F.col("raw_line")
    json_fields = F.col("members")
    numeric_price = F.when(
        json.as_number(json_fields["price"]).isNotNull(),
        json.get_raw_number(line, "price"),
    )
    parsed_df = _with_columns_evaluated_once(
        _with_json_fields(lines, CATALOG_JSON_SCHEMA),
        parent_asin=json.get_string_field(line, json_fields, "parent_asin"),
        title=json.get_string_field(line, json_fields, "title"),
        average_rating=json.as_number(json_fields["average_rating"]),
        rating_number=json.as_integer(json_fields["rating_number"]),
        price=F.coalesce(json.as_string(json_fields["price"]), numeric_price),
        images=F.transform(json.as_array(json_fields["images"]), _parse_image),
        categories=json.as_string_array(json_fields["categories"]),
        details=json.get_string_map(line, "details"),
    )
    rejection_reason = F.when(json_fields.isNull(), "malformed").when(
        ~has_key("parent_asin"), "missing_key"
    )
    return _with_status(parsed_df, rejection_reason).drop("members")


def parse_dictionary_entries(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into ``id_key`` and ``num``, skipping headers. Both columns are null for invalid lines."""
    line = F.col("raw_line")
    headers = [f"{key},num" for _, key in DICTIONARIES.values()]
    parsed_df = _with_columns_evaluated_once(
        lines.filter(line.isNull() | ~line.isin(headers)),
        is_pair=is_csv_pair(line),
        id_key=csv_pair_field(line, 1),
        num=parse_integer(csv_pair_field(line, 2)),
    )
    rejection_reason = (
        F.when(~F.col("is_pair"), "malformed")
        .when(~has_key("id_key"), "missing_key")
        .when(F.col("num").isNull(), "bad_num")
    )
    validated_df = parsed_df.withColumn(
        "status", rejection_reason.otherwise(LOADED)
    ).drop("is_pair")
    return validated_df.withColumns(
        {name: F.when(is_loaded(), F.col(name)) for name in ("id_key", "num")}
    )


def parse_exported_entries(lines: DataFrame) -> DataFrame:
    """Return the distinct valid entries of a dictionary export, including conflicting ones."""
    return (
        parse_dictionary_entries(lines)
        .filter(is_loaded())
        .select("entity", "id_key", "num")
        .distinct()
    )


def select_rejected_lines(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    return parsed_df.filter(~is_loaded()).select(
        "line_id", *extra_cols, "raw_line", F.col("status").alias("reason")
    )


def _with_json_fields(lines: DataFrame, schema: str) -> DataFrame:
    apply_defaults(lines.sparkSession, json.SETTINGS)
    return _with_columns_evaluated_once(
        lines, members=json.parse_json_object(F.col("raw_line"), schema)
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so Spark cannot inline their expressions into later filters."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def _parse_image(element: Column) -> Column:
    large_url = json.as_string(F.try_variant_get(element, "$.large", "variant"))
    return F.when(
        F.schema_of_variant(element).startswith("OBJECT"),
        F.struct(large_url.alias("large")),
    )


def _with_status(parsed_df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Add ``status`` and null out ``raw_line`` for loaded rows, since only rejected rows still need it."""
    validated_df = parsed_df.withColumn("status", rejection_reason.otherwise(LOADED))
    return validated_df.withColumn("raw_line", F.when(~is_loaded(), F.col("raw_line")))
