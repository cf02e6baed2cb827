"""Explicit table schemas, used by readers instead of schema inference."""

_FACTORS_SCHEMA = "id BIGINT, features ARRAY<FLOAT>"
_RAW_LINES_SCHEMA = "line_id BIGINT, raw_line STRING"

INPUT_SCHEMAS = {
    "reviews": (
        "review_id BIGINT, user_id STRING, parent_asin STRING, asin STRING, rating DOUBLE, "
        "review_text STRING, reviewed_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    ),
    "users": "user_id STRING, num BIGINT",
    "products": "parent_asin STRING, num BIGINT",
    "meta": (
        "meta_id BIGINT, parent_asin STRING, title STRING, average_rating DOUBLE, rating_number BIGINT, "
        "price STRING, images ARRAY<STRUCT<large: STRING>>, categories ARRAY<STRING>, "
        "details MAP<STRING, STRING>"
    ),
    "review_lines": _RAW_LINES_SCHEMA,
    "meta_lines": _RAW_LINES_SCHEMA,
    "id_lines": "line_id BIGINT, entity STRING, raw_line STRING",
    "user_factors": _FACTORS_SCHEMA,
    "item_factors": _FACTORS_SCHEMA,
    "served_recommendations": "num_id BIGINT, slot INT, num_product BIGINT, rating DOUBLE",
    "served_neighbours": "product1 BIGINT, recommendations ARRAY<BIGINT>",
    "site_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, route STRING, user_num BIGINT, user_name STRING, "
        "parent_asin STRING, stars STRING"
    ),
}

RESULT_SCHEMAS = {
    "ratings": "review_id BIGINT, num_id BIGINT, num_product BIGINT, rating DOUBLE",
    "model": f"entity STRING, {_FACTORS_SCHEMA}",
    "stats": "user_max BIGINT",
    "top_products": "rank INT, parent_asin STRING, average_rating DOUBLE, rating_number BIGINT",
    "predictions": "review_id BIGINT, num_id BIGINT, num_product BIGINT, rating DOUBLE, prediction DOUBLE",
    "user_recommendations": (
        "num_id BIGINT, user_id STRING, recommendations ARRAY<STRUCT<num_product: BIGINT, rating: DOUBLE>>"
    ),
    "product_recommendations": "product1 BIGINT, recommendations ARRAY<BIGINT>, similarities ARRAY<DOUBLE>",
}

TABLE_SCHEMAS = INPUT_SCHEMAS | RESULT_SCHEMAS

STREAMED_TABLES = ("reviews", "review_lines", "site_requests")

# A non-empty schemaless source fails validation if any of these fields is null or missing in every document.
REQUIRED_FIELDS = {
    "reviews": ("user_id", "parent_asin", "rating"),
    "users": ("user_id", "num"),
    "products": ("parent_asin", "num"),
    "meta": ("parent_asin", "average_rating", "rating_number"),
}

# An upsert replaces all existing rows that match an incoming row on these key columns.
UPSERT_KEYS = {
    "meta": ["parent_asin"],
    "model": ["entity", "id"],
    "served_recommendations": ["num_id"],
    "current_ratings": ["user_id", "parent_asin"],
    "latest_ratings": ["user_id", "parent_asin"],
    "submitted_ratings": ["num_id", "parent_asin"],
    "live_recommendations": ["num_id"],
    "product_ratings": ["parent_asin"],
    "daily_ratings": ["day", "parent_asin"],
    "trending_products": ["last_day"],
    "recommendation_clicks": ["request_id"],
}

# Maps each entity to the table name and key column of its id dictionary.
DICTIONARIES = {"user": ("users", "user_id"), "product": ("products", "parent_asin")}
