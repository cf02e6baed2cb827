"""Column expressions that extract and format catalog fields for pages and jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMPTY_OR_ZERO = r"\A( *[+-]?0+(\.0+)? *)?\z"


def image_url() -> Column:
    """Return the first image's URL, with no fallback to later images."""
    return F.get("images", 0)["large"]


def category_path() -> Column:
    return F.array_join("categories", ", ")


def detail_value(key: str) -> Column:
    """Look up a value in ``details`` by exact key match."""
    return F.try_element_at("details", F.lit(key))


def sorted_details() -> Column:
    """Return the ``details`` entries sorted by key. Unlike a map, the resulting array is comparable."""
    return F.sort_array(F.map_entries("details"))


def display_price() -> Column:
    """Return the stored price string, or null if it is empty or zero."""
    return F.when(~F.col("price").rlike(_EMPTY_OR_ZERO), F.col("price"))


def category_levels() -> Column:
    """Return every prefix of the category path before its first null: [a, b] becomes [[a], [a, b]]."""
    prefixes = F.transform("categories", lambda _, i: F.slice("categories", 1, i + 1))
    return F.filter(
        prefixes, lambda prefix: F.forall(prefix, lambda name: name.isNotNull())
    )
