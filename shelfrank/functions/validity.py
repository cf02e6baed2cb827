"""Validation predicates for keys and ratings. They never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STARS = (1, 2, 3, 4, 5)


def has_key(name: str) -> Column:
    """Check that a string key is neither null nor empty. Case and whitespace are significant."""
    return F.col(name).isNotNull() & (F.col(name) != "")


def is_valid_rating(name: str = "rating") -> Column:
    """Check that a rating is within the star range. Fractional values are valid; null and NaN are not."""
    return F.col(name).isNotNull() & F.col(name).between(
        float(STARS[0]), float(STARS[-1])
    )


def is_valid_form_rating(name: str = "stars") -> Column:
    """Check that a string is one of the values the site's rating form can submit."""
    return F.col(name).isNotNull() & F.col(name).isin([str(star) for star in STARS])
