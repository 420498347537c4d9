"""The rating scale and validation rules for rating rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
USER_ITEM_KEY = ["user_id", "item_id"]

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0


def is_in_rating_range(rating: Column) -> Column:
    """Return whether a rating is in range. False for NaN, as Spark sorts it above all numbers."""
    return rating.between(MIN_RATING, MAX_RATING)


def clip_to_scale(rating: Column) -> Column:
    """Clip a rating to the valid range, preserving nulls."""
    return (
        F.when(rating < MIN_RATING, MIN_RATING)
        .when(rating > MAX_RATING, MAX_RATING)
        .otherwise(rating)
    )


def is_valid_rating_row() -> Column:
    """Return whether a row has a user, an item, a timestamp and an in-range rating. Never null."""
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS))
    return is_complete & is_in_rating_range(F.col("rating"))


def is_liked() -> Column:
    """Return whether the row's rating is at least ``LIKE_THRESHOLD``."""
    return F.col("rating") >= LIKE_THRESHOLD
