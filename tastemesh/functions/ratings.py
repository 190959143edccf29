"""Column expressions for the star rating scale and the rating slider labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0

# Slider labels. Each label's index is its rating, from 0 to 5.
RATING_LABELS = ("Never Saw It", "Bad", "Meh", "Average", "Good", "Masterpiece")


def label_to_rating(label: Column | str) -> Column:
    """Map a slider label to its rating: 0 for an unseen movie, null for an unknown label."""
    position = F.array_position(
        F.lit(list(RATING_LABELS)), F.col(label) if isinstance(label, str) else label
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("double")


def nan_to_null(rating_col: str = "rating") -> Column:
    """Replace NaN ratings with null so that aggregates skip them."""
    return F.nanvl(rating_col, F.lit(None).cast("double"))


def is_in_rating_range(rating_col: str = "rating") -> Column:
    """Check whether the rating is within the scale's inclusive bounds. False for NaN."""
    return F.col(rating_col).between(LOWEST_RATING, HIGHEST_RATING)


def is_half_star(rating_col: str = "rating") -> Column:
    """Check whether the rating is in range and a multiple of 0.5."""
    return is_in_rating_range(rating_col) & (F.col(rating_col) % 0.5 == 0)


def clip_to_scale(prediction: Column) -> Column:
    """Clip a predicted rating to the valid range."""
    return F.least(F.greatest(prediction, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING))


def rating_stddev(rating: Column | str) -> Column:
    """Aggregate ratings to their population standard deviation, exactly 0 if all are equal."""
    return F.when(F.min(rating) == F.max(rating), 0.0).otherwise(F.stddev_pop(rating))
