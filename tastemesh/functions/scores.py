"""Column expressions for computing and comparing similarities and other floating-point scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at nine decimal places so that summation order cannot break a tie.
SCORE_SCALE = 1e9

# Variance up to this fraction of the mean square is rounding error: treat the vector as constant.
ZERO_VARIANCE_TOLERANCE = 1e-13


def quantize_score(score: Column | str) -> Column:
    """Quantize a score to an integer in units of 1e-9, rounding half up."""
    return F.floor(
        (F.col(score) if isinstance(score, str) else score) * SCORE_SCALE + 0.5
    )


def pearson(
    size: Column, dot: Column, left: tuple[Column, Column], right: tuple[Column, Column]
) -> Column:
    """Compute the Pearson correlation of two zero-filled vectors.

    Each vector is given as (sum, sum of squares). Returns null if either vector is constant.
    """
    (left_sum, left_sum_sq), (right_sum, right_sum_sq) = left, right
    left_scaled_var = size * left_sum_sq - left_sum * left_sum
    right_scaled_var = size * right_sum_sq - right_sum * right_sum
    has_variance = (left_scaled_var > ZERO_VARIANCE_TOLERANCE * size * left_sum_sq) & (
        right_scaled_var > ZERO_VARIANCE_TOLERANCE * size * right_sum_sq
    )
    correlation = (size * dot - left_sum * right_sum) / F.sqrt(
        left_scaled_var * right_scaled_var
    )
    return F.when(
        has_variance, F.least(F.greatest(correlation, F.lit(-1.0)), F.lit(1.0))
    )


def rmse(prediction: Column, label_col: str = "rating") -> Column:
    """Aggregate predictions to their root mean squared error, or null for empty input."""
    return F.sqrt(F.avg((prediction - F.col(label_col)) ** 2))
