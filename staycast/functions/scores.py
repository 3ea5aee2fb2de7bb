"""Column expressions for predicted probabilities and confusion matrix counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.scalars import ratio_or_zero

DEFAULT_THRESHOLD = 0.5


def is_probability(score: Column) -> Column:
    """Return true if the score is in [0, 1], which excludes NaN and infinities."""
    return score.between(0.0, 1.0)


def predict(score: Column, threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score is at or above the threshold, otherwise 0."""
    return (score >= threshold).cast("int")


def score_bin(score: Column, bins: int = 10) -> Column:
    """Return the zero-based index of the score's equal-width bin; 1.0 falls in the last bin."""
    return F.least(F.floor(score * bins), F.lit(bins - 1)).cast("int")


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-margin))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the F1 score of the positive class, or 0 if it is undefined."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)
