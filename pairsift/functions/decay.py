"""Column expressions for feature-decay scoring.

A pair's score is ``ln(sum(decay ** pos) / norm_len)``, summed over its position in each feature's
match list. Positions can reach the thousands, where ``decay ** pos`` underflows a double, so
the sum is computed relative to its largest term (log-sum-exp).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_max, exp, lit, log, transform

from pairsift.functions.columns import ColumnOrName, as_column, let

DEFAULT_DECAY = 0.5

# Round scores so that floating-point error does not break ties between pairs.
SCORE_DECIMALS = 9


def validate_decay(decay: float) -> None:
    """Raise ValueError unless ``0 < decay < 1``, which gives later matches less weight."""
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")


def norm_len(size: ColumnOrName, n_features: ColumnOrName) -> Column:
    """Return the number of words per matched feature. Lower is better."""
    return as_column(size) / as_column(n_features)


def decay_exponent(
    pos: ColumnOrName, length: ColumnOrName, decay: float = DEFAULT_DECAY
) -> Column:
    """Return the base-`decay` logarithm of ``decay ** pos / length``."""
    return as_column(pos) - log(length) / log(lit(decay))


def to_natural_log(
    exponents: ColumnOrName, decay: ColumnOrName | float = DEFAULT_DECAY
) -> Column:
    """Convert an array of exponents from base `decay` to base e."""
    return let(
        log(as_column(decay)), lambda rate: transform(exponents, lambda x: x * rate)
    )


def log_sum_exp(values: ColumnOrName) -> Column:
    """Return ``ln(sum(exp(x)))`` of an array without underflow or overflow, or null if empty."""

    def shift_by_max(terms: Column) -> Column:
        def log_sum(max_x: Column) -> Column:
            return max_x + log(
                aggregate(terms, lit(0.0), lambda acc, x: acc + exp(x - max_x))
            )

        return let(array_max(terms), log_sum)

    return let(as_column(values), shift_by_max)


def aggregate_score(
    pos: ColumnOrName,
    min_pos: ColumnOrName,
    length: ColumnOrName,
    decay: ColumnOrName | float = DEFAULT_DECAY,
) -> Column:
    """Aggregate a pair's matches into a score. `min_pos` must be its lowest `pos` on every row."""
    rate = log(as_column(decay))
    scaled_sum = F.sum(exp((as_column(pos) - as_column(min_pos)) * rate))
    return F.round(
        log(scaled_sum) + F.min(min_pos) * rate - log(F.min(length)), SCORE_DECIMALS
    )
