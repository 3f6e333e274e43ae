"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c) -> Column:
    """Trim and upper-case: the canonical form of states and operator names."""
    return F.upper(F.trim(col(c)))


def operator_name(c) -> Column:
    """An operator's canonical name; null for independent providers, whose name is null or blank."""
    return F.nullif(norm_text(c), F.lit(""))


def ratio(num, den) -> Column:
    """``num / den`` as double; null when either side is null or ``den`` is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def guarded_ratio(num, den) -> Column:
    """``num / den``; 0 when the denominator is not positive, even without ``num``; otherwise null when an input is null."""
    num, den = col(num).cast("double"), col(den).cast("double")
    return F.when(den <= 0, F.lit(0.0)).otherwise(num / den)


def occupancy_percent(residents="average_number_of_residents_per_day", beds="number_of_certified_beds") -> Column:
    """Uncapped occupancy percent; null when an input is null or beds is 0."""
    return ratio(residents, beds) * 100.0


def capped_occupancy_fraction(residents="average_number_of_residents_per_day", beds="number_of_certified_beds") -> Column:
    """Occupancy as a fraction capped at 1; 0 when beds are not positive."""
    frac = guarded_ratio(residents, beds)
    return F.when(frac > 1.0, F.lit(1.0)).otherwise(frac)


def both_known(a, b) -> Column:
    return col(a).isNotNull() & col(b).isNotNull()


def weighted_sum(value, weight) -> Column:
    """Sum of ``value * weight`` over rows where both are known."""
    v, w = col(value), col(weight)
    return F.sum(F.when(both_known(v, w), v * w))


def weight_over_known(value, weight) -> Column:
    """Sum of ``weight`` over rows where ``value`` is known too."""
    v, w = col(value), col(weight)
    return F.sum(F.when(both_known(v, w), w))


def weighted_mean_known(value, weight) -> Column:
    """Weighted mean over rows with both value and weight; 0 when no such weight."""
    return F.coalesce(F.try_divide(weighted_sum(value, weight), weight_over_known(value, weight).cast("double")), F.lit(0.0))


def weighted_mean_all_weight(value, weight) -> Column:
    """Weighted mean whose denominator keeps the weight of rows with unknown value; 0 without weight."""
    return F.coalesce(F.try_divide(weighted_sum(value, weight), F.sum(col(weight)).cast("double")), F.lit(0.0))


def sum_or_zero(c) -> Column:
    """Sum with nulls as 0, and 0 when every value is null, as a long."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("long")


def sorted_distinct(c) -> Column:
    """Sorted array of the distinct non-null values."""
    return F.array_sort(F.collect_set(col(c)))


def starts_q(c="fp") -> Column:
    """True for quarterly-filing rows: the filing period starts with ``Q``."""
    return col(c).startswith("Q")
