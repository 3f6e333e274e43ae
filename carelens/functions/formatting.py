"""Display text for report columns, as built-in Spark expressions.

Automatic currency picks the scale from the absolute value: ``B`` from one
billion, ``M`` from one million, ``K`` from one thousand, with two decimals
and the sign after the dollar sign (``$-1.00M``). Fixed-scale currency uses
one decimal for M and B. Percentages multiply a fraction by 100. Nulls show
as ``N/A``. Java formatting rounds exact halves up, so a value such as 0.125
can print one unit higher in the last place than Python would print it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.columns import col

NA = "N/A"


def currency_auto(c) -> Column:
    x = col(c).cast("double")
    a = F.abs(x)
    text = (
        F.when(a >= 1e9, F.format_string("$%.2fB", x / 1e9))
        .when(a >= 1e6, F.format_string("$%.2fM", x / 1e6))
        .when(a >= 1e3, F.format_string("$%.2fK", x / 1e3))
        .otherwise(F.format_string("$%.2f", x))
    )
    return F.when(x.isNull(), F.lit(NA)).otherwise(text)


def currency_scaled(c, scale: str = "M") -> Column:
    """Currency at a fixed scale: ``B`` or ``M`` with one decimal, anything else whole dollars."""
    x = col(c).cast("double")
    if scale == "B":
        text = F.format_string("$%.1fB", x / 1e9)
    elif scale == "M":
        text = F.format_string("$%.1fM", x / 1e6)
    else:
        text = F.format_string("$%.0f", x)
    return F.when(x.isNull(), F.lit(NA)).otherwise(text)


def percent(c, decimals: int = 2) -> Column:
    """A fraction shown as a percent: 0.156 gives ``15.60%``."""
    x = col(c).cast("double")
    return F.when(x.isNull(), F.lit(NA)).otherwise(F.format_string(f"%.{decimals}f%%", x * 100.0))


def thousands(c, decimals: int = 0) -> Column:
    """A number with thousands separators, as in detail tables."""
    x = col(c).cast("double")
    return F.when(x.isNull(), F.lit(NA)).otherwise(F.format_number(x, decimals))
