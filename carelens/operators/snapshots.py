"""Latest-record selection.

Landed provider records repeat: re-fetched pages give exact copies, and an
older snapshot of a provider can arrive late. ``latest_per_key`` keeps one row
per key, the one with the greatest ordering value, as a ``row_number() = 1``
filter over a window per key. Spark plans that as a partial group limit
before the shuffle (each map task keeps one row per key), so a key with very
many copies is reduced before it moves, and because the other columns pass
through the window unchanged, Catalyst prunes every column the caller never
reads from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CCN = "cms_certification_number_ccn"


def latest_per_key(df: DataFrame, key: str, order_by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by``.

    Rows that tie on (key, order_by) must be copies of each other, which makes
    the pick deterministic. ``columns`` limits the carried columns (the key is
    always kept), so the scan reads only what the caller needs.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    if order_by not in cols:
        cols.append(order_by)
    w = Window.partitionBy(key).orderBy(F.col(order_by).desc())
    ranked = df.select(key, *cols).withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def current_facilities(facilities: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each provider's record from its latest snapshot (``processing_date``)."""
    return latest_per_key(facilities, CCN, "processing_date", columns)
