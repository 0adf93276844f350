"""Order-dependent deduplication: keep the first or last delivered row of each key.

The survivor is decided only by an explicit order (by default the delivery
order landed_at, file_id, line_no), never by partitioning. ``row_number() = 1``
plans as a window group limit that also runs *before* the shuffle, so each map
task forwards at most one row per key: a key holding a third of all rows does
not land in one task. Null keys form one group, like any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallo.sources.landing import DELIVERY_ORDER

ROW_ID = ("file_id", "line_no")


def _first(df: DataFrame, key: Sequence[str], order: Sequence, descending: bool) -> DataFrame:
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy(*key).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """One row per key: the first in ``order``."""
    return _first(df, [key] if isinstance(key, str) else key, order, descending=False)


def keep_last(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """One row per key: the last in ``order``, so later corrections win."""
    return _first(df, [key] if isinstance(key, str) else key, order, descending=True)


def later_rows(df: DataFrame, kept: DataFrame, row_id: Sequence[str] = ROW_ID) -> DataFrame:
    """Rows of ``df`` that did not survive deduplication (n - 1 rows for a key seen n times).

    An anti join on the unique row identity rather than a second window over the
    key, so the work stays balanced whatever the key distribution.
    """
    return df.join(kept.select(*row_id), list(row_id), "left_anti")
