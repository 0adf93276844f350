"""The sales stream over restarts against the batch result; all rows are made up for the test."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from medallo.operators import cleanse
from medallo.plans.strict import StrictPlan
from tests.sample_landing import SALES

HOUR = timedelta(hours=1)
LATER = [
    (4, [("R7", "2026-02-24", "K-ada", "tea-01", "9", "4.25"), ("R20", "2026-02-01", "K-bo", "cup-02", "1", "12.40"), ("R20", "2026-02-01", "K-bo", "cup-02", "2", "12.40")]),
    (5, SALES),  # the content of file 1 again, but not the feed's last
    (6, SALES),  # skipped
    (7, [("R21", "2026-02-25", "K-ada", "tea-01", "1", "4.25"), ("R20", "2026-02-25", "K-ada", "tea-01", "1", "4.25")]),
]


def _values(df):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_known_repeats_are_not_looked_for(spark):
    rows = spark.createDataFrame([(1, 2, False), (1, 3, True)], "file_id long, line_no long, repeated boolean")
    split = cleanse.StrictSplit(cleanse.SALES, rows, rows.where("not repeated"), repeats=rows.where("repeated"))
    assert [r["line_no"] for r in split.duplicates.collect()] == [3]
    assert "Join" not in split.duplicates._jdf.queryExecution().optimizedPlan().toString()
