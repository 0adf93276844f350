"""Type-2 customer dimension: the unit cases, edge cases and one-pass history."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from medallo.operators import scd

DIM = (
    "customer_id string, customer_name string, email string, state string, signup_date date, "
    "effective_from timestamp, effective_to timestamp, is_current boolean"
)
INC = "customer_id string, customer_name string, email string, state string, signup_date date"


def _dim(spark, rows):
    return spark.createDataFrame(rows, DIM)


def _inc(spark, rows):
    return spark.createDataFrame(rows, INC)


def test_change_closes_the_old_version_and_opens_the_new(spark):
    start, moved = datetime(2025, 3, 4, 6), datetime(2025, 9, 8, 7)
    stored = _dim(spark, [("K-ivo", "Ivo", "ivo@mail.test", "NM", None, start, None, True)])
    merged = scd.merge(stored, _inc(spark, [("K-ivo", "Ivo", "ivo@mail.test", "VT", None)]), moved.isoformat(" "))
    versions = {r["state"]: (r["effective_from"], r["effective_to"], r["is_current"]) for r in merged.collect()}
    assert versions == {"NM": (start, moved, False), "VT": (moved, None, True)}


def test_merge_takes_any_key_and_new_columns_and_rejects_bad_keys(spark):
    dim = "sku string, price int, effective_from timestamp, effective_to timestamp, is_current boolean"
    stored = spark.createDataFrame([("a", 1, datetime(2025, 1, 1), None, True)], dim)
    incoming = spark.createDataFrame([("a", 2, "red"), ("b", 5, None)], "sku string, price int, colour string")
    merged = scd.merge(stored, incoming, "2025-02-01 00:00:00", tracked=("price",), key="sku")
    assert {(r["sku"], r["price"], r["colour"], r["is_current"]) for r in merged.collect()} == {
        ("a", 1, None, False), ("a", 2, "red", True), ("b", 5, None, True),
    }
    for bad in ([("a", 2, None), ("a", 3, None)], [(None, 2, None)]):
        with pytest.raises(Exception, match="null or repeated key"):
            scd.merge(stored, spark.createDataFrame(bad, incoming.schema), "2025-02-01 00:00:00", ("price",), "sku").collect()
    with pytest.raises(ValueError, match="weight"):
        scd.merge(stored, incoming, "2025-02-01 00:00:00", tracked=("weight",), key="sku")


def test_three_snapshots_give_adjoining_versions(spark):
    times = ["2026-07-30 00:00:00", "2026-07-31 00:00:00", "2026-08-01 00:00:00"]
    dim = scd.initial_load(_inc(spark, [("C001", "Ann", "a@x.test", "TX", None), ("C002", "Bob", "b@x.test", "CA", None)]), times[0])
    for t, state in zip(times[1:], ["AZ", "TX"]):
        dim = scd.merge(dim, _inc(spark, [("C001", "Ann", "a@x.test", state, None), ("C002", "Bob", "b@x.test", "CA", None)]), t)
    versions = sorted((r["effective_from"], r["effective_to"]) for r in dim.where("customer_id = 'C001'").collect())
    assert len(versions) == 3
    assert versions[0][1] == versions[1][0] and versions[1][1] == versions[2][0] and versions[2][1] is None
    assert dim.where("customer_id = 'C002'").count() == 1


def test_edges_null_to_null_untracked_and_absent(spark):
    t0 = datetime(2026, 1, 1)
    stored = _dim(
        spark,
        [
            ("C1", "A", None, "TX", None, t0, None, True),
            ("C2", "B", None, "TX", None, t0, None, True),
            ("C3", "C", "c@x.test", "TX", datetime(2020, 1, 1).date(), t0, None, True),
            ("C4", "D", "d@x.test", "TX", None, t0, None, True),
        ],
    )
    incoming = _inc(
        spark,
        [("C1", "A", None, "TX", None), ("C2", "B", "b@x.test", "TX", None), ("C3", "C", "c@x.test", "TX", datetime(2021, 1, 1).date())],
    )
    labels = {r["customer_id"]: r["change"] for r in scd.classify_changes(stored, incoming).collect()}
    assert labels == {"C1": "unchanged", "C2": "changed", "C3": "unchanged", "C4": "absent"}
    out = scd.merge(stored, incoming, "2026-02-01 00:00:00")
    assert out.count() == 5
    assert out.where("customer_id = 'C3'").first()["signup_date"] == datetime(2020, 1, 1).date()
    assert out.where("customer_id = 'C4'").first()["is_current"]
    again = scd.merge(out, incoming, "2026-03-01 00:00:00")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, out.collect()))


def test_merge_fails_on_two_current_rows_or_early_time(spark):
    t0 = datetime(2026, 1, 1)
    two = _dim(spark, [("C1", "A", None, "TX", None, t0, None, True), ("C1", "A", None, "CA", None, t0, None, True)])
    with pytest.raises(Exception, match="several current"):
        scd.merge(two, _inc(spark, [("C1", "A", None, "TX", None)]), "2026-02-01 00:00:00").collect()
    one = _dim(spark, [("C1", "A", None, "TX", None, t0, None, True)])
    with pytest.raises(Exception, match="precedes"):
        scd.merge(one, _inc(spark, [("C1", "A", None, "CA", None)]), "2025-01-01 00:00:00").collect()


def test_one_pass_history_equals_repeated_merge(spark):
    snaps = {
        "2026-01-05 01:30:00": [("C1", "A", "a", "TX"), ("C2", "B", "b", "CA"), ("C3", "C", None, "NY")],
        "2026-02-02 01:30:00": [("C1", "A", "a", "AZ"), ("C3", "C", None, "NY"), ("C4", "D", "d", None)],
        "2026-03-02 01:30:00": [("C1", "A", "a", "AZ"), ("C2", "B", "b", "WA"), ("C4", "D", "d", None)],
        "2026-04-06 01:30:00": [("C1", "A", "a", "TX"), ("C2", "B", "b", "WA"), ("C3", "C", "c", "NY")],
    }
    dim = None
    for t, rows in snaps.items():
        inc = _inc(spark, [(*r, None) for r in rows])
        dim = scd.initial_load(inc, t) if dim is None else scd.merge(dim, inc, t)
    flat = [(t, *r, None) for t, rows in snaps.items() for r in rows]
    snapshots = spark.createDataFrame(flat, "_t string, " + INC).withColumn("_t", F.col("_t").cast("timestamp"))
    one_pass = scd.history_from_snapshots(snapshots)
    assert Counter(map(tuple, one_pass.collect())) == Counter(map(tuple, dim.collect()))


def test_integrity_problems(spark):
    a, b, c = datetime(2025, 1, 1), datetime(2025, 6, 1), datetime(2025, 9, 1)
    dim = _dim(
        spark,
        [
            ("ok", "n", None, None, None, a, b, False), ("ok", "n", None, None, None, b, None, True),
            ("two", "n", None, None, None, a, None, True), ("two", "n", None, None, None, b, None, True),
            ("gap", "n", None, None, None, a, b, False), ("gap", "n", None, None, None, c, None, True),
            ("rev", "n", None, None, None, b, a, False),
            ("nofrom", "n", None, None, None, None, None, True),
        ],
    )
    got = {r["customer_id"]: r["problems"] for r in scd.integrity_problems(dim).collect()}
    assert got == {
        "two": ["many_current", "overlap"],
        "gap": ["gap"],
        "rev": ["no_current", "reversed"],
        "nofrom": ["missing_from"],
    }
