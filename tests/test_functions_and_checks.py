"""Column functions, deduplication and quality checks on small rows built here."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from medallo.functions import MISSING_TOKENS, null_if_missing, parse_date, parse_decimal, parse_utc_timestamp, strict_flag
from medallo.operators import cleanse, marts, quality
from medallo.operators.dedup import keep_first, keep_last, later_rows
from medallo.retail import SALES


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_read_as_null(spark):
    assert _one_col(spark, list(MISSING_TOKENS), null_if_missing) == [None] * len(MISSING_TOKENS)
    assert _one_col(spark, ["007", "7", " NA", "na"], null_if_missing) == ["007", "7", " NA", "na"]


def test_dates_need_real_calendar_days(spark):
    got = _one_col(spark, ["2025-02-30", "2025-1-5", "2025", "03/14/2025", "2024-02-29", " 2025-01-01", None], parse_date)
    assert got == [None, None, None, None, datetime(2024, 2, 29).date(), None, None]


def test_numbers_are_plain_decimals(spark):
    got = _one_col(spark, ["1,000", "NaN", "1.5", "$12.34", "inf", "-1", "2.67555", "1e3"], parse_decimal)
    assert got == [None, None, Decimal("1.5000"), None, None, Decimal("-1.0000"), Decimal("2.6756"), None]


def test_version_times_and_flags(spark):
    got = _one_col(spark, ["2025-10-19 15:35:39", "2025-11-29T20:51:55Z", "n/a", "0000-00-00"], parse_utc_timestamp)
    assert got == [datetime(2025, 10, 19, 15, 35, 39), datetime(2025, 11, 29, 20, 51, 55), None, None]
    assert _one_col(spark, ["TRUE", "1", "0", "yes", None, "True", "false"], strict_flag) == [
        True, True, False, False, False, True, False,
    ]


def test_unique_counts_every_repeated_row(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    r = quality.check_unique(df, "t", ["id"]).first()
    assert (r["passed"], r["failed_rows"]) == (False, 2)
    nulls = spark.createDataFrame([(None,), (None,), (3,)], "id bigint")
    assert quality.check_unique(nulls, "t", ["id"]).first()["failed_rows"] == 2


def test_positive_lets_nulls_pass(spark):
    df = spark.createDataFrame([(2,), (0,), (-1,), (None,)], "quantity bigint")
    assert quality.check_positive(df, "sales", "quantity").first()["failed_rows"] == 2


def test_referential_null_child_matches_only_null_parent(spark):
    child = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert quality.check_referential(child, parent, "s", "k", "k").first()["failed_rows"] == 2
    parent_null = spark.createDataFrame([("a",), (None,)], "k string")
    assert quality.check_referential(child, parent_null, "s", "k", "k").first()["failed_rows"] == 1


def test_dedup_survivor_is_order_not_partitioning(spark):
    rows = [(i % 3 if i % 7 else None, 100 - i, i, f"v{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "k int, landed_at int, line_no int, v string").withColumn("file_id", F.lit(1))
    order = ("landed_at", "file_id", "line_no")
    for parts in (1, 5, 13):
        d = df.repartition(parts)
        first = {r["k"]: r["v"] for r in keep_first(d, "k", order).collect()}
        last = {r["k"]: r["v"] for r in keep_last(d, "k", order).collect()}
        expect_first, expect_last = {}, {}
        for k, landed, line, v in sorted(rows, key=lambda r: (r[1], r[2])):
            expect_first.setdefault(k, v)
            expect_last[k] = v
        assert first == expect_first and last == expect_last
        assert later_rows(d, keep_first(d, "k", order)).count() == len(rows) - len(expect_first)


def test_rollup_counts_rows_where_orders_are_unique(spark):
    rows = [("A1", "TX", "K1", Decimal(2)), ("A2", "TX", "K2", Decimal(3)), ("A3", None, "K3", Decimal(4))]
    fact = spark.createDataFrame(rows, "order_id string, state string, customer_id string, revenue decimal(37,8)")
    counted = marts.revenue_rollup_state_customer(fact, one_row_per_order=True)
    assert sorted(map(str, counted.collect())) == sorted(map(str, marts.revenue_rollup_state_customer(fact).collect()))
    # Distinct counting groups by order, which would hold every order id in memory.
    assert "distinct" not in counted._jdf.queryExecution().optimizedPlan().toString().lower()


def test_failing_rules_keep_their_order_and_are_compiled(spark, capsys):
    line = spark.createDataFrame([(None, "soon", "0", None, True, False), ("R1", "2026-02-20", "1", "4.25", True, True)],
                                 "order_id string, order_date string, quantity string, unit_price string, _has_customer boolean, _has_product boolean")
    found = line.select(cleanse.reasons(cleanse.strict_rules(SALES)).alias("r"))
    assert [r[0] for r in found.collect()] == [["missing_id", "missing_order_date", "missing_price", "nonpositive_quantity", "unknown_product"], []]
    found.explain()
    assert "lambda" not in capsys.readouterr().out
