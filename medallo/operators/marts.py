"""Gold: the sales fact, revenue marts and KPIs.

Revenue is the line's own quantity times its own price, exact and unrounded
(decimal(37,8)); sums are exact decimal(38,8). All aggregates are hash
aggregates with a partial step before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.retail import SALES

FACT_EXTRA = ("customer_name", "state", "product_name", "category", "revenue")


def line_revenue(sales: DataFrame) -> DataFrame:
    """``sales`` plus ``revenue = quantity * unit_price`` (the sale's price, not the catalogue's)."""
    return sales.withColumn("revenue", F.col("quantity") * F.col("unit_price"))


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sales inner-joined to customer (name, state) and product (name, category), with revenue.

    ``customers`` is the current customer version per key. Join strategy is left
    to adaptive execution: a small side is broadcast once measured, a large one
    is sort-merge joined with skewed keys split.
    """
    lineage = [c for c in ("_batch_id", "_ingested_at_utc") if c in sales.columns]
    c = customers.select("customer_id", "customer_name", "state")
    p = products.select("product_id", "product_name", "category")
    joined = sales.join(c, "customer_id", "inner").join(p, "product_id", "inner")
    return line_revenue(joined).select(*SALES.columns, *lineage, *FACT_EXTRA)


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per non-null order date, sorted by date; days without sales are absent."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy("order_date")
    )


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue per non-null category, largest first, ties by category."""
    return (
        fact.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("category").asc())
    )


def round_half_up(total) -> F.Column:
    return F.round(F.coalesce(total, F.lit(0)), 2).cast("double")


def total_revenue(fact: DataFrame) -> DataFrame:
    """One row: the exact revenue sum rounded half-up to cents, as a double; 0 when empty."""
    return fact.agg(round_half_up(F.sum("revenue")).alias("total_revenue"))


def total_orders(fact: DataFrame) -> DataFrame:
    """One row: the exact number of distinct non-null order ids."""
    return fact.agg(F.count_distinct("order_id").alias("total_orders"))


def order_totals(fact: DataFrame) -> DataFrame:
    """Revenue per non-null order id."""
    return fact.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))


def average_order_value(fact: DataFrame) -> DataFrame:
    """One row: mean revenue per order, exact, rounded half-up to cents; null when no order."""
    return order_totals(fact).agg(F.round(F.avg("revenue"), 2).cast("double").alias("average_order_value"))


def kpi_table(metrics: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Lay a one-row frame of KPI columns out as (metric, value double) rows, in ``names`` order."""
    stacked = F.inline(
        F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    )
    return metrics.select(stacked)


def strict_kpis(fact: DataFrame, rejected_rows: DataFrame, one_row_per_order: bool = False) -> DataFrame:
    """The strict kpis table: total_revenue, total_orders, rejected_rows.

    The three figures come from one aggregate over the fact plus the one-row
    rejected count, combined by a one-row join. Where the fact is known to have
    ``one_row_per_order``, orders are counted as rows, so their ids need no shuffle.
    """
    figures = fact.agg(
        round_half_up(F.sum("revenue")).alias("total_revenue"),
        (F.count("order_id") if one_row_per_order else F.count_distinct("order_id")).alias("total_orders"),
    ).withColumn("_one", F.lit(1))
    rejected = rejected_rows.select("rejected_rows").withColumn("_one", F.lit(1))
    return kpi_table(figures.join(rejected, "_one"), ("total_revenue", "total_orders", "rejected_rows"))


def lenient_kpis(fact: DataFrame) -> DataFrame:
    """The lenient kpis table: total_revenue, total_orders, average_order_value.

    One pass: per-order sums carry the rows with a null order id as their own
    group so that they still count in the total but not in orders or the mean.
    """
    per_order = fact.groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    figures = per_order.agg(
        round_half_up(F.sum("revenue")).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.round(F.avg(F.when(F.col("order_id").isNotNull(), F.col("revenue"))), 2)
        .cast("double")
        .alias("average_order_value"),
    )
    return kpi_table(figures, ("total_revenue", "total_orders", "average_order_value"))


def revenue_rollup_state_customer(fact: DataFrame, one_row_per_order: bool = False) -> DataFrame:
    """Revenue and distinct orders by (state, customer), per state, and in total.

    A rollup gives the customer and state levels (``grouping_id`` tells a null
    state group apart from a subtotal). The total comes from a global aggregate,
    which yields its one row even when the fact is empty. Where the fact is known to have
    ``one_row_per_order``, orders are counted as rows, so no task holds order ids.
    """
    orders = F.count("order_id") if one_row_per_order else F.count_distinct("order_id")
    out = fact.rollup("state", "customer_id").agg(
        F.sum("revenue").alias("revenue"),
        orders.alias("orders"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "customer").otherwise("state")
    levels = out.where(F.col("_g") < 3).select(level.alias("level"), "state", "customer_id", "revenue", "orders")
    total = fact.agg(F.sum("revenue").alias("revenue"), orders.alias("orders")).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("customer_id"),
        "revenue",
        "orders",
    )
    return levels.unionByName(total)
