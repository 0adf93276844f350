"""The retail data model: datasets, their contracts and the two rule sets."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """A delivered dataset: its name, landing feed table, required columns and key."""

    name: str
    feed_table: str
    columns: tuple[str, ...]
    key: str
    snapshot: bool  # full snapshots replace the previous file; increments add rows


CUSTOMERS = Dataset(
    "customers",
    "customer_feed",
    ("customer_id", "customer_name", "email", "state", "signup_date"),
    "customer_id",
    snapshot=True,
)
PRODUCTS = Dataset(
    "products",
    "product_feed",
    ("product_id", "product_name", "category", "unit_price"),
    "product_id",
    snapshot=True,
)
SALES = Dataset(
    "sales",
    "sale_feed",
    ("order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price"),
    "order_id",
    snapshot=False,
)

DATASETS = (CUSTOMERS, PRODUCTS, SALES)

# Silver types of the columns that are not plain text.
DATE_COLUMNS = {"signup_date", "order_date"}
DECIMAL_COLUMNS = {"quantity", "unit_price"}
DECIMAL_TYPE = "decimal(18,4)"

# Type-2 customer dimension: business key and the columns whose change opens a version.
SCD_KEY = "customer_id"
SCD_TRACKED = ("customer_name", "email", "state")
SCD_COLUMNS = ("effective_from", "effective_to", "is_current")

DUPLICATE_REASON = "duplicate_key"

# Configured ceilings of the quality gates, in per cent.
REJECT_RATE_CEILING_PCT = 10.0
NULL_RATE_CEILING_PCT = 5.0

# Upper bounds, in seconds, of the stage-duration histogram buckets.
DURATION_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"))
