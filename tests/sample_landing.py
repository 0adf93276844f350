"""A tiny landing zone with three files of twenty rows, ten of which strict rules reject.

All people, goods and orders are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

FILES_SCHEMA = (
    "file_id bigint, dataset string, feed string, file_name string, header array<string>, "
    "landed_at timestamp, modified_at timestamp"
)
CUSTOMER_SCHEMA = (
    "file_id bigint, line_no bigint, customer_id string, customer_name string, email string, state string, signup_date string"
)
PRODUCT_SCHEMA = "file_id bigint, line_no bigint, product_id string, product_name string, category string, unit_price string"
SALE_SCHEMA = (
    "file_id bigint, line_no bigint, order_id string, order_date string, customer_id string, product_id string, "
    "quantity string, unit_price string"
)

C_HEADER = ["customer_id", "customer_name", "email", "state", "signup_date"]
P_HEADER = ["product_id", "product_name", "category", "unit_price"]
S_HEADER = ["order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price"]

T0 = datetime(2026, 3, 2, 4, 30, 0)

CUSTOMERS = [
    ("K-ada", "Ada Fictive", "ada@mail.test", "NM", "2024-11-03"),
    ("K-bo", "Bo Fictive", "bo@mail.test", "VT", "2024-12-19"),
    ("K-cleo", "Cleo Fictive", "cleo@mail.test", "ME", "2025-02-30"),  # no such date
    ("K-dov", "Dov Fictive", "dov@mail.test", "UT", "2025-05-05"),
    ("K-dov", "Dov Fictive", "dov.new@mail.test", "UT", "2025-05-05"),  # conflicting repeat
    ("K-eve", "Eve Fictive", "N/A", "OR", "2025-06-01"),
]
PRODUCTS = [
    ("tea-01", "Green tea", "Drinks", "4.25"),
    ("cup-02", "Tin cup", "Kitchen", "12.40"),
    ("pan-03", "Small pan", "Kitchen", "oops"),
    ("jam-04", "Plum jam", "Food", "6.10"),
    ("jam-04", "Plum jam large", "Food", "6.60"),
]
SALES = [
    ("R7", "2026-02-20", "K-ada", "tea-01", "4", "4.00"),
    ("R8", "2026-02-20", "K-bo", "cup-02", "1", "12.40"),
    ("R9", "2026-02-21", "K-dov", "jam-04", "5", "6.10"),
    ("R9", "2026-02-21", "K-dov", "jam-04", "3", "6.10"),  # corrected later
    ("R10", "2026-02-22", "K-cleo", "tea-01", "2", "4.25"),
    ("R11", "2026-02-22", "K-ada", "pan-03", "1", "9.00"),
    ("R12", "2026-02-23", "K-bo", "tea-01", "0", "4.25"),
    ("R13", "2026-02-23", "K-ada", "cup-02", "2", "11.00"),
    ("R14", "2026-02-24", "K-zed", "tea-01", "1", "4.25"),  # never delivered
]


def numbered(file_id: int, rows: list[tuple]) -> list[tuple]:
    return [(file_id, i + 2, *r) for i, r in enumerate(rows)]


def write_landing(
    spark: SparkSession,
    root: str,
    customers=CUSTOMERS,
    products=PRODUCTS,
    sales=SALES,
    extra_files: list[tuple] = (),
    extra_sales: list[tuple] = (),
    extra_customers: list[tuple] = (),
) -> str:
    files = [
        (1, "customers", "crm-a", "landing/customers/crm-a/1.csv", C_HEADER, T0, T0),
        (2, "products", "pim-a", "landing/products/pim-a/1.csv", P_HEADER, T0, T0),
        (3, "sales", "pos-a", "landing/sales/pos-a/1.csv", S_HEADER, T0, T0),
        *extra_files,
    ]
    spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{root}/landing_files.parquet")
    spark.createDataFrame(numbered(1, customers) + list(extra_customers), CUSTOMER_SCHEMA).write.parquet(
        f"{root}/customer_feed.parquet"
    )
    spark.createDataFrame(numbered(2, products), PRODUCT_SCHEMA).write.parquet(f"{root}/product_feed.parquet")
    spark.createDataFrame(numbered(3, sales) + list(extra_sales), SALE_SCHEMA).write.parquet(f"{root}/sale_feed.parquet")
    return root
