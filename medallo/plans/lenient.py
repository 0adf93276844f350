"""The lenient full-refresh job as one lazy plan over a landing zone.

Every current file is reloaded under one batch id and one timestamp: each
customer and product feed's latest file and every sales file, with no contract
gate and no skipping. Rows are typed, the last row per key wins (later
corrections), a nine-check quality report is produced before filtering, and
rows lacking required values or valid parents are dropped.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.operators import cleanse, marts, quality
from medallo.plans.strict import stamp
from medallo.retail import CUSTOMERS, PRODUCTS, SALES, Dataset
from medallo.session import cut_lineage
from medallo.sources.landing import Landing, latest_file_per_feed

DEFAULT_BATCH_ID = "lenient-0000000000"
DEFAULT_RUN_TIME = "2026-08-01 00:00:00"


class LenientPlan:
    def __init__(
        self,
        landing: Landing,
        batch_id: str = DEFAULT_BATCH_ID,
        run_time: str = DEFAULT_RUN_TIME,
        allow_negative_quantity: bool = False,
    ):
        self.landing = landing
        self.batch_id = batch_id
        self.run_time = run_time
        self.allow_negative_quantity = allow_negative_quantity

    def current_files(self, dataset: Dataset) -> DataFrame:
        """Each snapshot feed's latest file; every file of an increment dataset."""
        files = self.landing.files_of(dataset)
        return latest_file_per_feed(files) if dataset.snapshot else files

    def bronze(self, dataset: Dataset) -> DataFrame:
        """Current rows stamped with the batch id, ingest time and source file name."""
        rows = self.landing.rows(dataset, self.current_files(dataset), extra=("file_name",))
        return stamp(rows, self.batch_id, self.run_time, source_file=True)

    def rows(self, dataset: Dataset) -> DataFrame:
        return self.landing.rows(dataset, self.current_files(dataset))

    @cached_property
    def customers_dedup(self) -> DataFrame:
        return cleanse.lenient_dedup(self.rows(CUSTOMERS), CUSTOMERS)

    @cached_property
    def products_dedup(self) -> DataFrame:
        return cleanse.lenient_dedup(self.rows(PRODUCTS), PRODUCTS)

    @cached_property
    def sales_dedup(self) -> DataFrame:
        return cleanse.lenient_dedup(self.rows(SALES), SALES)

    def deduplicated_once(self) -> "LenientPlan":
        """This plan with its deduplicated rows stored, for users who read them several times."""
        for name in ("customers_dedup", "products_dedup", "sales_dedup"):
            self.__dict__[name] = cut_lineage(getattr(self, name))
        return self

    @cached_property
    def customers(self) -> DataFrame:
        return cleanse.drop_incomplete_rows(self.customers_dedup).select(*CUSTOMERS.columns)

    @cached_property
    def products(self) -> DataFrame:
        kept = cleanse.drop_incomplete_rows(self.products_dedup, cleanse.LENIENT_PRODUCT_REQUIRED)
        return kept.select(*PRODUCTS.columns)

    @cached_property
    def sales(self) -> DataFrame:
        kept = cleanse.filter_sales_lenient(
            self.sales_dedup, self.customers, self.products, self.allow_negative_quantity
        )
        return kept.select(*SALES.columns)

    @cached_property
    def quality_report(self) -> DataFrame:
        """The nine checks on the deduplicated, unfiltered data."""
        c, p, s = self.customers_dedup, self.products_dedup, self.sales_dedup
        parts = [
            quality.check_not_null(c, "customers", ("customer_id", "customer_name", "email")),
            quality.check_unique(c, "customers", ("customer_id",)),
            quality.check_not_null(p, "products", ("product_id", "product_name", "unit_price")),
            quality.check_unique(p, "products", ("product_id",)),
            quality.check_not_null(s, "sales", ("order_id", "customer_id", "product_id", "quantity")),
            quality.check_unique(s, "sales", ("order_id",)),
            quality.check_positive(s, "sales", "quantity"),
            quality.check_referential(s, c, "sales", "customer_id", "customer_id"),
            quality.check_referential(s, p, "sales", "product_id", "product_id"),
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def null_rates(self) -> DataFrame:
        """Null share of every required column on the typed, deduplicated data."""
        out = None
        for d, df in ((CUSTOMERS, self.customers_dedup), (PRODUCTS, self.products_dedup), (SALES, self.sales_dedup)):
            part = quality.null_rates(df, d.name, d.columns)
            out = part if out is None else out.unionByName(part)
        return out

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.customers

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.products

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_sales(self.sales, self.customers, self.products)
