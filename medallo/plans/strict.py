"""The strict job as one lazy plan over a landing zone.

``StrictPlan`` evaluates the strict rules against the landing zone as a first
run on empty state would see it: every file is offered in delivery order,
gated by its contract, skipped when its content repeats the feed's last
recorded content, and otherwise ingested. From the ingested files it derives
strict silver, the type-2 customer dimension, the sales fact, marts and KPIs.
The stateful job in :mod:`medallo.plans.strict_job` runs the same operators
over its stored bronze layer instead.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.functions import base_name, parse_decimal
from medallo.operators import cleanse, marts, scd
from medallo.operators.cleanse import REASONS, StrictSplit
from medallo.retail import CUSTOMERS, PRODUCTS, SALES, Dataset
from medallo.sources.fingerprint import file_checks, file_outcomes, last_ingested_per_feed
from medallo.session import cut_lineage
from medallo.sources.landing import Landing

DEFAULT_RUN_ID = "batch-0000000000"
DEFAULT_RUN_TIME = "2026-08-01 00:00:00"


def stamp(rows: DataFrame, batch_id, ingested_at, source_file: bool = False) -> DataFrame:
    """Bronze lineage: batch id, ingest time (one instant for all rows) and optionally the file's base name."""
    out = rows.withColumns(
        {
            "_batch_id": batch_id if isinstance(batch_id, F.Column) else F.lit(batch_id),
            "_ingested_at_utc": F.lit(ingested_at).cast("timestamp"),
        }
    )
    if source_file:
        out = out.withColumn("_source_file", base_name("file_name")).drop("file_name")
    return out


def file_batch_id() -> F.Column:
    """Batch id of an ingested file: one per file, whichever run ingests it."""
    return F.concat(F.lit("batch-f"), F.col("file_id").cast("string"))


def looked_up(parents: StrictSplit) -> StrictSplit:
    """``parents`` for a join in which tasks hold them in memory by key and let the sales pass.

    A sort-merge join would sort all sales of a customer in one task, and a guest account can have a tenth of them.
    """
    return replace(parents, kept=parents.kept.hint("shuffle_hash"))


@dataclass(frozen=True)
class StrictSilver:
    customers: StrictSplit
    products: StrictSplit
    sales: StrictSplit

    def splits(self) -> tuple[StrictSplit, ...]:
        return (self.customers, self.products, self.sales)

    def counts(self) -> DataFrame:
        out = None
        for s in self.splits():
            c = cleanse.silver_counts(s)
            out = c if out is None else out.unionByName(c)
        return out

    def quarantine(self) -> DataFrame:
        def flags(rows: DataFrame) -> DataFrame:
            return cleanse.parent_flags(rows, looked_up(self.customers).valid_keys(), looked_up(self.products).valid_keys())

        parents = cleanse.rejected_rows(CUSTOMERS, self.customers.rows).unionByName(cleanse.rejected_rows(PRODUCTS, self.products.rows))
        return parents.unionByName(cleanse.rejected_rows(SALES, self.sales.rows, flags))


@dataclass(frozen=True)
class StrictGold:
    """Gold of a first run: the current customer versions are this run's valid customers.

    So kept sales carry all that the fact needs, and no parent is joined twice.
    """

    silver: StrictSilver
    dimension: DataFrame

    @property
    def products(self) -> DataFrame:
        return self.silver.products.valid

    @property
    def fact(self) -> DataFrame:
        sales = self.silver.sales.kept.where(F.size(REASONS) == 0)
        typed = marts.line_revenue(cleanse.typed_frame(sales, SALES))
        return typed.select(*SALES.columns, *[c for c in cleanse.LINEAGE if c in typed.columns], *marts.FACT_EXTRA)

    @property
    def rejected_rows(self) -> DataFrame:
        """One row: invalid plus duplicate rows over all datasets."""
        counts = self.silver.counts()
        return counts.agg(F.coalesce(F.sum("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"))

    @property
    def daily_revenue(self) -> DataFrame:
        return marts.daily_revenue(self.fact)

    @property
    def revenue_by_category(self) -> DataFrame:
        return marts.revenue_by_category(self.fact)

    @property
    def kpis(self) -> DataFrame:
        """The kpis table from one pass over the kept rows: an order has one valid sale at most."""
        none = F.lit(0).cast("decimal(37,8)")
        sales = self.silver.sales.kept
        revenue = F.when(F.size(REASONS) == 0, parse_decimal("quantity") * parse_decimal("unit_price")).otherwise(none)
        out = replace(self.silver.sales, kept=sales.withColumn("_revenue", revenue)).marks("_revenue").withColumn("_sale", F.lit(True))
        for split in (self.silver.customers, self.silver.products):
            out = out.unionByName(split.marks().withColumns({"_revenue": none, "_sale": F.lit(False)}))
        valid = F.coalesce(F.col("kept"), F.lit(False))
        rejected = F.sum(F.when(F.col("kept").isNull(), F.col("rows")).when(valid, -F.col("rows")).otherwise(0))
        figures = out.agg(
            marts.round_half_up(F.sum("_revenue")).alias("total_revenue"),
            F.count_if(valid & F.col("_sale")).alias("total_orders"),
            F.coalesce(rejected, F.lit(0)).alias("rejected_rows"),
        )
        return marts.kpi_table(figures, ("total_revenue", "total_orders", "rejected_rows"))


class StrictPlan:
    """The strict rules over a landing zone, as a first run on empty state at ``run_time``."""

    def __init__(self, landing: Landing, run_time: str = DEFAULT_RUN_TIME):
        self.landing = landing
        self.run_time = run_time
        self._outcomes: dict[str, DataFrame] = {}

    def outcomes(self, dataset: Dataset) -> DataFrame:
        """File outcomes of one dataset, cut from their lineage once (one small row per file).

        Outcomes depend on a feed's own files alone, so a plan reads and hashes only
        the datasets it needs. The eager checkpoint computes the fingerprints once and
        gives the planner a measured, small table.
        """
        if dataset.name not in self._outcomes:
            self._outcomes[dataset.name] = cut_lineage(file_outcomes(file_checks(self.landing, datasets=(dataset,))))
        return self._outcomes[dataset.name]

    def input_files(self, dataset: Dataset) -> DataFrame:
        """Files feeding strict silver: the last ingested file per feed for snapshots, all ingested increments."""
        outcomes = self.outcomes(dataset)
        files = last_ingested_per_feed(outcomes) if dataset.snapshot else outcomes.where(F.col("outcome") == "INGESTED")
        return files.select("file_id", "landed_at")

    def _sized(self, split: StrictSplit) -> StrictSplit:
        """``split`` with the row counts of its input files, known from their fingerprints."""
        sizes = self.outcomes(split.dataset).join(self.input_files(split.dataset).select("file_id"), "file_id", "left_semi")
        return replace(split, sizes=sizes.select("row_count"))

    def input_rows(self, dataset: Dataset, lineage: bool = True) -> DataFrame:
        rows = self.landing.rows(dataset, self.input_files(dataset))
        return stamp(rows, file_batch_id(), self.run_time) if lineage else rows

    @cached_property
    def customers_split(self) -> StrictSplit:
        return self._sized(cleanse.split_customers(self.input_rows(CUSTOMERS)))

    @cached_property
    def products_split(self) -> StrictSplit:
        return self._sized(cleanse.split_products(self.input_rows(PRODUCTS)))

    @cached_property
    def sales_split(self) -> StrictSplit:
        return self._sized(cleanse.split_sales(self.input_rows(SALES), looked_up(self.customers_split), looked_up(self.products_split)))

    @cached_property
    def silver(self) -> StrictSilver:
        return StrictSilver(self.customers_split, self.products_split, self.sales_split)

    @cached_property
    def dimension(self) -> DataFrame:
        return scd.initial_load(self.customers_split.valid, self.run_time)

    @cached_property
    def gold(self) -> StrictGold:
        return StrictGold(self.silver, self.dimension)

    # Views used by diagnostics.

    def kept_sales(self) -> DataFrame:
        """First row per order of the strict sales input, with parent flags and reasons."""
        return self.silver.sales.kept


def sale_columns(df: DataFrame) -> DataFrame:
    return df.select("file_id", "line_no", *SALES.columns)


def orphan_sales(plan: StrictPlan) -> DataFrame:
    """Kept sales whose customer or product is not a valid parent (each sale once)."""
    kept = plan.kept_sales()
    missing_c = ~F.coalesce(F.col("_has_customer"), F.lit(False))
    missing_p = ~F.coalesce(F.col("_has_product"), F.lit(False))
    return kept.where(missing_c | missing_p).select(
        "order_id", "customer_id", "product_id", missing_c.alias("missing_customer"), missing_p.alias("missing_product")
    )


OWN_SALE_RULES = (
    "missing_id", "missing_order_date", "missing_quantity", "missing_price", "nonpositive_quantity", "nonpositive_price",
)


def sales_lost_to_parent_rejects(plan: StrictPlan) -> DataFrame:
    """Sales that pass their own rules but reference a customer or product rejected in the run.

    A parent key counts as rejected when it is present in the strict input and
    its kept row is invalid, as opposed to a key that was never delivered.
    """
    kept = plan.kept_sales()
    own_ok = F.size(F.array_intersect(F.col(REASONS), F.array(*[F.lit(r) for r in OWN_SALE_RULES]))) == 0
    bad_c = plan.silver.customers.invalid.select(F.col("customer_id"), F.lit(True).alias("_lost_c"))
    bad_p = plan.silver.products.invalid.select(F.col("product_id"), F.lit(True).alias("_lost_p"))
    flagged = kept.where(own_ok).join(bad_c, "customer_id", "left").join(bad_p, "product_id", "left")
    lost_c = F.coalesce(F.col("_lost_c"), F.lit(False))
    lost_p = F.coalesce(F.col("_lost_p"), F.lit(False))
    return flagged.where(lost_c | lost_p).select(
        "order_id", "customer_id", "product_id", lost_c.alias("lost_customer"), lost_p.alias("lost_product")
    )


def conflicting_duplicates(rows: DataFrame) -> DataFrame:
    """Order ids delivered more than once with differing values: copies and distinct variants.

    Variants are counted by grouping on (order_id, values) first, so each step is
    an ordinary partial aggregate; null compares equal to null within a group.
    """
    values = [c for c in SALES.columns if c != "order_id"]
    per_variant = rows.groupBy("order_id", *values).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_variant.groupBy("order_id").agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("variants")
    )
    return per_key.where(F.col("variants") > 1)


def late_arrivals(plan: StrictPlan, allowed_days: int = 7) -> DataFrame:
    """Valid sales whose surviving row landed more than ``allowed_days`` after the order date."""
    kept = plan.silver.sales.kept.where(F.size(REASONS) == 0)
    order_date = cleanse.typed("order_date")
    out = kept.select("order_id", order_date, "file_id", "landed_at")
    days = F.datediff(F.to_date("landed_at"), F.col("order_date")).cast("int")
    return out.withColumn("days_late", days).where(F.col("days_late") > allowed_days)


def valid_sales(plan: StrictPlan, rows: DataFrame) -> DataFrame:
    """Typed sales of ``rows`` (one per order) that pass the strict rules against the plan's parents."""
    flagged = cleanse.parent_flags(rows, plan.customers_split.valid_keys(), plan.products_split.valid_keys())
    tagged = flagged.withColumn(REASONS, cleanse.reasons(cleanse.strict_rules(SALES)))
    return tagged.where(F.size(REASONS) == 0).select(*[cleanse.typed(c) for c in SALES.columns])


def file_lineage(plan: StrictPlan) -> DataFrame:
    """Per landed file: its outcome, how many rows were valid, invalid, duplicate or unused, and their revenue.

    Unused rows never entered strict silver: those of failed and skipped files and
    of snapshots that a later one of their feed replaced.
    """
    out = None
    for split in plan.silver.splits():
        valid = F.size(REASONS) == 0
        line = parse_decimal("quantity") * parse_decimal("unit_price") if split.dataset is SALES else F.lit(0)
        marks = split.rows.select("file_id", F.lit("input").alias("_k"), F.lit(0).cast("decimal(37,8)").alias("_r")).unionByName(
            split.kept.select(
                "file_id", F.when(valid, "valid").otherwise("invalid").alias("_k"), F.when(valid, line).otherwise(0).cast("decimal(37,8)").alias("_r")
            )
        )
        counts = marks.groupBy("file_id").agg(
            *[F.count_if(F.col("_k") == k).alias(f"_{k}") for k in ("input", "valid", "invalid")], F.sum("_r").alias("revenue")
        )
        part = plan.outcomes(split.dataset).join(counts, "file_id", "left").fillna(0, ["_input", "_valid", "_invalid"])
        part = part.select(
            "file_id", "dataset", "feed", "outcome", "row_count",
            F.col("_valid").alias("valid_rows"),
            F.col("_invalid").alias("invalid_rows"),
            (F.col("_input") - F.col("_valid") - F.col("_invalid")).alias("duplicate_rows"),
            (F.col("row_count") - F.col("_input")).alias("unused_rows"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(38,8)").alias("revenue"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def reason_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per dataset and reason; a row with two reasons counts under both."""
    return (
        quarantine.select("dataset", F.explode("reasons").alias("reason"))
        .groupBy("dataset", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
