"""Silver cleansing under the two rule sets.

Strict rules (incremental job): keep the first row per key, type it, and tag
every kept row with the rules it fails; rows of a key after the first are
duplicates. Sales are checked against the *valid* parents of the same run, so
a rejected customer or product rejects its sales too. Nothing is dropped
silently: each input row is valid, invalid or duplicate.

Lenient rules (full refresh job): type, keep the last row per key, then drop
rows lacking required values or valid parents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallo.functions import parse_date, parse_decimal
from medallo.operators.dedup import keep_first, keep_last, later_rows
from medallo.sources.landing import DELIVERY_ORDER
from medallo.retail import CUSTOMERS, DATE_COLUMNS, DECIMAL_COLUMNS, DUPLICATE_REASON, PRODUCTS, SALES, Dataset

LINEAGE = ("_batch_id", "_ingested_at_utc")
REASONS = "_reasons"
LATER = "_later"
# What a sale takes over from its parents.
PARENT_DETAILS = {CUSTOMERS.name: ("customer_name", "state"), PRODUCTS.name: ("product_name", "category")}


def typed(column: str) -> Column:
    """The silver value of a text column: dates and decimals parsed, other text unchanged."""
    if column in DATE_COLUMNS:
        return parse_date(column).alias(column)
    if column in DECIMAL_COLUMNS:
        return parse_decimal(column).alias(column)
    return F.col(column)


def typed_frame(df: DataFrame, dataset: Dataset) -> DataFrame:
    """``df`` with the dataset's columns typed in place; other columns pass through."""
    return df.withColumns({c: typed(c) for c in dataset.columns if c in DATE_COLUMNS | DECIMAL_COLUMNS})


def _missing(c: Column) -> Column:
    return c.isNull()


def _nonpositive(c: Column) -> Column:
    # A null value fails only its own missing_ rule.
    return F.coalesce(c <= 0, F.lit(False))


def strict_rules(dataset: Dataset) -> list[tuple[str, Column]]:
    """(reason, failing condition) pairs of the strict rule set, in reporting order."""
    if dataset is CUSTOMERS:
        return [
            ("missing_id", _missing(F.col("customer_id"))),
            ("missing_email", _missing(F.col("email"))),
            ("missing_signup_date", _missing(parse_date("signup_date"))),
        ]
    if dataset is PRODUCTS:
        price = parse_decimal("unit_price")
        return [
            ("missing_id", _missing(F.col("product_id"))),
            ("missing_price", _missing(price)),
            ("nonpositive_price", _nonpositive(price)),
        ]
    quantity, price = parse_decimal("quantity"), parse_decimal("unit_price")
    return [
        ("missing_id", _missing(F.col("order_id"))),
        ("missing_order_date", _missing(parse_date("order_date"))),
        ("missing_quantity", _missing(quantity)),
        ("missing_price", _missing(price)),
        ("nonpositive_quantity", _nonpositive(quantity)),
        ("nonpositive_price", _nonpositive(price)),
        ("unknown_customer", ~F.coalesce(F.col("_has_customer"), F.lit(False))),
        ("unknown_product", ~F.coalesce(F.col("_has_product"), F.lit(False))),
    ]


def reasons(rules: list[tuple[str, Column]]) -> Column:
    """The names of the failing rules, in rule order; empty when the row is valid."""
    # Unlike array_compact, array_except lets Spark compile the rules.
    failing = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.array_except(failing, F.array(F.lit(None).cast("string")))


@dataclass(frozen=True)
class StrictSplit:
    """One dataset through strict silver.

    ``rows`` is the whole input, ``kept`` its first row per key tagged with
    ``_reasons``. Valid, invalid and duplicate rows are views of these two. ``sizes``, if
    known, has the row count of every input file in ``row_count``, so that counting needs no scan.
    ``repeats``, if known, has the duplicate rows, so that they need not be looked for; then ``marked``
    has all rows, with ``_later`` telling the duplicate ones.
    """

    dataset: Dataset
    rows: DataFrame
    kept: DataFrame
    sizes: DataFrame | None = None
    repeats: DataFrame | None = None
    marked: DataFrame | None = None

    @property
    def valid(self) -> DataFrame:
        """Valid rows, typed: the dataset's columns then any lineage columns present."""
        lineage = [c for c in LINEAGE if c in self.kept.columns]
        ok = self.kept.where(F.size(REASONS) == 0)
        return ok.select(*[typed(c) for c in self.dataset.columns], *lineage)

    @property
    def invalid(self) -> DataFrame:
        return self.kept.where(F.size(REASONS) > 0)

    @property
    def duplicates(self) -> DataFrame:
        return later_rows(self.rows, self.kept) if self.repeats is None else self.repeats

    def valid_keys(self) -> DataFrame:
        return self.kept.where(F.size(REASONS) == 0).select(self.dataset.key)

    def valid_parents(self) -> DataFrame:
        """Keys of valid rows with what sales take over from them."""
        return self.kept.where(F.size(REASONS) == 0).select(self.dataset.key, *PARENT_DETAILS[self.dataset.name])

    def marks(self, *extra: str) -> DataFrame:
        """One row per input file (or input row), with ``kept`` null, and one per kept row, with whether it is valid.

        ``rows`` is the number of rows that each stands for; ``extra`` columns of kept rows come along.
        """
        inputs = self.rows.select(F.lit(1).alias("row_count")) if self.sizes is None else self.sizes
        kept = self.kept.select((F.size(REASONS) == 0).alias("kept"), F.lit(1).cast("bigint").alias("rows"), *extra)
        return kept.unionByName(inputs.select(F.lit(None).cast("boolean").alias("kept"), F.col("row_count").cast("bigint").alias("rows")), allowMissingColumns=True)


def mark_later(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_later``: whether an earlier row has the same key."""
    in_order = Window.partitionBy(key).orderBy(*DELIVERY_ORDER)
    return rows.withColumn(LATER, F.row_number().over(in_order) > 1)


def parted(dataset: Dataset, rows: DataFrame, marked: DataFrame) -> StrictSplit:
    """The split of ``rows`` whose first and later rows per key are both found in ``marked``."""
    return StrictSplit(dataset, rows, marked.where(~F.col(LATER)), repeats=marked.where(LATER), marked=marked)


def _strict(dataset: Dataset, rows: DataFrame, flags=None, one_pass: bool = False) -> StrictSplit:
    """With ``one_pass``, duplicate rows are marked where the first ones are found, for callers that store both."""
    found = mark_later(rows, dataset.key) if one_pass else keep_first(rows, dataset.key)
    if flags is not None:
        found = flags(found)
    found = found.withColumn(REASONS, reasons(strict_rules(dataset)))
    return parted(dataset, rows, found) if one_pass else StrictSplit(dataset, rows, found)


def split_customers(rows: DataFrame, one_pass: bool = False) -> StrictSplit:
    """Strict customers: first row per id; invalid without id, email or a real signup date."""
    return _strict(CUSTOMERS, rows, one_pass=one_pass)


def split_products(rows: DataFrame, one_pass: bool = False) -> StrictSplit:
    """Strict products: first row per id; invalid without id or a positive price."""
    return _strict(PRODUCTS, rows, one_pass=one_pass)


def parent_flags(kept: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Mark sales whose customer and product are valid parent keys (exact text; null matches nothing).

    Further columns of the parents come along.
    Left joins on the parent keys, which are unique. The planner broadcasts a
    parent once it measures it small; otherwise both sides are shuffled by key
    and adaptive skew handling splits a hot key (such as a guest account).
    """
    c = customers.withColumn("_has_customer", F.lit(True))
    p = products.withColumn("_has_product", F.lit(True))
    return kept.join(c, "customer_id", "left").join(p, "product_id", "left")


def split_sales(rows: DataFrame, customers: StrictSplit, products: StrictSplit, one_pass: bool = False) -> StrictSplit:
    """Strict sales: first row per order; invalid when incomplete, not positive or orphaned."""
    def flags(kept: DataFrame) -> DataFrame:
        return parent_flags(kept, customers.valid_parents(), products.valid_parents())

    split = _strict(SALES, rows, flags, one_pass)
    if one_pass:
        return split
    details = [c for names in PARENT_DETAILS.values() for c in names]
    return StrictSplit(SALES, rows, split.kept.select(*rows.columns, "_has_customer", "_has_product", REASONS, *details))


def raw_values(dataset: Dataset) -> Column:
    """The delivered text of a row per source column."""
    pairs = []
    for c in dataset.columns:
        pairs += [F.lit(c), F.col(c)]
    return F.create_map(*pairs)


def quarantine_rows(split: StrictSplit) -> DataFrame:
    """Every rejected row: dataset, file_id, line_no, reject_kind, reasons, raw_values."""
    name = F.lit(split.dataset.name).alias("dataset")
    invalid = split.invalid.select(
        name, "file_id", "line_no", F.lit("invalid").alias("reject_kind"), F.col(REASONS).alias("reasons"),
        raw_values(split.dataset).alias("raw_values"),
    )
    dups = split.duplicates.select(
        name, "file_id", "line_no", F.lit("duplicate").alias("reject_kind"),
        F.array(F.lit(DUPLICATE_REASON)).alias("reasons"), raw_values(split.dataset).alias("raw_values"),
    )
    return invalid.unionByName(dups)


def rejected_rows(dataset: Dataset, rows: DataFrame, flags=None) -> DataFrame:
    """The same rejected rows in one pass over ``rows``: later rows of a key are marked where the first is found.

    ``flags`` adds to sales whether their parents are valid.
    """
    ranked = mark_later(rows, dataset.key)
    if flags is not None:
        ranked = flags(ranked)
    found = F.when(F.col(LATER), F.array(F.lit(DUPLICATE_REASON))).otherwise(reasons(strict_rules(dataset)))
    kind = F.when(F.col(LATER), "duplicate").otherwise("invalid")
    return ranked.withColumn(REASONS, found).where(F.size(REASONS) > 0).select(
        F.lit(dataset.name).alias("dataset"), "file_id", "line_no", kind.alias("reject_kind"), F.col(REASONS).alias("reasons"), raw_values(dataset).alias("raw_values")
    )


def silver_counts(split: StrictSplit) -> DataFrame:
    """One row: dataset, input, output (valid), invalid, duplicate and rejected row counts.

    Duplicates are counted as input minus kept rows, so no row-level anti join is needed.
    """
    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0))

    counts = split.marks().agg(
        total(F.col("kept").isNull()).alias("input_rows"), total(F.col("kept")).alias("output_rows"), total(~F.col("kept")).alias("invalid_rows")
    )
    return counts.select(
        F.lit(split.dataset.name).alias("dataset"),
        "input_rows",
        "output_rows",
        "invalid_rows",
        (F.col("input_rows") - F.col("output_rows") - F.col("invalid_rows")).alias("duplicate_rows"),
        (F.col("input_rows") - F.col("output_rows")).alias("rejected_rows"),
    )


# Lenient rules.

LENIENT_CUSTOMER_REQUIRED = ("customer_id", "customer_name", "email")
LENIENT_PRODUCT_REQUIRED = ("product_id", "product_name", "unit_price")


def lenient_dedup(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Typed rows, last row per key in delivery order; null keys form one group."""
    return keep_last(typed_frame(rows, dataset), dataset.key)


def drop_incomplete_rows(df: DataFrame, columns=LENIENT_CUSTOMER_REQUIRED) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(subset=list(columns))


def filter_sales_lenient(
    sales: DataFrame, customers: DataFrame, products: DataFrame, allow_negative_quantity: bool = False
) -> DataFrame:
    """Deduplicated sales with valid parents, non-null quantity and price, and quantity > 0.

    With ``allow_negative_quantity`` any non-null quantity passes. A null order id
    or date and a price <= 0 pass.
    """
    kept = fk_semi_join(sales, customers, products)
    cond = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    if not allow_negative_quantity:
        cond = cond & (F.col("quantity") > 0)
    return kept.where(cond)


def fk_semi_join(child: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Child rows whose customer_id and product_id both equal a parent key (null never matches)."""
    return child.join(customers.select("customer_id"), "customer_id", "left_semi").join(
        products.select("product_id"), "product_id", "left_semi"
    )
