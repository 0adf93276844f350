"""Silver sales and revenue marts kept current from run to run, reworking only what can have changed.

A run brings new sales lines and changes which customers and products are valid.
Only orders with a new line, or whose customer or product changed, are judged again; the
differences from what silver held are the run's changes. Marts add and take away
the changed sales alone. All tables are partitioned by ``run_no`` and written whole per run::

    files/     files taken into account      affected/  orders judged again
    lines/     the line that counts of each order with new lines, typed, and whether it is sound in itself
    parents/   customers and products that became valid, changed or stopped being valid
    changes/   sales that entered or left silver
    marts/<name>/  groups whose figures changed, before and after

What held before a run is read from earlier runs only, so repeating one changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallo.operators import cleanse
from medallo.operators.dedup import keep_first, keep_last
from medallo.plans.strict_job import read_bronze, read_manifest, strict_input_entries
from medallo.retail import CUSTOMERS, PRODUCTS, SALES
from medallo.sinks.tables import read_or_empty, write_batches

RUN = "run_no"
SALE = "order_date date, customer_id string, product_id string, quantity decimal(18,4), unit_price decimal(18,4)"
SCHEMAS = {
    "files": "file_id bigint, dataset string, run_no int",
    "affected": "order_id string, run_no int",
    "lines": f"order_id string, {SALE}, sound boolean, run_no int",
    "parents": "dataset string, key string, value string, valid boolean, run_no int",
    "changes": f"order_id string, change string, {SALE}, category string, run_no int",
}
FIGURES = "revenue_before decimal(38,8), revenue_after decimal(38,8), orders_before bigint, orders_after bigint, run_no int"
ALL_SALES = "all_sales"
FIGURE_COLUMNS = ("revenue_before", "revenue_after", "orders_before", "orders_after")
OTHER_COLUMNS = SALES.columns[1:]


def _latest(df: DataFrame, key: Sequence[str], values: Sequence[str], order: Column | str = RUN) -> DataFrame:
    """Per key, the values of its row that is last in ``order``; a partial aggregate, so a hot key costs little."""
    return df.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_v")).select(*key, "_v.*")


class SalesLedger:
    """Valid sales over successive strict runs.

    With ``corrections`` the last line of an order counts, else the first for good. With
    ``categories`` a sale also changes when its product's category does.
    """

    def __init__(self, spark: SparkSession, state: str, root: str, corrections: bool = False, categories: bool = False):
        self.spark, self.state, self.root = spark, state, root
        self.corrections, self.categories = corrections, categories

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/{name}", schema or SCHEMAS[name])

    def _write(self, df: DataFrame, name: str, run_no: int, schema: str | None = None) -> DataFrame:
        write_batches(df.withColumn(RUN, F.lit(run_no)), f"{self.root}/{name}", [RUN])
        return self.table(name, schema).where(F.col(RUN) == run_no)

    def _new_lines(self, files: DataFrame, run_no: int) -> DataFrame:
        entries = read_manifest(self.spark, self.state).join(files.select("file_id"), "file_id", "left_semi")
        rows = read_bronze(self.spark, self.state, SALES, entries.where(F.col("dataset") == SALES.name)).where("order_id is not null")
        kept = (keep_last if self.corrections else keep_first)(rows, SALES.key)
        if not self.corrections:
            kept = kept.join(self.table("lines").where(F.col(RUN) < run_no).select("order_id"), "order_id", "left_anti")
        own = [rule for rule in cleanse.strict_rules(SALES) if not rule[0].startswith("unknown_")]
        return kept.select(*[cleanse.typed(c) for c in SALES.columns], (F.size(cleanse.reasons(own)) == 0).alias("sound"))

    def parents(self, run_no: int) -> DataFrame:
        """Valid customers and products after run ``run_no``: dataset, key, value."""
        known = _latest(self.table("parents").where(F.col(RUN) <= run_no), ["dataset", "key"], ["value", "valid"])
        return known.where("valid").drop("valid")

    def _changed_parents(self, files: DataFrame, run_no: int) -> DataFrame:
        """Parents that differ from the run before; datasets without new files can't."""
        new = {r["dataset"] for r in files.select("dataset").distinct().collect()}
        manifest, before, out = read_manifest(self.spark, self.state), self.parents(run_no - 1), self.table("parents").where("false").drop(RUN)
        for dataset, split in ((CUSTOMERS, cleanse.split_customers), (PRODUCTS, cleanse.split_products)):
            if dataset.name not in new:
                continue
            valid = split(read_bronze(self.spark, self.state, dataset, strict_input_entries(manifest, dataset))).valid
            value = F.col("category") if self.categories and dataset is PRODUCTS else F.lit(None).cast("string")
            now = valid.select(F.lit(dataset.name).alias("dataset"), F.col(dataset.key).alias("key"), value.alias("now"), F.lit(True).alias("valid"))
            both = now.join(before.where(F.col("dataset") == dataset.name).withColumn("was", F.lit(True)), ["dataset", "key"], "full_outer")
            differs = F.col("valid").isNull() | F.col("was").isNull() | ~F.col("now").eqNullSafe(F.col("value"))
            out = out.unionByName(both.where(differs).select("dataset", "key", F.col("now").alias("value"), F.coalesce("valid", F.lit(False)).alias("valid")))
        return out

    def _affected(self, lines: DataFrame, parents: DataFrame, run_no: int) -> DataFrame:
        earlier, out = self.table("lines").where(F.col(RUN) < run_no), lines.select("order_id")
        for dataset in (CUSTOMERS, PRODUCTS):
            keys = parents.where(F.col("dataset") == dataset.name).select(F.col("key").alias(dataset.key))
            out = out.unionByName(earlier.join(keys, dataset.key, "left_semi").select("order_id"))
        return out.distinct()

    def _changes(self, affected: DataFrame, run_no: int) -> DataFrame:
        lines = self.table("lines").where(F.col(RUN) <= run_no).join(affected, "order_id", "left_semi")
        valid = _latest(lines, ["order_id"], [*OTHER_COLUMNS, "sound"]).where("sound").drop("sound")
        parents = self.parents(run_no)
        customers = parents.where(F.col("dataset") == CUSTOMERS.name).select(F.col("key").alias("customer_id"))
        products = parents.where(F.col("dataset") == PRODUCTS.name).select(F.col("key").alias("product_id"), F.col("value").alias("category"))
        valid = valid.join(customers, "customer_id", "left_semi").join(products, "product_id")
        columns = [*OTHER_COLUMNS, "category"]
        now = valid.select("order_id", F.struct(*columns).alias("now"))
        # In a run that replaces a sale, what was added holds.
        earlier = self.table("changes").where(F.col(RUN) < run_no).join(affected, "order_id", "left_semi")
        order = F.struct(RUN, F.col("change") == "added")
        before = _latest(earlier, ["order_id"], ["change", *columns], order).where("change = 'added'")
        both = before.select("order_id", F.struct(*columns).alias("was")).join(now, "order_id", "full_outer")
        sides = F.array(F.struct(F.lit("removed").alias("change"), F.col("was").alias("row")), F.struct(F.lit("added").alias("change"), F.col("now").alias("row")))
        differing = both.where(~F.col("was").eqNullSafe(F.col("now"))).select("order_id", F.inline(F.filter(sides, lambda s: s["row"].isNotNull())))
        return differing.select("order_id", "change", "row.*")

    def apply(self, run_no: int) -> DataFrame:
        """Bring silver up to date with all recorded files; returns the run's changes."""
        known = self.table("files").where(F.col(RUN) < run_no).select("file_id")
        recorded = read_manifest(self.spark, self.state).select("file_id", "dataset")
        files = self._write(recorded.join(known, "file_id", "left_anti"), "files", run_no)
        lines = self._write(self._new_lines(files, run_no), "lines", run_no)
        parents = self._write(self._changed_parents(files, run_no), "parents", run_no)
        affected = self._write(self._affected(lines, parents, run_no), "affected", run_no)
        return self._write(self._changes(affected.select("order_id"), run_no), "changes", run_no)

    def sales(self) -> DataFrame:
        """Silver as it stands: all additions that were not taken back."""
        order = F.struct(RUN, F.col("change") == "added")
        return _latest(self.table("changes"), ["order_id"], ["change", *OTHER_COLUMNS], order).where("change = 'added'").drop("change")

    def update_mart(self, run_no: int, name: str, key: str, kind: str) -> DataFrame:
        """Adjust a mart of revenue and orders per ``key`` by the run's changes; returns the groups that differ now.

        The key ``all_sales`` gives one group of all.
        """
        schema = f"{key} {kind}, {FIGURES}"
        sign = F.when(F.col("change") == "added", 1).otherwise(-1)
        revenue = F.col("quantity") * F.col("unit_price")
        changes = self.table("changes").where(F.col(RUN) == run_no).withColumn(ALL_SALES, F.lit(True)).where(F.col(key).isNotNull())
        moved = changes.groupBy(key).agg(F.sum(F.when(sign > 0, revenue).otherwise(-revenue)).cast("decimal(38,8)").alias("revenue"), F.sum(sign).alias("orders"))
        stored = self.table(f"marts/{name}", schema).where(F.col(RUN) < run_no).join(moved, key, "left_semi")
        stored = _latest(stored, [key], ["revenue_after", "orders_after"]).toDF(key, "revenue", "orders")
        # Sums keep all eight decimals; adding two columns would not.
        both = stored.withColumn("old", F.lit(True)).unionByName(moved.withColumn("old", F.lit(False)))
        none = F.lit(0).cast("decimal(38,8)")
        figures = both.groupBy(key).agg(
            F.coalesce(F.sum(F.when(F.col("old"), F.col("revenue"))), none).cast("decimal(38,8)").alias("revenue_before"),
            F.sum("revenue").cast("decimal(38,8)").alias("revenue_after"),
            F.coalesce(F.sum(F.when(F.col("old"), F.col("orders"))), F.lit(0)).cast("bigint").alias("orders_before"),
            F.sum("orders").cast("bigint").alias("orders_after"),
        )
        differs = (F.col("revenue_before") != F.col("revenue_after")) | (F.col("orders_before") != F.col("orders_after"))
        return self._write(figures.where(differs), f"marts/{name}", run_no, schema)
