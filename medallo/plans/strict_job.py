"""The strict incremental job with durable state.

Each run offers the landed files not yet recorded, gates them by contract,
skips unchanged content, writes bronze, then rebuilds silver and gold from the
recorded bronze. State lives in one folder (all Parquet)::

    bronze/<dataset>/load_no=<n>/       the batches that one run took in, one per ingested file, never changed once recorded
    manifest/                           one row per ingested file, appended after its bronze write
    file_log/                           files that were not ingested (SKIPPED, FAILED)
    dead_letter/<dataset>/load_no=<n>/  the files that one run turned away for breaking their contract, whole and unstamped
    quarantine/<dataset>/run_id=<r>/reject_kind=<k>/  rejected rows, raw text and reasons
    audit/                              append-only audit records
    silver/                             published tables (see medallo.sinks.tables)
    gold/                               the six gold tables of each run, published as one set named by the run
    runs/<run_id>/                      the run's own intermediate tables

Batches of a load share its data files, and so do its dead letters: their cost grows with
their rows and not with the number of landed files. With ``batch_folders`` each batch gets a folder
``_batch_id=<id>`` of its own within the load, for stores whose batches are handed on singly.

A run can stop anywhere. A file counts as ingested once the manifest has it and
as failed or skipped once the file log has it; until then it is offered again, and
what the stopped run wrote of it is replaced, not doubled. Bronze audit records
are derived from these two tables, so the next run adds those that are missing.
The gold tables of a run become current together, so a stopped run leaves the
previous set current, and an earlier set can be restored. A run can be repeated from
stored bronze alone (:meth:`StrictJob.rebuild`).
"""

from __future__ import annotations

import json
import secrets
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallo.operators import cleanse, marts, scd
from medallo.operators.audit import AUDIT_COLUMNS
from medallo.operators.cleanse import LATER, REASONS, StrictSplit
from medallo.plans.strict import file_batch_id, stamp
from medallo.retail import CUSTOMERS, DATASETS, PRODUCTS, SALES, Dataset
from medallo.sinks.tables import TableSet, append, current_set, publish, read_or_empty, read_published, restore_set, write_batches, write_load
from medallo.sources.fingerprint import file_checks, file_outcomes
from medallo.sources.landing import FILE_ORDER, Landing

MANIFEST_SCHEMA = (
    "file_id bigint, dataset string, feed string, landed_at timestamp, fingerprint string, "
    "row_count bigint, batch_id string, load_no int, run_id string, started_at timestamp, recorded_at timestamp"
)
FILE_LOG_SCHEMA = (
    "file_id bigint, dataset string, feed string, landed_at timestamp, fingerprint string, "
    "row_count bigint, outcome string, errors array<string>, run_id string, started_at timestamp, recorded_at timestamp"
)
AUDIT_STORE_SCHEMA = (
    "pipeline_name string, batch_id string, dataset string, stage string, status string, "
    "input_rows bigint, output_rows bigint, rejected_rows bigint, started_at timestamp, "
    "completed_at timestamp, details string"
)
BRONZE_FILE_ROWS = 1_000_000
GOLD_TABLES = ("dim_customer", "dim_product", "fact_sales", "daily_revenue", "revenue_by_category", "kpis")
STEPS = ("offers", "dead_letter", "bronze:customers", "bronze:products", "bronze:sales", "bronze", "silver", "gold")


class RunStopped(Exception):
    """Raised when a run is asked to stop after a given step."""


def new_run_id() -> str:
    return "batch-" + secrets.token_hex(5)


def utc_now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp")


@dataclass(frozen=True)
class StateLayout:
    root: str

    def bronze(self, d: Dataset) -> str:
        return f"{self.root}/bronze/{d.name}"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    @property
    def file_log(self) -> str:
        return f"{self.root}/file_log"

    def dead_letter(self, d: Dataset) -> str:
        return f"{self.root}/dead_letter/{d.name}"

    def quarantine(self, d: Dataset) -> str:
        return f"{self.root}/quarantine/{d.name}"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    def run(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"


def read_audit(spark: SparkSession, state: str) -> DataFrame:
    """The audit table with ``details`` as a text map."""
    raw = read_or_empty(spark, StateLayout(state).audit, AUDIT_STORE_SCHEMA)
    return raw.withColumn("details", F.from_json("details", "map<string,string>")).select(*AUDIT_COLUMNS)


def read_file_log(spark: SparkSession, state: str) -> DataFrame:
    """The recorded outcome of every file: INGESTED ones from the manifest, the others from the file log."""
    others = read_or_empty(spark, StateLayout(state).file_log, FILE_LOG_SCHEMA)
    ingested = read_manifest(spark, state).withColumns({"outcome": F.lit("INGESTED"), "errors": F.expr("cast(array() as array<string>)")})
    return ingested.select(*others.columns).unionByName(others)


def read_manifest(spark: SparkSession, state: str) -> DataFrame:
    return read_or_empty(spark, StateLayout(state).manifest, MANIFEST_SCHEMA)


def read_bronze(spark: SparkSession, state: str, dataset: Dataset, entries: DataFrame | None = None) -> DataFrame:
    """Bronze rows of the given manifest entries (default: all), with the file's ``landed_at``.

    Batches without a manifest entry (left by a stopped run) are never read. A load is
    recorded whole, so reading all batches needs the recorded load numbers alone.
    """
    layout = StateLayout(state)
    recorded = read_manifest(spark, state).where(F.col("dataset") == dataset.name) if entries is None else entries
    loads = [r["load_no"] for r in recorded.select("load_no").distinct().collect()]
    schema = (
        "file_id bigint, line_no bigint, "
        + ", ".join(f"{c} string" for c in dataset.columns)
        + ", landed_at timestamp, _ingested_at_utc timestamp, _source_file string, _batch_id string, load_no int"
    )
    bronze = read_or_empty(spark, layout.bronze(dataset), schema).where(F.col("load_no").isin(loads)).drop("load_no")
    return bronze if entries is None else bronze.join(entries.select("file_id"), "file_id", "left_semi")


def strict_input_entries(manifest: DataFrame, dataset: Dataset) -> DataFrame:
    """Manifest entries feeding strict silver: last per feed for snapshots, all for increments."""
    entries = manifest.where(F.col("dataset") == dataset.name)
    if not dataset.snapshot:
        return entries
    last = F.max(F.struct(*FILE_ORDER, *[c for c in entries.columns if c not in FILE_ORDER]))
    return entries.groupBy("feed").agg(last.alias("_e")).select("_e.*")


class StrictJob:
    """One run of the strict job against a landing zone and a state folder."""

    def __init__(
        self,
        spark: SparkSession,
        landing: Landing,
        state: str,
        run_id: str | None = None,
        run_time: str | None = None,
        pipeline_name: str = "medallo-strict",
        batch_folders: bool = False,
    ):
        self.spark = spark
        self.landing = landing
        self.layout = StateLayout(state)
        self.state = state
        self.run_id = run_id or new_run_id()
        self.run_time = run_time or utc_now()
        self.pipeline_name = pipeline_name
        self.batch_folders = batch_folders

    # Helpers.

    def _cut(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table into the run folder and read it back (a lineage cut)."""
        path = f"{self.layout.run(self.run_id)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _audit(self, records: DataFrame) -> None:
        append(records.select(*AUDIT_STORE_SCHEMA_COLUMNS).coalesce(1), self.layout.audit)

    def _audit_rows(self, rows: list[tuple]) -> None:
        if rows:
            self._audit(self.spark.createDataFrame(rows, AUDIT_STORE_SCHEMA))

    def _missing_bronze_records(self) -> DataFrame:
        """Audit records of ingested and failed files, of any run, that the audit table lacks.

        One SUCCESS record per run and dataset with ingested files, one FAILED record per failed file.
        """
        known = read_audit(self.spark, self.state).where("stage = 'bronze' and status <> 'SKIPPED'")
        known = known.select("batch_id", "dataset", "status", F.coalesce(F.col("details")["file_id"], F.lit("")).alias("_file"))
        ingested = read_manifest(self.spark, self.state).groupBy(F.col("run_id").alias("batch_id"), "dataset").agg(
            F.lit("SUCCESS").alias("status"), F.lit("").alias("_file"), F.sum("row_count").alias("input_rows"), F.lit(0).cast("bigint").alias("rejected_rows"),
            F.min("started_at").alias("started_at"), F.max("recorded_at").alias("completed_at"),
            F.to_json(F.create_map(F.lit("files"), F.count(F.lit(1)).cast("string"))).alias("details"),
        )
        log = read_or_empty(self.spark, self.layout.file_log, FILE_LOG_SCHEMA)
        file_id = F.col("file_id").cast("string")
        failed = log.where("outcome = 'FAILED'").select(
            F.col("run_id").alias("batch_id"), "dataset", F.lit("FAILED").alias("status"), file_id.alias("_file"), F.col("row_count").alias("input_rows"),
            F.col("row_count").alias("rejected_rows"), "started_at", F.col("recorded_at").alias("completed_at"),
            F.to_json(F.create_map(F.lit("file_id"), file_id, F.lit("errors"), F.to_json("errors"))).alias("details"),
        )
        records = ingested.unionByName(failed).join(known, ["batch_id", "dataset", "status", "_file"], "left_anti")
        return records.withColumns(
            {"pipeline_name": F.lit(self.pipeline_name), "stage": F.lit("bronze"), "output_rows": F.col("input_rows") - F.col("rejected_rows")}
        ).select(*AUDIT_STORE_SCHEMA_COLUMNS)

    def _record(self, dataset: str, stage: str, status: str, n_in: int, n_out: int, n_rej: int,
                started: datetime, details: dict[str, str]) -> tuple:
        return (
            self.pipeline_name, self.run_id, dataset, stage, status, int(n_in), int(n_out), int(n_rej),
            started, datetime.now(timezone.utc), json.dumps(details),
        )

    def _stop(self, step: str, until: str | None) -> None:
        if until == step:
            raise RunStopped(step)

    # Steps.

    def offers(self) -> DataFrame:
        """Outcomes of the files not yet recorded, compared with the recorded content of each feed."""
        recorded = read_file_log(self.spark, self.state)
        offered = self.landing.files.join(recorded, "file_id", "left_anti")
        checks = file_checks(self.landing, offered)
        history = recorded.where("outcome <> 'FAILED'").select("feed", "landed_at", "file_id", "fingerprint")
        outcomes = file_outcomes(checks, history).select(
            "file_id", "dataset", "feed", "file_name", "landed_at", "fingerprint", "row_count", "errors", "outcome"
        )
        return self._cut(outcomes, "outcomes")

    def dead_letter(self, outcomes: DataFrame) -> None:
        """Quarantine failing files whole, log them and audit each as FAILED (no manifest entry).

        The load's number is that of the earlier runs that logged failing files, so it
        replaces what a run left that stopped before its log.
        """
        started = datetime.now(timezone.utc)
        failed = outcomes.where(F.col("outcome") == "FAILED")
        # One small lookup: which datasets have failing files at all (at most three rows).
        failing = {r["dataset"] for r in failed.select("dataset").distinct().collect()}
        log = read_or_empty(self.spark, self.layout.file_log, FILE_LOG_SCHEMA)
        load_no = log.where("outcome = 'FAILED'").select("run_id").distinct().count()
        for d in DATASETS:
            if d.name not in failing:
                continue
            ids = failed.where(F.col("dataset") == d.name).select("file_id")
            rows = self.landing.raw(d).join(ids, "file_id", "left_semi")
            write_batches(rows.withColumn("load_no", F.lit(load_no)), self.layout.dead_letter(d), ["load_no"])
        self._log(failed, started)
        self._audit(self._missing_bronze_records())

    def _log(self, outcomes: DataFrame, started: datetime) -> None:
        append(
            outcomes.select(
                "file_id", "dataset", "feed", "landed_at", "fingerprint", "row_count", "outcome", "errors",
                F.lit(self.run_id).alias("run_id"), F.lit(started).alias("started_at"), F.current_timestamp().alias("recorded_at"),
            ).coalesce(1),
            self.layout.file_log,
        )

    def bronze(self, outcomes: DataFrame, dataset: Dataset) -> None:
        """Write each ingested file of ``dataset`` as its own batch, then record it in the manifest.

        Batches that share data files are written as they are read. For batches with folders of
        their own, rows are spread over ``ceil(row_count / BRONZE_FILE_ROWS)`` buckets per file
        (the count is known from the file profile) and repartitioned by batch and
        bucket: a batch lies in one data file per bucket, and a file holding a large
        share of the data is still written by many tasks. The load takes the first number
        that the manifest lacks, so it replaces what a stopped run left under it.
        """
        started = datetime.now(timezone.utc)
        ingested = outcomes.where((F.col("dataset") == dataset.name) & (F.col("outcome") == "INGESTED"))
        rows = self.landing.rows(dataset, ingested, extra=("file_name", "row_count"))
        last = read_manifest(self.spark, self.state).where(F.col("dataset") == dataset.name).agg(F.max("load_no")).first()[0]
        number = 0 if last is None else last + 1
        load_no = F.lit(number).alias("load_no")
        stamped = stamp(rows, file_batch_id(), self.run_time, source_file=True)
        if self.batch_folders:
            buckets = F.greatest(F.lit(1), F.ceil(F.col("row_count") / F.lit(BRONZE_FILE_ROWS)))
            spread = stamped.withColumn("_bucket", F.pmod(F.col("line_no"), buckets)).repartition("_batch_id", "_bucket")
            write_load(spread.drop("row_count", "_bucket"), f"{self.layout.bronze(dataset)}/load_no={number}", ["_batch_id"])
        else:
            write_batches(stamped.drop("row_count").withColumn("load_no", load_no), self.layout.bronze(dataset), ["load_no"])
        entries = ingested.select(
            "file_id", "dataset", "feed", "landed_at", "fingerprint", "row_count",
            file_batch_id().alias("batch_id"), load_no, F.lit(self.run_id).alias("run_id"),
            F.lit(started).alias("started_at"), F.current_timestamp().alias("recorded_at"),
        )
        append(entries.coalesce(1), self.layout.manifest)

    def bronze_audit(self, outcomes: DataFrame, started: datetime) -> None:
        """Log the skipped files; one bronze record per dataset: SUCCESS when files were ingested, else SKIPPED."""
        self._log(outcomes.where("outcome = 'SKIPPED'"), started)
        manifest = read_manifest(self.spark, self.state)
        ingested = {r["dataset"] for r in manifest.where(F.col("run_id") == self.run_id).select("dataset").distinct().collect()}
        records = self._missing_bronze_records()
        skipped = []
        for d in DATASETS:
            if d.name not in ingested:
                total = strict_input_entries(manifest, d).agg(F.sum("row_count")).first()[0] or 0
                skipped.append(self._record(d.name, "bronze", "SKIPPED", total, total, 0, started, {"reason": "unchanged"}))
        self._audit(records.unionByName(self.spark.createDataFrame(skipped, AUDIT_STORE_SCHEMA)))

    def _materialize(self, split: StrictSplit) -> StrictSplit:
        """Store all rows of a split once, with what was found about each."""
        d = split.dataset
        marked = self._cut(split.marked.select("file_id", "line_no", *d.columns, *cleanse.LINEAGE, LATER, REASONS), f"marked_{d.name}")
        return replace(cleanse.parted(d, split.rows, marked), sizes=self._entries(d))

    def _entries(self, d: Dataset) -> DataFrame:
        return strict_input_entries(read_manifest(self.spark, self.state), d)

    def silver(self) -> tuple[DataFrame, DataFrame, DataFrame, int]:
        """Split the recorded bronze into valid, invalid and duplicate rows; write and audit them.

        Returns the published customers, products and sales, and the number of rejected rows.
        """
        def rows(d: Dataset) -> DataFrame:
            bronze = read_bronze(self.spark, self.state, d, self._entries(d) if d.snapshot else None)
            # Where every batch has a folder, later steps read one compact copy instead of listing them all again.
            return self._cut(bronze, f"input_{d.name}") if self.batch_folders else bronze

        started = datetime.now(timezone.utc)
        c = self._materialize(cleanse.split_customers(rows(CUSTOMERS), one_pass=True))
        p = self._materialize(cleanse.split_products(rows(PRODUCTS), one_pass=True))
        s = self._materialize(cleanse.split_sales(rows(SALES), c, p, one_pass=True))
        published = []
        rejected = 0
        records = []
        for split in (c, p, s):
            d = split.dataset
            q = cleanse.quarantine_rows(split).withColumn("run_id", F.lit(self.run_id))
            append(q, self.layout.quarantine(d), ["run_id", "reject_kind"])
            published.append(self.spark.read.parquet(publish(split.valid, self.layout.silver, d.name)))
            n = cleanse.silver_counts(split).first()
            rejected += n["rejected_rows"]
            records.append(
                self._record(
                    d.name, "silver", "SUCCESS", n["input_rows"], n["output_rows"], n["rejected_rows"], started,
                    {"invalid_rows": str(n["invalid_rows"]), "duplicate_rows": str(n["duplicate_rows"])},
                )
            )
            started = datetime.now(timezone.utc)
        self._audit_rows(records)
        return (*published, rejected)

    def gold(self, customers: DataFrame, products: DataFrame, sales: DataFrame, rejected: int) -> None:
        """Merge the customer history, build the fact and publish the six gold tables as one set."""
        gold = TableSet(self.spark, self.layout.gold, self.run_id)
        incoming = customers.select(*CUSTOMERS.columns)
        published = current_set(self.spark, self.layout.gold)
        if published is None:
            dimension = scd.initial_load(incoming, self.run_time)
        else:
            stored = self.spark.read.parquet(published[1]["dim_customer"])
            dimension = scd.merge(scd.adopt_snapshot(stored, self.run_time), incoming, self.run_time)
        dimension = gold.write("dim_customer", dimension)
        products = gold.write("dim_product", products)
        fact = gold.write("fact_sales", marts.fact_sales(sales, scd.current_view(dimension), products))
        write_marts(gold, fact, rejected)
        gold.commit()

    def ingest(self, until: str | None = None) -> None:
        """Take in the files not yet recorded: dead letters, bronze, manifest and bronze audit."""
        outcomes = self.offers()
        self._stop("offers", until)
        self.dead_letter(outcomes)
        self._stop("dead_letter", until)
        started = datetime.now(timezone.utc)
        for d in DATASETS:
            self.bronze(outcomes, d)
            self._stop(f"bronze:{d.name}", until)
        self.bronze_audit(outcomes, started)

    def rebuild(self) -> str:
        """Silver and gold from stored bronze, without looking at landed files. Returns the run id."""
        self.gold(*self.silver())
        return self.run_id

    def run(self, until: str | None = None) -> str:
        """Run every step in order; with ``until``, stop right after that step. Returns the run id."""
        if until is not None and until not in STEPS:
            raise ValueError(f"unknown step {until!r}; expected one of {STEPS}")
        self.ingest(until)
        self._stop("bronze", until)
        silver = self.silver()
        self._stop("silver", until)
        self.gold(*silver)
        return self.run_id


AUDIT_STORE_SCHEMA_COLUMNS = tuple(part.strip().split(" ")[0] for part in AUDIT_STORE_SCHEMA.split(", "))


def silver_by_file(spark: SparkSession, state: str, dataset: Dataset) -> DataFrame:
    """Valid silver rows of the last run with the ``file_id`` of the file each came from."""
    batches = read_manifest(spark, state).select("file_id", F.col("batch_id").alias("_batch_id"))
    return read_published(spark, StateLayout(state).silver, dataset.name).join(batches, "_batch_id")


def write_marts(gold: TableSet, fact: DataFrame, rejected: int) -> None:
    """Add the revenue marts and KPIs of ``fact``, which has one row per order, to a set of gold tables."""
    gold.write("daily_revenue", marts.daily_revenue(fact))
    gold.write("revenue_by_category", marts.revenue_by_category(fact))
    total = gold.spark.createDataFrame([(rejected,)], "rejected_rows bigint")
    gold.write("kpis", marts.strict_kpis(fact, total, one_row_per_order=True).coalesce(1))


def gold_table(spark: SparkSession, state: str, name: str) -> DataFrame:
    """A gold table of the set that is current now; reading several, take them from one :func:`gold_tables`."""
    return gold_tables(spark, state)[name]


def gold_tables(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """All gold tables of the current set."""
    published = current_set(spark, StateLayout(state).gold)
    if published is None:
        raise LookupError("no gold tables have been published")
    return {name: spark.read.parquet(folder) for name, folder in published[1].items()}


def restore_gold(spark: SparkSession, state: str, run_id: str) -> None:
    """Make the gold tables of an earlier run current again, all at once."""
    restore_set(spark, StateLayout(state).gold, run_id)
