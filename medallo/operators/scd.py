"""Type-2 slowly changing customer dimension.

A version covers ``[effective_from, effective_to)``; a null ``effective_to`` is
open-ended and ``is_current`` marks the open version. Tracked columns decide
whether an incoming row opens a new version; other columns are kept from the
stored version. Nothing is deleted: a key missing from a snapshot stays current.

All operators are joins and windows partitioned by the business key, so the
work is spread by customer and no step sees the whole dimension at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallo.functions import parse_date, parse_utc_timestamp, strict_flag
from medallo.retail import CUSTOMERS, SCD_COLUMNS, SCD_KEY, SCD_TRACKED

BASE = CUSTOMERS.columns
DIMENSION = (*BASE, *SCD_COLUMNS)
def _no_time() -> Column:
    return F.lit(None).cast("timestamp")


def _time(t) -> Column:
    return t if isinstance(t, Column) else F.lit(t).cast("timestamp")


def initial_load(incoming: DataFrame, effective_time) -> DataFrame:
    """Open one current version per incoming row at ``effective_time``."""
    return incoming.select(
        *BASE,
        _time(effective_time).alias("effective_from"),
        _no_time().alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def adopt_snapshot(dimension: DataFrame, effective_time) -> DataFrame:
    """Add each missing version column (from = time, to = null, current = true)."""
    defaults = {"effective_from": _time(effective_time), "effective_to": _no_time(), "is_current": F.lit(True)}
    missing = {c: v for c, v in defaults.items() if c not in dimension.columns}
    return dimension.withColumns(missing) if missing else dimension


def normalize(stored: DataFrame) -> DataFrame:
    """Type a dimension stored as text; exact repeated rows count once.

    Times parse as UTC (bad text gives null), ``is_current`` is true only for
    ``true``/``1`` in any case, and ``signup_date`` parses like any silver date.
    """
    return (
        stored.select(*DIMENSION)
        .distinct()
        .select(
            "customer_id",
            "customer_name",
            "email",
            "state",
            parse_date("signup_date").alias("signup_date"),
            parse_utc_timestamp("effective_from").alias("effective_from"),
            parse_utc_timestamp("effective_to").alias("effective_to"),
            strict_flag("is_current").alias("is_current"),
        )
    )


def _differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def _pair(current: DataFrame, incoming: DataFrame, base: Sequence[str] = BASE, key: str = SCD_KEY) -> DataFrame:
    """Full outer join of current stored versions (``s_``) and incoming rows (``i_``) by key."""
    s = current.select(*[F.col(c).alias(f"s_{c}") for c in (*base, *SCD_COLUMNS)])
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in base])
    return s.join(i, F.col(f"s_{key}") == F.col(f"i_{key}"), "full_outer")


def _change(tracked: Sequence[str], key: str = SCD_KEY) -> Column:
    differs = _differs([F.col(f"s_{c}") for c in tracked], [F.col(f"i_{c}") for c in tracked])
    return (
        F.when(F.col(f"s_{key}").isNull(), F.lit("new"))
        .when(F.col(f"i_{key}").isNull(), F.lit("absent"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )


def classify_changes(current: DataFrame, incoming: DataFrame, tracked: Sequence[str] = SCD_TRACKED) -> DataFrame:
    """Per key: new, changed, unchanged or absent, comparing tracked values (null equals null)."""
    pairs = _pair(current.where("is_current"), incoming)
    key = F.coalesce(F.col(f"s_{SCD_KEY}"), F.col(f"i_{SCD_KEY}"))
    return pairs.select(key.alias(SCD_KEY), _change(tracked).alias("change"))


def _guard(cond: Column, message: str) -> Column:
    """A filter that keeps every row but fails the job when ``cond`` holds for one."""
    return F.coalesce(F.when(cond, F.raise_error(F.lit(message))), F.lit(True))


def _with_columns_of(df: DataFrame, other: DataFrame) -> DataFrame:
    """``df`` with the columns that only ``other`` has, as nulls."""
    gaps = {f.name: F.lit(None).cast(f.dataType) for f in other.schema if f.name not in (*df.columns, *SCD_COLUMNS)}
    return df.withColumns(gaps) if gaps else df


def merge(
    stored: DataFrame, incoming: DataFrame, effective_time, tracked: Sequence[str] = SCD_TRACKED, key: str = SCD_KEY
) -> DataFrame:
    """The next dimension from ``stored`` and an incoming snapshot at ``effective_time``.

    New keys open a version; changed keys close their current version at the
    effective time and open the whole incoming row; unchanged keys keep the
    stored row; absent keys stay current; history passes through. Any key and
    tracked columns will do; a column that only one side has is null on the other.
    The job fails if a column to compare is missing, if an incoming key is null or
    repeated, if a key has two current versions, or if a changed version starts
    after the effective time. Applying the same snapshot twice changes nothing.
    """
    missing = sorted({c for c in (key, *tracked) for df in (stored, incoming) if c not in df.columns})
    if missing:
        raise ValueError(f"columns missing from the dimension or the snapshot: {missing}")
    stored, incoming = _with_columns_of(stored, incoming), _with_columns_of(incoming, stored)
    base = [c for c in stored.columns if c not in SCD_COLUMNS]
    t = _time(effective_time)
    once = F.count(F.lit(1)).over(Window.partitionBy(key))
    incoming = incoming.withColumn("_n", once)
    incoming = incoming.where(_guard(F.col(key).isNull() | (F.col("_n") > 1), "snapshot has a null or repeated key"))
    current = stored.where("is_current").withColumn("_n", once)
    current = current.where(_guard(F.col("_n") > 1, "dimension has a key with several current versions"))
    history = stored.where(~F.col("is_current")).select(*base, *SCD_COLUMNS)
    pairs = _pair(current, incoming, base, key).withColumn("_change", _change(tracked, key))
    pairs = pairs.where(
        _guard(
            (F.col("_change") == "changed") & (F.col("s_effective_from") > t),
            "effective time precedes a changed version's start",
        )
    )

    def version(prefix: str, start: Column, end: Column, current_flag: Column) -> Column:
        cols = [F.col(f"{prefix}{c}").alias(c) for c in base]
        return F.struct(*cols, start.alias("effective_from"), end.alias("effective_to"), current_flag.alias("is_current"))

    kept = version("s_", F.col("s_effective_from"), F.col("s_effective_to"), F.col("s_is_current"))
    closed = version("s_", F.col("s_effective_from"), t, F.lit(False))
    opened = version("i_", t, _no_time(), F.lit(True))
    rows = (
        F.when(F.col("_change") == "new", F.array(opened))
        .when(F.col("_change") == "changed", F.array(closed, opened))
        .otherwise(F.array(kept))
    )
    return pairs.select(F.inline(rows)).unionByName(history)


def current_view(dimension: DataFrame) -> DataFrame:
    """The current versions: customer_id, customer_name, state."""
    return dimension.where("is_current").select(SCD_KEY, "customer_name", "state")


def history_from_snapshots(snapshots: DataFrame, tracked: Sequence[str] = SCD_TRACKED) -> DataFrame:
    """The dimension after applying dated snapshots in order, starting from nothing.

    ``snapshots`` has one row per key and snapshot: the customer columns plus
    ``_t``, the snapshot's effective time. Because nothing is deleted, a key's
    versions are its appearances with consecutive repeats of tracked values
    collapsed: the same result as merging snapshot after snapshot, computed in
    one pass of two windows over the same key partitioning.
    """
    w = Window.partitionBy(SCD_KEY).orderBy("_t")
    opens = F.lag(F.col("_t")).over(w).isNull() | _differs(
        [F.col(c) for c in tracked], [F.lag(F.col(c)).over(w) for c in tracked]
    )
    versions = snapshots.withColumn("_opens", opens).where("_opens")
    end = F.lead(F.col("_t")).over(w)
    return versions.select(
        *BASE,
        F.col("_t").alias("effective_from"),
        end.alias("effective_to"),
        end.isNull().alias("is_current"),
    )


def snapshot_labels(snapshots: DataFrame, tracked: Sequence[str] = SCD_TRACKED) -> DataFrame:
    """Per key and snapshot: new (first appearance), changed or unchanged against the prior version."""
    w = Window.partitionBy(SCD_KEY).orderBy("_t")
    first = F.lag(F.col("_t")).over(w).isNull()
    differs = _differs([F.col(c) for c in tracked], [F.lag(F.col(c)).over(w) for c in tracked])
    label = F.when(first, F.lit("new")).when(differs, F.lit("changed")).otherwise(F.lit("unchanged"))
    return snapshots.select("snapshot_date", SCD_KEY, label.alias("change"))


def change_summary(labels: DataFrame, dates: DataFrame) -> DataFrame:
    """Per snapshot date: new, changed, unchanged and absent key counts.

    Absent keys are those seen on an earlier date but not on this one: the
    running total of new keys before the date minus the changed and unchanged
    keys of the date. ``dates`` lists every snapshot date, one row each.
    """
    counts = labels.groupBy("snapshot_date").agg(
        F.count_if(F.col("change") == "new").alias("new_keys"),
        F.count_if(F.col("change") == "changed").alias("changed_keys"),
        F.count_if(F.col("change") == "unchanged").alias("unchanged_keys"),
    )
    per_date = dates.join(counts, "snapshot_date", "left").fillna(0, ["new_keys", "changed_keys", "unchanged_keys"])
    # One row per snapshot date: a single ordered window over a handful of rows.
    seen_before = F.coalesce(
        F.sum("new_keys").over(Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return per_date.select(
        "snapshot_date",
        F.col("new_keys").cast("bigint").alias("new_keys"),
        F.col("changed_keys").cast("bigint").alias("changed_keys"),
        F.col("unchanged_keys").cast("bigint").alias("unchanged_keys"),
        (seen_before - F.col("changed_keys") - F.col("unchanged_keys")).cast("bigint").alias("absent_keys"),
    )


def integrity_problems(dimension: DataFrame) -> DataFrame:
    """Keys whose versions break the type-2 rules, with the sorted problem names.

    many_current, no_current, missing_from (null start), reversed (end <= start),
    overlap (two versions with a start cover a common instant) and gap (a closed
    version ends before the next one starts).
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    nonempty = F.col("effective_from").isNotNull() & (
        F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from"))
    )
    by_start = Window.partitionBy(SCD_KEY).orderBy(F.col("effective_from").asc_nulls_first(), F.col("effective_to").asc_nulls_last())
    reach = F.max(F.when(nonempty, F.coalesce("effective_to", far))).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap = nonempty & (F.col("effective_from") < reach)
    nxt = F.lead(F.when(F.col("effective_from").isNotNull(), F.col("effective_from"))).over(by_start)
    gap = F.col("effective_from").isNotNull() & F.col("effective_to").isNotNull() & (F.col("effective_to") < nxt)
    flagged = dimension.select(
        SCD_KEY,
        "is_current",
        F.col("effective_from").isNull().alias("_missing_from"),
        F.coalesce(F.col("effective_to") <= F.col("effective_from"), F.lit(False)).alias("_reversed"),
        F.coalesce(overlap, F.lit(False)).alias("_overlap"),
        F.coalesce(gap, F.lit(False)).alias("_gap"),
    )
    per_key = flagged.groupBy(SCD_KEY).agg(
        F.count_if("is_current").alias("_cur"),
        F.bool_or("_missing_from").alias("missing_from"),
        F.bool_or("_reversed").alias("reversed"),
        F.bool_or("_overlap").alias("overlap"),
        F.bool_or("_gap").alias("gap"),
    )
    names = [
        F.when(F.col("_cur") > 1, F.lit("many_current")),
        F.when(F.col("_cur") == 0, F.lit("no_current")),
        F.when(F.col("missing_from"), F.lit("missing_from")),
        F.when(F.col("reversed"), F.lit("reversed")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("gap"), F.lit("gap")),
    ]
    problems = F.array_sort(F.array_compact(F.array(*names)))
    return per_key.select(SCD_KEY, problems.alias("problems")).where(F.size("problems") > 0)


def as_of_versions(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the customer version in force at the start of each sale's order date.

    An equi-join on the customer key with the interval test as a join condition;
    sales with no covering version keep null version columns.
    """
    v = versions.select(
        F.col(SCD_KEY).alias("_v_key"),
        F.col("customer_name").alias("_v_name"),
        F.col("state").alias("_v_state"),
        F.col("effective_from").alias("version_from"),
        F.col("effective_to").alias("_v_to"),
    )
    start = F.col("order_date").cast("timestamp")
    cond = (
        (F.col(SCD_KEY) == F.col("_v_key"))
        & (F.col("version_from") <= start)
        & (F.col("_v_to").isNull() | (start < F.col("_v_to")))
    )
    return sales.join(v, cond, "left").select(
        "order_id",
        "order_date",
        SCD_KEY,
        F.col("_v_name").alias("customer_name"),
        F.col("_v_state").alias("state"),
        "version_from",
    )
