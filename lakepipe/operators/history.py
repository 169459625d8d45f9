"""Product history across feed runs: observations, current state, versions, changes.

A sku's observation in a run is its record there with the greatest
``activeUpdateDate`` (text order, null lowest), then the greatest line id;
runs are ordered by start time.  Every "pick the best record" step is a
grouped ``max`` over a struct whose leading fields are the ordering keys,
so it combines inside each task before the shuffle: a sku that appears in a
third of all lines still reduces to one row per task.  Windows run only
after that reduction, over at most one row per (sku, run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import TRACKED_FIELDS, TRUSTED_COLUMNS

_RECORD_FIELDS = [c for c in TRUSTED_COLUMNS if c != "sku"]


def _best(order: list[str], fields: list[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields if c not in order]))


def observations(rows: DataFrame) -> DataFrame:
    """One row per (sku, run): the run's best record of the sku.

    ``rows`` holds parsed records with ``line_id``, ``run_id`` and
    ``started_at``; rows with a null sku are dropped.
    """
    keyed = rows.where(F.col("sku").isNotNull())
    best = keyed.groupBy("sku", "run_id").agg(
        _best(["activeUpdateDate", "line_id"], _RECORD_FIELDS + ["started_at"]).alias("r")
    )
    return best.select("sku", "run_id", *[F.col(f"r.{c}").alias(c) for c in _RECORD_FIELDS + ["started_at", "line_id"]])


def latest_state(rows: DataFrame) -> DataFrame:
    """Per sku, the record of its latest run (then latest date, then line id)."""
    keyed = rows.where(F.col("sku").isNotNull())
    best = keyed.groupBy("sku").agg(
        _best(["started_at", "activeUpdateDate", "line_id"], _RECORD_FIELDS + ["run_id"]).alias("r")
    )
    return best.select("sku", *[F.col(f"r.{c}").alias(c) for c in _RECORD_FIELDS + ["run_id"]])


def _by_sku_in_time() -> Window:
    return Window.partitionBy("sku").orderBy("started_at", "run_id")


def price_changes(obs: DataFrame) -> DataFrame:
    """Observations whose regular or sale price differs from the sku's previous one."""
    w = _by_sku_in_time()
    prev = obs.select(
        "sku",
        "run_id",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("regularPrice").over(w).alias("old_regular"),
        F.col("regularPrice").alias("new_regular"),
        F.lag("salePrice").over(w).alias("old_sale"),
        F.col("salePrice").alias("new_sale"),
    )
    changed = ~F.col("old_regular").eqNullSafe(F.col("new_regular")) | ~F.col("old_sale").eqNullSafe(F.col("new_sale"))
    return prev.where(F.col("prev_run_id").isNotNull() & changed)


def versions(obs: DataFrame, tracked: list[str] = TRACKED_FIELDS) -> DataFrame:
    """Validity intervals: a new version whenever a tracked attribute changes.

    Consecutive observations with equal tracked values (null equals null)
    form one version; runs that miss the sku do not end it.
    """
    w = _by_sku_in_time()
    differs = None
    for c in tracked:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        differs = d if differs is None else differs | d
    first = F.lag("run_id").over(w).isNull()
    marked = obs.withColumn("_new", F.when(first | differs, 1).otherwise(0))
    numbered = marked.withColumn("version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = numbered.where(F.col("_new") == 1)
    by_version = Window.partitionBy("sku").orderBy("version")
    return starts.select(
        "sku",
        F.col("version").cast("int"),
        F.col("started_at").alias("valid_from"),
        F.lead("started_at").over(by_version).alias("valid_to"),
        *tracked,
    )


def snapshot_diff(old: DataFrame, new: DataFrame, tracked: list[str] = TRACKED_FIELDS) -> DataFrame:
    """Skus added, removed or changed between two runs' observations."""
    o = old.select("sku", *[F.col(c).alias(f"o_{c}") for c in tracked], F.lit(True).alias("_in_old"))
    n = new.select("sku", *[F.col(c).alias(f"n_{c}") for c in tracked], F.lit(True).alias("_in_new"))
    j = o.join(n, "sku", "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in tracked])
    )
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    out = j.select("sku", status.alias("status"), diffs.alias("_diffs"))
    return out.where(F.col("status").isNotNull()).select(
        "sku",
        "status",
        F.when(F.col("status") == "changed", F.col("_diffs")).otherwise(F.array().cast("array<string>")).alias(
            "changed_fields"
        ),
    )


def sale_report(current: DataFrame) -> DataFrame:
    """Per type: current products, those on sale and their mean relative discount."""
    on_sale = F.col("salePrice") < F.col("regularPrice")
    discount = F.when(on_sale & (F.col("regularPrice") > 0), (F.col("regularPrice") - F.col("salePrice")) / F.col("regularPrice"))
    return current.groupBy("type").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(on_sale, 1)).alias("on_sale"),
        F.avg(discount).alias("mean_discount"),
    )


#: By this a sku's row replaces another, null lowest: the later update, then the later run.
UPSERT_ORDER = ("activeUpdateDate", "started_at", "run_id")


def upserts(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates that replace their sku's row, or add it, when their runs are applied one after the other.

    ``stored`` has one row per sku, ``candidates`` one per sku and run.  A
    candidate is left out if the row at its turn is greater by ``UPSERT_ORDER``;
    stored rows may come from later runs, so runs may be applied in any order.
    """
    turn = Window.partitionBy("sku").orderBy("is_new", "started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = stored.withColumn("is_new", F.lit(False)).unionByName(candidates.withColumn("is_new", F.lit(True)))
    place = F.struct(*UPSERT_ORDER)
    rows = rows.withColumn("replaces", F.coalesce(place > F.max(place).over(turn), F.lit(True)))
    return rows.where("is_new AND replaces").drop("is_new", "replaces")


def sale_claims(obs: DataFrame, days: int = 30) -> DataFrame:
    """Observations on sale, with the lowest sale price of the ``days`` days before.

    ``genuine`` tells whether the advertised price is below it, and is null
    for a product without a sale price in that time.
    """
    earlier = F.expr(
        "min(salePrice) OVER (PARTITION BY sku ORDER BY started_at "
        f"RANGE BETWEEN INTERVAL '{int(days)} 0:0:0' DAY TO SECOND PRECEDING AND INTERVAL '0 0:0:0.000001' DAY TO SECOND PRECEDING)"
    )
    priced = obs.select("sku", "run_id", "regularPrice", "salePrice", earlier.alias("lowest_before"))
    return priced.where(F.col("salePrice") < F.col("regularPrice")).withColumn(
        "genuine", F.col("salePrice") < F.col("lowest_before")
    )
