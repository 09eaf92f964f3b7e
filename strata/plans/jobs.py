"""Layer jobs: reload bronze from the extracts, rebuild silver, publish gold.

Loads run one after another and the first error stops the run: tables
already loaded stay loaded, the error is recorded in the load audit and
raised again.  Every table load appends one audit row (layer, table, status,
rows written, whole seconds, error message and codes) to an append-only
audit table, so the history of all runs is kept.
"""

from __future__ import annotations

import datetime as _dt
import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.plans.live_views import publish_live_views
from strata.schemas import AUDIT, BRONZE, BRONZE_ORDER, DEFAULT_AS_OF, FEED_PATHS, GOLD_ORDER, SILVER_ORDER
from strata.session import materialize, temporary_scratch
from strata.sources.feeds import parse_lines, read_feed
from strata.sources.warehouse import Warehouse, append_rows, publish_view

FeedSource = DataFrame | str

log = logging.getLogger(__name__)


def load_feed(spark: SparkSession, source: FeedSource, feed: str) -> DataFrame:
    """Rows of one feed, from a lines table or from a landing folder of files."""
    if isinstance(source, DataFrame):
        return parse_lines(source, BRONZE[feed], feed=feed)
    return read_feed(spark, f"{source.rstrip('/')}/{FEED_PATHS[feed]}", BRONZE[feed])


def _error_codes(exc: BaseException) -> tuple[str, str | None]:
    if isinstance(exc, PySparkException):
        return exc.getCondition() or type(exc).__name__, exc.getSqlState()
    return type(exc).__name__, None


@dataclass
class LoadAudit:
    """Appends one row per table load of a run to the audit table, as soon as the load ends.

    A run that dies later leaves a record of what it had loaded, and a failure is on record before it is raised.
    """

    spark: SparkSession
    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    # Whole seconds each layer job took, by layer.
    layer_seconds: dict[str, int] = field(default_factory=dict)
    # Loads may run at the same time, but two appends to one table would remove each other's unfinished files.
    _appending: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def record(self, layer: str, table: str, status: str, rows: int | None, started: _dt.datetime, exc: BaseException | None = None) -> None:
        """One audit row; the seconds run from ``started`` to now."""
        code, state = _error_codes(exc) if exc is not None else (None, None)
        row = (
            self.run_id, layer, table, status, rows, int((_dt.datetime.now() - started).total_seconds()),
            str(exc) if exc is not None else None, code, state,
            started.replace(microsecond=0),
        )
        with self._appending:
            append_rows(self.spark.createDataFrame([row], AUDIT).coalesce(1), self.warehouse.audit_path)

    def load(self, layer: str, table: str, fn: Callable[[], int]) -> int:
        """Run one table load, timing it and recording its outcome.  Its scratch tables are removed."""
        started = _dt.datetime.now()
        try:
            with temporary_scratch(self.spark):
                rows = fn()
        except Exception as exc:
            self.record(layer, table, "failed", None, started, exc)
            raise
        self.record(layer, table, "success", rows, started)
        return rows

    def finish_layer(self, layer: str, started: float, tables: int) -> None:
        """Report the layer's total load time."""
        self.layer_seconds[layer] = int(time.monotonic() - started)
        log.info("%s load of %d tables took %d s (run %s)", layer, tables, self.layer_seconds[layer], self.run_id)

    def rows(self) -> DataFrame:
        """The audit rows of this run."""
        return (
            self.spark.read.parquet(self.warehouse.audit_path)
            .where(F.col("run_id") == F.lit(self.run_id))
            .select("layer", "table_name", "status", "row_count", "seconds", "error_message", "error_code", "sql_state")
        )


def refresh_bronze(
    spark: SparkSession, source: FeedSource, warehouse: Warehouse, audit: LoadAudit | None = None, stored_by_feed: bool = False
) -> dict[str, int]:
    """Reload the six bronze tables from the extracts, one after another.

    Each load reads its own feed only: from a folder its files, from a lines table its partition.  A lines table
    that is not ``stored_by_feed`` is read once and laid out that way first.
    """
    audit = audit or LoadAudit(spark, warehouse)
    if isinstance(source, DataFrame) and not stored_by_feed:
        with temporary_scratch(spark):
            by_feed = materialize(source.select("line_no", "line", "feed"), "lines-by-feed", partition_by=["feed"])
            return refresh_bronze(spark, by_feed, warehouse, audit, stored_by_feed=True)
    started = time.monotonic()
    counts: dict[str, int] = {}
    for feed in BRONZE_ORDER:
        counts[feed] = audit.load(
            "bronze", feed, lambda feed=feed: warehouse.replace(load_feed(spark, source, feed), "bronze", feed)
        )
    audit.finish_layer("bronze", started, len(counts))
    return counts


def refresh_silver(
    spark: SparkSession,
    warehouse: Warehouse,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    audit: LoadAudit | None = None,
    builds: Mapping[str, silver.SilverBuild] | None = None,
) -> dict[str, int]:
    """Rebuild the six silver tables from bronze in a fixed order, stopping at
    the first error.  ``builds`` replaces the build of individual tables."""
    audit = audit or LoadAudit(spark, warehouse)
    plan = dict(silver.SILVER_BUILDS)
    plan.update(builds or {})
    started = time.monotonic()
    counts: dict[str, int] = {}
    for feed in SILVER_ORDER:
        def run(feed: str = feed) -> int:
            built = plan[feed](warehouse.read(spark, "bronze", feed), as_of)
            return warehouse.replace(built, "silver", feed)

        counts[feed] = audit.load("silver", feed, run)
    audit.finish_layer("silver", started, len(counts))
    return counts


def refresh_gold(spark: SparkSession, warehouse: Warehouse, materialize: bool = False, audit: LoadAudit | None = None) -> dict[str, int]:
    """Publish the dimensions, then the fact, as live session views or written tables.

    Live views follow later silver refreshes by themselves.  Surrogate keys are positions,
    so written tables are always rebuilt together, the fact from the dimensions just written.
    """
    audit = audit or LoadAudit(spark, warehouse)
    started = time.monotonic()
    if not materialize:
        publish_live_views(spark, warehouse)

    def read(name: str) -> DataFrame:
        return warehouse.read(spark, "silver", name)

    counts: dict[str, int] = {}
    built: dict[str, DataFrame] = {}

    builds = {
        "dim_customers": lambda: gold.dim_customers(read("crm_cust_info"), read("erp_cust_az12"), read("erp_loc_a101")),
        "dim_products": lambda: gold.dim_products(read("crm_prd_info"), read("erp_px_cat_g1v2")),
        "fact_sales": lambda: gold.fact_sales(read("crm_sales_details"), built["dim_products"], built["dim_customers"]),
    }

    def publish(name: str) -> int:
        if not materialize:
            return spark.table(name).count()
        rows = warehouse.replace(builds[name](), "gold", name)
        built[name] = warehouse.read(spark, "gold", name)
        publish_view(built[name], name)
        return rows

    for name in GOLD_ORDER:
        counts[name] = audit.load("gold", name, lambda name=name: publish(name))
    audit.finish_layer("gold", started, len(counts))
    return counts


@dataclass
class WarehouseRun:
    """Outcome of a full warehouse load."""

    audit: LoadAudit
    bronze: dict[str, int]
    silver: dict[str, int]
    gold: dict[str, int]

    def counts(self) -> DataFrame:
        rows = [("bronze", k, v) for k, v in self.bronze.items()]
        rows += [("silver", k, v) for k, v in self.silver.items()]
        rows += [("gold", k, v) for k, v in self.gold.items()]
        return self.audit.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession,
    source: FeedSource,
    warehouse: Warehouse,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    materialize_gold: bool = True,
) -> WarehouseRun:
    """Extracts to bronze, bronze to silver, silver to gold, with one audit row per load."""
    audit = LoadAudit(spark, warehouse)
    b = refresh_bronze(spark, source, warehouse, audit)
    s = refresh_silver(spark, warehouse, as_of, audit)
    g = refresh_gold(spark, warehouse, materialize=materialize_gold, audit=audit)
    return WarehouseRun(audit, b, s, g)


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """``(table_name, row_count)`` rows of a layer job's result."""
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
