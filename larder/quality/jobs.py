"""Source data quality and monitoring jobs. With ``strict``, a check fails on any violation."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators.constraints import require_no_violations
from larder.quality import checks, monitors
from larder.staging.bonus import HORIZON_DAYS
from larder.staging.landing import open_sources
from larder.storage.scratch import materialize
from larder.storage.warehouse import Warehouse


def check_row_constraints(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return not-null, length and range violations, and store valid and invalid rows separately."""
    sources = open_sources(spark, source_dir)
    violations = materialize(checks.find_rule_violations(sources))
    if strict:
        require_no_violations(violations, "rows break their rules")
    checks.write_valid_and_invalid_rows(
        Warehouse(spark, warehouse_dir), sources, violations
    )
    return violations


def check_unique_keys(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Find keys that the warehouse treats as unique but that are duplicated in the sources."""
    violations = checks.find_uniqueness_violations(open_sources(spark, source_dir))
    if strict:
        require_no_violations(violations, "keys have several holders")
    return violations


def check_foreign_keys(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Find foreign keys with no parent record across the three source systems."""
    violations = checks.find_foreign_key_violations(open_sources(spark, source_dir))
    if strict:
        require_no_violations(violations, "keys have no parent")
    return violations


def late_event_horizon(
    spark: SparkSession, source_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Find events that arrived so late that even a continuous load would exclude them."""
    outbox = open_sources(spark, source_dir).read("bonus_outbox")
    return monitors.find_late_events(outbox, horizon_days)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily document lag, volume, duplicates and versions a timestamp cursor would miss."""
    return monitors.compute_daily_freshness(open_sources(spark, source_dir))


def payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each event type's payload fields and types, with first and last seen timestamps."""
    return monitors.profile_payload_fields(
        open_sources(spark, source_dir).read("bonus_outbox")
    )
