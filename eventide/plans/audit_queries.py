"""Saved data-quality checks and verification queries over the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import quality as Q
from eventide.operators.star import ALL_TABLES
from eventide.plans.context import export_path, load_source
from eventide.sources.export import read_export

RULE = ("test", "severity", "failing_rows")


def _star(spark: SparkSession, source_dir: str):
    return load_source(spark, source_dir).star()


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_empty(_star(spark, source_dir)).select(*RULE)


def check_source_count(spark: SparkSession, source_dir: str) -> DataFrame:
    export = read_export(spark, export_path(source_dir))
    return Q.check_source_count(_star(spark, source_dir), export).select(*RULE)


def check_event_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_event_id_unique(_star(spark, source_dir)).select(*RULE, "examples")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(_star(spark, source_dir)).select(*RULE)


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_dimension_keys(_star(spark, source_dir)).select(*RULE)


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_orphans(_star(spark, source_dir)).select(*RULE)


def check_sessions_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_sessions_reconcile(_star(spark, source_dir)).select(*RULE)


def check_date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    loaded = load_source(spark, source_dir)
    return Q.check_date_coverage(loaded.star(), loaded.today).select(*RULE)


def check_duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_duplicate_transactions(_star(spark, source_dir)).select(*RULE)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.table_row_counts(_star(spark, source_dir), ALL_TABLES)


def quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 24 rules, graded; the report is written to the warehouse and read back."""
    loaded = load_source(spark, source_dir)
    export = read_export(spark, export_path(source_dir))
    report = Q.quality_report(loaded.star(), export, loaded.today)
    path = loaded.warehouse.path("quality_report")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy(
        Q.status_order(), "test"
    )


def dimension_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dimension_key_profile(_star(spark, source_dir))


def orphan_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_profile(_star(spark, source_dir))


def platform_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.platform_coverage(_star(spark, source_dir))


# Independent DuckDB statements of the same results, over views named after the source tables (used by tests).
CHECK_DUPLICATE_TRANSACTIONS_SQL = r"""
SELECT 'duplicate_purchase_transaction_ids' AS test, 'warn' AS severity, count(*)::BIGINT AS failing_rows
FROM (
  SELECT ecommerce.transaction_id FROM export_events
  WHERE event_date = strftime(shard_date, '%Y%m%d') AND event_name = 'purchase'
    AND ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)'
  GROUP BY 1 HAVING count(*) > 1
)
"""

PLATFORM_COVERAGE_SQL = r"""
SELECT platform, count(*) AS events, count(app_info.id) AS events_with_app
FROM export_events WHERE event_date = strftime(shard_date, '%Y%m%d') GROUP BY platform
"""

CHECK_NOT_NULL_SQL = r"""
SELECT 'event_id_and_date_key_not_null' AS test, 'error' AS severity,
       count(*) FILTER (WHERE event_timestamp IS NULL)::BIGINT AS failing_rows
FROM export_events WHERE event_date = strftime(shard_date, '%Y%m%d')
"""
