"""Integrity checks, audit reports and retention over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..session import prepare, scratch_path
from ..sources.tables import read_table
from ..store import Store


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


CHECK_PUBLISH_LENGTHS_SQL = """
WITH v(table_name, column_name, char_limit, len) AS (
  SELECT 'fact_sales', 'transaction_id', 50, length(transaction_id) FROM fact_sales UNION ALL
  SELECT 'fact_sales', 'customer_id', 20, length(customer_id) FROM fact_sales UNION ALL
  SELECT 'fact_sales', 'product_id', 20, length(product_id) FROM fact_sales UNION ALL
  SELECT 'fact_sales', 'region', 50, length(region) FROM fact_sales UNION ALL
  SELECT 'dim_product', 'product_id', 20, length(product_id) FROM dim_product UNION ALL
  SELECT 'dim_product', 'product_name', 200, length(product_name) FROM dim_product UNION ALL
  SELECT 'dim_product', 'category', 100, length(category) FROM dim_product UNION ALL
  SELECT 'dim_customer', 'customer_id', 20, length(customer_id) FROM dim_customer)
SELECT table_name, column_name, char_limit::INTEGER AS char_limit, max(len)::INTEGER AS max_length,
       count(*) FILTER (WHERE len > char_limit)::BIGINT AS violations
FROM v GROUP BY table_name, column_name, char_limit
"""


def check_publish_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Local values too long for the warehouse columns."""
    return Q.publish_length_check({t: _t(spark, folder, t)
                                   for t in ("fact_sales", "dim_product", "dim_customer")})


CHECK_STORE_CONSTRAINTS_SQL = """
SELECT 'fact_required' AS constraint_name, 'fact_sales' AS table_name,
       count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL
         OR quantity IS NULL OR unit_price IS NULL OR discount IS NULL OR gross_amount IS NULL
         OR discount_amount IS NULL OR net_amount IS NULL OR transaction_date IS NULL
         OR region IS NULL OR row_hash IS NULL OR loaded_at IS NULL)::BIGINT AS violations
FROM fact_sales
UNION ALL SELECT 'fact_quantity', 'fact_sales', count(*) FILTER (WHERE quantity <= 0) FROM fact_sales
UNION ALL SELECT 'fact_unit_price', 'fact_sales', count(*) FILTER (WHERE unit_price <= 0) FROM fact_sales
UNION ALL SELECT 'fact_discount', 'fact_sales',
  count(*) FILTER (WHERE discount < 0 OR discount > 1) FROM fact_sales
UNION ALL SELECT 'fact_region', 'fact_sales',
  count(*) FILTER (WHERE region NOT IN ('North', 'South', 'East', 'West')) FROM fact_sales
UNION ALL SELECT 'product_required', 'dim_product',
  count(*) FILTER (WHERE product_name IS NULL OR category IS NULL OR list_price IS NULL
                   OR updated_at IS NULL) FROM dim_product
UNION ALL SELECT 'product_list_price', 'dim_product', count(*) FILTER (WHERE list_price <= 0) FROM dim_product
UNION ALL SELECT 'run_status', 'etl_run_log',
  count(*) FILTER (WHERE status NOT IN ('RUNNING', 'SUCCESS', 'FAILED')) FROM etl_run_log
"""


def check_store_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows breaking the star's NOT NULL and CHECK rules."""
    return Q.store_constraint_check(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_product"),
                                    _t(spark, folder, "etl_run_log"))


KEYED_TABLES = (("fact_sales", "transaction_id"), ("dim_product", "product_id"),
                ("dim_customer", "customer_id"), ("customer_master", "customer_id"),
                ("warehouse_fact", "transaction_id"), ("warehouse_customer", "customer_id"))

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1)::BIGINT AS duplicate_keys,
       coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0)::BIGINT AS duplicate_rows
FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY {k})""" for t, k in KEYED_TABLES)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key presence and uniqueness of facts and dimensions, local and warehouse."""
    return Q._union([Q.key_check(_t(spark, folder, t), t, k) for t, k in KEYED_TABLES])


RELATIONS = (("fact_sales", "customer_id", "dim_customer", "customer_id"),
             ("fact_sales", "product_id", "dim_product", "product_id"),
             ("warehouse_fact", "customer_id", "warehouse_customer", "customer_id"))

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{col}' AS relation, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT {col})::BIGINT AS orphan_values
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"""
    for c, col, p, pk in RELATIONS)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose customer or product has no dimension row."""
    return Q._union([Q.orphan_check(_t(spark, folder, c), col, _t(spark, folder, p), pk, f"{c}.{col}")
                     for c, col, p, pk in RELATIONS])


REJECT_REASON_COUNTS_SQL = """
SELECT reason, count(*)::BIGINT AS reject_count
FROM (SELECT DISTINCT reject_id, unnest(string_split(reject_reason, '; ')) AS reason FROM rejected_records)
GROUP BY reason ORDER BY reject_count DESC, reason
"""


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each individual sales reject reason across the quarantine."""
    return Q.reject_reason_counts(_t(spark, folder, "rejected_records"))


REJECTS_BY_RUN_REASON_SQL = """
WITH r AS (SELECT DISTINCT reject_id, load_run_id, unnest(string_split(reject_reason, '; ')) AS reason
           FROM rejected_records),
c AS (SELECT load_run_id, reason, count(*)::BIGINT AS reject_count FROM r GROUP BY load_run_id, reason)
SELECT c.load_run_id, l.source_file, c.reason, c.reject_count
FROM c LEFT JOIN etl_run_log l ON c.load_run_id = l.run_id
ORDER BY c.load_run_id, c.reject_count DESC, c.reason
"""


def rejects_by_run_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales load run, how often each individual reject reason occurred."""
    return Q.rejects_by_run_reason(_t(spark, folder, "rejected_records"), _t(spark, folder, "etl_run_log"))


TOP_REJECT_REASONS_SQL = """
SELECT reject_reason, count(*)::BIGINT AS n FROM rejected_records
GROUP BY reject_reason ORDER BY n DESC, reject_reason LIMIT 10
"""


def top_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent combined reject reason strings."""
    return Q.top_reject_reasons(_t(spark, folder, "rejected_records"))


CUSTOMER_RUN_SUMMARY_SQL = """
SELECT run_id, error_reason, count(*)::BIGINT AS n FROM customer_errors
GROUP BY run_id, error_reason ORDER BY run_id, error_reason
"""


def customer_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected customer records per load run and reason."""
    return Q.customer_run_summary(_t(spark, folder, "customer_errors"))


RUN_HISTORY_SQL = """
SELECT run_id, source_file, started_at, status, rows_extracted, rows_rejected, rows_inserted,
       rows_updated, rows_skipped
FROM etl_run_log ORDER BY started_at, run_id
"""


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Past sales load runs, oldest first."""
    return Q.run_history(_t(spark, folder, "etl_run_log"))


TABLE_ROW_COUNTS_SQL = """
SELECT 'fact_sales' AS table_name, count(*)::BIGINT AS row_count FROM fact_sales
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'rejected_records', count(*) FROM rejected_records
"""


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the local star and its quarantine."""
    return Q.table_row_counts({t: _t(spark, folder, t) for t in
                               ("fact_sales", "dim_product", "dim_customer", "rejected_records")})


ERROR_RETENTION_DAYS = 90
STAGING_RETENTION_DAYS = 7


def purge_customer_audit_job(store: Store, as_of: dt.datetime) -> DataFrame:
    """Rewrite the customer error log (90 days) and staging (7 days) without
    rows logged strictly before ``as_of`` minus the retention; rows without a
    time are kept.  Sales rejects are never purged.  Returns the kept errors."""
    kept = Q.retained(store.read("customer_errors"), "logged_at", as_of, ERROR_RETENTION_DAYS)
    staged = Q.retained(store.read("customer_staging"), "etl_load_date", as_of, STAGING_RETENTION_DAYS)
    store.commit({"customer_errors": kept, "customer_staging": staged}, run_id="purge")
    return store.read("customer_errors")


PURGE_CUSTOMER_AUDIT_SQL = """
SELECT e.* FROM customer_errors e
WHERE e.logged_at IS NULL
   OR e.logged_at >= (SELECT max(logged_at) FROM customer_errors) - INTERVAL 90 DAY
"""


def purge_customer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Retention applied as of the latest logged error, so the result depends only on the data."""
    prepare(spark)
    store = Store(spark, scratch_path(spark, "purge_customer_audit"), base=folder)
    latest = store.read("customer_errors").agg(F.max("logged_at")).collect()[0][0]
    as_of = latest or dt.datetime.now(dt.timezone.utc)
    return purge_customer_audit_job(store, as_of)
