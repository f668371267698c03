"""Schemas of the star, its control tables, the customer master and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(9, 6)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED = _struct(("source_file", S), ("row_num", I), ("arrived_at", TS), ("payload", S))

FACT_SALES = _struct(
    ("transaction_id", S), ("customer_id", S), ("product_id", S), ("quantity", I),
    ("unit_price", D), ("discount", D), ("gross_amount", D), ("discount_amount", D),
    ("net_amount", D), ("transaction_date", NTZ), ("region", S), ("row_hash", S),
    ("source_file", S), ("load_run_id", S), ("loaded_at", TS), ("updated_at", TS))

DIM_PRODUCT = _struct(("product_id", S), ("product_name", S), ("category", S),
                      ("list_price", D), ("updated_at", TS))

DIM_CUSTOMER = _struct(("customer_id", S), ("first_seen_date", NTZ), ("created_at", TS))

ETL_WATERMARK = _struct(("pipeline_name", S), ("last_transaction_date", NTZ),
                        ("last_run_at", TS))

ETL_RUN_LOG = _struct(
    ("run_id", S), ("source_file", S), ("started_at", TS), ("finished_at", TS),
    ("status", S), ("rows_extracted", L), ("rows_rejected", L), ("rows_inserted", L),
    ("rows_updated", L), ("rows_skipped", L), ("error_message", S))

REJECTED_RECORDS = _struct(("reject_id", L), ("load_run_id", S), ("transaction_id", S),
                           ("reject_reason", S), ("raw_payload", S), ("rejected_at", TS))

#: Feed files that a stream has loaded.
LOADED_FILES = _struct(("file_path", S), ("modified_at", TS), ("source_file", S), ("run_id", S))

#: Every insert and update of a fact, in the commit that made it.
SALES_CHANGES = _struct(
    ("arrived_at", TS), ("source_file", S), ("change", S), ("transaction_id", S), ("customer_id", S),
    ("product_id", S), ("product_name", S), ("category", S), ("quantity", I), ("unit_price", D),
    ("discount", D), ("gross_amount", D), ("discount_amount", D), ("net_amount", D),
    ("transaction_date", NTZ), ("region", S), ("row_hash", S), ("old_row_hash", S))

#: Runs whose files were taken back after they were loaded.
WITHDRAWN_RUNS = _struct(("run_id", S), ("source_file", S), ("started_at", TS), ("withdrawn_at", TS))

CUSTOMER_MASTER = _struct(("customer_id", S), ("customer_name", S), ("email", S),
                          ("region", S), ("join_date", DATE), ("loyalty_points", L),
                          ("loaded_at", TS))

CUSTOMER_ERRORS = _struct(("error_id", L), ("package_name", S), ("source_row_num", I),
                          ("customer_id", S), ("error_reason", S), ("raw_record", S),
                          ("logged_at", TS), ("run_id", S))

CUSTOMER_STAGING = _struct(("source_row_num", I), ("customer_id", S), ("customer_name", S),
                           ("email", S), ("region", S), ("join_date", DATE),
                           ("loyalty_points", L), ("etl_load_date", TS), ("run_id", S))

CUSTOMER_RUN_LOG = _struct(
    ("run_id", S), ("source_file", S), ("started_at", TS), ("finished_at", TS),
    ("status", S), ("rows_read", L), ("rows_rejected", L), ("rows_staged", L),
    ("customers_merged", L), ("error_message", S))

WAREHOUSE_FACT = _struct(
    ("transaction_id", S), ("customer_id", S), ("product_id", S), ("quantity", I),
    ("unit_price", MONEY), ("discount", RATE), ("gross_amount", MONEY),
    ("discount_amount", MONEY), ("net_amount", MONEY), ("transaction_date", NTZ),
    ("region", S), ("row_hash", S), ("source_file", S), ("source_load_run_id", S),
    ("warehouse_run_id", S), ("loaded_at", TS), ("updated_at", TS))

WAREHOUSE_CUSTOMER = _struct(("customer_id", S), ("customer_name", S), ("email", S),
                             ("region", S), ("join_date", DATE), ("loyalty_points", L),
                             ("updated_at", TS))

WAREHOUSE_PRODUCT = _struct(("product_id", S), ("product_name", S), ("category", S),
                            ("list_price", MONEY), ("updated_at", TS))

WAREHOUSE_LOAD_RUN = _struct(
    ("run_id", S), ("started_at", TS), ("finished_at", TS), ("status", S),
    ("products_read", L), ("customers_read", L), ("sales_read", L),
    ("sales_inserted", L), ("sales_updated", L), ("error_message", S))

#: Every table the store knows, with its schema and key column.
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "sales_feed": (FEED, None),
    "customer_feed": (FEED, None),
    "fact_sales": (FACT_SALES, "transaction_id"),
    "dim_product": (DIM_PRODUCT, "product_id"),
    "dim_customer": (DIM_CUSTOMER, "customer_id"),
    "etl_watermark": (ETL_WATERMARK, "pipeline_name"),
    "etl_run_log": (ETL_RUN_LOG, "run_id"),
    "rejected_records": (REJECTED_RECORDS, "reject_id"),
    "loaded_files": (LOADED_FILES, None),
    "sales_changes": (SALES_CHANGES, None),
    "withdrawn_runs": (WITHDRAWN_RUNS, "run_id"),
    "customer_master": (CUSTOMER_MASTER, "customer_id"),
    "customer_errors": (CUSTOMER_ERRORS, "error_id"),
    "customer_staging": (CUSTOMER_STAGING, None),
    "customer_run_log": (CUSTOMER_RUN_LOG, "run_id"),
    "warehouse_fact": (WAREHOUSE_FACT, "transaction_id"),
    "warehouse_customer": (WAREHOUSE_CUSTOMER, "customer_id"),
    "warehouse_product": (WAREHOUSE_PRODUCT, "product_id"),
    "warehouse_load_run": (WAREHOUSE_LOAD_RUN, "run_id"),
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
