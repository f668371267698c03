"""Data-quality checks of the star and the warehouse, and audit summaries.

Each check is one aggregation per table (keys only, so the scan prunes every
other column) and returns a small violations table instead of raising, so a
job can decide to stop and a report can show why.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sales_records import REASON_SEPARATOR, SALE_REGIONS

#: Warehouse column limits in characters: (table, column, limit).
PUBLISH_LIMITS = (
    ("fact_sales", "transaction_id", 50),
    ("fact_sales", "customer_id", 20),
    ("fact_sales", "product_id", 20),
    ("fact_sales", "region", 50),
    ("dim_product", "product_id", 20),
    ("dim_product", "product_name", 200),
    ("dim_product", "category", 100),
    ("dim_customer", "customer_id", 20),
)

RUN_STATUSES = ("RUNNING", "SUCCESS", "FAILED")

FACT_REQUIRED = ("transaction_id", "customer_id", "product_id", "quantity", "unit_price",
                 "discount", "gross_amount", "discount_amount", "net_amount",
                 "transaction_date", "region", "row_hash", "loaded_at")
PRODUCT_REQUIRED = ("product_name", "category", "list_price", "updated_at")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def publish_length_check(tables: dict[str, DataFrame], limits=PUBLISH_LIMITS) -> DataFrame:
    """One row per checked column: limit, longest value (characters) and violations."""
    out = []
    for table in dict.fromkeys(t for t, _, _ in limits):
        checks = [(c, n) for t, c, n in limits if t == table]
        out.append(_one_row_each(tables[table], [F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit(n).cast("int").alias("char_limit"),
            F.max(F.length(c)).cast("int").alias("max_length"),
            F.count_if(F.length(c) > n).cast("bigint").alias("violations")) for c, n in checks]))
    return _union(out)


def _one_row_each(df: DataFrame, results: list[Column]) -> DataFrame:
    """Several results of one aggregation over the whole table, as a row each."""
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def store_constraint_check(fact: DataFrame, product: DataFrame, run_log: DataFrame) -> DataFrame:
    """Rows breaking each NOT NULL and CHECK rule of the star.  A NULL value only
    breaks the required-column rules."""
    rules = (
        (fact, "fact_sales", {
            "fact_required": _any_null(FACT_REQUIRED),
            "fact_quantity": F.col("quantity") <= 0,
            "fact_unit_price": F.col("unit_price") <= 0,
            "fact_discount": (F.col("discount") < 0) | (F.col("discount") > 1),
            "fact_region": ~F.col("region").isin(*SALE_REGIONS)}),
        (product, "dim_product", {
            "product_required": _any_null(PRODUCT_REQUIRED),
            "product_list_price": F.col("list_price") <= 0}),
        (run_log, "etl_run_log", {"run_status": ~F.col("status").isin(*RUN_STATUSES)}))
    return _union([_one_row_each(df, [F.struct(
        F.lit(name).alias("constraint_name"), F.lit(table).alias("table_name"),
        F.count_if(broken).cast("bigint").alias("violations")) for name, broken in checks.items()])
        for df, table, checks in rules])


def key_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """NULL keys, duplicated key values and the rows carrying them."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    dup = F.col(key).isNotNull() & (F.col("n") > 1)
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(dup).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*")


def orphan_check(child: DataFrame, col: str, parent: DataFrame, parent_key: str,
                 relation: str) -> DataFrame:
    """Rows whose non-NULL value has no parent key, and the distinct such values.

    The child is pre-aggregated per value first, so a hot value is one row in the
    anti-join however many sales carry it.
    """
    per_value = child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_value.join(parent.select(F.col(parent_key).alias(col)), col, "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_values")


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Each individual reason, counted once per reject row it appears in."""
    reasons = F.explode(F.array_distinct(F.split(F.col("reject_reason"), REASON_SEPARATOR, -1)))
    return (rejected.select(reasons.alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("reject_count"))
            .orderBy(F.col("reject_count").desc(), F.col("reason")))


def rejects_by_run_reason(rejected: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per load run and its source file, each individual reason's reject count.

    The run log has one row per run, so the join adds the file name to the
    per-run counts after they are aggregated, not to every reject.
    """
    reasons = F.explode(F.array_distinct(F.split(F.col("reject_reason"), REASON_SEPARATOR, -1)))
    counts = (rejected.select("load_run_id", reasons.alias("reason"))
              .groupBy("load_run_id", "reason")
              .agg(F.count(F.lit(1)).cast("bigint").alias("reject_count")))
    files = run_log.select(F.col("run_id").alias("load_run_id"), "source_file")
    return (counts.join(files, "load_run_id", "left")
            .select("load_run_id", "source_file", "reason", "reject_count")
            .orderBy("load_run_id", F.col("reject_count").desc(), "reason"))


def top_reject_reasons(rejected: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent whole reason strings."""
    return (rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .orderBy(F.col("n").desc(), F.col("reject_reason")).limit(k))


def customer_run_summary(errors: DataFrame) -> DataFrame:
    """Rejected customer records per run and reason."""
    return (errors.groupBy("run_id", "error_reason").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .orderBy("run_id", "error_reason"))


def run_history(run_log: DataFrame) -> DataFrame:
    """Sales load runs with status and counters, oldest first."""
    return (run_log.select("run_id", "source_file", "started_at", "status", "rows_extracted",
                           "rows_rejected", "rows_inserted", "rows_updated", "rows_skipped")
            .orderBy("started_at", "run_id"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table."""
    return _union([df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def retained(df: DataFrame, ts_col: str, as_of: dt.datetime | Column, days: int) -> DataFrame:
    """Rows logged at or after ``as_of`` minus ``days``, and rows without a time."""
    cutoff = (as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")) \
        - F.make_dt_interval(F.lit(days))
    return df.filter(F.col(ts_col).isNull() | (F.col(ts_col) >= cutoff))


def open_rejects(rejected: DataFrame, fact: DataFrame) -> DataFrame:
    """Rejected records whose transaction has no fact, and how often each was rejected.

    A record without a transaction id can't be matched and stays open.
    """
    counts = (rejected.groupBy("transaction_id", "reject_reason", "raw_payload")
              .agg(F.count(F.lit(1)).alias("times_rejected")))
    return counts.join(fact.select("transaction_id"), "transaction_id", "left_anti")
