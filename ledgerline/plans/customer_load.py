"""Customer jobs: the feed load, warehouse refresh, placeholders, retention and run summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import customers as C
from ..operators.feed_load import order_files
from ..run_ids import new_run_prefix
from ..session import prepare, scratch_path
from ..sources.tables import read_table
from ..store import Store

SUPERSEDED = "staged but never merged; a newer staged run was merged instead"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class CustomerFileError(ValueError):
    """A customer file could not be loaded; the files before it were, and its run is logged as FAILED."""


def _log_runs(store: Store, runs: DataFrame) -> DataFrame:
    """The run log with these runs' rows in place of what it held of them."""
    return store.read("customer_run_log").join(runs.select("run_id"), "run_id", "left_anti").unionByName(runs)


def _finished(runs: DataFrame, status: str, message: str | None = None) -> DataFrame:
    return runs.withColumns({"status": F.lit(status), "finished_at": F.greatest("started_at", F.lit(_now())),
                             "error_message": F.lit(message).cast("string")})


def stage_customer_files(store: Store, feed: DataFrame, clock: dt.datetime | None = None, keep_going: bool = False) -> DataFrame:
    """Judge customer files in arrival order, one run per file, and keep their valid records in ``customer_staging``.

    Every run is logged as RUNNING before its file is read.  Rejected records are logged, and so are files that can't be
    loaded (FAILED); files after such a one are left alone, unless ``keep_going`` makes each file stand for itself.
    Staged rows stay until a merge has taken them up, so a load that stops after this step can be resumed without the
    files.  Returns the files and their fate.
    """
    prepare(store.spark)
    clock = clock or _now()
    prefix = new_run_prefix(clock)
    order = store.materialize(order_files(feed, clock, prefix), "customer_order")
    count = F.lit(None).cast("bigint")
    running = order.select("run_id", "source_file", F.col("clock").alias("started_at"), F.lit(None).cast("timestamp").alias("finished_at"),
                           F.lit("RUNNING").alias("status"), count.alias("rows_read"), count.alias("rows_rejected"),
                           count.alias("rows_staged"), count.alias("customers_merged"), F.lit(None).cast("string").alias("error_message"))
    store.commit({"customer_run_log": _log_runs(store, running)}, run_id=prefix)
    try:
        judged = store.materialize(C.judge_customer_feed(feed), "customer_judged")
        files = store.materialize(C.plan_customer_files(judged, order, keep_going), "customer_files")
        base = store.read("customer_errors").agg(F.max("error_id")).collect()[0][0] or 0
        runs = C.staged_runs(judged, files)
        untried = running.join(files.filter("attempted").select("run_id"), "run_id", "left_anti").select("run_id")
        log = store.read("customer_run_log").join(untried.union(runs.select("run_id")), "run_id", "left_anti").unionByName(runs)
        store.commit({"customer_run_log": log}, run_id=prefix,
                     appends={"customer_staging": C.staged_rows(judged, files), "customer_errors": C.error_rows(judged, files, int(base))})
        return files
    except Exception as exc:
        store.commit({"customer_run_log": _log_runs(store, _finished(running, "FAILED", str(exc)[:C.ERROR_MESSAGE_LIMIT]))}, run_id=prefix)
        raise


def merge_staged_runs(store: Store, runs: DataFrame) -> None:
    """Merge the staged rows of the given runs (run_id) into the master and refresh the warehouse dimension.

    Staging then keeps the rows of the last of these runs only.  Other unfinished runs whose rows go are logged as FAILED.
    """
    staged = store.read("customer_staging")
    own = staged.join(runs.select("run_id"), "run_id", "left_semi")
    last = own.agg(F.max_by(F.struct("run_id", "etl_load_date"), "etl_load_date")).collect()[0][0]
    log = store.read("customer_run_log")
    merged = _finished(log.join(runs.select("run_id"), "run_id", "left_semi"), "SUCCESS")
    if last is None:  # every record was rejected
        store.commit({"customer_run_log": _log_runs(store, merged)}, run_id=new_run_prefix(_now()))
        return
    left = (log.filter("status = 'RUNNING'").join(staged.select("run_id").distinct(), "run_id", "left_semi")
            .join(runs.select("run_id"), "run_id", "left_anti"))
    ended = merged.unionByName(_finished(left, "FAILED", SUPERSEDED))
    master = store.write("customer_master", C.merge_staged(store.read("customer_master"), own))
    store.commit({"customer_master": master, "customer_run_log": _log_runs(store, ended),
                  "customer_staging": staged.filter(F.col("run_id") == last.run_id),
                  "warehouse_customer": C.refresh_dimension(master.rows, store.read("warehouse_customer"), last.etl_load_date)},
                 run_id=last.run_id)


def load_customer_files(store: Store, feed: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Load customer files in arrival order, one run per file: stage their records, then merge them all at once.

    A file that cannot be loaded raises :class:`CustomerFileError` after the files before it were merged.
    """
    files = stage_customer_files(store, feed, clock)
    merge_staged_runs(store, files.filter("loaded"))
    for row in files.filter("attempted AND NOT loaded").select("error_message").collect():
        raise CustomerFileError(row.error_message)
    return files


def resume_customer_load(store: Store) -> str | None:
    """Finish a load that stopped between staging and merge; returns the run that was merged.

    Only the newest run with staged rows counts; what earlier attempts left is dropped.  If it was merged already, or
    nothing is staged, nothing changes.
    """
    newest = store.read("customer_staging").agg(F.max_by("run_id", "etl_load_date")).collect()[0][0]
    run = store.read("customer_run_log").filter((F.col("run_id") == newest) & (F.col("status") != "SUCCESS"))
    if newest is None or run.isEmpty():
        return None
    merge_staged_runs(store, store.materialize(run.select("run_id"), "resumed"))
    return newest


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "customer_feed")


_CUSTOMER_RECORDS = """
WITH r AS (
  SELECT source_file, row_num, arrived_at, payload,
         json_extract_string(payload, '$.customer_id') AS customer_id,
         json_extract_string(payload, '$.customer_name') AS customer_name,
         json_extract_string(payload, '$.email') AS email,
         json_extract_string(payload, '$.region') AS region,
         json_extract_string(payload, '$.join_date') AS join_date,
         json_type(payload, '$.loyalty_points') AS points_type,
         json_extract_string(payload, '$.loyalty_points') AS points_text
  FROM customer_feed),
records AS (
  SELECT source_file, row_num, arrived_at, customer_id, customer_name, email, region, join_date,
         CASE WHEN points_type IS NULL OR points_type = 'NULL' THEN 0::BIGINT
              WHEN points_type = 'BIGINT'
                OR (points_type = 'UBIGINT' AND points_text::HUGEINT <= 9223372036854775807)
              THEN points_text::BIGINT END AS loyalty_points,
         NOT (points_type IS NULL OR points_type = 'NULL' OR points_type = 'BIGINT'
              OR (points_type = 'UBIGINT' AND points_text::HUGEINT <= 9223372036854775807))
           AS points_invalid,
         left(payload, 4000) AS raw_record
  FROM r)
"""

CUSTOMER_FEED_RECORDS_SQL = _CUSTOMER_RECORDS + """
SELECT source_file, row_num, customer_id, customer_name, email, region, join_date, loyalty_points,
       points_invalid, raw_record FROM records
"""

_CUSTOMER_VALIDATED = _CUSTOMER_RECORDS + """,
t AS (
  SELECT source_file, row_num, arrived_at, points_invalid, loyalty_points,
         nullif(upper(trim(customer_id, ' ')), '') AS customer_id,
         CASE WHEN coalesce(trim(customer_name, ' '), '') = '' THEN 'Unknown'
              ELSE left(trim(customer_name, ' '), 100) END AS customer_name,
         nullif(trim(email, ' '), '') AS email,
         coalesce(nullif(trim(region, ' '), ''), 'Unknown') AS region,
         trim(join_date, ' ') AS jd
  FROM records),
v AS (
  SELECT *,
         CASE WHEN regexp_full_match(jd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(jd, '%Y-%m-%d')
              WHEN regexp_full_match(jd, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(jd, '%Y/%m/%d')
              WHEN regexp_full_match(jd, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(jd, '%Y-%m-%dT%H:%M:%SZ') END::DATE AS join_date,
         CASE WHEN points_invalid THEN 'Invalid loyalty_points type/value'
              WHEN customer_id IS NULL THEN 'Missing customer_id'
              WHEN loyalty_points < 0 THEN 'Negative loyalty points'
              WHEN email IS NOT NULL AND (length(email) > 254 OR instr(email, '.') = 0
                                          OR instr(email, '@') < 2) THEN 'Invalid email'
         END AS error_reason
  FROM t)
"""

VALIDATE_CUSTOMER_RECORDS_SQL = _CUSTOMER_VALIDATED + """
SELECT source_file, row_num, customer_id, customer_name, email, region, join_date, loyalty_points,
       error_reason FROM v
"""

CUSTOMER_FILE_METRICS_SQL = _CUSTOMER_VALIDATED + """
SELECT source_file, min(arrived_at) AS arrived_at, count(*)::BIGINT AS rows_read,
       count(error_reason)::BIGINT AS rows_rejected,
       count(*) FILTER (WHERE error_reason IS NULL)::BIGINT AS rows_staged,
       count(DISTINCT customer_id) FILTER (WHERE error_reason IS NULL)::BIGINT AS customers_merged,
       count(*) FILTER (WHERE error_reason = 'Invalid loyalty_points type/value')::BIGINT AS bad_points,
       count(*) FILTER (WHERE error_reason = 'Missing customer_id')::BIGINT AS missing_id,
       count(*) FILTER (WHERE error_reason = 'Negative loyalty points')::BIGINT AS negative_points,
       count(*) FILTER (WHERE error_reason = 'Invalid email')::BIGINT AS bad_email
FROM v GROUP BY source_file ORDER BY arrived_at, source_file
"""


def customer_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer records with file position, raw record and strict points."""
    return C.customer_feed_records(_feed(spark, folder))


def validate_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customer records with their first failing reason."""
    return C.validate_customer_records(_feed(spark, folder))


def customer_file_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer file: rows read, rejected by reason, staged and merged."""
    return C.customer_file_metrics(_feed(spark, folder))


def load_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load every customer file in arrival order; returns the customer master."""
    store = Store(spark, scratch_path(spark, "load_customer_feed"), base=folder)
    load_customer_files(store, _feed(spark, folder))
    return store.read("customer_master")


def refresh_warehouse_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the whole customer master into the warehouse customer dimension."""
    prepare(spark)
    return C.refresh_dimension(read_table(spark, folder, "customer_master"),
                               read_table(spark, folder, "warehouse_customer"), _now())


def placeholder_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales customers without a warehouse row, as all-NULL placeholder rows."""
    prepare(spark)
    return C.placeholder_rows(read_table(spark, folder, "fact_sales"),
                              read_table(spark, folder, "warehouse_customer"), _now())


def customer_changes_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer file, what loading it does to the customer master."""
    feed = _feed(spark, folder)
    order = order_files(feed, _now(), "dry")
    return C.changes_by_file(read_table(spark, folder, "customer_master"), C.judge_customer_feed(feed), order)
