"""Sales load jobs: one file, a whole feed, a rebuild from empty, and their dry runs.

A job reads the current state from a :class:`~ledgerline.store.Store`, writes
RUNNING rows for the runs it attempts, computes the next state of every table
as DataFrames, exports the rejects, and commits all tables at once.  If
anything fails before the commit, the previous state stays current and the
attempted runs are recorded as FAILED.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators import reports as R
from ..operators.feed_load import (ERROR_MESSAGE_LIMIT, PIPELINE_NAME, FeedLoad,
                                   fact_rows_for_months, judge_feed, order_files, plan_files,
                                   replay_sales_feed, running_rows, touched_months, written_facts)
from ..operators.history import change_log
from ..operators.quality import key_check, store_constraint_check
from ..run_ids import new_run_prefix
from ..session import prepare, scratch_path
from .sales_records import PRICED_RECORDS_CTE
from ..sources.reject_export import export_rejects, read_rejects
from ..sources.tables import read_table
from ..store import Store

STAR_TABLES = ("fact_sales", "dim_product", "dim_customer", "etl_watermark", "etl_run_log",
               "rejected_records")

#: The change log is written in this order, so that reading what follows a file skips what came before it.
CHANGE_ORDER = ("arrived_at", "source_file", "transaction_id")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def stored_mark(watermark: DataFrame) -> dt.datetime | None:
    rows = (watermark.filter(F.col("pipeline_name") == PIPELINE_NAME)
            .select("last_transaction_date").collect())
    return rows[0][0] if rows else None


def _max_id(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).collect()[0][0]
    return int(value) if value is not None else 0


class FeedFileError(ValueError):
    """A feed file could not be loaded; the files before it were, and its run is logged as FAILED."""


class BrokenConstraint(ValueError):
    """The load would write rows that break a rule of the star; nothing was written."""


def _check_changes(load: FeedLoad) -> None:
    """Refuse new or changed facts that break a rule of the star, and products they would leave invalid."""
    changed = written_facts(load.labeled)
    found = (store_constraint_check(changed, load.dim_product, load.etl_run_log).filter("violations > 0")
             .select("constraint_name", "violations").collect())
    keys = key_check(changed, "fact_sales", "transaction_id").collect()[0]
    if found or keys["duplicate_keys"]:
        broken = [f"{r.constraint_name}: {r.violations} rows" for r in found]
        if keys["duplicate_keys"]:
            broken.append(f"fact_key: {keys['duplicate_keys']} repeated ids")
        raise BrokenConstraint("; ".join(broken))


def load_sales_files(store: Store, feed: DataFrame, clock: dt.datetime | None = None,
                     run_id: str | None = None, export_path: str | None = None,
                     commit: bool = True, received: DataFrame | None = None, log_changes: bool = False) -> FeedLoad:
    """Load the files of ``feed`` in arrival order, one run each, and commit.

    ``run_id`` names the run when exactly one file is loaded; otherwise run ids
    are the job's prefix followed by the file's position.  Rejects are exported
    as CSV to ``export_path`` before the commit.  ``received`` (source_file,
    file_path, modified_at) tells where the files came from; those that were
    loaded are noted in the same commit.  With ``log_changes`` that commit also
    adds every insert and update to ``sales_changes``, in the files' order.

    A file that cannot be loaded raises :class:`FeedFileError` after the files
    before it were committed.
    """
    prepare(store.spark)
    clock = clock or _now()
    prefix = new_run_prefix(clock)
    state = {name: store.read(name) for name in STAR_TABLES}
    order = store.materialize(order_files(feed, clock, prefix, run_id), "files")
    job = run_id or prefix
    if commit:
        store.commit({"etl_run_log": _replace_runs(state["etl_run_log"], running_rows(order))}, run_id=job)
    try:
        judged = store.materialize(judge_feed(feed), "judged")
        files = store.materialize(plan_files(judged, order), "file_plan")
        result = replay_sales_feed(judged, files, state, store.materialize,
                                   stored_mark=stored_mark(state["etl_watermark"]),
                                   reject_base=_max_id(state["rejected_records"], "reject_id"))
        if commit:
            _check_changes(result)
        if export_path:
            export_rejects(result.new_rejects, export_path)
        if commit:
            # The fact is rewritten only in the months this load touches.
            months = sorted(r[0] for r in touched_months(result.labeled).collect())
            fact = fact_rows_for_months(store.read_parts("fact_sales", months), result)
            others = {k: v for k, v in result.tables().items()
                      if k not in ("fact_sales", "rejected_records")}
            appends = {"rejected_records": result.appended_rejects()}
            if received is not None:
                loaded = result.files.filter("loaded").select("source_file", "run_id")
                appends["loaded_files"] = received.join(loaded, "source_file")
            if log_changes:
                appends["sales_changes"] = change_log(result, CHANGE_ORDER)
            store.commit(others, run_id=job, parts={"fact_sales": (fact, months)}, appends=appends)
    except Exception as exc:
        if commit:
            failed = (running_rows(order)
                      .withColumn("status", F.lit("FAILED"))
                      .withColumn("finished_at", F.lit(_now()).cast("timestamp"))
                      .withColumn("error_message", F.lit(str(exc)[:ERROR_MESSAGE_LIMIT])))
            store.commit({"etl_run_log": _replace_runs(state["etl_run_log"], failed)}, run_id=job)
        raise
    if commit:
        for row in result.files.filter("attempted AND NOT loaded").select("error_message").collect():
            raise FeedFileError(row.error_message)
    return result


def _replace_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    return log.join(runs.select("run_id"), "run_id", "left_anti").unionByName(runs)


# -- queries over a folder of tables --------------------------------------------------

def _store(spark: SparkSession, folder: str, label: str, reset: bool = False) -> Store:
    prepare(spark)
    return Store(spark, scratch_path(spark, label), base=folder, reset=reset)


def first_file(feed: DataFrame) -> str:
    row = feed.groupBy("source_file").agg(F.min("arrived_at").alias("a")) \
        .orderBy("a", "source_file").limit(1).collect()
    return row[0][0]


def load_sales_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the earliest-arriving file of the sales feed into the stored star."""
    store = _store(spark, folder, "load_sales_batch")
    feed = read_table(spark, folder, "sales_feed")
    first = first_file(feed)
    clock = _now()
    load_sales_files(store, feed.filter(F.col("source_file") == first), clock=clock,
                     run_id="batch_" + clock.strftime("%Y%m%d_%H%M%S%f"),
                     export_path=f"{store.root}/rejects_csv")
    return store.read("fact_sales")


def load_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load every sales feed file in arrival order on top of the stored star."""
    store = _store(spark, folder, "load_sales_feed")
    load_sales_files(store, read_table(spark, folder, "sales_feed"),
                     export_path=f"{store.root}/rejects_csv")
    return store.read("fact_sales")


def rebuild_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Start from empty tables and load every sales feed file in arrival order."""
    store = _store(spark, folder, "rebuild_sales_star", reset=True)
    load_sales_files(store, read_table(spark, folder, "sales_feed"),
                     export_path=f"{store.root}/rejects_csv")
    return store.read("fact_sales")


# The feed replayed in SQL: stored facts and each file's counted records stacked
# by transaction id in file order, each labelled against the row before it.
FEED_REPLAY_SQL = PRICED_RECORDS_CTE + """,
files AS (
  SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS rows_extracted,
         count(*) FILTER (WHERE json_type(payload, '$.discount') IS NULL
                          OR json_type(payload, '$.discount') = 'NULL') AS missing_discounts,
         row_number() OVER (ORDER BY min(arrived_at), source_file) AS seq
  FROM sales_feed GROUP BY source_file),
stacked AS (
  SELECT transaction_id, 0 AS seq, 0 AS row_num, TRUE AS is_stored, row_hash, transaction_date,
         net_amount, NULL AS source_file
  FROM fact_sales
  UNION ALL
  SELECT p.tid, f.seq, p.row_num, FALSE, p.row_hash, p.transaction_date, p.net_amount, p.source_file
  FROM priced p JOIN files f ON p.source_file = f.source_file),
labelled AS (
  SELECT *, CASE WHEN is_stored THEN 'stored'
                 WHEN lag(seq) OVER w IS NULL THEN 'new'
                 WHEN lag(row_hash) OVER w <> row_hash THEN 'changed' ELSE 'skipped' END AS change
  FROM stacked WINDOW w AS (PARTITION BY transaction_id ORDER BY seq, row_num))
"""

FEED_FILE_METRICS_SQL = FEED_REPLAY_SQL + """,
rejected AS (SELECT source_file, count(*) AS n FROM validated WHERE reject_reason IS NOT NULL
             GROUP BY source_file),
counted AS (SELECT source_file, count(*) FILTER (WHERE change = 'new') AS ins,
                   count(*) FILTER (WHERE change = 'changed') AS upd,
                   count(*) FILTER (WHERE change = 'skipped') AS skp
            FROM labelled WHERE NOT is_stored GROUP BY source_file)
SELECT f.source_file, f.arrived_at, f.rows_extracted::BIGINT AS rows_extracted,
       coalesce(r.n, 0)::BIGINT AS rows_rejected, coalesce(c.ins, 0)::BIGINT AS rows_inserted,
       coalesce(c.upd, 0)::BIGINT AS rows_updated, coalesce(c.skp, 0)::BIGINT AS rows_skipped,
       f.missing_discounts::BIGINT AS missing_discounts
FROM files f LEFT JOIN rejected r ON f.source_file = r.source_file
LEFT JOIN counted c ON f.source_file = c.source_file
ORDER BY f.arrived_at, f.source_file
"""

LATE_ARRIVALS_BY_FILE_SQL = FEED_REPLAY_SQL + """,
mark0 AS (SELECT max(last_transaction_date) AS m FROM etl_watermark
          WHERE pipeline_name = 'sales_json_load'),
per_file AS (
  SELECT f.source_file, f.arrived_at, f.seq,
         (SELECT max(l.transaction_date) FROM labelled l
          WHERE NOT l.is_stored AND l.source_file = f.source_file) AS file_max
  FROM files f),
marks AS (
  SELECT *, greatest((SELECT m FROM mark0),
                     max(file_max) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
            AS mark_after
  FROM per_file),
marks2 AS (SELECT *, coalesce(lag(mark_after) OVER (ORDER BY seq), (SELECT m FROM mark0)) AS mark_before
           FROM marks)
SELECT m.source_file, m.arrived_at, m.mark_before, m.mark_after,
       (SELECT count(*) FROM labelled l WHERE l.change = 'new' AND l.source_file = m.source_file
          AND l.transaction_date <= m.mark_before)::BIGINT AS late_rows
FROM marks2 m ORDER BY m.arrived_at, m.source_file
"""

REFRESHED_MONTHLY_TREND_SQL = FEED_REPLAY_SQL + """,
final AS (
  SELECT transaction_id, arg_max(transaction_date, seq) AS transaction_date,
         arg_max(net_amount, seq) AS net_amount
  FROM labelled WHERE change IN ('stored', 'new', 'changed') GROUP BY transaction_id),
m AS (SELECT strftime(transaction_date, '%Y-%m') AS sales_month, count(*)::BIGINT AS transactions,
             round(sum(net_amount::DECIMAL(18,2)), 2) AS total FROM final GROUP BY 1),
l AS (SELECT *, lag(total) OVER (ORDER BY sales_month) AS prev FROM m)
SELECT sales_month, transactions, total::DOUBLE AS total_sales,
       CASE WHEN prev <> 0 THEN round((total - prev) * 100 / prev, 1) END::DOUBLE AS mom_change_pct
FROM l ORDER BY sales_month
"""


def _dry_run(spark: SparkSession, folder: str, label: str) -> FeedLoad:
    store = _store(spark, folder, label)
    return load_sales_files(store, read_table(spark, folder, "sales_feed"), commit=False)


def dim_product_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after loading the whole feed in order."""
    return _dry_run(spark, folder, "dim_product_after_feed").dim_product


def dim_customer_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The customer first-seen dimension after loading the whole feed in order."""
    return _dry_run(spark, folder, "dim_customer_after_feed").dim_customer


def feed_file_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales file, the counters a sequential load records."""
    files = _dry_run(spark, folder, "feed_file_metrics").files

    def counter(c: str):
        return F.when(F.col("loaded"), F.col(c).cast("bigint")).alias(c)

    return (files.select("source_file", "arrived_at", counter("rows_extracted"),
                         counter("rows_rejected"), counter("rows_inserted"),
                         counter("rows_updated"), counter("rows_skipped"),
                         counter("missing_discounts"))
            .orderBy("arrived_at", "source_file"))


def late_arrivals_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the high-water mark before and after it and its late new sales."""
    files = _dry_run(spark, folder, "late_arrivals_by_file").files
    return (files.select("source_file", "arrived_at", "mark_before", "mark_after",
                         F.col("late_rows").cast("bigint").alias("late_rows"))
            .orderBy("arrived_at", "source_file"))


def refreshed_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales trend of the fact table after loading the whole feed."""
    return R.monthly_sales_trend(_dry_run(spark, folder, "refreshed_monthly_trend").fact_sales)


# The quarantine after the feed: what it held, and what the feed adds.
OPEN_REJECTS_SQL = FEED_REPLAY_SQL + """,
quarantine AS (
  SELECT transaction_id, reject_reason, raw_payload FROM rejected_records
  UNION ALL SELECT tid, reject_reason, payload FROM validated WHERE reject_reason IS NOT NULL)
SELECT q.transaction_id, q.reject_reason, q.raw_payload, count(*)::BIGINT AS times_rejected
FROM quarantine q
WHERE q.transaction_id IS NULL OR q.transaction_id NOT IN (SELECT transaction_id FROM labelled WHERE transaction_id IS NOT NULL)
GROUP BY ALL
"""


def open_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Work list of sales that are still missing once every waiting file is loaded."""
    after = _dry_run(spark, folder, "open_rejects")
    return Q.open_rejects(after.rejected_records, after.fact_sales)


def export_run_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every load run's stored rejects as CSV and read the files back."""
    prepare(spark)
    path = scratch_path(spark, "export_run_rejects")
    export_rejects(read_table(spark, folder, "rejected_records"), path)
    return read_rejects(spark, path)
