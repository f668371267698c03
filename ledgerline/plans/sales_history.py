"""What the sales files changed, and taking a file back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators.feed_load import judge_feed, merge_by_key, plan_files, replay_sales_feed, written_facts
from ..session import prepare, scratch_path
from ..sources.tables import read_table
from ..store import Store, month_of
from .sales_load import FEED_REPLAY_SQL, STAR_TABLES, first_file, load_sales_files, stored_mark

SALES_CHANGE_LOG_SQL = FEED_REPLAY_SQL + """,
hashes AS (SELECT transaction_id, seq, change, lag(row_hash) OVER (PARTITION BY transaction_id ORDER BY seq, row_num) AS old FROM labelled)
SELECT f.arrived_at, p.source_file, CASE h.change WHEN 'new' THEN 'insert' ELSE 'update' END AS change,
       p.tid, p.cid, p.pid, p.pname, p.cat, p.quantity, p.unit_price, p.discount, p.gross_amount,
       p.discount_amount, p.net_amount, p.transaction_date, p.region, p.row_hash, h.old
FROM priced p JOIN files f ON p.source_file = f.source_file
JOIN hashes h ON h.transaction_id = p.tid AND h.seq = f.seq
WHERE h.change IN ('new', 'changed')
"""

PRODUCT_HISTORY_SQL = FEED_REPLAY_SQL + """,
brought AS (
  SELECT p.pid, f.seq, f.source_file, f.arrived_at,
         arg_max((p.pname, p.cat, p.unit_price), (p.transaction_date, p.row_num)) AS v
  FROM priced p JOIN files f ON p.source_file = f.source_file
  JOIN labelled l ON l.transaction_id = p.tid AND l.seq = f.seq
  WHERE l.change IN ('new', 'changed') GROUP BY ALL),
turns AS (
  SELECT product_id, 0 AS seq, NULL AS source_file, NULL AS arrived_at, (product_name, category, list_price) AS v FROM dim_product
  UNION ALL SELECT * FROM brought),
begun AS (SELECT * FROM turns QUALIFY lag(v) OVER (PARTITION BY product_id ORDER BY seq) IS DISTINCT FROM v)
SELECT product_id, row_number() OVER w AS version, v[1] AS product_name, v[2] AS category, v[3] AS list_price,
       source_file, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to
FROM begun WINDOW w AS (PARTITION BY product_id ORDER BY seq)
"""

RESTATED_MONTHLY_SALES_SQL = FEED_REPLAY_SQL + """,
final AS (
  SELECT transaction_id, strftime(arg_max(transaction_date, seq), '%Y-%m') AS m, arg_max(net_amount, seq)::DECIMAL(18,2) AS net
  FROM labelled WHERE change IN ('stored', 'new', 'changed') GROUP BY transaction_id),
before AS (SELECT transaction_id, strftime(transaction_date, '%Y-%m') AS m, net_amount::DECIMAL(18,2) AS net FROM fact_sales),
parts AS (
  SELECT a.m, coalesce(b.net, 0) * (b.m IS NOT DISTINCT FROM a.m)::INT AS net_before,
         CASE WHEN b.m IS NULL THEN a.net ELSE 0 END AS new_sales,
         CASE WHEN b.m = a.m THEN a.net - b.net ELSE 0 END AS corrected,
         CASE WHEN b.m <> a.m THEN a.net ELSE 0 END AS moved_in, 0 AS moved_out, a.net AS net_after
  FROM final a LEFT JOIN before b USING (transaction_id)
  UNION ALL
  SELECT b.m, b.net, 0, 0, 0, b.net, 0 FROM final a JOIN before b USING (transaction_id) WHERE a.m <> b.m)
SELECT m, sum(net_before)::DOUBLE, sum(new_sales)::DOUBLE, sum(corrected)::DOUBLE, sum(moved_in)::DOUBLE, sum(moved_out)::DOUBLE,
       sum(net_after)::DOUBLE
FROM parts GROUP BY m ORDER BY m
"""


def changes_after(store: Store, arrived_at: dt.datetime, source_file: str) -> DataFrame:
    """The logged changes of files that follow the given one; the log's order lets the scan skip what came before."""
    at = F.lit(arrived_at).cast("timestamp")
    return store.read("sales_changes").filter((F.col("arrived_at") >= at) & ((F.col("arrived_at") > at) | (F.col("source_file") > source_file)))


def _replayed_from(store: Store, run: dict) -> dt.datetime:
    """Start of the earliest run whose effect must not be in the state that the other files are replayed on.

    That is the withdrawn run itself, or an earlier one that was still in the tables then and was withdrawn later.
    """
    start, before = run["started_at"], None
    withdrawn = store.read("withdrawn_runs").collect()  # one row for each file ever taken back
    while start != before:
        before = start
        start = min([start, *(w.started_at for w in withdrawn if w.withdrawn_at > start)])
    return start


def withdraw_sales_file(store: Store, feed: DataFrame, source_file: str) -> bool:
    """Take back what a loaded file inserted and changed, as if only the other files had ever been loaded.

    The files loaded since then are replayed, in the order and with the run ids and times of their own runs, on the tables
    as they stood before; ``feed`` must hold them and the file itself.  Facts are rewritten only in months where the file's
    transactions lie.  Facts, dimensions and the high-water mark change in one commit; run log and quarantine keep the
    file's rows.  Returns False, and changes nothing, if the file's last run is already withdrawn.

    A file counts as it was last delivered.  Facts already published to the warehouse are not deleted there.
    """
    prepare(store.spark)
    runs = store.read("etl_run_log").filter("status = 'SUCCESS'")
    last = runs.filter(F.col("source_file") == source_file).orderBy(F.desc("started_at")).first()
    if last is None:
        raise ValueError(f"{source_file} was never loaded")
    withdrawn = store.read("withdrawn_runs").select("run_id")
    if not withdrawn.filter(F.col("run_id") == last.run_id).isEmpty():
        return False
    start = _replayed_from(store, last.asDict())
    past = store.as_of(store.version_before(runs.filter(F.col("started_at") == start).first().run_id))
    state = {name: past.read(name) for name in STAR_TABLES}

    since = (runs.join(state["etl_run_log"].filter("status = 'SUCCESS'").select("run_id"), "run_id", "left_anti")
             .join(withdrawn, "run_id", "left_anti").filter(F.col("source_file") != source_file)
             .groupBy("source_file").agg(F.max_by(F.struct("run_id", F.col("started_at").alias("clock")), "started_at").alias("run")))
    wanted = since.select("source_file").union(store.spark.createDataFrame([(source_file,)], "source_file string"))
    missing = wanted.join(feed, "source_file", "left_anti").first()
    if missing:
        raise ValueError(f"the feed lacks {missing.source_file}, which is needed to withdraw {source_file}")
    files = feed.join(F.broadcast(wanted), "source_file", "left_semi")
    order = store.materialize(H.in_run_order(files, since), "files")
    judged = store.materialize(judge_feed(files), "judged")
    others = replay_sales_feed(judged, store.materialize(plan_files(judged, order), "file_plan"), state, store.materialize,
                               stored_mark=stored_mark(state["etl_watermark"]))

    ids = store.materialize(judged.filter((F.col("source_file") == source_file) & F.col("passes_rules")).select("transaction_id").distinct(), "ids")
    kept = merge_by_key(state["fact_sales"].join(ids, "transaction_id", "left_semi"),
                        written_facts(others.labeled.join(ids, "transaction_id", "left_semi")), "transaction_id")
    kept = store.materialize(kept, "kept")
    now = store.read("fact_sales").select("transaction_id", "transaction_date").join(ids, "transaction_id", "left_semi")
    months = sorted(r[0] for r in now.select(month_of()).union(kept.select(month_of())).distinct().collect())
    facts = store.read_parts("fact_sales", months).join(ids, "transaction_id", "left_anti").unionByName(kept)
    note = store.spark.createDataFrame([(last.run_id, source_file, last.started_at, dt.datetime.now(dt.timezone.utc))],
                                       store.read("withdrawn_runs").schema)
    store.commit({name: getattr(others, name) for name in ("dim_product", "dim_customer", "etl_watermark")}, run_id=f"withdraw {last.run_id}",
                 parts={"fact_sales": (facts, months)}, appends={"withdrawn_runs": note})
    return True


# -- queries over a folder of tables --------------------------------------------------

def _store(spark: SparkSession, folder: str, label: str) -> Store:
    prepare(spark)
    return Store(spark, scratch_path(spark, label), base=folder)


def sales_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every insert and update that loading the sales feed makes, as logged with the facts."""
    store = _store(spark, folder, "sales_change_log")
    load_sales_files(store, read_table(spark, folder, "sales_feed"), log_changes=True)
    return store.read("sales_changes")


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a product that the sales feed brings, with its time of validity."""
    store = _store(spark, folder, "product_history")
    load = load_sales_files(store, read_table(spark, folder, "sales_feed"), commit=False)
    return H.product_versions(store.read("dim_product"), load)


def restated_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Why monthly net sales change when the sales feed is loaded."""
    store = _store(spark, folder, "restated_monthly_sales")
    load = load_sales_files(store, read_table(spark, folder, "sales_feed"), commit=False)
    return H.restated_months(store.read("fact_sales"), load)


def facts_without_first_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole sales feed, then withdraw its first file."""
    store = _store(spark, folder, "withdraw_sales_file")
    feed = read_table(spark, folder, "sales_feed")
    load_sales_files(store, feed)
    withdraw_sales_file(store, feed, first_file(feed))
    return store.read("fact_sales")
