"""Incremental sales load: many files, one set-based plan.

Loading files one after another, each against the state the earlier ones
left, is equivalent to the following, which needs no loop over files:

* Judge and price every record once (narrow, fused into one stage).
* Per file, one summary row: arrival order (``seq``), run id, run clock, the
  first failing file.  One row per file, so it is tiny next to the records.
* The first valid record of an id in each file counts, later ones are
  duplicates (rule 12) and go no further.
* Stack the counted records with the stored facts (``seq`` 0), of which only
  ids, hashes and times are read, and shuffle them once by transaction id.  A
  window ordered by ``seq`` then decides everything per id: a record is *new*
  when nothing precedes it, *changed* when the record (or stored row) before it
  has another hash, else *skipped*; the last written row (stored, new or
  changed) is the final fact.
* Products take the latest written record by (``seq``, date, row number),
  customers the earliest written date; both are partial aggregations, so hot
  products and customers are combined map-side before the shuffle.
* The high-water mark is a running maximum over the per-file summary.

The result equals a sequential load file by file, including the last-load-wins
rule, and it scales with the number of records rather than the number of files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import packed_hash, unpacked_hash
from ..session import spread_for_parsing
from .pricing import derive_amounts
from .sales_records import (MSG_DUPLICATE, judge_rules, parse_sale_payloads, priced_row_hash,
                            repeated_ids, type_sales)

PIPELINE_NAME = "sales_json_load"
ERROR_MESSAGE_LIMIT = 500

#: Up to so many ids (some 300 MB) are sent to every executor, so that the records they are looked up in stay where they are.
BROADCAST_IDS = 3_000_000

Materialize = Callable[[DataFrame, str], DataFrame]

FACT_COLUMNS = ["transaction_id", "customer_id", "product_id", "quantity", "unit_price",
                "discount", "gross_amount", "discount_amount", "net_amount",
                "transaction_date", "region", "row_hash", "source_file", "load_run_id",
                "loaded_at", "updated_at"]


@dataclass
class FeedLoad:
    """State after loading a set of sales files, and what each file did."""

    fact_sales: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    etl_watermark: DataFrame
    etl_run_log: DataFrame
    rejected_records: DataFrame
    files: DataFrame
    new_rejects: DataFrame
    labeled: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"fact_sales": self.fact_sales, "dim_product": self.dim_product,
                "dim_customer": self.dim_customer, "etl_watermark": self.etl_watermark,
                "etl_run_log": self.etl_run_log, "rejected_records": self.rejected_records}

    def appended_rejects(self) -> DataFrame:
        """The rows this load adds to the quarantine."""
        return self.new_rejects.drop("source_file", "row_num")


def judge_feed(feed: DataFrame) -> DataFrame:
    """Parse, clean, type, apply rules 1-11 and price every feed record.

    Hashes do not compress, so they are not kept with the records but computed where they are needed.
    """
    typed = type_sales(parse_sale_payloads(spread_for_parsing(feed)))
    priced = derive_amounts(judge_rules(typed))
    return priced.select(
        "source_file", "row_num", "arrived_at", "payload_ok", "discount_present",
        "raw_payload", "transaction_id", "customer_id", "product_id", "product_name",
        "category", "quantity", "unit_price", "discount", "gross_amount",
        "discount_amount", "net_amount", "transaction_date", "region",
        "rule_reason", "passes_rules")


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def order_files(feed: DataFrame, clock: dt.datetime, run_prefix: str,
                run_id: str | None = None) -> DataFrame:
    """One row per file in arrival order, with its run id and clock.  The window spans one row per file."""
    rid = (F.lit(run_id) if run_id is not None else
           F.concat(F.lit(run_prefix), F.lit("_"), F.lpad(F.col("seq").cast("string"), 7, "0")))
    return (feed.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
            .withColumn("seq", F.row_number().over(Window.orderBy("arrived_at", "source_file")))
            .withColumn("run_id", rid)
            .withColumn("clock", F.timestamp_micros(F.lit(_micros(clock)) + F.col("seq") - 1)))


def waiting_files(feed: DataFrame, run_log: DataFrame) -> DataFrame:
    """The rows of feed files that no successful run has loaded since they arrived.

    A file that is delivered again under its old name is waiting again.
    """
    last = run_log.filter("status = 'SUCCESS'").groupBy("source_file").agg(F.max("started_at").alias("last_run"))
    files = (feed.groupBy("source_file").agg(F.min("arrived_at").alias("arrived")).join(last, "source_file", "left")
             .filter("last_run IS NULL OR last_run < arrived"))
    return feed.join(F.broadcast(files.select("source_file")), "source_file", "left_semi")


def plan_files(judged: DataFrame, order: DataFrame) -> DataFrame:
    """The ordered files with their counts and fate.

    Files after the first one holding a payload that is not a JSON object are
    not attempted; that file itself is attempted and fails.  ``row_offset`` is
    the number of row positions in earlier files, used to number rejects.
    The windows here span one row per file, not per record.
    """
    counts = (judged.groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("rows_extracted"),
                   F.max("row_num").alias("max_row"),
                   F.count_if(~F.col("payload_ok")).alias("bad_payloads"),
                   F.min(F.when(~F.col("payload_ok"), F.col("row_num"))).alias("first_bad_row"),
                   F.count_if(~F.col("discount_present")).alias("missing_discounts")))
    before = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    fail_seq = F.min(F.when(F.col("bad_payloads") > 0, F.col("seq"))).over(Window.partitionBy())
    message = (F.when(F.col("first_bad_row") == 0, F.lit("file is not a JSON array: "))
               .otherwise(F.concat(F.lit("payload is not a JSON object at row "),
                                   F.col("first_bad_row").cast("string"), F.lit(" of "))))
    return (order.join(counts, "source_file")
            .withColumn("row_offset", F.coalesce(F.sum("max_row").over(before), F.lit(0)).cast("bigint"))
            .withColumn("fail_seq", fail_seq)
            .withColumn("attempted", F.col("fail_seq").isNull() | (F.col("seq") <= F.col("fail_seq")))
            .withColumn("loaded", F.col("fail_seq").isNull() | (F.col("seq") < F.col("fail_seq")))
            .withColumn("error_message", F.when(
                F.col("bad_payloads") > 0,
                F.substring(F.concat(message, F.col("source_file")), 1, ERROR_MESSAGE_LIMIT)))
            .drop("fail_seq"))


def running_rows(order: DataFrame) -> DataFrame:
    """Run log rows marking the files as RUNNING."""
    return order.select("run_id", "source_file", F.col("clock").alias("started_at"),
                        F.lit(None).cast("timestamp").alias("finished_at"),
                        F.lit("RUNNING").alias("status"),
                        *[F.lit(None).cast("bigint").alias(c) for c in
                          ("rows_extracted", "rows_rejected", "rows_inserted", "rows_updated",
                           "rows_skipped")],
                        F.lit(None).cast("string").alias("error_message"))


_RECORD_COLUMNS = ["transaction_id", "seq", "row_num", "customer_id", "product_id", "product_name", "category", "quantity",
                   "unit_price", "discount", "gross_amount", "discount_amount", "net_amount", "transaction_date", "region",
                   "source_file"]


def _stored_as_records(fact: DataFrame, like: DataFrame) -> DataFrame:
    """What changes are judged by: ids, hashes and times of stored facts; the other columns are not read."""
    known = {"transaction_id": F.col("transaction_id"), "seq": F.lit(0), "transaction_date": F.col("transaction_date"),
             "row_hash": packed_hash(F.col("row_hash")), "loaded_at": F.col("loaded_at"), "is_stored": F.lit(True)}
    return fact.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def label_changes(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """Label each counted record and mark the final row per transaction id.

    One shuffle by transaction id; the windows share its partitioning and sort.  Records are hashed after it.  Stored
    facts that no record names are left out.  ``prev_hash`` is the hash that a changed record replaces.
    """
    records = counted.select(*_RECORD_COLUMNS, F.lit(None).cast("binary").alias("row_hash"), F.col("run_id").alias("load_run_id"),
                             F.col("clock").alias("loaded_at"), "clock", F.lit(False).alias("is_stored"))
    rows = (_stored_as_records(stored, records).unionByName(records).repartition("transaction_id")
            .withColumn("row_hash", F.when(F.col("is_stored"), unpacked_hash(F.col("row_hash"))).otherwise(priced_row_hash())))
    w = Window.partitionBy("transaction_id").orderBy("seq")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("has_prev", F.lag("seq").over(w).isNotNull()).withColumn("prev_hash", F.lag("row_hash").over(w))
    change = (F.when(F.col("is_stored"), F.lit("stored"))
              .when(~F.col("has_prev"), F.lit("new"))
              .when(~F.col("prev_hash").eqNullSafe(F.col("row_hash")), F.lit("changed"))
              .otherwise(F.lit("skipped")))
    rows = rows.withColumn("change", change)
    written = F.col("change").isin("stored", "new", "changed")
    rows = (rows
            .withColumn("final_seq", F.max(F.when(written, F.col("seq"))).over(whole))
            .withColumn("first_loaded_at", F.first("loaded_at").over(whole))
            .withColumn("last_seq", F.max("seq").over(whole)))
    return (rows.filter("last_seq > 0").withColumn("is_final", written & (F.col("seq") == F.col("final_seq")))
            .withColumn("prev_hash", F.when(F.col("change") == "changed", F.col("prev_hash")))
            .drop("row_hash", "last_seq", "has_prev", "final_seq"))


def written_facts(labeled: DataFrame) -> DataFrame:
    """The facts that the load inserts or overwrites, as they end up."""
    return (labeled.filter("is_final AND NOT is_stored")
            .withColumn("loaded_at", F.col("first_loaded_at"))
            .withColumn("updated_at", F.when(F.col("change") == "changed", F.col("clock")))
            .withColumn("row_hash", priced_row_hash())
            .select(*FACT_COLUMNS))


def upsert_products(stored: DataFrame, written: DataFrame) -> DataFrame:
    """Overwrite or insert each product from its latest written record.

    Latest means greatest (file order, sale date, row number); there is no
    recency check across files, so a late old sale can set a product back.
    """
    latest = (written.groupBy("product_id")
              .agg(F.max_by(F.struct("product_name", "category",
                                     F.col("unit_price").alias("list_price"),
                                     F.col("clock").alias("updated_at")),
                            F.struct("seq", "transaction_date", "row_num")).alias("v"))
              .select("product_id", "v.*"))
    return merge_by_key(stored, latest, "product_id")


def upsert_first_seen(stored: DataFrame, written: DataFrame) -> DataFrame:
    """First-seen date per customer: least of stored and written dates, never later."""
    contributed = (written.groupBy("customer_id")
                   .agg(F.min("transaction_date").alias("new_first"),
                        F.min_by("clock", "seq").alias("new_created")))
    s = stored.alias("s")
    c = contributed.alias("c")
    joined = s.join(c, F.col("s.customer_id") == F.col("c.customer_id"), "full_outer")
    return joined.select(
        F.coalesce(F.col("s.customer_id"), F.col("c.customer_id")).alias("customer_id"),
        F.least(F.col("s.first_seen_date"), F.col("c.new_first")).alias("first_seen_date"),
        F.when(F.col("s.customer_id").isNotNull(), F.col("s.created_at"))
         .otherwise(F.col("c.new_created")).alias("created_at"))


def merge_by_key(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` replace stored rows with the same key, NULLs included;
    other stored rows are kept and new keys are inserted."""
    cols = [c for c in stored.columns]
    kept = stored.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*cols))


def sent_if_few(ids: DataFrame) -> DataFrame:
    """Ids to join by; the other side is not shuffled unless they are many."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def replay_sales_feed(judged: DataFrame, files: DataFrame, state: dict[str, DataFrame],
                      materialize: Materialize, stored_mark: dt.datetime | None = None,
                      reject_base: int = 0) -> FeedLoad:
    """Load the judged files in arrival order on top of ``state``.

    ``state`` holds fact_sales, dim_product, dim_customer, etl_watermark,
    etl_run_log and rejected_records.  ``judged`` and ``files`` come from
    :func:`judge_feed` and :func:`plan_files`.  ``stored_mark`` and
    ``reject_base`` are the stored high-water mark and greatest reject id.
    """
    loaded = files.filter("loaded").select("source_file", "seq", "run_id", "clock", "row_offset")

    records = judged.join(loaded, "source_file")
    valid = records.filter("passes_rules")
    repeated = valid.join(sent_if_few(materialize(repeated_ids(valid, "seq"), "repeated_ids")), ["seq", "transaction_id"], "left")
    later = F.coalesce(F.col("row_num") > F.col("first_row"), F.lit(False))
    # Only stored facts whose id occurs in the feed can change.  Looking for the ids of a large feed would shuffle all
    # facts too, so they then go straight to the shuffle that compares them.
    stored = state["fact_sales"].select("transaction_id", "row_hash", "transaction_date", "loaded_at")
    if (files.filter("loaded").agg(F.sum("rows_extracted")).first()[0] or 0) <= BROADCAST_IDS:
        stored = stored.join(F.broadcast(valid.select("transaction_id")), "transaction_id", "left_semi")
    labeled = materialize(label_changes(stored, repeated.filter(~later)), "labeled")
    feed_rows = labeled.filter(~F.col("is_stored"))
    written = feed_rows.filter(F.col("change").isin("new", "changed"))

    # Rejects: rule failures and within-file duplicates, numbered by file position.
    rejected = ["source_file", "row_num", "transaction_id", "reject_reason", "raw_payload"]
    rule_rejects = records.filter(~F.col("passes_rules")).withColumn("reject_reason", F.col("rule_reason")).select(*rejected)
    dup_rejects = repeated.filter(later).withColumn("reject_reason", F.lit(MSG_DUPLICATE)).select(*rejected)
    # Written once: the counters, the export and the quarantine all read them.
    new_rejects = materialize(
        rule_rejects.unionByName(dup_rejects).join(loaded, "source_file")
        .select((F.lit(reject_base) + F.col("row_offset") + F.col("row_num")).alias("reject_id"),
                F.col("run_id").alias("load_run_id"), "transaction_id", "reject_reason",
                "raw_payload", F.col("clock").alias("rejected_at"), "source_file", "row_num"), "rejects")

    # Per-file counters, marks and late arrivals.
    per_file = (feed_rows.groupBy("source_file")
                .agg(F.count_if(F.col("change") == "new").alias("rows_inserted"),
                     F.count_if(F.col("change") == "changed").alias("rows_updated"),
                     F.count_if(F.col("change") == "skipped").alias("rows_skipped"),
                     F.max("transaction_date").alias("file_max")))
    rejected_per_file = new_rejects.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_rejected"))
    order = Window.orderBy("seq")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # As text: a zoneless time given as a Python value would be shifted by the zone of this machine.
    mark0 = F.lit(stored_mark.isoformat(sep=" ") if stored_mark else None).cast("timestamp_ntz")
    stats = (files.join(per_file, "source_file", "left").join(rejected_per_file, "source_file", "left")
             .na.fill(0, ["rows_inserted", "rows_updated", "rows_skipped", "rows_rejected"]))
    loaded_max = F.max(F.when(F.col("loaded"), F.col("file_max"))).over(upto)
    stats = (stats.withColumn("mark_after", F.greatest(mark0, loaded_max))
             .withColumn("mark_before", F.coalesce(F.lag("mark_after").over(order), mark0)))
    late = (feed_rows.filter(F.col("change") == "new").join(
        stats.select("source_file", "mark_before"), "source_file")
        .filter(F.col("transaction_date") <= F.col("mark_before"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("late_rows")))
    stats = stats.join(late, "source_file", "left").na.fill(0, ["late_rows"])
    stats = materialize(stats, "file_stats")

    # Run log: SUCCESS rows for loaded files, FAILED for the file that stopped the feed.
    status = F.when(F.col("loaded"), F.lit("SUCCESS")).otherwise(F.lit("FAILED"))

    def counter(c: str) -> Column:
        return F.when(F.col("loaded"), F.col(c).cast("bigint"))

    runs = (stats.filter("attempted")
            .select("run_id", "source_file", F.col("clock").alias("started_at"),
                    F.greatest("clock", F.lit(dt.datetime.now(dt.timezone.utc))).alias("finished_at"), status.alias("status"),
                    counter("rows_extracted").alias("rows_extracted"),
                    counter("rows_rejected").alias("rows_rejected"),
                    counter("rows_inserted").alias("rows_inserted"),
                    counter("rows_updated").alias("rows_updated"),
                    counter("rows_skipped").alias("rows_skipped"),
                    F.when(~F.col("loaded"), F.col("error_message")).alias("error_message")))
    run_log = state["etl_run_log"].join(runs.select("run_id"), "run_id", "left_anti").unionByName(runs)

    # High-water mark: the last loaded file's mark and clock.
    last = (stats.filter("loaded")
            .agg(F.max_by(F.struct(F.col("mark_after").alias("last_transaction_date"),
                                   F.col("clock").alias("last_run_at")), F.col("seq")).alias("v"))
            .filter(F.col("v").isNotNull())
            .select(F.lit(PIPELINE_NAME).alias("pipeline_name"), "v.*"))
    watermark = merge_by_key(state["etl_watermark"], last, "pipeline_name")

    changed = written_facts(labeled)
    return FeedLoad(
        fact_sales=merge_by_key(state["fact_sales"], changed, "transaction_id"),
        dim_product=upsert_products(state["dim_product"], written),
        dim_customer=upsert_first_seen(state["dim_customer"], written),
        etl_watermark=watermark,
        etl_run_log=run_log,
        rejected_records=state["rejected_records"].unionByName(
            new_rejects.drop("source_file", "row_num")),
        files=stats,
        new_rejects=new_rejects,
        labeled=labeled,
    )


def touched_months(labeled: DataFrame) -> DataFrame:
    """Months whose fact rows change: the months of new or changed final rows and
    the old months of stored rows they replace (a corrected date can move a sale)."""
    moved = ((F.col("is_final") & ~F.col("is_stored")) | (F.col("is_stored") & ~F.col("is_final")))
    return labeled.filter(moved).select(
        F.date_format("transaction_date", "yyyy-MM").alias("sales_month")).distinct()


def fact_rows_for_months(stored_months: DataFrame, load: FeedLoad) -> DataFrame:
    """The new content of the touched months: the stored rows that stay as they are, and the written ones."""
    replaced = load.labeled.filter("is_stored AND NOT is_final").select("transaction_id")
    return stored_months.join(sent_if_few(replaced), "transaction_id", "left_anti").select(*FACT_COLUMNS).unionByName(written_facts(load.labeled))
