"""What loading sales files changes: a log of changes, versions of products, and restated months.

All of it is read from the labelled records of one load (:class:`~ledgerline.operators.feed_load.FeedLoad`), which say for
every record whether it was new, changed or skipped at its file's turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import CENTS
from .feed_load import FeedLoad, written_facts
from .sales_records import priced_row_hash

_SALE = ["transaction_id", "customer_id", "product_id", "product_name", "category", "quantity", "unit_price", "discount",
         "gross_amount", "discount_amount", "net_amount", "transaction_date", "region", "row_hash"]


def _written(load: FeedLoad) -> DataFrame:
    """Every record that was inserted or updated, with its file's arrival."""
    return (load.labeled.filter(F.col("change").isin("new", "changed"))
            .join(load.files.select("source_file", "arrived_at"), "source_file"))


def change_log(load: FeedLoad, order: tuple[str, ...]) -> DataFrame:
    """One row per insert or update of a fact, with the hash the fact held before, in the given order.

    The rows are hashed once they are in order, since hashes would take up much of the shuffle.
    """
    kind = F.when(F.col("change") == "new", "insert").otherwise("update")
    written = _written(load).repartitionByRange(*order).sortWithinPartitions(*order)
    return written.withColumn("row_hash", priced_row_hash()).select("arrived_at", "source_file", kind.alias("change"), *_SALE, F.col("prev_hash").alias("old_row_hash"))


def product_versions(stored: DataFrame, load: FeedLoad) -> DataFrame:
    """Every version of every product, from its stored row on, with the file that brought it and its time of validity.

    A file counts once per product, with the record that decides the product when the file is loaded.  So a product's
    window holds one row per file, however often it was sold.
    """
    def values(price: str) -> Column:
        return F.struct("product_name", "category", F.col(price).alias("list_price"))

    brought = (_written(load).groupBy("product_id", "seq", "source_file", "arrived_at")
               .agg(F.max_by(values("unit_price"), F.struct("transaction_date", "row_num")).alias("now")))
    start = stored.select("product_id", F.lit(0).alias("seq"), F.lit(None).cast("string").alias("source_file"),
                          F.lit(None).cast("timestamp").alias("arrived_at"), values("list_price").alias("now"))
    turn = Window.partitionBy("product_id").orderBy("seq")
    versions = (start.unionByName(brought).withColumn("first", F.row_number().over(turn) == 1).withColumn("before", F.lag("now").over(turn))
                .filter(F.col("first") | ~F.col("now").eqNullSafe(F.col("before"))))
    return versions.select("product_id", F.row_number().over(turn).alias("version"), "now.*", "source_file",
                           F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(turn).alias("valid_to"))


def restated_months(stored: DataFrame, load: FeedLoad) -> DataFrame:
    """Per month, the net sales before and after the load, and what makes up the difference.

    Stored facts are summed by month where they lie; only those that the load overwrites are looked up by id.
    """
    def month(date: str) -> Column:
        return F.date_format(date, "yyyy-MM")

    def part(sales_month: Column, **amounts: Column) -> Column:
        names = ("new_sales", "corrected", "moved_in", "moved_out")
        return F.struct(sales_month.alias("sales_month"), *[amounts.get(n, F.lit(0)).cast(CENTS).alias(n) for n in names])

    now, old = F.col("net_amount").cast(CENTS), F.col("old_net").cast(CENTS)
    written = written_facts(load.labeled).select("transaction_id", "net_amount", month("transaction_date").alias("month"))
    known = stored.select("transaction_id", F.col("net_amount").alias("old_net"), month("transaction_date").alias("old_month"))
    parts = (F.when(F.col("old_month").isNull(), F.array(part(F.col("month"), new_sales=now)))
             .when(F.col("old_month") == F.col("month"), F.array(part(F.col("month"), corrected=now - old)))
             .otherwise(F.array(part(F.col("month"), moved_in=now), part(F.col("old_month"), moved_out=old))))
    changes = written.join(known, "transaction_id", "left").select(F.inline(parts)).withColumn("net_before", F.lit(0).cast(CENTS))
    before = (stored.groupBy(month("transaction_date").alias("sales_month")).agg(F.sum(F.col("net_amount").cast(CENTS)).alias("net_before"))
              .select("sales_month", *[F.lit(0).cast(CENTS).alias(c) for c in ("new_sales", "corrected", "moved_in", "moved_out")], "net_before"))
    sums = before.unionByName(changes).groupBy("sales_month").agg(
        *[F.sum(c).alias(c) for c in ("net_before", "new_sales", "corrected", "moved_in", "moved_out")])
    after = F.col("net_before") + F.col("new_sales") + F.col("corrected") + F.col("moved_in") - F.col("moved_out")
    return (sums.withColumn("net_after", after)
            .select("sales_month", *[F.col(c).cast("double").alias(c) for c in
                                     ("net_before", "new_sales", "corrected", "moved_in", "moved_out", "net_after")])
            .orderBy("sales_month"))


def in_run_order(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The files of given runs (source_file, run: run_id and clock) in the order they were loaded, for loading them again.

    The window spans one row per file.
    """
    arrived = feed.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    return (arrived.join(runs, "source_file")
            .select("source_file", "arrived_at", F.row_number().over(Window.orderBy("run.clock", "source_file")).alias("seq"), "run.run_id", "run.clock"))
