"""Customer feed: parse, clean, judge (first failure only), stage, merge and refresh.

Customers keep the *last* valid record per id within a run and later runs win;
the losers vanish without an error entry.  Valid records are staged with their
run first.  The merge of all staged runs is one ``max_by`` aggregation keyed by
customer id, ordered by (load time, row number), so a hot account is combined
map-side instead of in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_join_date
from ..functions.payloads import is_json_object, numbers_as_text
from ..session import spread_for_parsing

#: Reasons, in the order they are tested; only the first that applies is given.
ERR_POINTS = "Invalid loyalty_points type/value"
ERR_MISSING_ID = "Missing customer_id"
ERR_NEGATIVE = "Negative loyalty points"
ERR_EMAIL = "Invalid email"

UNKNOWN = "Unknown"
NAME_LIMIT = 100
EMAIL_LIMIT = 254
ID_LIMIT = 20
RAW_LIMIT = 4000
PACKAGE_NAME = "LoadCustomers"
ERROR_MESSAGE_LIMIT = 2000

_TEXT_FIELDS = ("customer_id", "customer_name", "email", "region", "join_date")
_PAYLOAD = T.StructType([T.StructField(n, T.StringType()) for n in _TEXT_FIELDS + ("loyalty_points",)])
_POINTS = T.StructType([T.StructField("loyalty_points", T.LongType())])

RECORD_COLUMNS = ["source_file", "row_num", "customer_id", "customer_name", "email", "region",
                  "join_date", "loyalty_points", "points_invalid", "raw_record"]
VALIDATED_COLUMNS = ["source_file", "row_num", "customer_id", "customer_name", "email", "region",
                     "join_date", "loyalty_points", "error_reason"]
MASTER_ATTRIBUTES = ["customer_name", "email", "region", "join_date", "loyalty_points"]


def parse_customer_payloads(feed: DataFrame) -> DataFrame:
    """Raw customer fields as text, plus strictly typed loyalty points.

    Points are read twice: as a 64-bit integer and as text.  Only a JSON integer
    token in range survives the first read, so a value present as text but not
    as an integer ("12", 1.0, 1e2, true, containers, beyond 64 bits) is invalid.
    Missing or null points are valid and count as 0.
    """
    j = F.from_json(numbers_as_text(F.col("payload")), _PAYLOAD)
    p = F.from_json("payload", _POINTS)
    parsed = feed.select("*", j.alias("_j"), p.alias("_p"))
    as_text = F.col("_j.loyalty_points")
    as_long = F.col("_p.loyalty_points")
    invalid = as_text.isNotNull() & as_long.isNull()
    return parsed.select(
        "source_file", "row_num",
        *[c for c in feed.columns if c not in ("source_file", "row_num", "payload")],
        *[F.col(f"_j.{c}").alias(c) for c in _TEXT_FIELDS],
        F.when(invalid, F.lit(None).cast("bigint"))
         .otherwise(F.coalesce(as_long, F.lit(0).cast("bigint"))).alias("loyalty_points"),
        invalid.alias("points_invalid"),
        F.substring("payload", 1, RAW_LIMIT).alias("raw_record"),
        is_json_object(F.col("payload")).alias("payload_ok"),
    )


def _fail_on_bad_payload(df: DataFrame) -> DataFrame:
    message = F.concat(F.lit("payload is not a JSON object: "), F.col("source_file"),
                       F.lit(" row "), F.col("row_num").cast("string"))
    checked = F.when(~F.col("payload_ok"), F.raise_error(message).cast("string")) \
        .otherwise(F.col("source_file"))
    return df.withColumn("source_file", checked)


def email_invalid(email: Column) -> Column:
    """A non-NULL email is invalid when longer than 254 characters, without any '.',
    or when its first '@' is absent or first.  So 'a.b@c' is valid."""
    return email.isNotNull() & ((F.length(email) > EMAIL_LIMIT) | (F.instr(email, ".") == 0)
                                | (F.instr(email, "@") < 2))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Trim spaces, normalise the id, default name and region, parse the join date,
    and give the first failing reason (NULL when valid)."""
    def trimmed(c: str) -> Column:
        return F.trim(F.col(c))

    cid = F.upper(trimmed("customer_id"))
    name = trimmed("customer_name")
    email = trimmed("email")
    region = trimmed("region")
    cleaned = raw.select(
        *[c for c in raw.columns if c not in _TEXT_FIELDS + ("loyalty_points",)],
        F.col("customer_id").alias("raw_customer_id"),
        F.when(cid != "", cid).alias("customer_id"),
        F.when(name.isNull() | (name == ""), F.lit(UNKNOWN))
         .otherwise(F.substring(name, 1, NAME_LIMIT)).alias("customer_name"),
        F.when(email != "", email).alias("email"),
        F.when(region.isNull() | (region == ""), F.lit(UNKNOWN)).otherwise(region).alias("region"),
        parse_join_date(trimmed("join_date")).alias("join_date"),
        "loyalty_points",
    )
    reason = (F.when(F.col("points_invalid"), F.lit(ERR_POINTS))
              .when(F.col("customer_id").isNull(), F.lit(ERR_MISSING_ID))
              .when(F.col("loyalty_points") < 0, F.lit(ERR_NEGATIVE))
              .when(email_invalid(F.col("email")), F.lit(ERR_EMAIL)))
    return cleaned.withColumn("error_reason", reason)


def customer_feed_records(feed: DataFrame) -> DataFrame:
    """Raw customer records under a fixed schema with file position and raw record."""
    return _fail_on_bad_payload(parse_customer_payloads(feed)).select(*RECORD_COLUMNS)


def validate_customer_records(feed: DataFrame) -> DataFrame:
    """Cleaned customer records with their first failing reason."""
    return clean_customers(_fail_on_bad_payload(parse_customer_payloads(feed))).select(*VALIDATED_COLUMNS)


def customer_file_metrics(feed: DataFrame) -> DataFrame:
    """Per file: rows read, rejected by reason, staged and distinct customers merged."""
    judged = clean_customers(_fail_on_bad_payload(parse_customer_payloads(feed)))
    reason = F.col("error_reason")
    return (judged.groupBy("source_file")
            .agg(F.min("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(reason.isNotNull()).alias("rows_rejected"),
                 F.count_if(reason.isNull()).alias("rows_staged"),
                 F.count_distinct(F.when(reason.isNull(), F.col("customer_id"))).alias("customers_merged"),
                 F.count_if(reason == ERR_POINTS).alias("bad_points"),
                 F.count_if(reason == ERR_MISSING_ID).alias("missing_id"),
                 F.count_if(reason == ERR_NEGATIVE).alias("negative_points"),
                 F.count_if(reason == ERR_EMAIL).alias("bad_email"))
            .select("source_file", "arrived_at",
                    *[F.col(c).cast("bigint").alias(c) for c in
                      ("rows_read", "rows_rejected", "rows_staged", "customers_merged",
                       "bad_points", "missing_id", "negative_points", "bad_email")])
            .orderBy("arrived_at", "source_file"))


def refresh_dimension(master: DataFrame, warehouse: DataFrame, clock: dt.datetime) -> DataFrame:
    """Copy every master row into the warehouse customer dimension.

    Attributes overwrite the warehouse row, NULLs included, or a row is inserted;
    either way ``updated_at`` becomes the clock.  Warehouse rows unknown to the
    master (placeholders included) keep every column.
    """
    copied = master.select("customer_id", *MASTER_ATTRIBUTES,
                           F.lit(clock).cast("timestamp").alias("updated_at"))
    kept = warehouse.join(master.select("customer_id"), "customer_id", "left_anti")
    return kept.unionByName(copied.select(*warehouse.columns))


def placeholder_rows(fact: DataFrame, warehouse: DataFrame, clock: dt.datetime | None) -> DataFrame:
    """An all-NULL warehouse customer row for each sales customer the warehouse lacks."""
    ids = fact.select("customer_id").distinct()
    missing = ids.join(warehouse.select("customer_id"), "customer_id", "left_anti")
    ts = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return missing.select(
        "customer_id",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("customer_name", "string"), ("email", "string"), ("region", "string"),
            ("join_date", "date"), ("loyalty_points", "bigint"))],
        ts.alias("updated_at"))


def plan_customer_files(judged: DataFrame, order: DataFrame, keep_going: bool = False) -> DataFrame:
    """The ordered files (see ``order_files``) with their fate.

    A file fails when a payload is not a JSON object or a valid record's cleaned
    id is longer than 20 characters; later files are not attempted, unless ``keep_going``.
    """
    too_long = F.col("error_reason").isNull() & (F.length("customer_id") > ID_LIMIT)
    files = (judged.groupBy("source_file")
             .agg(F.count(F.lit(1)).alias("rows_read"),
                  F.max("row_num").alias("max_row"),
                  F.count_if(~F.col("payload_ok")).alias("bad_payloads"),
                  F.count_if(too_long).alias("long_ids")))
    before = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    fails = (F.col("bad_payloads") > 0) | (F.col("long_ids") > 0)
    failed_before = F.lit(False) if keep_going else F.coalesce(F.max(fails).over(before), F.lit(False))
    message = (F.when(F.col("bad_payloads") > 0, F.lit("payload is not a JSON object in "))
               .otherwise(F.lit("customer_id longer than 20 characters in ")))
    return (order.join(files, "source_file")
            .withColumn("row_offset", F.coalesce(F.sum("max_row").over(before), F.lit(0)).cast("bigint"))
            .withColumn("attempted", ~failed_before)
            .withColumn("loaded", F.col("attempted") & ~fails)
            .withColumn("error_message", F.when(fails, F.substring(
                F.concat(message, F.col("source_file")), 1, ERROR_MESSAGE_LIMIT))))


def judge_customer_feed(feed: DataFrame) -> DataFrame:
    return clean_customers(parse_customer_payloads(spread_for_parsing(feed)))


def staged_rows(judged: DataFrame, files: DataFrame) -> DataFrame:
    """The valid records of the loaded files with their run, row number and load time, repeated ids included."""
    runs = files.filter("loaded").select("source_file", "run_id", "clock")
    return (judged.filter("error_reason IS NULL").join(runs, "source_file")
            .select(F.col("row_num").alias("source_row_num"), "customer_id", *MASTER_ATTRIBUTES,
                    F.col("clock").alias("etl_load_date"), "run_id"))


def error_rows(judged: DataFrame, files: DataFrame, error_base: int) -> DataFrame:
    """The rejected records of the loaded files, numbered by file position."""
    runs = files.filter("loaded").select("source_file", "run_id", "clock", "row_offset")
    return (judged.filter("error_reason IS NOT NULL").join(runs, "source_file")
            .select((F.lit(error_base) + F.col("row_offset") + F.col("row_num")).alias("error_id"),
                    F.lit(PACKAGE_NAME).alias("package_name"),
                    F.col("row_num").alias("source_row_num"),
                    F.substring("raw_customer_id", 1, ID_LIMIT).alias("customer_id"),
                    "error_reason", "raw_record", F.col("clock").alias("logged_at"), "run_id"))


def staged_runs(judged: DataFrame, files: DataFrame) -> DataFrame:
    """Run log rows after staging: RUNNING with counts, or FAILED for a file that could not be loaded."""
    per_file = (judged.groupBy("source_file")
                .agg(F.count_if(F.col("error_reason").isNotNull()).alias("rows_rejected"),
                     F.count_if(F.col("error_reason").isNull()).alias("rows_staged"),
                     F.count_distinct(F.when(F.col("error_reason").isNull(), F.col("customer_id")))
                      .alias("customers_merged")))

    def counter(c: str) -> Column:
        return F.when(F.col("loaded"), F.col(c).cast("bigint")).alias(c)

    failed = ~F.col("loaded")
    return (files.filter("attempted").join(per_file, "source_file")
            .select("run_id", "source_file", F.col("clock").alias("started_at"),
                    F.when(failed, F.greatest("clock", F.lit(dt.datetime.now(dt.timezone.utc)))).alias("finished_at"),
                    F.when(failed, F.lit("FAILED")).otherwise(F.lit("RUNNING")).alias("status"),
                    F.col("rows_read").cast("bigint").alias("rows_read"), counter("rows_rejected"),
                    counter("rows_staged"), counter("customers_merged"),
                    F.when(failed, F.col("error_message")).alias("error_message")))


def merge_staged(master: DataFrame, staged: DataFrame) -> DataFrame:
    """The customer master after merging staged rows.

    Of an id's rows, the one of the latest run and greatest row number counts.  It overwrites all five attributes of a
    known customer, NULLs included, who keeps the load time; others are inserted with the time of their first run.
    """
    winners = (staged.groupBy("customer_id")
               .agg(F.max_by(F.struct(*MASTER_ATTRIBUTES), F.struct("etl_load_date", "source_row_num")).alias("v"),
                    F.min("etl_load_date").alias("first_load"))
               .select("customer_id", "v.*", "first_load"))
    s = master.alias("s")
    w = winners.alias("w")
    joined = s.join(w, F.col("s.customer_id") == F.col("w.customer_id"), "full_outer")
    incoming = F.col("w.customer_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("w.customer_id"), F.col("s.customer_id")).alias("customer_id"),
        *[F.when(incoming, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in MASTER_ATTRIBUTES],
        F.when(F.col("s.customer_id").isNotNull(), F.col("s.loaded_at"))
         .otherwise(F.col("w.first_load")).alias("loaded_at"))


def changes_by_file(master: DataFrame, judged: DataFrame, order: DataFrame) -> DataFrame:
    """Per file, loaded in order: how many customers it inserts and overwrites, and how many attributes it sets to NULL.

    One row per file and customer, beside the customer's stored row, is enough to follow every change; the windows run
    over a customer's files.
    """
    winners = (judged.filter("error_reason IS NULL").join(order.select("source_file", "seq"), "source_file")
               .groupBy("customer_id", "seq").agg(F.max_by(F.struct("email", "join_date"), "row_num").alias("v"))
               .select("customer_id", "seq", "v.*"))
    stored = master.join(winners.select("customer_id"), "customer_id", "left_semi").select("customer_id", F.lit(0).alias("seq"), "email", "join_date")
    loads = Window.partitionBy("customer_id").orderBy("seq")

    def nulled(c: str) -> Column:
        return (F.lag(F.col(c).isNotNull(), 1, False).over(loads) & F.col(c).isNull()).cast("bigint")

    counts = (stored.unionByName(winners)
              .select("seq", F.lag("seq").over(loads).isNull().alias("is_new"), (nulled("email") + nulled("join_date")).alias("nulled"))
              .groupBy("seq").agg(F.count_if("is_new").alias("rows_inserted"), F.count_if(~F.col("is_new")).alias("rows_overwritten"),
                                  F.sum("nulled").alias("attributes_nulled")))
    return (order.join(counts, "seq", "left").na.fill(0, ["rows_inserted", "rows_overwritten", "attributes_nulled"])
            .select("source_file", "arrived_at", "rows_inserted", "rows_overwritten", "attributes_nulled").orderBy("arrived_at", "source_file"))
