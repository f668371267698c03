"""Sales records: parse, clean and type, validate against the twelve rules, price and hash.

Each stage is a narrow projection, so Catalyst fuses them into one
whole-stage-codegen pass over the feed; the only shuffle is the within-file
duplicate check (rule 12), which is keyed by transaction id and runs only over
records that passed rules 1-11.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_sales_date
from ..functions.hashing import sale_row_hash
from ..functions.money import round_cents
from ..functions.payloads import is_json_object, numbers_as_text
from .pricing import derive_amounts
from ..functions.text import clean_text, strip_unicode, title_case
from ..session import scratch_path, spread_for_parsing

#: Valid sale regions, exact case after title-casing.
SALE_REGIONS = ("North", "South", "East", "West")

#: Rule messages in output order; they are data and appear in reports.
MSG_MISSING_TRANSACTION = "missing transaction_id"
MSG_MISSING_CUSTOMER = "missing customer_id"
MSG_MISSING_PRODUCT = "missing product_id"
MSG_MISSING_NAME = "missing product_name"
MSG_MISSING_CATEGORY = "missing product_category"
MSG_BAD_PRICE = "invalid price (null or <= 0)"
MSG_BAD_QUANTITY = "invalid quantity (null or <= 0)"
MSG_FRACTIONAL_QUANTITY = "non-integer quantity"
MSG_BAD_DISCOUNT = "invalid discount (not 0-1)"
MSG_BAD_DATE = "unparseable date"
MSG_BAD_REGION = "invalid region"
MSG_DUPLICATE = "duplicate transaction_id within file"

REASON_SEPARATOR = "; "

#: Largest quantity the integer column can hold.
MAX_QUANTITY = 2147483647

# A finite decimal number: optional sign, digits, optional fraction and exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_PRODUCT = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "name", "category", "price")])
SALE_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product", _PRODUCT),
    T.StructField("quantity", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("region", T.StringType()),
])

RAW_COLUMNS = ["source_file", "row_num", "transaction_id", "customer_id", "product_id",
               "product_name", "product_category", "product_price", "quantity", "discount",
               "date", "region", "discount_present", "raw_payload"]
TYPED_COLUMNS = ["source_file", "row_num", "transaction_id", "customer_id", "product_id",
                 "product_name", "category", "price", "quantity", "discount",
                 "discount_present", "transaction_date", "region"]
PRICED_COLUMNS = ["source_file", "row_num", "transaction_id", "customer_id", "product_id",
                  "product_name", "category", "quantity", "unit_price", "discount",
                  "gross_amount", "discount_amount", "net_amount", "transaction_date",
                  "region", "row_hash"]


def to_number(c: Column) -> Column:
    """Double when the trimmed text is a finite decimal number, else NULL.

    'NaN', 'inf', '1d', booleans and blanks are rejected by the pattern before
    casting, because Spark's own cast accepts some of them.
    """
    text = strip_unicode(c)
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_sale_payloads(feed: DataFrame) -> DataFrame:
    """One row per feed row with every sale field as raw text.

    Adds ``payload_ok``: false when the payload is not a JSON object.
    """
    j = F.from_json(numbers_as_text(F.col("payload")), SALE_PAYLOAD_SCHEMA)
    parsed = feed.select("*", j.alias("_j"))
    return parsed.select(
        "source_file", "row_num",
        *([c for c in feed.columns if c not in ("source_file", "row_num", "payload")]),
        F.col("_j.transaction_id").alias("transaction_id"),
        F.col("_j.customer_id").alias("customer_id"),
        F.col("_j.product.id").alias("product_id"),
        F.col("_j.product.name").alias("product_name"),
        F.col("_j.product.category").alias("product_category"),
        F.col("_j.product.price").alias("product_price"),
        F.col("_j.quantity").alias("quantity"),
        F.col("_j.discount").alias("discount"),
        F.col("_j.date").alias("date"),
        F.col("_j.region").alias("region"),
        F.col("_j.discount").isNotNull().alias("discount_present"),
        F.col("payload").alias("raw_payload"),
        is_json_object(F.col("payload")).alias("payload_ok"),
    )


def fail_on_bad_payload(df: DataFrame) -> DataFrame:
    """Raise when any payload is not a JSON object: such a batch cannot be loaded.

    The check is folded into ``source_file``, a column every output keeps, so
    column pruning cannot drop it.
    """
    message = F.concat(F.lit("payload is not a JSON object: "), F.col("source_file"),
                       F.lit(" row "), F.col("row_num").cast("string"))
    checked = F.when(~F.col("payload_ok"), F.raise_error(message).cast("string")) \
        .otherwise(F.col("source_file"))
    return df.withColumn("source_file", checked)


def type_sales(raw: DataFrame) -> DataFrame:
    """Clean and type raw sale text; keeps the raw columns it does not replace."""
    keep = [c for c in raw.columns if c not in (
        "transaction_id", "customer_id", "product_id", "product_name", "product_category",
        "product_price", "quantity", "discount", "date", "region")]
    region = clean_text(F.col("region"))
    return raw.select(
        *keep,
        clean_text(F.col("transaction_id")).alias("transaction_id"),
        F.upper(clean_text(F.col("customer_id"))).alias("customer_id"),
        F.upper(clean_text(F.col("product_id"))).alias("product_id"),
        clean_text(F.col("product_name")).alias("product_name"),
        clean_text(F.col("product_category")).alias("category"),
        to_number(F.col("product_price")).alias("price"),
        to_number(F.col("quantity")).alias("quantity"),
        to_number(F.col("discount")).alias("discount"),
        parse_sales_date(F.col("date")).alias("transaction_date"),
        title_case(region).alias("region"),
    )


def rule_failures(typed: DataFrame) -> Column:
    """Array of the messages of rules 1-11 that the record breaks, in rule order.

    A NULL predicate is not a failure; each rule states its own NULL test.
    """
    price, qty, disc = F.col("price"), F.col("quantity"), F.col("discount")
    checks = [
        (F.col("transaction_id").isNull(), MSG_MISSING_TRANSACTION),
        (F.col("customer_id").isNull(), MSG_MISSING_CUSTOMER),
        (F.col("product_id").isNull(), MSG_MISSING_PRODUCT),
        (F.col("product_name").isNull(), MSG_MISSING_NAME),
        (F.col("category").isNull(), MSG_MISSING_CATEGORY),
        (price.isNull() | (round_cents(price) <= 0), MSG_BAD_PRICE),
        # A quantity too large for an integer cannot be stored either.
        (qty.isNull() | (qty <= 0) | (qty > MAX_QUANTITY), MSG_BAD_QUANTITY),
        (qty.isNotNull() & (qty % 1 != 0), MSG_FRACTIONAL_QUANTITY),
        (F.col("discount_present") & (disc.isNull() | (disc < 0) | (disc > 1)), MSG_BAD_DISCOUNT),
        (F.col("transaction_date").isNull(), MSG_BAD_DATE),
        (F.col("region").isNull() | ~F.col("region").isin(*SALE_REGIONS), MSG_BAD_REGION),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))


def judge_rules(typed: DataFrame) -> DataFrame:
    """Add ``rule_reason`` (rules 1-11 joined by '; ', NULL when none) and ``passes_rules``."""
    reasons = rule_failures(typed)
    return typed.withColumns({
        "rule_reason": F.when(F.size(reasons) > 0, F.array_join(reasons, REASON_SEPARATOR)),
    }).withColumn("passes_rules", F.col("rule_reason").isNull())


def repeated_ids(judged: DataFrame, file: str = "source_file") -> DataFrame:
    """Ids that several valid records of a file carry, with the first of these records (``first_row``).

    Counted per task before the shuffle, so an id on a large part of all records costs no more than any other.
    """
    valid_row = F.when(F.col("passes_rules"), F.col("row_num"))
    return (judged.groupBy(file, "transaction_id").agg(F.min(valid_row).alias("first_row"), F.count(valid_row).alias("n"))
            .filter("n > 1").drop("n"))


def flag_duplicates(judged: DataFrame) -> DataFrame:
    """Rule 12: among records passing rules 1-11, every record of a file after the
    first (lowest row_num) with the same transaction id is a duplicate.

    Only the repeated ids join the records again: they are broadcast when few, and a hot one is split
    over tasks otherwise.  Adds ``reject_reason`` (NULL when valid).
    """
    repeated = repeated_ids(judged)
    duplicate = F.col("passes_rules") & (F.col("row_num") > F.col("first_row"))
    reason = F.coalesce(F.col("rule_reason"), F.when(duplicate, F.lit(MSG_DUPLICATE)))
    return judged.join(repeated, ["source_file", "transaction_id"], "left").select(*judged.columns, reason.alias("reject_reason"))


def priced_row_hash() -> Column:
    """The change-detection hash of a priced record."""
    return sale_row_hash(
        F.col("customer_id"), F.col("product_id"), F.col("product_name"),
        F.col("category"), F.col("quantity"), F.col("unit_price"),
        F.col("discount"), F.col("transaction_date"), F.col("region"))


def price_sales(valid: DataFrame) -> DataFrame:
    """Cent-rounded amounts, defaulted discount and the change-detection hash."""
    return derive_amounts(valid).withColumn("row_hash", priced_row_hash())


# -- public record views ---------------------------------------------------------

def sales_feed_records(feed: DataFrame) -> DataFrame:
    """Raw sale records under a fixed schema, every value as text."""
    return fail_on_bad_payload(parse_sale_payloads(feed)).select(*RAW_COLUMNS)


def typed_sales_records(feed: DataFrame) -> DataFrame:
    """Cleaned and typed sale records; nothing is rejected yet."""
    return type_sales(fail_on_bad_payload(parse_sale_payloads(feed))).select(*TYPED_COLUMNS)


def judged_sales(feed: DataFrame) -> DataFrame:
    """Typed records with ``reject_reason`` from all twelve rules and the raw payload.

    The records are parsed once and written, since finding repeated ids reads them twice.
    """
    judged = judge_rules(type_sales(fail_on_bad_payload(parse_sale_payloads(spread_for_parsing(feed)))))
    path = scratch_path(feed.sparkSession, "judged")
    judged.write.parquet(path)
    return flag_duplicates(feed.sparkSession.read.schema(judged.schema).parquet(path))


def validate_sales_records(feed: DataFrame) -> DataFrame:
    """Every record with its reasons in rule order; NULL reason means valid."""
    return judged_sales(feed).select("source_file", "row_num", "transaction_id",
                                     "reject_reason", "raw_payload")


def priced_sales_records(feed: DataFrame) -> DataFrame:
    """Valid records, priced and fingerprinted."""
    valid = judged_sales(feed).filter(F.col("reject_reason").isNull())
    return price_sales(valid).select(*PRICED_COLUMNS)
