"""Change-detection fingerprint of a sale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_row_hash(customer_id: Column, product_id: Column, product_name: Column,
                  category: Column, quantity: Column, unit_price: Column,
                  discount: Column, transaction_date: Column, region: Column) -> Column:
    """SHA-256 (lower-case hex) of a compact JSON array of nine strings.

    The array holds customer id, product id, product name, category, the integer
    quantity, the unit price to 2 places, the discount to 4 places, the sale time
    as ``yyyy-MM-dd HH:mm:ss`` and the region.  The transaction id is not part of
    it, so the hash says whether the content of a sale changed.  Numbers are
    rounded by their exact binary value, so 0.00015 gives 0.0001.
    """
    parts = F.array(
        customer_id, product_id, product_name, category,
        quantity.cast("int").cast("string"),
        F.call_function("format_number", unit_price, F.lit("0.00")),
        F.call_function("format_number", discount, F.lit("0.0000")),
        F.date_format(transaction_date, "yyyy-MM-dd HH:mm:ss"),
        region,
    )
    return F.sha2(F.to_json(parts), 256)


def packed_hash(row_hash: Column) -> Column:
    """A hash as bytes, half as long as its text, for shuffles.  Equal for equal texts only; other texts are kept as they are."""
    raw = F.unhex(row_hash)
    return F.when(F.lower(F.hex(raw)) == row_hash, F.concat(F.lit(b"\x00"), raw)).otherwise(F.concat(F.lit(b"\x01"), F.encode(row_hash, "UTF-8")))


def unpacked_hash(packed: Column) -> Column:
    """The text that was packed."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x00"), F.lower(F.hex(rest))).otherwise(F.decode(rest, "UTF-8"))
