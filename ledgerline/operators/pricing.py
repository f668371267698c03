"""Sale amounts: unit price, gross, discount amount and net, each rounded to cents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import round_cents


def derive_amounts(sales: DataFrame, price: str = "price", quantity: str = "quantity",
                   discount: str = "discount") -> DataFrame:
    """Add unit_price, gross_amount, discount_amount and net_amount.

    With r = round to cents (ties to even on the scaled double):
    unit = r(price); gross = r(quantity × unit); discount_amount = r(gross × discount);
    net = r(gross − discount_amount).  A NULL discount counts as 0, and the
    quantity becomes an integer.
    """
    return (sales
            .withColumn("unit_price", round_cents(F.col(price).cast("double")))
            .withColumn("discount", F.coalesce(F.col(discount).cast("double"), F.lit(0.0)))
            .withColumn("quantity", F.col(quantity).try_cast("int"))
            .withColumn("gross_amount", round_cents(F.col("quantity").cast("double") * F.col("unit_price")))
            .withColumn("discount_amount", round_cents(F.col("gross_amount") * F.col("discount")))
            .withColumn("net_amount", round_cents(F.col("gross_amount") - F.col("discount_amount"))))
