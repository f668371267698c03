"""Change detection of sale records against a stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classify_changes(priced: DataFrame, fact: DataFrame, key: str = "transaction_id",
                     hash_col: str = "row_hash") -> DataFrame:
    """Add ``change``: 'new' (key unknown), 'changed' (other hash) or 'unchanged'.

    One left join on the key; only the key and hash of the fact are read, so
    the scan prunes every other column.
    """
    stored = fact.select(F.col(key), F.col(hash_col).alias("_stored_hash"))
    labeled = priced.join(stored, key, "left")
    change = (F.when(F.col("_stored_hash").isNull(), F.lit("new"))
              .when(F.col("_stored_hash") != F.col(hash_col), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return labeled.withColumn("change", change).drop("_stored_hash")
