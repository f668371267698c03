"""Physical layout of the fact table and benchmark scale-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

MONTH_FORMAT = "yyyy-MM"


def with_sales_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("sales_month", F.date_format("transaction_date", MONTH_FORMAT))


def write_by_month(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the fact as one folder per sales month, rows ordered by date then id.

    Range partitioning on (month, date, id) gives every task a contiguous slice,
    so a month holding a third of all sales is spread over several tasks and
    files, each sorted; Parquet row-group statistics on the sorted date then
    let date and amount filters skip data, and month filters prune folders.
    """
    spark = fact.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (with_sales_month(fact)
     .repartitionByRange(n, "sales_month", "transaction_date", "transaction_id")
     .sortWithinPartitions("sales_month", "transaction_date", "transaction_id")
     .write.mode("errorifexists").partitionBy("sales_month").parquet(path))


def read_by_month(spark, path: str) -> DataFrame:
    """Read a month-partitioned fact back, keeping ``sales_month`` as text."""
    schema = T.StructType(schemas.FACT_SALES.fields + [T.StructField("sales_month", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def scale_up(fact: DataFrame, copies: int) -> DataFrame:
    """``copies`` whole copies of the fact; copy k suffixes every id with '-k'.

    Each row is repeated by a generator, so no join is involved and the work
    stays in the scan's tasks.
    """
    cols = [c for c in fact.columns if c != "transaction_id"]
    return (fact.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
            .select(F.concat(F.col("transaction_id"), F.lit("-"), F.col("_k").cast("string"))
                    .alias("transaction_id"), *cols))
