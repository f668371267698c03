"""CSV export of quarantined sales rows, one folder per load run, for review and correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_COLUMNS = ["transaction_id", "reject_reason", "raw_payload"]

# Quotes are doubled inside quoted fields, values keep their edge spaces, and
# NULL is written as an empty field.
_CSV = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_rejects(rejects: DataFrame, path: str) -> None:
    """Write ``rejects`` as one CSV file per run under ``path/load_run_id=<run id>/``, in reject order.

    A run is one source file, so no task gets more rows than a feed file holds.  Runs without rejects get no folder.
    """
    (rejects.select("load_run_id", "reject_id", *EXPORT_COLUMNS)
     .repartition("load_run_id")
     .sortWithinPartitions("load_run_id", "reject_id")
     .drop("reject_id")
     .write.mode("append").partitionBy("load_run_id").options(**_CSV).csv(path))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read exported reject files back; ``load_run_id`` comes from each file's folder."""
    schema = "transaction_id string, reject_reason string, raw_payload string, load_run_id string"
    return (spark.read.schema(schema).options(**_CSV).option("multiLine", True).csv(path)
            .select("load_run_id", *EXPORT_COLUMNS))
