"""Tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder, with the column types the jobs expect."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in schemas.TABLES:
        schema = schemas.TABLES[name][0]
        present = set(df.columns)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in schema.fields if f.name in present])
    return df
