"""Reading the corpus tables and cutting a plan by a table in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder below ``spark.checkpoint.dir`` for tables that only the steps inside read; it is removed after them."""
    folder = scratch_path(spark, label)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write df below ``spark.checkpoint.dir``, or in a working folder, and read it back.

    Later steps then start from files that every machine can read: nothing is computed twice, and a lost
    executor costs only the tasks it was running.  The shuffle files of the write are removed as soon as it ends.
    """
    conf = df.sparkSession.conf
    path = f"{folder}/{label}-{uuid.uuid4().hex[:12]}" if folder else scratch_path(df.sparkSession, label)
    before = conf.get(_REMOVE_SHUFFLES, "false")
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
