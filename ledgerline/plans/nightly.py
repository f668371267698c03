"""The daily run: load what has arrived, publish it, and report the warehouse's customers.

Every step takes only work that its run log does not show as done: files without a successful run since they arrived,
and facts that the warehouse lacks or holds in another version.  So a night that stopped anywhere is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feed_load import waiting_files
from ..operators.reports import customers_with_sales
from ..session import prepare, scratch_path
from ..sources.tables import read_table
from ..store import Store
from .customer_load import CustomerFileError, load_customer_files
from .sales_load import FeedFileError, load_sales_files
from .warehouse import PublishError, publish


def load_waiting_sales(store: Store, feed: DataFrame, export_path: str | None = None) -> bool:
    """Load the sales files that are not loaded yet; False if there were none."""
    waiting = waiting_files(feed, store.read("etl_run_log"))
    if waiting.isEmpty():
        return False
    load_sales_files(store, waiting, export_path=export_path)
    return True


def load_waiting_customers(store: Store, feed: DataFrame) -> bool:
    """Load the customer files that are not loaded yet; False if there were none."""
    waiting = waiting_files(feed, store.read("customer_run_log"))
    if waiting.isEmpty():
        return False
    load_customer_files(store, waiting)
    return True


def refresh(store: Store, sales: DataFrame, customers: DataFrame, export_path: str | None = None) -> list[Exception]:
    """Load waiting sales and customer files and publish to the warehouse.

    A file that can't be loaded, or a publish that is refused, does not keep the other steps from running; such errors
    are returned and stand in the run logs.  Any other error is raised, and the next run goes on from there.
    """
    refused: list[Exception] = []
    for step in (lambda: load_waiting_sales(store, sales, export_path), lambda: load_waiting_customers(store, customers),
                 lambda: publish(store)):
        try:
            step()
        except (FeedFileError, CustomerFileError, PublishError) as error:
            refused.append(error)
    return refused


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse customer with their published sales, after the daily run over the stored feeds."""
    prepare(spark)
    store = Store(spark, scratch_path(spark, "nightly_refresh"), base=folder)
    refresh(store, read_table(spark, folder, "sales_feed"), read_table(spark, folder, "customer_feed"), f"{store.root}/rejects_csv")
    return customers_with_sales(store.read("warehouse_customer"), store.read("warehouse_fact"))
