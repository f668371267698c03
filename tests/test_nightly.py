"""The daily run as a whole, stopped and repeated.  All feed records are made up for these tests."""

import os

import pytest
from ledgerline.plans.sales_load import OPEN_REJECTS_SQL, open_rejects
from ledgerline.sources.tables import read_table

from .helpers import duck, same_rows, spark_rows
from .test_feed_files import feed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_open_rejects(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    same_rows(spark_rows(open_rejects(spark, folder)), duck(folder, OPEN_REJECTS_SQL))
