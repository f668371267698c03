"""Change log, product versions and restated months match their SQL; a withdrawn file leaves no trace."""

import os

import pytest

from ledgerline.plans import sales_history as H
from .helpers import duck, same_rows, spark_rows
from .test_feed_load import FACT_COLS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(H.sales_change_log, H.SALES_CHANGE_LOG_SQL), (H.product_history, H.PRODUCT_HISTORY_SQL),
                                       (H.restated_monthly_sales, H.RESTATED_MONTHLY_SALES_SQL)], ids=["log", "products", "months"])
def test_history_matches_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    same_rows(spark_rows(query(spark, folder)), duck(folder, sql))


def _expect(store, fact, products, customers):
    got = {r.transaction_id: r.asDict() for r in store.read("fact_sales").collect()}
    assert set(got) == set(fact)
    for tid, e in fact.items():
        assert tuple(got[tid][c] for c in FACT_COLS) == tuple(e[c] for c in FACT_COLS), tid
        assert (got[tid]["updated_at"] is None) == (not e["updated"]), tid
    assert {r.product_id: (r.product_name, r.category, r.list_price) for r in store.read("dim_product").collect()} == products
    assert {r.customer_id: r.first_seen_date for r in store.read("dim_customer").collect()} == customers
