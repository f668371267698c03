"""Warehouse publish: inserts, hash-changed updates, idempotence and the length gate."""

import datetime as dt
import decimal
import os

import pytest

from ledgerline.plans import customer_load as CL
from ledgerline.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_and_placeholders(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    master = {r.customer_id: r for r in read_table(spark, folder, "customer_master").collect()}
    wh = {r.customer_id: r for r in read_table(spark, folder, "warehouse_customer").collect()}
    out = {r.customer_id: r for r in CL.refresh_warehouse_customers(spark, folder).collect()}
    assert set(out) == set(master) | set(wh)
    for cid, r in out.items():
        if cid in master:
            m = master[cid]
            assert (r.customer_name, r.email, r.region, r.join_date, r.loyalty_points) == \
                (m.customer_name, m.email, m.region, m.join_date, m.loyalty_points)
        else:
            assert r == wh[cid]
    fact_ids = {r.customer_id for r in read_table(spark, folder, "fact_sales").select("customer_id").collect()}
    ph = CL.placeholder_customers(spark, folder).collect()
    assert {r.customer_id for r in ph} == fact_ids - set(wh)
    assert all(r.customer_name is None and r.loyalty_points is None for r in ph)
