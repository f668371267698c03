"""Edge cases of the sales rules, pricing, change detection and job failure handling.

All payloads here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.hashing import sale_row_hash
from ledgerline.operators import sales_records as SR

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def sale(tid="T1", cid="C1", pid="P1", name="Lamp", cat="Home", price=10.0, qty=1, disc=0.0,
         date="2024-01-05 10:00:00", region="North", **extra):
    body = {"transaction_id": tid, "customer_id": cid,
            "product": {"id": pid, "name": name, "category": cat, "price": price},
            "quantity": qty, "discount": disc, "date": date, "region": region}
    body.update(extra)
    return json.dumps(body)


def feed(spark, files):
    rows = []
    for i, (name, payloads) in enumerate(files):
        for j, p in enumerate(payloads):
            rows.append((name, j + 1, T0 + dt.timedelta(hours=i), p))
    return spark.createDataFrame(rows, "source_file string, row_num int, arrived_at timestamp, payload string")


def reasons(spark, payloads):
    df = SR.validate_sales_records(feed(spark, [("f.json", payloads)]))
    return [r.reject_reason for r in df.orderBy("row_num").collect()]


def test_hash_of_known_row(spark):
    row = spark.createDataFrame([("C001", "P01", "Laptop", "Electronics", 2, 999.99, 0.05,
                                  dt.datetime(2023, 1, 15, 10, 30))],
                                "c string, p string, n string, k string, q int, u double, d double, t timestamp_ntz")
    h = row.select(sale_row_hash(*[F.col(c) for c in ("c", "p", "n", "k", "q", "u", "d", "t")],
                                 F.lit("North"))).collect()[0][0]
    assert h == "10e375d27ba10dd21e054858a17d6a6f4f32ad7f176dffde27fe3221e28ccc1d"


def test_cleaning_and_case(spark):
    df = SR.typed_sales_records(feed(spark, [("f.json", [
        sale(cid="\t c001 ", region="nORTH"), sale(tid="T2", region="   ")])]))
    rows = df.orderBy("row_num").collect()
    assert rows[0].customer_id == "C001" and rows[0].region == "North"
    assert rows[1].region is None


def test_dates(spark):
    got = SR.typed_sales_records(feed(spark, [("f.json", [
        sale(date="3-5-2023"), sale(date="2023/01/15"), sale(date="2023-02-30"),
        sale(date="2023-01-05T10:00:00+02:00"), sale(date="2024-08-24T19:02:52Z")])])) \
        .orderBy("row_num").select("transaction_date").collect()
    assert [r[0] for r in got] == [dt.datetime(2023, 3, 5), None, None, None,
                                   dt.datetime(2024, 8, 24, 19, 2, 52)]


def test_quantity_discount_region_price_rules(spark):
    got = reasons(spark, [
        sale(qty="3"), sale(tid="T2", qty=2.0), sale(tid="T3", qty=1.5), sale(tid="T4", qty=-1.5),
        json.dumps({"transaction_id": "T5", "customer_id": "C1",
                    "product": {"id": "P1", "name": "L", "category": "H", "price": 1},
                    "quantity": 1, "date": "2024-01-01", "region": "West"}),
        sale(tid="T6", disc=1), sale(tid="T7", disc="abc"), sale(tid="T8", disc=""),
        sale(tid="T9", region=None), sale(tid="T10", price="NaN"), sale(tid="T11", price=0.004),
    ])
    assert got == [None, None, "non-integer quantity",
                   "invalid quantity (null or <= 0); non-integer quantity", None, None,
                   "invalid discount (not 0-1)", "invalid discount (not 0-1)", "invalid region",
                   "invalid price (null or <= 0)", "invalid price (null or <= 0)"]


def test_duplicate_claims_only_valid(spark):
    got = reasons(spark, [sale(region="Nowhere"), sale(), sale()])
    assert got == ["invalid region", None, "duplicate transaction_id within file"]


def test_missing_customer_and_quantity_combined(spark):
    got = reasons(spark, [sale(cid=None, qty=-1)])
    assert got == ["missing customer_id; invalid quantity (null or <= 0)"]


def test_cent_rounding_ties_to_even(spark):
    df = SR.priced_sales_records(feed(spark, [("f.json", [sale(price=900.10, qty=1, disc=0.05)])]))
    r = df.collect()[0]
    assert (r.gross_amount, r.discount_amount, r.net_amount) == (900.10, 45.0, 855.10)


def test_rejects_export_round_trip(spark, tmp_path):
    from ledgerline.sources.reject_export import export_rejects, read_rejects
    rows = [(1, "r1", None, "a; b", '{"x": "line1\\nline2", "q": "say \\"hi\\""}'),
            (2, "r1", "T1", "c", 'ünï, "comma"'), (3, "r2", "T2", "d", "{}")]
    df = spark.createDataFrame(rows, "reject_id bigint, load_run_id string, transaction_id string,"
                                     " reject_reason string, raw_payload string")
    export_rejects(df, str(tmp_path / "csv"))
    back = sorted((tuple(r) for r in read_rejects(spark, str(tmp_path / "csv")).collect()), key=str)
    assert back == sorted(((r[1], r[2], r[3], r[4]) for r in rows), key=str)
    folders = sorted(p for p in (tmp_path / "csv").iterdir() if p.is_dir())
    assert [p.name for p in folders] == ["load_run_id=r1", "load_run_id=r2"]
    assert [len(list(p.glob("*.csv"))) for p in folders] == [1, 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_run_rejects_one_file_per_run(spark, data_root, scale):
    import glob
    import os

    from ledgerline.plans.sales_load import export_run_rejects
    from ledgerline.session import local_dir
    from ledgerline.sources.tables import read_table
    folder = os.path.join(data_root, scale)
    back = export_run_rejects(spark, folder)
    stored = read_table(spark, folder, "rejected_records")
    assert back.count() == stored.count()
    exported = sorted((tuple(r) for r in back.collect()), key=str)
    expected = sorted((tuple(r) for r in stored.select(
        "load_run_id", "transaction_id", "reject_reason", "raw_payload").collect()), key=str)
    assert exported == expected
    root = local_dir(back.inputFiles()[0]).split("/load_run_id=")[0]
    runs = {r[0] for r in stored.select("load_run_id").distinct().collect()}
    for run in runs:
        assert len(glob.glob(f"{root}/load_run_id={run}/*.csv")) == 1, run
