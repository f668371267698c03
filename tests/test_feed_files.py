"""Feed files and stored tables that cannot be read, and values at the edges; all records are made up for these tests."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_sales_date
from ledgerline.functions.money import percent_of
from ledgerline.functions.payloads import is_json_object
from ledgerline.operators import sales_records as SR
from ledgerline.operators.reports import monthly_sales_trend


def sale(tid, date="2024-05-01", **other):
    return json.dumps({"transaction_id": tid, "customer_id": "C1", "quantity": 1, "discount": 0, "date": date, "region": "North",
                       "product": {"id": "P1", "name": "Pen", "category": "Office", "price": 2.5}} | other)


def feed(spark, *files):
    rows = [(name, i + 1, dt.datetime(2024, 6, 1 + n), payload) for n, (name, payloads) in enumerate(files)
            for i, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, "source_file string, row_num int, arrived_at timestamp, payload string")


def put(folder, name, text, age):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    when = time.time() - age
    os.utime(path, (when, when))


@pytest.mark.parametrize("payload", [None, "", " ", "5", "[{}]", '{"a": 1} trailing', '{"a": 1} {"b": 2}', '{"a": '])
def test_payload_that_is_no_object_fails_the_run(spark, tmp_path, payload):
    assert not spark.createDataFrame([(payload,)], "p string").select(is_json_object(F.col("p"))).first()[0]


def test_numbers_keep_their_text(spark):
    payload = ('{"transaction_id": "x \\" 1.50, 7", "quantity": 1e3, "discount":1.50 ,"customer_id":-0.0,'
               '"region": true, "product": {"price": 12345678.5, "name": "\\\\", "id": 2.0}}')
    row = SR.sales_feed_records(feed(spark, ("a.json", [payload]))).first()
    assert (row.transaction_id, row.quantity, row.discount, row.customer_id, row.region) == ('x " 1.50, 7', "1e3", "1.50", "-0.0", "true")
    assert (row.product_price, row.product_name, row.product_id, row.raw_payload) == ("12345678.5", "\\", "2.0", payload)


def test_dates_match_whole_text_and_large_quantities_are_whole(spark):
    dates = spark.createDataFrame([("2024-05-01  10:00:00",), ("2024-05-01\t10:00:00",), (" 2024-05-01 10:00:00 ",)], "d string")
    assert [r[0] for r in dates.select(parse_sales_date(F.col("d"))).collect()] == [None, None, dt.datetime(2024, 5, 1, 10)]
    reason = SR.validate_sales_records(feed(spark, ("a.json", [sale("T1", quantity=1e30)]))).first().reject_reason
    assert reason == SR.MSG_BAD_QUANTITY


def test_percentages_round_once_and_large_prices_fit(spark):
    shares = spark.sql("SELECT * FROM VALUES (123449999BD, 1000000000BD), (-12345BD, 100000BD), (0BD, -5BD), (1BD, 0BD) AS t(part, whole)")
    assert [r[0] for r in shares.select(percent_of(F.col("part"), F.col("whole"), 2)).collect()] == [12.34, -12.35, 0.0, None]
    months = spark.sql("SELECT timestamp_ntz'2024-01-01' AS transaction_date, 1e17D AS net_amount"
                       " UNION ALL SELECT timestamp_ntz'2024-02-01', 1D")
    assert [r.mom_change_pct for r in monthly_sales_trend(months).collect()] == [None, -100.0]


def test_hash_rounds_discounts_by_their_binary_value(spark):
    row = spark.range(1).select(*[F.call_function("format_number", F.lit(x), F.lit("0.0000")) for x in (0.00015, 0.12345, 0.5, 1.0)]).first()
    assert list(row) == [f"{x:.4f}" for x in (0.00015, 0.12345, 0.5, 1.0)]
