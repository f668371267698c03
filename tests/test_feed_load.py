"""The set-based sales feed load equals a file-by-file load."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import sales_records as SR
from ledgerline.plans import sales_load as S
from ledgerline.sources.tables import read_table

from . import sequential_model as M


def _feed_rows(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "sales_feed").collect()]


def _state(spark, folder):
    fact = {r["transaction_id"]: dict(r.asDict(), seq=0, updated=r["updated_at"] is not None)
            for r in read_table(spark, folder, "fact_sales").collect()}
    prod = {r["product_id"]: (r["product_name"], r["category"], r["list_price"])
            for r in read_table(spark, folder, "dim_product").collect()}
    cust = {r["customer_id"]: r["first_seen_date"]
            for r in read_table(spark, folder, "dim_customer").collect()}
    marks = [r["last_transaction_date"] for r in read_table(spark, folder, "etl_watermark").collect()
             if r["pipeline_name"] == "sales_json_load"]
    return fact, prod, cust, (marks[0] if marks else None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    feed = _feed_rows(spark, folder)
    fact, prod, cust, mark = _state(spark, folder)
    stats = M.load_feed(feed, fact, prod, cust, mark)
    return folder, feed, fact, prod, cust, stats


def test_validation_matches_model(spark, case):
    folder, feed = case[0], case[1]
    expected = {}
    by_file = {}
    for r in feed:
        by_file.setdefault(r["source_file"], []).append(r)
    for rows in by_file.values():
        for j in M.judge_file(rows):
            expected[(j["source_file"], j["row_num"])] = (j["transaction_id"], j["reject_reason"])
    got = {(r.source_file, r.row_num): (r.transaction_id, r.reject_reason)
           for r in SR.validate_sales_records(read_table(spark, folder, "sales_feed")).collect()}
    assert got == expected


def test_priced_matches_model(spark, case):
    folder, feed = case[0], case[1]
    by_file = {}
    for r in feed:
        by_file.setdefault(r["source_file"], []).append(r)
    cols = SR.PRICED_COLUMNS
    expected = {}
    for rows in by_file.values():
        for j in M.judge_file(rows):
            if j["reject_reason"] is None:
                expected[(j["source_file"], j["row_num"])] = tuple(j[c] for c in cols)
    got = {(r.source_file, r.row_num): tuple(r) for r in
           SR.priced_sales_records(read_table(spark, folder, "sales_feed")).select(*cols).collect()}
    assert got == expected


def test_raw_records_match_model(spark, case):
    folder, feed = case[0], case[1]
    expected = {(r["source_file"], r["row_num"]): M.raw_record(r["payload"]) for r in feed}
    got = SR.sales_feed_records(read_table(spark, folder, "sales_feed")).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.source_file, r.row_num)]
        for k, v in e.items():
            assert r[k] == v, (r.source_file, r.row_num, k, r[k], v)


def test_file_metrics_and_marks(spark, case):
    folder, stats = case[0], case[5]
    got = {r.source_file: r.asDict() for r in S.feed_file_metrics(spark, folder).collect()}
    late = {r.source_file: r.asDict() for r in S.late_arrivals_by_file(spark, folder).collect()}
    for s in stats:
        g = got[s["source_file"]]
        for k in ("rows_extracted", "rows_rejected", "rows_inserted", "rows_updated",
                  "rows_skipped", "missing_discounts"):
            assert g[k] == s[k], (s["source_file"], k, g[k], s[k])
        lt = late[s["source_file"]]
        assert (lt["mark_before"], lt["mark_after"], lt["late_rows"]) == \
            (s["mark_before"], s["mark_after"], s["late_rows"]), s["source_file"]
        assert g["rows_extracted"] == g["rows_rejected"] + g["rows_inserted"] + g["rows_updated"] + g["rows_skipped"]


def test_final_fact_and_dims(spark, case):
    folder, _, fact, prod, cust, _ = case
    got = {r.transaction_id: r.asDict() for r in S.load_sales_feed(spark, folder).collect()}
    assert set(got) == set(fact)
    cols = ["customer_id", "product_id", "quantity", "unit_price", "discount", "gross_amount",
            "discount_amount", "net_amount", "transaction_date", "region", "row_hash", "source_file"]
    for tid, e in fact.items():
        g = got[tid]
        assert tuple(g[c] for c in cols) == tuple(e[c] for c in cols), tid
        if e["seq"] > 0 and not e["updated"]:
            assert g["updated_at"] is None, tid
    gp = {r.product_id: (r.product_name, r.category, r.list_price)
          for r in S.dim_product_after_feed(spark, folder).collect()}
    assert gp == prod
    gc = {r.customer_id: r.first_seen_date for r in S.dim_customer_after_feed(spark, folder).collect()}
    assert gc == cust


FACT_COLS = ["customer_id", "product_id", "quantity", "unit_price", "discount", "gross_amount",
             "discount_amount", "net_amount", "transaction_date", "region", "row_hash", "source_file"]


def _first_file(feed):
    return min({(r["arrived_at"], r["source_file"]) for r in feed})[1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_batch_matches_model(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    feed = _feed_rows(spark, folder)
    first = _first_file(feed)
    fact, prod, cust, mark = _state(spark, folder)
    M.load_feed([r for r in feed if r["source_file"] == first], fact, prod, cust, mark)
    got = {r.transaction_id: r.asDict() for r in S.load_sales_batch(spark, folder).collect()}
    assert set(got) == set(fact)
    for tid, e in fact.items():
        assert tuple(got[tid][c] for c in FACT_COLS) == tuple(e[c] for c in FACT_COLS), tid


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuild_matches_model(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    feed = _feed_rows(spark, folder)
    fact, prod, cust = {}, {}, {}
    stats = M.load_feed(feed, fact, prod, cust, None)
    got = {r.transaction_id: r.asDict() for r in S.rebuild_sales_star(spark, folder).collect()}
    assert set(got) == set(fact)
    for tid, e in fact.items():
        g = got[tid]
        assert tuple(g[c] for c in FACT_COLS) == tuple(e[c] for c in FACT_COLS), tid
        assert (g["updated_at"] is None) == (not e["updated"]), tid
    assert stats[0]["late_rows"] == 0


@pytest.mark.parametrize("which", ["metrics", "late", "trend"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_queries_match_sql(spark, data_root, scale, which):
    from .helpers import duck, same_rows, spark_rows
    query, sql = {"metrics": (S.feed_file_metrics, S.FEED_FILE_METRICS_SQL),
                  "late": (S.late_arrivals_by_file, S.LATE_ARRIVALS_BY_FILE_SQL),
                  "trend": (S.refreshed_monthly_trend, S.REFRESHED_MONTHLY_TREND_SQL)}[which]
    folder = os.path.join(data_root, scale)
    same_rows(spark_rows(query(spark, folder)), duck(folder, sql))
